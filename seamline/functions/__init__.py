"""Reusable Column expressions."""

from seamline.functions.columns import *
