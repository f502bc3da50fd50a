"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.
"""
