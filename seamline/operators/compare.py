"""Keyed full-outer comparison of two relations, the core of the reconciliation checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def keyed_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str],
               missing_as_zero: bool = True, left_suffix: str = "_left", right_suffix: str = "_right") -> DataFrame:
    """Full-outer match on ``keys`` (NULL keys match each other).

    Returns one row per key present on either side with both sides' measures
    (``<m><suffix>``), ``__in_left``/``__in_right`` flags and ``__differs``, true
    when any measure differs null-safely. With ``missing_as_zero`` an absent
    side's measures count as 0.
    """
    l = left.select(*[F.col(k).alias(k) for k in keys], *[F.col(m).alias(m + left_suffix) for m in measures],
                    F.lit(True).alias("__in_left"))
    r = right.select(*[F.col(k).alias("__rk_" + k) for k in keys],
                     *[F.col(m).alias(m + right_suffix) for m in measures], F.lit(True).alias("__in_right"))
    cond = None
    for k in keys:
        c = l[k].eqNullSafe(r["__rk_" + k])
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, "full")
    cols = [F.coalesce(F.col(k), F.col("__rk_" + k)).alias(k) for k in keys]
    out = joined.select(
        *cols,
        *[(F.coalesce(F.col(m + left_suffix), F.lit(0)) if missing_as_zero else F.col(m + left_suffix))
          .alias(m + left_suffix) for m in measures],
        *[(F.coalesce(F.col(m + right_suffix), F.lit(0)) if missing_as_zero else F.col(m + right_suffix))
          .alias(m + right_suffix) for m in measures],
        F.coalesce(F.col("__in_left"), F.lit(False)).alias("__in_left"),
        F.coalesce(F.col("__in_right"), F.lit(False)).alias("__in_right"))
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(m + left_suffix).eqNullSafe(F.col(m + right_suffix))
    return out.withColumn("__differs", differs)
