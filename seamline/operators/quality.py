"""Generic data-quality rules. Each returns the rows that violate it.

Rules over several targets are evaluated per target and unioned, so one
report lists every relation and column that fails. Per-column statistics are
gathered in one aggregate pass over each relation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.columns import null_safe_key
from seamline.operators.scalars import attach_scalars


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """relation, column_name, null_rows for each column that holds NULLs."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in columns
    ])).alias("r")).select("r.*")
    return rows.filter(F.col("null_rows") > 0).select(F.lit(relation).alias("relation"), "column_name", "null_rows")


def repeated_values(df: DataFrame, relation: str, column: str) -> DataFrame:
    """relation, column_name, value, rows for non-NULL values occurring more than once."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), "rows")


def repeated_keys(df: DataFrame, relation: str, keys: Sequence[str]) -> DataFrame:
    """relation, key_text, rows for key combinations occurring more than once (NULLs equal)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1).select(
        F.lit(relation).alias("relation"), null_safe_key(*keys).alias("key_text"), "rows")


def outside_vocabulary(df: DataFrame, relation: str, column: str, values: Sequence[str]) -> DataFrame:
    """relation, column_name, value, rows for non-NULL values outside ``values`` (exact match)."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), "rows")


def outside_range(df: DataFrame, relation: str, column: str, min_value=None, max_value=None) -> DataFrame:
    """relation, column_name, violating_rows, min_value, max_value; inclusive bounds, NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | (c < F.lit(min_value))
    if max_value is not None:
        bad = bad | (c > F.lit(max_value))
    out = df.filter(c.isNotNull() & bad).agg(
        F.count(F.lit(1)).alias("violating_rows"),
        F.min(c.cast("double")).alias("min_value"), F.max(c.cast("double")).alias("max_value"))
    return out.filter(F.col("violating_rows") > 0).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "violating_rows", "min_value",
        "max_value")


def orphans(child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """child, column_name, value, rows for non-NULL child keys without a parent row."""
    parents = parent.select(F.col(parent_column).alias("__p")).filter(F.col("__p").isNotNull()).distinct()
    missing = child.filter(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("__p"), "left_anti")
    return missing.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(child_name).alias("child"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), "rows")


def broken_rule(df: DataFrame, rule: str, predicate: Column, keys: Sequence[str]) -> DataFrame:
    """rule, row_key for rows where ``predicate`` is false; a NULL result passes."""
    return df.filter(predicate == F.lit(False)).select(F.lit(rule).alias("rule"),
                                                       null_safe_key(*keys).alias("row_key"))


def rowcount_mismatch(left: DataFrame, left_name: str, right: DataFrame, right_name: str) -> DataFrame:
    """left_relation, right_relation, left_rows, right_rows when the counts differ."""
    counts = attach_scalars(left.agg(F.count(F.lit(1)).alias("left_rows")),
                            right.agg(F.count(F.lit(1)).alias("right_rows")))
    return counts.filter(F.col("left_rows") != F.col("right_rows")).select(
        F.lit(left_name).alias("left_relation"), F.lit(right_name).alias("right_relation"), "left_rows",
        "right_rows")


def low_fill_rate(df: DataFrame, relation: str, column: str, at_least: float, where: Column | None = None
                  ) -> DataFrame:
    """relation, column_name, fill_rate, at_least when the non-NULL share is below ``at_least``."""
    scope = df if where is None else df.filter(where)
    rate = scope.agg(F.try_divide(F.count(F.col(column)), F.count(F.lit(1))).cast("double").alias("fill_rate"))
    return rate.filter(F.col("fill_rate") < at_least).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "fill_rate",
        F.lit(float(at_least)).alias("at_least"))


def stale(df: DataFrame, relation: str, column: str, as_of, allowed_days: int) -> DataFrame:
    """relation, newest_date, as_of, days_old when the newest date is older than allowed."""
    newest = df.agg(F.max(column).alias("newest_date"))
    as_of_col = F.lit(as_of).cast("date")
    return newest.filter(F.col("newest_date") < F.date_sub(as_of_col, allowed_days)).select(
        F.lit(relation).alias("relation"), "newest_date", as_of_col.alias("as_of"),
        F.datediff(as_of_col, F.col("newest_date")).alias("days_old"))
