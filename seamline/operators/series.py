"""Dated series: densifying snapshots over report days, and stock-life marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.operators.scalars import attach_scalars


def report_day_index(days: DataFrame, day_col: str) -> DataFrame:
    """Number the distinct report days 0, 1, 2 ... in date order.

    The day list is bounded by the calendar (one row per day with a report),
    not by the data volume, so a single ordered window over it is cheap.
    """
    distinct_days = days.select(day_col).distinct()
    return distinct_days.withColumn("__day_idx", (F.row_number().over(Window.orderBy(day_col)) - 1).cast("int"))


def densify_over_report_days(rows: DataFrame, pair_keys: Sequence[str], day_col: str,
                             measures: Sequence[str], report_days: DataFrame) -> DataFrame:
    """Every report day from each pair's first appearance, absent days filled with 0.

    Pairs carry the index of their first report day; each is expanded with
    ``sequence`` to the last index and joined back to the day list by index (an
    equi-join against a calendar-sized table), then left-joined to the pair's
    own rows of that day. ``is_reported`` tells filled rows apart.
    """
    idx = report_day_index(report_days, day_col)
    last_idx = idx.agg(F.max("__day_idx").alias("__last_idx"))
    summed = rows.groupBy(*pair_keys, day_col).agg(*[F.sum(m).alias(m) for m in measures])
    firsts = (summed.groupBy(*pair_keys).agg(F.min(day_col).alias("__first_day"))
              .join(F.broadcast(idx.withColumnRenamed(day_col, "__first_day")), "__first_day")
              .transform(attach_scalars, last_idx)
              .select(*pair_keys, F.explode(F.sequence(F.col("__day_idx"), F.col("__last_idx"))).alias("__day_idx")))
    grid = firsts.join(F.broadcast(idx), "__day_idx").drop("__day_idx")
    dense = grid.join(summed.withColumn("__reported", F.lit(True)), [*pair_keys, day_col], "left")
    return dense.select(
        *pair_keys, day_col,
        F.coalesce(F.col("__reported"), F.lit(False)).alias("is_reported"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def stock_life(df: DataFrame, series_keys: Sequence[str], day_col: str, good: str,
               last_col: str = "last_stocked_date", next_col: str = "next_stocked_date") -> DataFrame:
    """Last day with ``good`` > 0 up to each row, and the first such day after it.

    The forward-looking mark reverses the sort so that both are running frames
    instead of a frame that ends at the partition's end.
    """
    good_day = F.when(F.col(good) > 0, F.col(day_col))
    back = Window.partitionBy(*series_keys).orderBy(F.col(day_col).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ahead = Window.partitionBy(*series_keys).orderBy(F.col(day_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return df.withColumn(last_col, F.max(good_day).over(back)).withColumn(next_col, F.min(good_day).over(ahead))


def state_history(rows: DataFrame, series_keys: Sequence[str], day_col: str, state: Sequence[str]) -> DataFrame:
    """Turn dated snapshots into versions: one row per series and longest run of snapshot dates with an equal state.

    A series that a later snapshot lacks gets a row with ``is_deleted`` that repeats its last state, until it
    returns. ``valid_from`` is a run's first date and ``valid_to`` that of the series' next run, NULL for its newest.
    States compare NULL-safely. ``rows`` holds at most one row per series and date, and its dates are all snapshot
    dates. Everything about a series is decided in one sort of its own rows; only the list of dates is shared.
    """
    # As in report_day_index, the list of dates is bounded by the calendar.
    days = report_day_index(rows.where(F.col(day_col).isNotNull()), day_col).withColumn(
        "__next_day", F.lead(day_col).over(Window.orderBy(day_col)))
    by_day = Window.partitionBy(*series_keys).orderBy(day_col)
    now, at = F.struct(*state), F.col("__day_idx")
    marked = rows.join(F.broadcast(days), day_col).select(
        *series_keys, day_col, "__next_day", *state,
        (now.eqNullSafe(F.lag(now).over(by_day)) & F.lag(at).over(by_day).eqNullSafe(at - 1)).alias("__goes_on"),
        F.lead(at).over(by_day).eqNullSafe(at + 1).alias("__stays"))
    starts = F.when(~F.col("__goes_on"), F.struct(F.col(day_col).alias("valid_from"), F.lit(False).alias("is_deleted")))
    leaves = F.when(~F.col("__stays") & F.col("__next_day").isNotNull(),
                    F.struct(F.col("__next_day").alias("valid_from"), F.lit(True).alias("is_deleted")))
    versions = marked.select(*series_keys, F.explode(F.array_compact(F.array(starts, leaves))).alias("__v"), *state)
    return versions.select(*series_keys, "__v.*", *state).withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy(*series_keys).orderBy("valid_from")))
