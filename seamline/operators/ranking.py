"""Numbering all rows of a relation in order, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: monotonically_increasing_id counts within a partition in its lower 33 bits and names the partition above them.
WITHIN_PARTITION = (1 << 33) - 1


def numbered(df: DataFrame, order: Sequence[Column], name: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... over all rows under ``order``, which must be total.

    The rows are split into ranges and sorted within each; a row's number is its place in its range plus the rows of
    all ranges before. ``store`` writes a relation and reads it back, which fixes the ranges before they are counted.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = store(ranges.withColumn("__place", F.monotonically_increasing_id()))
    part, at = F.shiftright("__place", 33), F.col("__place").bitwiseAND(F.lit(WITHIN_PARTITION))
    before, starts = 0, []
    # One row per range: bounded by the number of shuffle partitions.
    for number, rows in sorted(map(tuple, placed.groupBy(part.alias("part")).count().collect())):
        starts.append((number, before))
        before += rows
    offsets = df.sparkSession.createDataFrame(starts, "__part long, __before long")
    return placed.join(F.broadcast(offsets), part == F.col("__part")).select(
        *df.columns, (F.col("__before") + at + 1).alias(name))
