"""Attaching one-row aggregates (scalar subqueries) to every row of a relation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars`` to every row of ``df``.

    ``scalars`` must be a global aggregate (``DataFrame.agg`` without
    grouping), which always has exactly one row, so broadcasting it is bounded
    whatever the data volume and ``df`` is streamed without a shuffle. This is
    the DataFrame form of an uncorrelated scalar subquery.
    """
    return df.join(F.broadcast(scalars), how="inner")
