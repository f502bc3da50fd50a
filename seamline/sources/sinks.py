"""Publishing a relation: as a stored table, or as a view over its lazy plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def publish(df: DataFrame, name: str, kind: str = "table", root: str | None = None,
            partition_by: Sequence[str] | None = None) -> DataFrame:
    """Full-refresh sink.

    ``kind='table'`` overwrites the Parquet table ``<root>/<name>`` (optionally
    partitioned) and returns the stored table; ``kind='view'`` registers the
    plan as a temporary view that is recomputed by every reader.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or root is None:
        raise ValueError("a table needs kind='table' and a root folder")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = f"{root.rstrip('/')}/{name}"
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
