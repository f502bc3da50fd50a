"""Keeping the newest landed version of each record.

A raw record may be landed many times; staging keeps the newest load of each
natural key *before* unnesting, so that an item dropped by a re-export is gone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.columns import col_or


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give descending columns).

    Spark plans a top-1 ``row_number`` filter as a window group limit, so each
    key is reduced map-side before the full sort.
    """
    w = Window.partitionBy(*[col_or(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def newest_load_rows(df: DataFrame, keys: Sequence, load_cols: Sequence[str]) -> DataFrame:
    """All rows of each key that belong to its newest load.

    The newest load is the greatest ``load_cols`` tuple (compared left to right)
    among the key's rows; rows of that load that share the key all stay, for a
    caller that merges them.
    """
    newest = F.max(F.struct(*[F.col(c) for c in load_cols])).over(Window.partitionBy(*[col_or(k) for k in keys]))
    return (df.withColumn("__newest", newest)
            .filter(F.struct(*[F.col(c) for c in load_cols]) == F.col("__newest"))
            .drop("__newest"))


def latest_file(df: DataFrame, loaded_at: str = "_LOADED_AT", source_file: str = "_SOURCE_FILE") -> DataFrame:
    """Rows of the newest file only: the file of the row with the greatest load
    time (ties: the greatest path). Versions the newest file omits disappear.

    The newest file is found by a global aggregate (one row) and applied with a
    broadcast semi join, so no unpartitioned window is needed.
    """
    newest = df.agg(F.max_by(F.col(source_file), F.struct(F.col(loaded_at), F.col(source_file))).alias("__file"))
    return df.join(F.broadcast(newest), F.col(source_file) == F.col("__file"), "left_semi")
