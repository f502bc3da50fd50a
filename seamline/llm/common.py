"""Small steps that several corpus operators share."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import seamline
from seamline.session import new_run_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@cache
def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, unless they find it where the application runs."""
    root = Path(seamline.__file__).resolve().parent.parent
    if root not in {Path(p or ".").resolve() for p in (os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep))}:
        archive = os.path.join(tempfile.mkdtemp(prefix="seamline-package-"), "seamline")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", root, "seamline"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: later jobs, and tasks repeated after a lost executor, start from the files.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII text takes Spark's fast path for ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def one_task_each(files: DataFrame) -> DataFrame:
    """Spread a list of files so that each is read by a task of its own; adaptive execution would join such small rows."""
    return files.repartition(max(1, files.count()))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
