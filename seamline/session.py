"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "seamline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Business dates are computed from epoch arithmetic, so results do not depend
    on the session time zone; UTC is still set so that displayed timestamps are
    the stored instants. AQE is on so that joins against data-sized tables pick
    broadcast only when the runtime size allows it, and skewed join keys (one
    SKU can hold a tenth of all lines) are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for tables written by the jobs.

    Uses the cluster's ``spark.checkpoint.dir`` (a shared file system on a
    cluster). Only a local-mode session without that setting gets a fresh
    folder of its own, as in unit tests.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
        root = tempfile.mkdtemp(prefix="seamline-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/seamline/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local file-system calls can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)
