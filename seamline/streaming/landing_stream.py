"""The daily landing as a file stream that processes whatever has arrived, then stops.

``trigger(availableNow=True)`` turns the file source into an incremental batch job: each trigger lands every file not yet
recorded in the stream's checkpoint and stops. The stream carries paths only; Spark's readers open the files, so that a
large one is split over tasks. A batch that is replayed after a failure skips the files that the ledger already
has, so no file is landed twice.

No watermark is used and ``maxFileAge`` is lifted: a file for an old report date that arrives late is landed like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seamline.sources.landing import FILES_AT_ONCE, LANDED, is_export, land, not_landed, read_ledger, relative_path

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def land_stream(spark: SparkSession, landing_root: str, raw_root: str, checkpoint_dir: str,
                loaded_at: dt.datetime | None = None) -> None:
    """Run one availableNow trigger of the landing stream and wait for it to finish."""
    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
             .option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
             .option("maxFilesPerTrigger", FILES_AT_ONCE).load(landing_root.rstrip("/")))
    exports = files.select("path", relative_path(landing_root).alias("source_file")).where(is_export("source_file"))

    def land_batch(batch: DataFrame, _: int) -> None:
        land(batch.sparkSession, not_landed(batch, raw_root), raw_root, loaded_at)

    query = (exports.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per landed file across all committed runs."""
    return read_ledger(spark, raw_root).select(LANDED)
