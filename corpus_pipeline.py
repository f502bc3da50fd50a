"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, and all but the last return the columns of documents.
Between stages the documents are written as Parquet, so a failed stage can start again from its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.common import stored
from seamline.llm.decontamination import contamination
from seamline.llm.exact_dedup import exact_duplicates
from seamline.llm.quality_rules import quality_scores
from seamline.llm.queries import LEAST_QUALITY, sequences_of, table
from seamline.llm.simhash import near_duplicates


#: Tells the rows of a stage apart, also those without an id or with the same one.
ROW = "row_of_stage"


def release_finished(spark: SparkSession) -> None:
    """Remove what the stages before have left.

    Spark deletes the shuffle files and broadcasts of finished jobs once the driver's garbage collection finds that
    nothing refers to them, which may otherwise take until the disks are full.
    """
    spark._jvm.System.gc()


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that it stays the same whenever they are read."""
    release_finished(docs.sparkSession)
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered documents whose rows are not in ``dropped``."""
    return docs.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def by_id() -> Column:
    """Orders rows by id, those without one last, and equal ids by row."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject. All labels teach."""
    docs = numbered(docs)
    labels = table(spark, sf_dir, "labels").join(docs.select("doc_id", ROW), "doc_id")
    scores = quality_scores(docs, labels, F.lit(False), id_col=ROW)
    return without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs = numbered(docs)
    copies = exact_duplicates(docs.select(by_id().alias("place"), "text"), id_col="place").where(~F.col("kept"))
    return without(docs, copies.select(f"place.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    docs = numbered(docs)
    groups = near_duplicates(docs, id_col=ROW, shingle_words=3, radius=2).join(docs.select("doc_id", ROW), ROW)
    first = groups.groupBy("component_id").agg(F.min(by_id()).alias("place")).select(f"place.{ROW}")
    return docs.join(first, ROW, "left_semi").drop(ROW)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    docs = numbered(docs)
    return without(docs, contamination(docs, table(spark, sf_dir, "benchmark"), id_col=ROW).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with the documents that are left."""
    release_finished(spark)
    return sequences_of(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``.

    Every row is judged by its own text, whether it has an id of its own, a repeated one or none. Null texts count as
    empty. Of equal or near texts the row with the smallest id stays. An empty table gives no sequences.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
