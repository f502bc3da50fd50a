"""The corpus operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.centroids import clusters_of
from seamline.llm.common import ship_package
from seamline.llm.decontamination import contamination
from seamline.llm.exact_dedup import exact_duplicates
from seamline.llm.hidden_markov import language_scores
from seamline.llm.kd_shards import kd_tree_shards
from seamline.llm.line_dedup import repeated_line_bitmaps, without_repeated_lines
from seamline.llm.packing import packed_sequences
from seamline.llm.quality_rules import quality_scores
from seamline.llm.simhash import near_duplicates
from seamline.llm.token_files import read_token_files, write_token_files
from seamline.llm.tokenizing import tokenizer_path
from seamline.llm.url_templates import judge_urls
from seamline.llm.warc import read_archives, write_archives
from seamline.session import new_run_dir

BPE_FILE = "byte_bpe_50k.json"
SHARDS = 8
#: A document passes from this score on.
LEAST_QUALITY = 0.3
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
CAPTURED = "2025-10-01T00:00:00Z"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document's text is; one fold in seven is held out of training."""
    return language_scores(table(spark, source_dir, "documents"), fold("doc_id", 7) == 2)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, radius=2)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of near equal bytes, each of similar languages and lengths."""
    docs = table(spark, source_dir, "documents")
    size = F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    shards = kd_tree_shards(docs, {"language": F.crc32(F.col("lang").cast("binary")), "size": size}, SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document; one fold in five is held out of training."""
    scores = quality_scores(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"), fold("doc_id", 5) == 0)
    return scores.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep, by their urls."""
    return judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies within benchmark passages."""
    found = contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    folder = new_run_dir(spark, "token-files")
    manifest = write_token_files(table(spark, source_dir, "documents"), folder, tokenizer_path(BPE_FILE), end_id=0)
    return read_token_files(manifest, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report what the archives hold."""
    manifest = write_archives(table(spark, source_dir, "pages"), new_run_dir(spark, "archives"), CAPTURED)
    return read_archives(manifest).select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return sequences_of(table(spark, source_dir, "documents"))


def sequences_of(docs: DataFrame) -> DataFrame:
    pieces = packed_sequences(docs, tokenizer_path(BPE_FILE), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without the lines that ten or more documents share."""
    docs = table(spark, source_dir, "documents")
    kept = without_repeated_lines(docs, repeated_line_bitmaps(docs, least_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The embeddings in 40 clusters."""
    found = clusters_of(table(spark, source_dir, "embeddings"), clusters=40, rounds=5, dimensions=64, seed="2")
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
