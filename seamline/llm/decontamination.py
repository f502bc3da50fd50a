"""Benchmark passages in a training corpus, found through a positional inverted index.

Every run of WINDOW words of a benchmark item is looked for. The corpus first tells how often each benchmark word
occurs; the rarest word of a window is its anchor. The index then stores a posting for each occurrence of an anchor:
document, position and the words around it, which are the parts of all other words' lists that can match. Windows
meet the postings of their anchor, and the offset-adjusted neighbours decide: all words in place is a phrase match, all
words nearby in any order a proximity match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import ascii_lower, stored, text_of

WINDOW = 10
#: ASCII characters that are neither digits nor lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: At most so many benchmark words are sent to every task at once; a larger benchmark is searched in blocks.
TERMS_AT_ONCE = 500_000


def words(text_col: str) -> Column:
    return F.array_remove(F.split(ascii_lower(text_of(text_col)), SEPARATORS), "")


def windows_of(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Columns item, window (an array of words); an item with fewer words than a window is one."""
    run = items.select(F.col(item_col).alias("item"), words(text_col).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    return run.select("item", F.explode(starts).alias("at"), "words").select(
        "item", F.slice("words", F.col("at"), WINDOW).alias("window")).distinct()


def in_blocks(terms: DataFrame) -> list[DataFrame]:
    """``terms`` in parts that are small enough to be sent to every task."""
    blocks = -(-terms.count() // TERMS_AT_ONCE) or 1
    return [F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == i)) for i in range(blocks)]


def postings(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Columns term, id, position, first and context: the words from position ``first`` around each anchor."""
    first = F.greatest(F.col("position") - (WINDOW - 1), F.lit(0))
    found = [texts.select("id", "words", F.posexplode("words").alias("position", "term")).join(block, "term")
             .select("term", "id", "position", first.alias("first"), F.slice("words", first + 1, 2 * WINDOW - 1).alias("context"))
             for block in in_blocks(anchors)]
    return reduce(DataFrame.union, found)


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Columns id, item, start, length and exact: a row for each window found in a document, at its first word, or
    near its anchor where the words are in another order or apart."""
    texts = docs.select(F.col(id_col).alias("id"), words(text_col).alias("words"))
    windows = stored(windows_of(items, item_col, item_text_col), "benchmark-windows")
    terms = stored(windows.select(F.explode("window").alias("term")).distinct(), "benchmark-terms")
    counts = [texts.select(F.explode("words").alias("term")).join(block, "term").groupBy("term").count() for block in in_blocks(terms)]
    counts = stored(reduce(DataFrame.union, counts), "benchmark-term-counts")
    # A window with a word that the corpus lacks can't be in it.
    spread = windows.select("item", "window", F.posexplode("window").alias("offset", "term")).join(counts, "term")
    anchored = spread.groupBy("item", "window").agg(F.min(F.struct("count", "offset", "term")).alias("rarest"), F.count("*").alias("known")).where(
        F.col("known") == F.size("window")).select("item", "window", "rarest.offset", "rarest.term")
    anchored = stored(anchored, "anchored-windows")
    index = stored(postings(texts, anchored.select("term").distinct()), "postings")
    start = F.col("position") - F.col("offset")
    exact = (start >= F.col("first")) & (F.slice("context", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("window")) == F.col("window"))
    near = F.size(F.array_except("window", "context")) == 0
    return index.join(anchored, "term").where(near).select("id", "item", start.alias("start"), F.size("window").alias("length"), exact.alias("exact"))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For every document how much of it lies within phrases of benchmark items.

    Null and empty texts have no words. Repeated rows, and rows that share an id, share their hits. Rows without an
    id are searched together. Other columns are not read; without items nothing is hit. Columns: the id, n_words,
    n_hit (words within an occurring window), items (their ids as text, sorted).
    """
    exact = stored(benchmark_matches(docs, items, id_col, text_col, item_col, item_text_col).where("exact").drop("exact"), "matches")
    hit = exact.select("id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("word")).distinct()
    hits = hit.groupBy("id").agg(F.count("*").alias("n_hit"))
    found = exact.groupBy("id").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")).withColumnRenamed("id", "item_of")
    hits = hits.join(found, F.col("id").eqNullSafe(F.col("item_of"))).withColumnRenamed("id", "hit_id")
    sizes = docs.select(F.col(id_col).alias("id"), F.size(words(text_col)).cast("long").alias("n_words"))
    return sizes.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
