"""Lines that many documents share, found by range-partitioned line hashes.

Each line is reduced to a 128-bit hash. The hashes are range-partitioned and sorted by document and position within each
hash, so that one pass over a range sees the occurrences of a line in order: which comes first, and in how many
documents it stands. What comes back for a document is not text but a bitmap with one bit for each line.

A few lines may make up a large part of all lines. A frequency sketch names the candidates, at most ``HOT_LINES`` of
them. Their occurrences stay where they are and are only counted. The sketch decides where a line is counted, never
whether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.llm.common import ascii_lower, shuffle_partitions, stored, text_of

WHITE_SPACE = " \t\n\x0b\x0c\r"
HOT_LINES = 1000
#: Lines that the sketch follows at a time: those above about 4 / TRACKED of all lines can't escape it.
TRACKED = 16384
WORD = 64
#: A row counts as one document with every row of equal id and text.
DOCUMENT = ("id", "version")
LINE = ("hash", "check")


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def line_hashes(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """Columns id, version (of the text), position, hash and check for every line that may be dropped."""
    text = text_of(text_col)
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                        F.posexplode(lines_of(ascii_lower(text))).alias("position", "line"))
    key = lines.select(*DOCUMENT, "position", F.btrim("line", F.lit(WHITE_SPACE)).alias("key"))
    return key.where(F.char_length("key") >= least_chars).select(
        *DOCUMENT, "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))


def repeats_in_ranges(lines: DataFrame, least_docs: int, keep_first: bool) -> DataFrame:
    """Occurrences to drop, by a pass over sorted ranges of hashes."""
    ranges = lines.repartitionByRange(shuffle_partitions(lines), *LINE)
    line = Window.partitionBy(*LINE)
    in_order = line.orderBy(*DOCUMENT, "position")
    document = F.struct(*DOCUMENT)
    marked = ranges.select("*", F.rank().over(in_order).alias("occurrence"),
                           (~document.eqNullSafe(F.lag(document).over(in_order))).cast("int").alias("enters"))
    counted = marked.withColumn("documents", F.sum("enters").over(line)).where(F.col("documents") >= least_docs)
    return (counted.where("occurrence > 1") if keep_first else counted).select(*DOCUMENT, "position")


def repeats_of_hot_lines(lines: DataFrame, least_docs: int, keep_first: bool) -> DataFrame:
    """Occurrences to drop of at most ``HOT_LINES`` lines, by partial counts."""
    place = F.struct(*DOCUMENT, "position")
    counts = lines.groupBy(*LINE).agg(F.countDistinct(F.struct(*DOCUMENT)).alias("documents"), F.min(place).alias("first"))
    found = lines.join(F.broadcast(counts.where(F.col("documents") >= least_docs)), list(LINE))
    return (found.where(place != F.col("first")) if keep_first else found).select(*DOCUMENT, "position")


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """Columns id, version, n_dropped and keep: 64 lines to a word, without the words after the last dropped line."""
    bit = F.expr(f"shiftleft(1L, position % {WORD})")
    words = dropped.groupBy(*DOCUMENT, F.expr(f"position div {WORD}").cast("int").alias("word")).agg(F.bit_or(bit).alias("gone"))
    found = words.groupBy(*DOCUMENT).agg(F.sum(F.bit_count("gone")).alias("n_dropped"),
                                         F.array_sort(F.collect_list(F.struct("word", "gone"))).alias("words"))

    def with_gap(at: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), at["word"] - before - 1), F.array(F.bitwise_not(at["gone"])))

    return found.select(*DOCUMENT, "n_dropped", F.flatten(F.transform("words", with_gap)).alias("keep"))


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 10,
                          least_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """A keep bitmap for every document that loses lines.

    Lines are equal if they agree without outer white space and in lower case (A to Z). A line of at least
    ``least_chars`` characters that stands in at least ``least_docs`` documents is dropped wherever it stands, or with
    ``keep_first`` everywhere but at its first place by id and position. Null text counts as empty, which is one empty
    line. Rows of equal id and text count as one document and share a bitmap; rows that share only the id don't. Null ids
    sort first. Other columns are not read. An empty table gives an empty result.
    """
    lines = stored(line_hashes(docs, id_col, text_col, least_chars), "line-hashes")
    hot = stored(lines.agg(F.expr(f"approx_top_k(hash, {HOT_LINES}, {TRACKED})").alias("top")).select(F.explode("top.item").alias("hash")), "hot-lines")
    spread = lines.join(F.broadcast(hot), "hash", "left_anti")
    gathered = lines.join(F.broadcast(hot), "hash", "left_semi")
    dropped = repeats_in_ranges(spread, least_docs, keep_first).union(repeats_of_hot_lines(gathered, least_docs, keep_first))
    return stored(keep_bitmaps(dropped), "line-bitmaps")


def without_repeated_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without the lines that its bitmap drops.

    Columns: the id, text, n_lines (before) and n_dropped.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    marks = bitmaps.select(F.col("id").alias("of"), F.col("version").alias("of_version"), "n_dropped", "keep")
    # Texts move to their bitmaps at every size; the planner would broadcast the bitmaps of a small corpus only.
    joined = texts.join(marks.hint("merge"), F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")

    def stays(_, i: Column) -> Column:
        word = F.coalesce(F.get("keep", F.floor(i / WORD).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, i % WORD) == 1

    kept = F.array_join(F.filter(lines_of(F.col("text")), stays), "\n")
    return joined.select(F.col("id").alias(id_col), F.when(F.col("keep").isNull(), F.col("text")).otherwise(kept).alias("text"),
                         F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
