"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition first reduces its rows to one run with one entry per distinct digest. The runs are then
merged eight at a time: in round r, runs whose numbers agree but for digit r (base 8) exchange entries, each
entry going to the run that digit r of its own hash names. After the last round each digest lives in one run,
so no task ever holds more than its share of the digests. Entries of one digest are combined before each exchange,
so a text that makes up a third of all rows crosses the network once for each run, not once for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import shuffle_partitions, stored, text_of

FAN_IN = 8
#: An entry merges with another only if all three agree, which is verified at every level.
IDENTITY = ("digest", "bytes", "check")


def without_white_space(text: Column) -> Column:
    for character in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    bare = docs.select(F.col(id_col).alias("id"), F.char_length(text_of(text_col)).alias("chars"),
                       without_white_space(text_of(text_col)).alias("bare"))
    return bare.select("id", "chars", F.unhex(F.sha2("bare", 256)).alias("digest"),
                       F.octet_length("bare").alias("bytes"), F.xxhash64("bare").alias("check"))


def merge_runs(entries: DataFrame) -> DataFrame:
    """One row per distinct text: its identity, the ``best`` row (longest, then smallest id) and the count."""
    rounds, runs = 1, FAN_IN
    while runs < shuffle_partitions(entries):
        rounds, runs = rounds + 1, runs * FAN_IN
    # Null ids sort last, so that a group with any id is named by an id.
    best = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id")
    level = entries.select(*IDENTITY, best.alias("best"), F.lit(1).cast("long").alias("rows"),
                           F.pmod(F.spark_partition_id(), F.lit(runs)).cast("long").alias("run"))
    home = F.pmod("check", F.lit(runs))
    for r in range(rounds):
        step = FAN_IN ** r
        digit = lambda number, step=step: F.floor(number / step) % FAN_IN
        level = (level.withColumn("run", F.col("run") + (digit(home) - digit(F.col("run"))) * step)
                 .groupBy("run", *IDENTITY).agg(F.min("best").alias("best"), F.sum("rows").alias("rows")))
    return level.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` the row that stays of all texts equal to its own but for white space.

    The longest original text stays, then the smallest id. Null text counts as empty, and empty texts are equal.
    Repeated rows of one id count in ``group_size`` and share its decision. Other columns are not read. An empty
    table gives an empty result. Columns: the id, keep_id, group_size, kept, text_sha256 (of the text without
    white space).
    """
    entries = stored(digests(docs, id_col, text_col), "digests")
    groups = merge_runs(entries).select(*IDENTITY, F.col("best.id").alias("keep_id"), F.col("rows").alias("group_size"))
    return entries.join(groups, list(IDENTITY)).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
