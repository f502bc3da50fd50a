"""Shards of near equal bytes that are boxes in the space of the rows' metadata.

A k-d tree starts with one node that holds all rows. Every node that is still to be shared by several shards is cut
across its widest dimension at the weighted median of the rows' sizes (or, for an odd number of shards, at the
quantile that gives both sides their due). The cut is found by narrowing a histogram of the dimension, so that each
pass over the rows returns a bounded number of cells and no task sees more than its part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.llm.common import stored

#: A key holds a dimension's value, then a hash of the text, then one of the id, so that equal texts lie together.
VALUE_BITS, TEXT_BITS, ID_BITS = 20, 20, 20
KEY_BITS = VALUE_BITS + TEXT_BITS + ID_BITS
#: Each pass narrows the cut by so many bits, until the cell that holds it weighs less than this part of a shard.
CELL_BITS, TOLERANCE = 10, 0.002
#: Where a cut meets equal texts that weigh more than this part of a shard, they go to one side as a whole and the cut
#: is sought again among the others, at most so many times.
HEAVY, RETRIES = 0.02, 4
#: Rows numbered by one task within a shard, roughly.
SLOT_ROWS = 20_000
#: The rows of a text with unequal metadata are spread over so many groups when they look up their common place.
SPREAD = 32


def keys(widest: dict[int, str], aside: dict[tuple[int, int], int]) -> Column:
    """The position of a row along its node's widest dimension, which is scaled to 0..1. ``aside`` has new positions for
    texts that a cut must not divide, by node and position without the id's bits."""
    def along(dimension: str) -> Column:
        value = F.floor(F.col(dimension) * ((1 << VALUE_BITS) - 1)).cast("long")
        return F.shiftleft(value, TEXT_BITS + ID_BITS) + F.col("tie")

    key = F.coalesce(*(F.when(F.col("dimension") == d, along(d)) for d in sorted(set(widest.values()))))
    moved = [F.when((F.col("node") == node) & (F.shiftright(key, ID_BITS) == text), F.lit(to)) for (node, text), to in aside.items()]
    return F.coalesce(*moved, key)


def cut_nodes(rows: DataFrame, nodes: dict[int, tuple[float, float]], widest: dict[int, str], shard: float
              ) -> tuple[dict[int, int], dict[tuple[int, int], int]]:
    """For each node the key below which its rows go left, and the texts set aside as ``keys`` takes them. ``nodes`` has
    the bytes that shall lie left and right of the cut, ``shard`` the bytes of a shard."""
    session, found, aside = rows.sparkSession, {}, {}
    for attempt in range(RETRIES + 1):
        low = {node: (0, 0) for node in nodes if node not in found}  # the start of the cell that holds the cut, the bytes before it
        for shift in range(KEY_BITS - CELL_BITS, -1, -CELL_BITS):
            if not low:
                break
            table = F.broadcast(session.createDataFrame(
                [(n, widest[n], low[n][0], float(nodes[n][0] - low[n][1])) for n in low], "node long, dimension string, low long, wanted double"))
            cells = (rows.join(table, "node").withColumn("cell", F.shiftright(keys(widest, aside) - F.col("low"), shift))
                     .where(f"cell between 0 and {(1 << CELL_BITS) - 1}")
                     .groupBy("node", "wanted", "cell").agg(F.sum("size").alias("bytes")))
            before = F.sum("bytes").over(Window.partitionBy("node").orderBy("cell")) - F.col("bytes")
            at = (cells.withColumn("before", before).where(F.col("before") <= F.col("wanted")).groupBy("node")
                  .agg(F.max(F.struct("cell", "before", "bytes", "wanted")).alias("at")).select("node", "at.*").collect())
            for r in at:
                node, start = r["node"], low[r["node"]][0] + (r["cell"] << shift)
                low[node] = start, low[node][1] + r["before"]
                nearer_end = r["wanted"] - r["before"] > r["bytes"] / 2
                one_text, (left, right) = shift == ID_BITS and r["bytes"] <= max(nodes[node]), nodes[node]
                if one_text and r["bytes"] > HEAVY * shard and attempt < RETRIES and (node, start >> ID_BITS) not in aside:
                    goes_left = r["bytes"] <= left and (nearer_end or r["bytes"] > right)
                    aside[node, start >> ID_BITS] = 0 if goes_left else (1 << KEY_BITS) - 1
                    del low[node]
                elif r["bytes"] <= TOLERANCE * shard or one_text or not shift:
                    found[node] = start + (1 << shift) * nearer_end
                    del low[node]
    return found, aside


def at_one_place(rows: DataFrame, names: list[str]) -> DataFrame:
    """Give equal texts one position: the smallest of each dimension that any of them has (null if all are)."""
    text = ["text_hash", "size"]
    differ = reduce(Column.__or__, (~F.min(n).eqNullSafe(F.max(n)) | (F.count(n) < F.count("*")) for n in names))
    places = rows.groupBy(*text).agg(F.struct(*(F.min(n).alias(n) for n in names)).alias("place"), differ.alias("differ")).where("differ").drop("differ")
    places = places.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    joined = rows.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")).join(places, [*text, "spread"], "left")
    return joined.select(*(c for c in rows.columns if c not in (*names, "text_hash")),
                         *(F.when(F.col("place").isNull(), F.col(n)).otherwise(F.col(f"place.{n}")).alias(n) for n in names))


def kd_tree_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near equal bytes.

    ``dimensions`` are numeric columns over ``docs``; a null value counts as the smallest. A row's size is its text's
    UTF-8 bytes (null: none) plus one. Equal texts stay together, whatever their dimensions, unless they outweigh the
    shards on either side of a cut; repeated rows of one id and text always do. A row without an id is sharded like any
    other. An empty table gives no rows. Columns: the id, size, text_crc32, shard, slot (gapless from 0 within the shard).
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    names = {f"d{i}": column.cast("double") for i, column in enumerate(dimensions.values())}
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << TEXT_BITS)), ID_BITS) + F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << ID_BITS))).alias("tie"),
        *(column.alias(name) for name, column in names.items())), "row-sizes")
    rows = stored(at_one_place(rows, list(names)), "placed-rows")
    ends = rows.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), *(f(n).alias(f"{n}_{f.__name__}") for n in names for f in (F.min, F.max))).first()
    scaled = lambda n: F.coalesce((F.col(n) - ends[f"{n}_min"]) / ((ends[f"{n}_max"] - ends[f"{n}_min"]) or 1.0), F.lit(0.0))
    if ends["rows"]:
        rows = rows.withColumns({n: scaled(n) if ends[f"{n}_min"] is not None else F.lit(0.0) for n in names})
    # A node is named by its first shard; it is shared by ``width`` shards.
    rows, width, target = rows.withColumn("node", F.lit(0).cast("long")), {0: shards}, (ends["bytes"] or 0) / shards
    while ends["rows"] and (wide := [n for n, w in width.items() if w > 1]):
        spans = rows.where(F.col("node").isin(wide)).groupBy("node").agg(
            F.sum("size").alias("bytes"), *((F.max(n) - F.min(n)).alias(n) for n in names)).collect()
        widest = {r["node"]: max(names, key=lambda n, r=r: r[n]) for r in spans}
        shares = {r["node"]: width[r["node"]] // 2 / width[r["node"]] for r in spans}
        cuts, aside = cut_nodes(rows, {r["node"]: (r["bytes"] * shares[r["node"]], r["bytes"] * (1 - shares[r["node"]])) for r in spans}, widest, target)
        for node in wide:
            left = width[node] // 2
            width[node + left], width[node] = width[node] - left, left
        if cuts:
            moves = rows.sparkSession.createDataFrame([(n, widest[n], cut, width[n]) for n, cut in cuts.items()], "node long, dimension string, cut long, step long")
            moved = F.col("node") + F.when(keys(widest, aside) >= F.col("cut"), F.col("step")).otherwise(0)
            rows = stored(rows.join(F.broadcast(moves), "node", "left").withColumn("node", F.coalesce(moved, "node")).drop("dimension", "cut", "step"), "nodes")
    part = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(max(1, ends["rows"] // shards // SLOT_ROWS)))
    rows = rows.withColumn("part", part)
    before = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("node", "part").agg(F.count("*").alias("rows")).select("node", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("node", "part").orderBy("id", "text_crc32"))
    return rows.withColumn("nth", nth).join(starts, ["node", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("node").cast("int").alias("shard"), (F.col("start") + F.col("nth") - 1).alias("slot"))
