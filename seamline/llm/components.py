"""Connected components over a table of links, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest member) for every node of ``links`` (columns a, b) that is not
    itself the smallest of its component.

    Alternates the large-star and small-star steps, which re-link every node's neighbours to the smallest node known
    to it, until the links are stars. Each step writes at most as many links as it reads. Steps are joins on
    partially aggregated minima, so that a node with very many links can be split over tasks.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Links point from the larger to the smaller node: the larger neighbours of b are its rows here.
        large = links.join(lowest.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        near = large.join(lowest, "a")
        small = near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
