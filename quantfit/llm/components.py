"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfit.llm.tables import stored


def stars(links: DataFrame) -> DataFrame:
    """Components of ``links`` (``a``, ``b`` long), as ``node, root``; the root is the smallest member.

    Each step moves every node's links to its smallest neighbour, first for the
    larger neighbours, then for the smaller ones, until all links point at roots.
    Nodes without links, and links of a node to itself, do not appear. Steps are
    written to the shared folder, so lineage stays short.
    """
    def upward(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = stored(upward(links), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(upward(larger), "links")
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(upward(smaller.union(low)), "links")
