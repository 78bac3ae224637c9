"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.llm.texts import land


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of
    the links ``(a, b)``. Nodes without links to others don't appear.

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger and then the smaller ones; a long chain halves with every round.
    Rounds end when the links no longer change; each starts from a landed table.
    """
    edges = land(links.filter("a != b").select(F.greatest("a", "b").alias("node"),
                                               F.least("a", "b").alias("to")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (both.filter("to > node").join(least, "node")
                  .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        edges = land(smaller.select("node", F.col("least").alias("to"))
                     .unionByName(smaller.filter("to != least")
                                  .select(F.col("to").alias("node"), F.col("least").alias("to")))
                     .distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select("node", F.col("to").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
