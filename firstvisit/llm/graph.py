"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.tables import written


def _toward_least(links: DataFrame, downward: bool) -> DataFrame:
    """Links the neighbours of every node to the least of them and the node itself.

    ``links`` has a > b. Upward, only greater neighbours are moved; downward,
    only lesser ones, and the node with them. Both keep components as they are.
    """
    if downward:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        moved = near.join(least, "node").select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
    else:
        near = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("l")).select("l.*")
        least = near.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        moved = near.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (a, b); a component's name is its least node.

    Rounds of moving links toward the least neighbour end when a round
    changes nothing; their number grows with the logarithm of the longest
    path. Rows with nulls or with a = b link nothing.
    """
    links = links.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    links = written(links.where("a > b").distinct(), "links")
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
        links = written(_toward_least(_toward_least(links, downward=False), downward=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
