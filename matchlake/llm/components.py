"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import materialise


def _least_neighbour(links: DataFrame) -> DataFrame:
    """links (a, b) with the least b of each a, or a itself if that is less."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: node, component (its least node).

    `links` has columns a and b of one type; direction and repeats don't matter.
    Two star steps alternate.  The first ties the larger neighbours of each node
    to its least neighbour, the second the smaller ones; the links shrink to one
    star for each component in a number of rounds that grows with the logarithm
    of the nodes.  Every round is stored in the shared folder and no node list
    passes through the driver.  An empty table gives an empty table.
    """
    links = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        small = _least_neighbour(large.where("a > b"))
        links = materialise(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b"))).where("a > b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
