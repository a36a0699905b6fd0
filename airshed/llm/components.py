"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``a`` or ``b`` of a link.

    Each round hangs every node's neighbours below the smallest of them, first
    those that are larger than the node and then those that are smaller. The
    links become stars around the smallest ids after a number of rounds that
    grows with the logarithm of the nodes, whatever the shape of the graph.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = stored(links.select(larger, smaller).where("a <> b").distinct(), "links")
    state = None
    while state != (state := tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        below = hung.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(below.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct(), "links")
    stars = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
