"""Connected components of a link table, without bringing it to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``links`` (``a, b``) can reach.

    Each pass hangs every node's larger, then its smaller neighbours on the
    smallest one, until only stars are left; the number of passes grows with
    the logarithm of the longest path. Links of a node to itself count as a
    node without others.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state == before:
            break
        before = state
        both = stars.select("a", "b").union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.filter("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.union(stars.filter("a = b")).distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(lowest, "a")
        stars = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smaller.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return stars.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
