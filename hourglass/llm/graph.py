"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with any repeats; NULLs and
    links of a node to itself are ignored.  Returns one row (``node``, ``root``) for each node
    that some link names, the root itself included.

    Every pass makes two moves: each node's larger neighbours are hung on its smallest one, then
    its smaller neighbours are.  The links turn into stars around the smallest nodes, after a
    number of passes that grows with the logarithm of the longest chain.  A pass only takes
    minimums by key, which are combined before the shuffle, and joins them back to the links.
    Its result is written out, so a lost executor never repeats earlier passes.
    """
    links = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        near = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(near, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.unionByName(near.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
