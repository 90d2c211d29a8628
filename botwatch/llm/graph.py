"""Connected components by distributed union-find, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import stored


def _hook(pairs: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the least node it knows."""
    both = pairs.union(pairs.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("least"))
    return (
        both.join(least, "node")
        .where("parent > node")
        .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _shortcut(pairs: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of them."""
    least = pairs.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (
        pairs.join(least, "node")
        .where("parent > least")
        .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    )
    return least.select("node", F.col("least").alias("parent")).union(moved).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has a link; a component's name is its least node.

    The table of (node, parent) pairs is a forest in the making.  Each round
    hooks trees together and shortens their paths, until every node points at
    its root; the number of rounds grows with the logarithm of the longest
    chain.  Self-links and repeated links do no harm; no links give no rows.
    """
    pairs = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("parent"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        pairs = stored(_shortcut(_hook(pairs)), "links")
    roots = pairs.select(F.col("parent").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.withColumnRenamed("parent", "component").unionByName(roots)
