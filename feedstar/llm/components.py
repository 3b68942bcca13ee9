"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.session import shared_folder


def _to_least(neighbours: DataFrame) -> DataFrame:
    """*neighbours* (node, other) with the least of each node's others and itself."""
    least = neighbours.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return neighbours.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of *links* (``a``, ``b``); the component is its least node.

    Each round hangs the larger neighbours of a node, then the smaller ones,
    from the least one, until only stars are left; rounds grow with the
    logarithm of the longest chain.  A node with very many links is one row
    for each link throughout, which adaptive execution can split.
    """
    shared_folder(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    digest = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other").distinct()
        small = _to_least(large)
        hung = small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        stars = hung.unionByName(small.select("node", F.col("least").alias("other"))).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == digest:
            break
        digest = now
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(roots)
