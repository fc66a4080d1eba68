"""Groups of rows that are joined by links, directly or through others.

Alternating stars: first every node points its larger neighbours at the
smallest node it knows, then its smaller ones.  Each round is a grouping and a
join, paths shorten by about half, and the links end as stars around the
smallest node of each group.  A node with very many links costs no more than
others, as minima combine map-side and the join can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root


def _star(pairs: DataFrame) -> DataFrame:
    """Point every ``b`` of a node ``a`` at the smallest node among ``a`` and its ``b``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a")


def smallest_linked(links: DataFrame) -> DataFrame:
    """(node, group) for every node in ``links`` (a, b), ``group`` being the smallest node it can reach."""
    checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        stars = _star(large)
        small = stars.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(stars.select("a", F.col("least").alias("b")))
        pairs = small.where("a <> b").distinct().checkpoint()
        # The links no longer change when their number and the sum of their hashes stay the same.
        now = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(roots.select("node", F.col("node").alias("group")))
