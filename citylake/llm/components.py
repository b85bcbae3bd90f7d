"""Connected components of a graph given as pairs, by alternating star contraction.

Each round links every neighbour of a node to the smallest node next to it, first on the larger side
and then on the smaller one. The graph stays connected and shrinks to stars within a number of rounds
that grows with the logarithm of its size. Minima are pre-aggregated before each shuffle, so a node
with very many links costs no more than its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir


def _downward(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return pairs.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("m").alias("b"))))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node in a pair (a, b).

    A node that only stands in a pair with itself has no link and isn't returned. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    sign = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = _downward(pairs).checkpoint()
    before = sign(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = sign(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
