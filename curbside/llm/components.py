"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import tables


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node next to it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them. Links have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node of its component, for nodes that are not the root.

    ``links`` has two columns of one ordered type. The links are rewritten until
    each points to a root, which takes a number of rounds that grows with the
    logarithm of the component's size. Every round is written to shared storage;
    only its row count and checksum reach the driver. Links of a node to itself
    and repeated links make no difference, and neither do nulls.
    """
    left, right = links.columns
    # Written first: each round reads its links three times.
    links = tables.kept(links.select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), (F.col(left) != F.col(right)).alias("two")
    ).where("two").select("a", "b").distinct(), "links")
    mark = None
    while True:
        links = tables.kept(_small_star(_large_star(links)), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = state
