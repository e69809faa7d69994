"""Closing chains of links to groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.sources.store import written


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``, the smallest of each ``node`` and its neighbours."""
    return links.withColumn("least", F.least("node", F.min("other").over(Window.partitionBy("node"))))


def _to_least(end: str) -> Column:
    """The link from one end of a link to the smallest node found."""
    return F.struct(F.col(end).alias("node"), F.col("least").alias("other")).alias("link")


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for each node that is linked to a smaller one.

    ``links`` has two columns of one ordered type; a node belongs with all that a
    chain of links leads to, however long. In each round, nodes first pull their
    larger neighbours to the smallest node next to them, then their smaller ones.
    That shortens chains by a constant factor, until all links lead straight to a
    root. Rounds are written to the shared folder, and only their row count and
    checksum reach the driver.

    All links of one node are sorted in one task, so this is for groups of
    millions of nodes, not billions.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links, mark = written(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == mark:
            return links.withColumnRenamed("other", "root")
        mark = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _with_least(both).where("other > node").select(_to_least("other")).select("link.*").distinct()
        smaller = _with_least(larger).select(F.explode(F.array(_to_least("node"), _to_least("other"))).alias("link"))
        links = written(smaller.select("link.*").where("node > other").distinct(), "links")
