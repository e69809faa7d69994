"""Deal records over weighted shards by rendezvous hashing.

Every shard draws a number from a record's key, scaled by the shard's weight,
and the highest draw takes the record. The draws of other shards do not depend
on how many shards there are, so an added shard only takes records to itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import tables

SHARDS = 40


def _draw(key: Column, shard: int, weight: float) -> Column:
    # The top 53 bits of the hash, as a number strictly between 0 and 1.
    mixed = F.xxhash64(F.lit(shard), F.xxhash64(key, F.lit(shard)))
    uniform = (F.shiftrightunsigned(mixed, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))
    return F.lit(float(weight)) / -F.log(uniform)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes a record with this key.

    Shards get records in proportion to their weights; one of weight 0 gets
    none. A null key is a key like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 or not math.isfinite(w) for w in weights):
        raise ValueError("weights must be finite, not negative, and one of them above 0")
    key = F.coalesce(key.cast("string"), F.lit("\0null"))
    draws = [F.struct(_draw(key, s, w), F.lit(-s).alias("s")) for s, w in enumerate(weights) if w > 0]
    return (-(F.greatest(*draws) if len(draws) > 1 else draws[0])["s"]).cast("int")


def deal(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Return ``record`` (a struct of the input's columns), its ``shard`` and its ``slot`` there.

    Slots run from 0 in each shard without gaps. Rows are numbered in blocks
    and the blocks are then put in a row, so no shard is sorted in one task
    even if repeated keys send a third of the rows to it.
    """
    dealt = records.select(
        F.struct(*[records[c] for c in records.columns]).alias("record"),
        shard_of(records[key], weights).alias("shard"),
    )
    # Written once: the ids below then name the same row each time they are read.
    dealt = tables.kept(dealt.withColumn("row", F.monotonically_increasing_id()), "dealt")
    dealt = dealt.withColumn("block", F.shiftright("row", 33))
    counts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    in_block = Window.partitionBy("shard", "block").orderBy("row")
    return (
        dealt.withColumn("place", F.row_number().over(in_block) - 1)
        .join(starts, ["shard", "block"])
        .select("record", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 40 equal ones, its slot there, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    documents = tables.read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return deal(documents, "doc_id", [1.0] * SHARDS).select(
        "record.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("record.doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
