"""Stored daily sketches of ticket locations, which answer any range of days.

Each issue day has one HyperLogLog sketch of its distinct locations, a few
kilobytes at most. Sketches of several days merge into that of all of them, so
a location with tickets on many days counts once, and no ticket is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.filters import filter_geocoded
from curbside.sources import store

# 2^14 registers: a standard error of 0.8%.
REGISTER_BITS = 14


def daily_sketches(v: DataFrame) -> DataFrame:
    """``issue_date`` and ``locations``, the sketch of that day's distinct coordinate pairs."""
    # Adding 0 turns a negative zero, which equals zero, into it.
    location = F.xxhash64(F.col("latitude") + 0.0, F.col("longitude") + 0.0)
    return (
        filter_geocoded(v).where(F.col("issue_date").isNotNull()).groupBy("issue_date")
        .agg(F.hll_sketch_agg(location, REGISTER_BITS).alias("locations"))
    )


def write_daily_sketches(v: DataFrame, root: str) -> str:
    return store.publish(daily_sketches(v), root)


def distinct_locations(spark: SparkSession, root: str, ranges: DataFrame) -> DataFrame:
    """``estimated_locations`` of each different (``start_date``, ``end_date``), from the stored sketches alone.

    Both ends are included. A reversed range, like one without tickets, has 0 locations.
    """
    days = store.read_current(spark, root)
    ranges = ranges.select("start_date", "end_date").distinct()
    # Only days between the first and the last stored one are listed, whatever a range asks for.
    stored = days.agg(F.struct(F.min("issue_date").alias("first"), F.max("issue_date").alias("last")).alias("days"))
    clipped = ranges.withColumn("stored", stored.scalar()).select(
        "start_date", "end_date",
        F.greatest("start_date", "stored.first").alias("first"), F.least("end_date", "stored.last").alias("last"),
    )
    listed = clipped.where("first <= last").select(
        "start_date", "end_date", F.explode(F.sequence("first", "last")).alias("issue_date")
    )
    merged = listed.join(days, "issue_date").groupBy("start_date", "end_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("locations")).cast("double").alias("estimate")
    )
    return ranges.join(merged, ["start_date", "end_date"], "left").select(
        "start_date", "end_date", F.coalesce("estimate", F.lit(0.0)).alias("estimated_locations")
    )
