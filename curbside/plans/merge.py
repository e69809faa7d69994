"""Incremental upkeep of the stored location-count table.

Tickets arrive in load batches, one per UTC calendar day of ``loaded_at``. A
merge counts all new days in one pass over the tickets and stores them as a
delta with one row per day and location group. It then appends the days to a
ledger, which is the commit: readers add up only deltas that the ledger names,
and days in the ledger are skipped by later merges, so re-applying a batch
changes nothing. :func:`fold_location_store` sums the deltas into a new base
table from time to time, so readers need not add up a long list of deltas.
Nothing is rewritten in place. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.dates import utc_date
from curbside.schema import GEOCODED_SQL, KEYS_SQL, LOCATION_KEYS
from curbside.sources import store

BATCH = "batch_day"
COUNTS = [*LOCATION_KEYS, "violation_count", "last_loaded_at"]


def with_load_batch(tickets: DataFrame) -> DataFrame:
    """Tag each ticket with its load batch: the UTC calendar day of ``loaded_at``."""
    return tickets.withColumn(BATCH, utc_date(F.col("loaded_at")))


def merged_batches(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: each merged day with the delta that holds its counts."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/_ledger")
    except AnalysisException:
        return spark.createDataFrame([], f"{BATCH} date, delta string, committed_ns long")


def _base(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return store.read_current(spark, f"{root}/base")
    except (AnalysisException, FileNotFoundError):
        return None


def count_batches(tickets: DataFrame) -> DataFrame:
    """Geocoded tickets per load day and location group.

    Tickets without coordinates share one row per day whose keys are all null,
    so a day without any geocoded ticket is still seen as loaded.
    """
    geocoded = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    keys = [F.when(geocoded, F.col(k)).alias(k) for k in LOCATION_KEYS]
    return (
        tickets.select(BATCH, "loaded_at", *keys)
        .groupBy(BATCH, *LOCATION_KEYS)
        .agg(F.count(F.lit(1)).alias("violation_count"), F.max("loaded_at").alias("last_loaded_at"))
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*LOCATION_KEYS).agg(
        F.sum("violation_count").cast("long").alias("violation_count"), F.max("last_loaded_at").alias("last_loaded_at")
    )


def merge_location_counts(
    spark: SparkSession, batches: DataFrame, root: str, open_from: dt.date | None = None
) -> str | None:
    """Add the new days of ``batches`` (tagged by :func:`with_load_batch`) to the store.

    A day is merged once, so it must be complete: pass as ``open_from`` the
    first day that may still receive tickets, and it and all later days wait
    for a later merge. Returns the path of the new delta, or None when every
    complete day was merged before.
    """
    root = root.rstrip("/")
    complete = batches if open_from is None else batches.where(F.col(BATCH) < F.lit(open_from))
    new = complete.join(merged_batches(spark, root).select(BATCH), BATCH, "left_anti")
    committed_ns = time.time_ns()
    delta = f"{root}/deltas/d-{committed_ns}-{uuid.uuid4().hex[:8]}"
    count_batches(new).write.mode("errorifexists").parquet(delta)
    days = spark.read.parquet(delta).select(BATCH).distinct()
    if days.isEmpty():
        return None
    # Until the ledger names the delta, readers do not see it.
    days.select(BATCH, F.lit(delta).alias("delta"), F.lit(committed_ns).alias("committed_ns")).coalesce(
        1
    ).write.mode("append").parquet(f"{root}/_ledger")
    return delta


def read_location_store(spark: SparkSession, root: str) -> DataFrame:
    """The current stored counts: one row per location group."""
    root = root.rstrip("/")
    base, ledger = _base(spark, root), merged_batches(spark, root)
    if base is not None:
        folded = base.agg(F.coalesce(F.max("through_ns"), F.lit(0))).first()[0]
        ledger = ledger.where(F.col("committed_ns") > F.lit(folded))
    # One path per merge since the last fold.
    deltas = [r[0] for r in ledger.select("delta").distinct().collect()]
    if not deltas:
        if base is None:
            raise FileNotFoundError(f"nothing merged under {root}")
        return base.select(*COUNTS)
    counts = spark.read.parquet(*deltas).where(GEOCODED_SQL).select(*COUNTS)
    return _sum_counts(counts if base is None else base.select(*COUNTS).unionByName(counts))


def fold_location_store(spark: SparkSession, root: str) -> str:
    """Write the current counts as the new base table, which replaces the deltas so far."""
    root = root.rstrip("/")
    through = merged_batches(spark, root).agg(F.max("committed_ns")).first()[0]
    current = read_location_store(spark, root).withColumn("through_ns", F.lit(through).cast("long"))
    return store.publish(current, f"{root}/base")


# Reference SQL of the table after every batch is merged, run by the tests in DuckDB.
MERGED_LOCATION_COUNTS_SQL = (
    f"SELECT {KEYS_SQL}, CAST(count(*) AS BIGINT) AS violation_count, max(loaded_at) AS last_loaded_at"
    f" FROM parking_tickets WHERE {GEOCODED_SQL} GROUP BY {KEYS_SQL}"
)
