"""Location counts kept current while tickets stream in and are corrected.

Each ticket number counts once, by its current version. For every number, the
stream's state holds the version that its first micro-batch settled on, and the
newest so far. A micro-batch stores two kinds of changes:

- numbers seen for the first time, summed per location group;
- for each number corrected later, which is rare, the first version to take
  out of the counts again and the newest one to put in. Of several corrections
  of a number only the last counts.

The ledger names one folder of changes per micro-batch, so a batch that is
repeated after a failure counts once.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators.joins import is_small
from curbside.schema import GEOCODED_SQL, LOCATION_KEYS, TICKET_SCHEMA
from curbside.sources import store
from curbside.streaming.counts import FILES_PER_BATCH, ticket_stream

LEDGER = "batch_id long, changes string, committed_ns long"
# On a tie in load time, the smallest of these decides, in this order.
TIE_KEYS = ["violation_code", "latitude", "longitude", "boro", "nta_name", "city_council_district", "community_district"]
# Readers look up stored groups among at most so many later changes, some 20 MB.
TOUCHED_ROW_LIMIT = 100_000
# ``corrected`` is null for numbers seen for the first time.
CHANGES = T.StructType([
    T.StructField("corrected", T.LongType()), *[TICKET_SCHEMA[k] for k in LOCATION_KEYS],
    T.StructField("change", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def _version() -> Column:
    """A ticket's version as a value whose smallest is the current one: latest load, then smallest keys, nulls last."""
    ranked = [part for k in TIE_KEYS for part in (F.col(k).isNull().alias(f"no_{k}"), F.col(k))]
    return F.struct((-F.unix_micros("loaded_at")).alias("age"), *ranked)


def _changes(batch: DataFrame) -> DataFrame:
    """What a micro-batch's new and corrected ticket numbers change in the counts."""

    def change(version: str, amount: int, corrected: Column) -> Column:
        keys = [F.col(f"{version}.{k}").alias(k) for k in LOCATION_KEYS]
        return F.struct(corrected.alias("corrected"), *keys, F.lit(amount).alias("change"))

    number, none = F.col("summons_number"), F.lit(None).cast("long")
    changes = F.when(F.col("first.seen") == F.col("now"), F.array(change("newest", 1, none))).when(
        F.col("first.version") != F.col("newest"), F.array(change("first.version", -1, number), change("newest", 1, number))
    )
    listed = batch.select(F.explode(changes).alias("c")).select("c.*")
    return listed.groupBy("corrected", *LOCATION_KEYS).agg(F.sum("change").alias("change"))


def start_current_counts(
    spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
):
    """Start keeping the counts of current ticket versions; returns the streaming query."""
    out_dir = out_dir.rstrip("/")
    # Within a micro-batch the current time is fixed, also when the batch is repeated.
    seen = ticket_stream(spark, landing, files_per_batch).select(
        "summons_number", _version().alias("version"), F.current_timestamp().alias("seen")
    )
    numbers = seen.groupBy("summons_number").agg(
        F.min("version").alias("newest"), F.min(F.struct("seen", "version")).alias("first")
    ).withColumn("now", F.current_timestamp())

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/changes/b-{batch_id}-{uuid.uuid4().hex[:8]}"
        _changes(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(folder)
        entry = batch.sparkSession.createDataFrame([(batch_id, folder, time.time_ns())], LEDGER)
        entry.coalesce(1).write.mode("append").parquet(f"{out_dir}/_ledger")

    writer = (
        numbers.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
        .queryName(f"current_counts-{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _stored_parts(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The last snapshot, or else the first micro-batch, and what every micro-batch after it changed."""
    none = spark.createDataFrame([], CHANGES)
    snapshot, through = None, -1
    try:
        snapshot = store.read_current(spark, f"{out_dir}/snapshots")
        through = snapshot.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    except (AnalysisException, FileNotFoundError):
        pass
    try:
        ledger = spark.read.schema(LEDGER).parquet(f"{out_dir}/_ledger")
    except AnalysisException:
        return none if snapshot is None else snapshot, none
    # One short row per micro-batch since the last snapshot. A repeated batch gives the same changes again.
    later = ledger.where(F.col("batch_id") > through).groupBy("batch_id").agg(F.max_by("changes", "committed_ns")).collect()
    folders = [folder for _, folder in sorted(later)]
    if snapshot is None and folders:
        snapshot = spark.read.schema(CHANGES).parquet(folders.pop(0))
    later_changes = spark.read.schema(CHANGES).parquet(*folders) if folders else none
    return none if snapshot is None else snapshot, later_changes


def _last_corrections(changes: DataFrame) -> DataFrame:
    """Of each corrected ticket number, the changes of its last correction."""
    last = F.max("batch_id").over(Window.partitionBy("corrected"))
    return changes.where("corrected IS NOT NULL").withColumn("last", last).where("batch_id = last").drop("last")


def read_current_counts(spark: SparkSession, out_dir: str, broadcast_rows: int = TOUCHED_ROW_LIMIT) -> DataFrame:
    """Ticket numbers per location group, each by its current version; groups left with none are gone.

    The snapshot, or first micro-batch, has one row per group already. While at
    most ``broadcast_rows`` changes have followed, only the groups that they
    touch are summed again, and all others are read as they are stored.
    """
    first, later = _stored_parts(spark, out_dir.rstrip("/"))
    stored = first.where("corrected IS NULL").where(GEOCODED_SQL)
    changes = later.where("corrected IS NULL").unionByName(_last_corrections(first.unionByName(later))).where(GEOCODED_SQL)
    untouched = None
    if is_small(changes, broadcast_rows):
        touched = F.broadcast(changes.select(*[F.col(k).alias(f"touched_{k}") for k in LOCATION_KEYS]).distinct())
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in LOCATION_KEYS])
        untouched = stored.join(touched, same, "left_anti").select(*LOCATION_KEYS, F.col("change").alias("violation_count"))
        stored = stored.join(touched, same, "left_semi")
    counts = stored.unionByName(changes).groupBy(*LOCATION_KEYS).agg(F.sum("change").alias("violation_count"))
    counts = counts.where("violation_count > 0")
    return counts if untouched is None else untouched.unionByName(counts)


def snapshot_current_counts(spark: SparkSession, out_dir: str) -> str:
    """Publish the changes so far in short form, so that readers need not go through earlier batches again."""
    out_dir = out_dir.rstrip("/")
    first, later = _stored_parts(spark, out_dir)
    changes = first.unionByName(later)
    short = changes.where("corrected IS NULL").unionByName(_last_corrections(changes)).groupBy("corrected", *LOCATION_KEYS).agg(
        F.sum("change").alias("change"), F.max("batch_id").alias("batch_id")
    )
    return store.publish(short, f"{out_dir}/snapshots")


# Reference SQL of the counts after all tickets have arrived, run by the tests in DuckDB.
_TIES_SQL = ", ".join(f"{k} NULLS LAST" for k in TIE_KEYS)
CURRENT_COUNTS_SQL = (
    "WITH v AS (SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY loaded_at DESC,"
    f" {_TIES_SQL}) AS place FROM parking_tickets)"
    f" SELECT {', '.join(LOCATION_KEYS)}, CAST(count(*) AS BIGINT) AS violation_count FROM v"
    " WHERE place = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"
)
