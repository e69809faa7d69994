"""Running location counts and totals over tickets that stream in.

Tickets land as Parquet files in a landing folder, in load order. A streaming
aggregation keeps the running counts in the state store, whose progress and
state live in the checkpoint folder; a restarted query resumes from it
without losing or re-counting rows. No watermark is set, so late tickets
(issued long before they load) count like any other.

Each micro-batch emits the groups it changed with their new running counts
(update mode), written to the output folder under ``batch_id=<n>``. Counts
only grow, so the current value of a group is the largest one stored; if a
batch is written twice after a failure, its rows repeat the same values and
the result does not change.

For a long-running stream, :func:`compact_location_counts` publishes the
current counts as a snapshot; readers then combine the latest snapshot with
only the batch folders written after it, which partition pruning skips to.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators.filters import Filters, filter_combined, filter_geocoded
from curbside.schema import LOCATION_KEYS, TICKET_SCHEMA
from curbside.sources import store


# Files that one micro-batch takes at most: enough to keep a cluster busy.
FILES_PER_BATCH = 1000


def ticket_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Tickets arriving as Parquet files, oldest files first.

    ``landing`` is a folder, read with its sub-folders, or a pattern such as
    ``/data/tickets.parquet*``, which also finds a table stored as one file.
    """
    return (
        spark.readStream.schema(TICKET_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _append_batches(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(out_dir)

    return write


def _run(updates: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool, name: str):
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_append_batches(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        # Names must be unique among a session's active queries.
        .queryName(f"{name}-{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_location_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
):
    """Start the running per-location counts; returns the streaming query."""
    stream = filter_geocoded(ticket_stream(spark, landing_dir, files_per_batch))
    counts = stream.groupBy(*LOCATION_KEYS).agg(F.count(F.lit(1)).alias("violation_count"))
    return _run(counts, out_dir, checkpoint_dir, available_now, "location_counts")


def _latest_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LOCATION_KEYS).agg(F.max("violation_count").cast("long").alias("violation_count"))


def read_location_counts(
    spark: SparkSession, out_dir: str, snapshot_root: str | None = None, through_batch: int | None = None
) -> DataFrame:
    """Current running counts: the largest count stored for each group.

    With ``through_batch``, later micro-batches are left out.

    With a ``snapshot_root`` written by :func:`compact_location_counts`, only
    batches after the newest snapshot are read besides the snapshot itself.
    """
    try:
        batches = spark.read.parquet(out_dir)
    except AnalysisException:
        # Nothing has been written yet.
        empty = T.StructType([TICKET_SCHEMA[k] for k in LOCATION_KEYS] + [T.StructField("violation_count", T.LongType())])
        return spark.createDataFrame([], empty)
    if through_batch is not None:
        batches = batches.where(F.col("batch_id") <= F.lit(through_batch))
    if snapshot_root is None:
        return _latest_counts(batches)
    try:
        snapshot = store.read_current(spark, snapshot_root)
    except (AnalysisException, FileNotFoundError):
        return _latest_counts(batches)
    through = snapshot.agg(F.max("through_batch")).scalar()
    later = batches.where(F.col("batch_id") > through).select(*LOCATION_KEYS, "violation_count")
    return _latest_counts(snapshot.select(*LOCATION_KEYS, "violation_count").unionByName(later))


def last_committed_batch(spark: SparkSession, checkpoint_dir: str) -> int | None:
    """Number of the newest micro-batch that the stream's checkpoint lists as committed."""
    try:
        commits = spark.read.text(f"{checkpoint_dir.rstrip('/')}/commits")
    except AnalysisException:
        return None
    return commits.agg(F.max(F.expr("try_cast(_metadata.file_name AS BIGINT)"))).first()[0]


def compact_location_counts(spark: SparkSession, out_dir: str, snapshot_root: str, checkpoint_dir: str) -> str | None:
    """Publish the counts up to the last committed micro-batch as a new snapshot.

    A batch that is still being written is left out, and so read in full later.
    Returns None when no batch has been committed yet.
    """
    through = last_committed_batch(spark, checkpoint_dir)
    if through is None:
        return None
    current = read_location_counts(spark, out_dir, snapshot_root, through)
    return store.publish(current.withColumn("through_batch", F.lit(through).cast("long")), snapshot_root)


def start_total_records(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, filters: Filters,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
):
    """Start the running dashboard total for one filter; returns the streaming query."""
    stream = filter_combined(ticket_stream(spark, landing_dir, files_per_batch), filters)
    total = stream.agg(F.count(F.lit(1)).alias("total_records"))
    return _run(total, out_dir, checkpoint_dir, available_now, "total_records")


def read_total_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current running total; 0 before any matching ticket has arrived."""
    try:
        stored = spark.read.parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([(0,)], "total_records long")
    return stored.agg(F.coalesce(F.max("total_records"), F.lit(0)).cast("long").alias("total_records"))
