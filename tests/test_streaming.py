import datetime as dt
import time
from pathlib import Path

from pyspark.sql import functions as F

from curbside.operators.locations import location_counts
from curbside.sources import tickets
from curbside.schema import LOCATION_KEYS, TICKET_SCHEMA
from curbside.streaming import counts, versions


def _land(spark, tables, landing):
    """The ticket table as four files that arrived one after another."""
    raw = tickets.read_tickets(spark, f"{tables}/parking_tickets.parquet")
    for part in range(4):
        rows = raw.where(F.pmod(F.xxhash64("summons_number"), F.lit(4)) == part)
        rows.coalesce(1).write.parquet(f"{landing}/arrival-{part}")
    return raw


def _run_one_batch(spark, work, start=counts.start_location_counts):
    query = start(
        spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint", files_per_batch=1, available_now=False
    )
    deadline = time.monotonic() + 120
    while counts.last_committed_batch(spark, f"{work}/checkpoint") is None:
        assert time.monotonic() < deadline, "no micro-batch was committed in time"
        query.awaitTermination(0.5)
    query.stop()


def _same(got, expected):
    return got.count() == expected.count() and got.exceptAll(expected.select(got.columns)).count() == 0


def test_restart_and_snapshot_lose_and_repeat_nothing(spark, tables, scratch):
    raw = _land(spark, tables, f"{scratch}/landing")
    assert counts.compact_location_counts(spark, f"{scratch}/out", f"{scratch}/snapshots", f"{scratch}/checkpoint") is None
    _run_one_batch(spark, scratch)
    assert counts.compact_location_counts(spark, f"{scratch}/out", f"{scratch}/snapshots", f"{scratch}/checkpoint")
    rest = counts.start_location_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    rest.awaitTermination()
    expected = location_counts(tickets.scan_violations(raw))
    assert _same(counts.read_location_counts(spark, f"{scratch}/out"), expected)
    assert _same(counts.read_location_counts(spark, f"{scratch}/out", f"{scratch}/snapshots"), expected)


def test_snapshot_leaves_out_a_batch_that_is_still_being_written(spark, scratch):
    # Made-up output of two micro-batches, of which the checkpoint lists only the first as committed.
    columns = "latitude double, longitude double, violation_code string, boro string, nta_name string, " \
        "city_council_district int, community_district int, violation_count long, batch_id int"

    def write(*rows):
        made = [(40.7, -73.9, code, "M", None, 1, 101, n, batch) for code, n, batch in rows]
        spark.createDataFrame(made, columns).write.mode("append").partitionBy("batch_id").parquet(f"{scratch}/out")

    write(("21", 3, 0))
    write(("21", 5, 1))
    commits = Path(scratch, "checkpoint", "commits")
    commits.mkdir(parents=True)
    (commits / "0").write_text("v1\n{}")
    counts.compact_location_counts(spark, f"{scratch}/out", f"{scratch}/snapshots", f"{scratch}/checkpoint")
    write(("16", 2, 1))  # the rest of the second batch
    got = counts.read_location_counts(spark, f"{scratch}/out", f"{scratch}/snapshots").collect()
    assert {(r.violation_code, r.violation_count) for r in got} == {("21", 5), ("16", 2)}


def _versions(spark, landing, *rows):
    """Land made-up tickets: number, hour of loading, code, latitude and council district."""
    made = [
        {"summons_number": number, "loaded_at": dt.datetime(2024, 1, 1, hour), "violation_code": code, "latitude": at,
         "longitude": -73.9, "city_council_district": council}
        for number, hour, code, at, council in rows
    ]
    filled = [tuple(row.get(c) for c in TICKET_SCHEMA.names) for row in made]
    spark.createDataFrame(filled, TICKET_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    time.sleep(1.1)  # files are taken in order of their time, which may count whole seconds


def test_corrected_tickets_leave_their_old_place(spark, scratch):
    landing, out, checkpoint = (f"{scratch}/{name}" for name in ("landing", "out", "checkpoint"))

    def current():
        # Summing only the groups that later changes touch gives the same as summing all.
        few, every = (versions.read_current_counts(spark, out, n).collect() for n in (1000, 0))
        assert sorted(few, key=str) == sorted(every, key=str)
        return {(r.violation_code, r.latitude, r.city_council_district): r.violation_count for r in few}

    assert current() == {}
    _versions(spark, landing, (1, 1, "21", 1.5, None), (2, 1, "21", 1.5, None), (3, 5, "4", 2.0, 7), (3, 5, "4", 2.0, 7), (5, 1, None, 0.1, 1))
    _versions(spark, landing, (1, 2, "16", 1.5, 3), (3, 4, "9", 2.0, 7), (2, 3, "21", None, None), (4, 1, "21", 3.0, 1))
    _run_one_batch(spark, scratch, versions.start_current_counts)
    assert current() == {("21", 1.5, None): 2, ("4", 2.0, 7): 1, (None, 0.1, 1): 1}
    versions.snapshot_current_counts(spark, out)
    versions.start_current_counts(spark, landing, out, checkpoint).awaitTermination()
    expected = {("16", 1.5, 3): 1, ("4", 2.0, 7): 1, ("21", 3.0, 1): 1, (None, 0.1, 1): 1}
    assert current() == expected
    # On a tie in load time the smaller value wins, and a value wins over none.
    _versions(spark, landing, (4, 1, "16", 9.0, 1), (5, 1, "Z", 0.1, 1), (3, 5, "4", 2.0, None), (3, 5, "4", 10.0, 1))
    versions.start_current_counts(spark, landing, out, checkpoint).awaitTermination()
    expected = {("16", 1.5, 3): 1, ("4", 2.0, 7): 1, ("16", 9.0, 1): 1, ("Z", 0.1, 1): 1}
    assert current() == expected
    # A batch repeated after a failure stores the same changes once more, and they count once.
    again = spark.read.parquet(f"{out}/_ledger").withColumn("committed_ns", F.col("committed_ns") + 1)
    again.write.parquet(f"{scratch}/again")
    spark.read.parquet(f"{scratch}/again").write.mode("append").parquet(f"{out}/_ledger")
    assert current() == expected
    versions.snapshot_current_counts(spark, out)
    assert current() == expected


def test_restarted_stream_equals_current_versions(spark, tables, scratch):
    raw = _land(spark, tables, f"{scratch}/landing")
    _run_one_batch(spark, scratch, versions.start_current_counts)
    versions.start_current_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    latest = raw.groupBy("summons_number").agg(F.max("loaded_at").alias("loaded_at"))
    current = raw.join(latest, ["summons_number", "loaded_at"]).select("summons_number", *LOCATION_KEYS).distinct()
    assert _same(versions.read_current_counts(spark, f"{scratch}/out"), location_counts(current))


def test_groups_without_later_changes_are_read_without_a_shuffle(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _versions(spark, landing, (1, 1, "21", 1.5, None), (2, 1, "21", 1.5, None), (3, 1, None, 0.0, 7), (4, 1, "9", -0.0, 7))
    versions.start_current_counts(spark, landing, out, f"{scratch}/checkpoint").awaitTermination()
    _versions(spark, landing, (5, 1, None, -0.0, 7), (6, 1, "4", 2.0, 7))
    versions.start_current_counts(spark, landing, out, f"{scratch}/checkpoint").awaitTermination()
    counts = versions.read_current_counts(spark, out)
    got = {(r.violation_code, r.latitude, r.city_council_district): r.violation_count for r in counts.collect()}
    assert got == {("21", 1.5, None): 2, (None, 0.0, 7): 2, ("9", 0.0, 7): 1, ("4", 2.0, 7): 1}
    untouched = counts._jdf.queryExecution().sparkPlan().children().apply(0).toString()
    assert "LeftAnti" in untouched and "Aggregate(keys=[latitude" not in untouched
