import datetime as dt

from curbside.operators import quality
from curbside.schema import TICKET_SCHEMA

T0 = dt.datetime(2020, 1, 5, 10, 0, 0)


def ticket(number, code="21", loaded=T0, issue=dt.date(2020, 1, 1), boro="M", lat=40.7, plate="ABC"):
    # A made-up ticket row; only the fields a case varies are parameters.
    return (number, plate, "NY", issue, "0101A", code, "P", "Main St", lat, -73.9, boro, "Alpha", 1, 101, loaded)


def frame(spark, rows):
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def test_duplicate_report(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [ticket(1), ticket(1), ticket(2), ticket(3), ticket(3, code="14", loaded=later)]
    got = {r.summons_number: tuple(r)[1:] for r in quality.duplicate_summons_report(frame(spark, rows)).collect()}
    assert got == {1: (2, 1, T0, T0), 3: (2, 2, T0, later)}


def test_latest_versions(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        ticket(1), ticket(1),
        ticket(2, code="21"), ticket(2, code="14", loaded=later),
        ticket(3, code=None, loaded=later), ticket(3, code="7", loaded=later), ticket(3, code="30", loaded=later),
    ]
    got = {r.summons_number: r.violation_code for r in quality.latest_ticket_versions(frame(spark, rows)).collect()}
    assert got == {1: "21", 2: "14", 3: "30"}


def test_profile(spark):
    rows = [
        ticket(1), ticket(1),
        ticket(2, lat=None, boro=None),
        ticket(3, boro="q", issue=dt.date(2020, 2, 1)),
        ticket(4, code=None, issue=None),
    ]
    p = quality.ticket_profile(frame(spark, rows)).first().asDict()
    assert p == {
        "row_count": 5, "missing_coordinates": 1, "null_code": 1, "null_boro": 1, "unknown_boro": 1,
        "null_issue_date": 1, "issue_after_load": 1, "repeated_rows": 1,
    }


def test_load_lag(spark):
    rows = [
        ticket(1, issue=dt.date(2019, 12, 1)),  # 35 days
        ticket(2, issue=dt.date(2020, 1, 1)),  # 4 days
        ticket(3, issue=dt.date(2020, 1, 9)),  # issued after load: -4
        ticket(4, issue=None),
    ]
    got = {r.issue_year: tuple(r)[1:] for r in quality.load_lag_summary(frame(spark, rows)).collect()}
    assert got == {2019: (1, 1, 35), 2020: (2, 0, 4)}


def test_borough_year_totals(spark):
    rows = [ticket(1), ticket(2, lat=None), ticket(3, boro=None, issue=None)]
    got = {(r.boro, r.issue_year): (r.ticket_count, r.geocoded_count) for r in quality.borough_year_totals(frame(spark, rows)).collect()}
    assert got == {("M", 2020): (2, 1), (None, None): (1, 1)}


def test_clock_hours(spark):
    from pyspark.sql import functions as F

    from curbside.functions.dates import clock_hour

    cases = {"0000A": 0, "1200A": 0, "0130P": 13, "1159P": 23, "1200P": 12, "1530P": None, "0161A": None,
             "12.3P": None, "9999": None, "0000": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.h for r in df.select("t", clock_hour(F.col("t")).alias("h")).collect()}
    assert got == cases


def test_hourly_counts_add_up(spark, tables):
    from curbside import jobs

    rows = jobs.hourly_ticket_counts(spark, tables).collect()
    assert sum(r.ticket_count for r in rows) == jobs.scan_violations(spark, tables).count()
    assert {r.issue_hour for r in rows} - {None} <= set(range(24))
