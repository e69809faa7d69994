import datetime as dt

from curbside.plans import requests
from curbside.schema import REQUESTS_SCHEMA, VIOLATION_SCHEMA
from curbside.sources.requests import parse_requests
from curbside.sources.tables import read_table
from curbside.sources.tickets import scan_violations
from tests import golden

NOW = dt.datetime(2024, 1, 1)


def logged(spark, rows):
    # Made-up request log entries.
    return spark.createDataFrame([(i, NOW, *r) for i, r in enumerate(rows)], REQUESTS_SCHEMA)


def test_parse(spark):
    reqs = logged(spark, [
        ("2016-01-01", "2016-12-31", ["21", "21"], [], "true"),
        ("2019-02-30", "2020-01-01", [], ["M"], "True"),
        ("2016-01-01", None, [], [], None),
        ("", "2016-12-31", [], [], "false"),
        ("2017-01-01", "2016-01-01", [], [], None),
    ])
    got = {r.request_id: r for r in parse_requests(reqs).collect()}
    assert got[0].valid and got[0].date_filter and got[0].code_count == 2 and got[0].include_meters
    assert not got[1].valid and got[1].start_day is None and not got[1].include_meters
    assert got[2].valid and not got[2].date_filter and got[2].start_day is None
    assert got[3].valid and not got[3].date_filter
    assert got[4].valid and got[4].start_day == dt.date(2017, 1, 1)


def brute_force(v_rows, req):
    start, end, codes, boroughs, _ = req
    kept = []
    for r in v_rows:
        issue, code, lat, lon, boro = r[:5]
        if lat is None or lon is None:
            continue
        if start and end and not (issue is not None and dt.date.fromisoformat(start) <= issue <= dt.date.fromisoformat(end)):
            continue
        if codes and (code is None or code not in codes):
            continue
        if boroughs and (boro is None or boro not in boroughs):
            continue
        kept.append(r)
    return len(kept), len(set(r[1:] for r in kept))


def test_batch_against_brute_force(spark):
    reqs = [
        ("2016-01-01", "2016-12-31", ["21", "21"], [], None),
        (None, None, [], [], None),
        (None, None, ["21", "37"], ["Q", "q"], None),
        ("2016-01-01", "2017-12-31", [], ["M", "B"], None),
        ("2017-01-01", "2016-01-01", [], [], None),
        (None, None, ["21') OR 1=1 --"], [], None),
        (None, None, [], [None, "BX"], None),
    ]
    got = {r.request_id: (r.total_records, r.location_groups) for r in
           requests.dashboard_batch(golden.violations(spark), logged(spark, reqs)).collect()}
    assert got == {i: brute_force(golden.VIOLATION_ROWS, req) for i, req in enumerate(reqs)}


def test_invalid_request_has_null_totals_and_no_groups(spark):
    reqs = logged(spark, [("2019-02-30", "2020-01-01", [], [], None)])
    row = requests.dashboard_batch(golden.violations(spark), reqs).first()
    assert row.total_records is None and row.location_groups is None
    assert requests.request_location_counts(golden.violations(spark), reqs).count() == 0


def test_logged_requests_against_brute_force(spark, tables):
    from curbside.jobs import dashboard_batch, scan_violations
    from curbside.sources.tables import read_table

    v_rows = [tuple(r) for r in scan_violations(spark, tables).collect()]
    log = read_table(spark, tables, "dashboard_requests").collect()
    status = {r.request_id: r.valid for r in parse_requests(read_table(spark, tables, "dashboard_requests")).collect()}
    got = {r.request_id: (r.total_records, r.location_groups) for r in dashboard_batch(spark, tables).collect()}
    for r in log:
        if not status[r.request_id]:
            assert got[r.request_id] == (None, None)
            continue
        start, end = r.start_date, r.end_date
        use_dates = bool(start) and bool(end)
        req = (start if use_dates else None, end if use_dates else None, r.violation_codes, r.boroughs, None)
        assert got[r.request_id] == brute_force(v_rows, req), r.request_id


def test_shuffled_and_broadcast_requests_agree(spark, tables):
    v = scan_violations(read_table(spark, tables, "parking_tickets"))
    reqs = read_table(spark, tables, "dashboard_requests")
    broadcast = requests.request_location_counts(v, reqs)
    shuffled = requests.request_location_counts(v, reqs, broadcast_rows=0)
    assert shuffled.count() == broadcast.count()
    assert shuffled.exceptAll(broadcast).count() == 0


def test_busy_and_quiet_places_count_alike(spark):
    # Made-up tickets: one place with 2,000, also written as minus zero and without dates, among 3,000 places with one or two.
    days = [None, dt.date(2016, 1, 1), dt.date(2016, 12, 31), dt.date(2017, 1, 1)]
    rows = [(days[i % 4], "21", (0.0, -0.0)[i % 3 == 0], 1.0, "M", None, None, i % 2) for i in range(2000)]
    rows += [(days[i % 4], (None, "21", "4")[i % 3], 40.0 + i % 3000, 1.0, (None, "M")[i % 2], "x", 1, 2) for i in range(4000)]
    reqs = [
        (None, None, [], [], None),
        ("2016-01-01", "2016-12-31", [], [], None),
        ("2016-12-31", "2017-01-01", ["21"], ["M"], None),
    ]
    v = spark.createDataFrame(rows, VIOLATION_SCHEMA).repartition(5)
    got = {r.request_id: (r.total_records, r.location_groups) for r in requests.dashboard_batch(v, logged(spark, reqs)).collect()}
    assert got == {i: brute_force(rows, req) for i, req in enumerate(reqs)}


def test_cost_profile_groups_equal_filters(spark, tables):
    v = scan_violations(read_table(spark, tables, "parking_tickets"))
    reqs = logged(spark, [
        ("2016-01-01", "2018-12-31", ["21", "16"], ["M"], "true"),
        ("2016-01-01", "2018-12-31", ["16", "21", "21"], ["M"], None),
        ("2016-01-01", "2018-12-31", ["16", "21", None], ["M"], None),
        (None, "2018-12-31", [], [], None),
        ("", None, [], [], "false"),
        ("2019-02-30", "2020-01-01", [], [], None),
        ("2018-01-01", "2016-01-01", [], [], None),
        (None, None, [None], [], None),
    ])
    got = {r.request_id: tuple(r)[1:] for r in requests.request_cost_profile(v, reqs).collect()}
    batch = {r.request_id: (r.total_records, r.location_groups) for r in requests.dashboard_batch(v, reqs).collect()}
    assert {i: r[:2] for i, r in got.items()} == batch
    assert [got[i][2] for i in range(8)] == [2, 2, 1, 2, 2, None, 1, 1]
    assert got[3][0] > 0 and got[6][:2] == (0, 0) and got[7][:2] == (0, 0)


def test_captions(spark):
    feed = spark.createDataFrame(
        [("21", "Street cleaning", 2), ("21", "Later text", 5), ("16", None, 1), ("16", "Later text", 3)],
        "code string, definition string, source_order int",
    )
    reqs = logged(spark, [
        ("2016-01-01", "2018", ["21", "16", "21", None], ["q", "M", None, "BX"], None),
        ("", "2018-01-01", [], [], None),
    ])
    got = {r.request_id: tuple(r)[1:] for r in requests.request_captions(reqs, feed).collect()}
    missing = "Description not available."
    assert got[0] == ("2016 - 2018", f"Street cleaning, {missing}, Street cleaning, {missing}", ", Manhattan, , Bronx")
    assert got[1] == ("2015 - 2024", "None", "None")
