import datetime as dt
import itertools
import math
import random
import statistics

import pytest

from curbside import jobs
from curbside.operators import trends
from curbside.plans import sketches
from curbside.schema import VIOLATION_SCHEMA


def tickets(spark, rows):
    """Made-up tickets from (day, latitude, district), with the other columns the same."""
    return spark.createDataFrame([(day, "21", at, -73.9, "M", "Alpha", 1, district) for day, at, district in rows], VIOLATION_SCHEMA)


def test_trend_of_each_location_equals_an_independent_calculation(spark):
    r, series = random.Random(3), {40.0 + k: [random.Random(k).randrange(4) for _ in range(10)] for k in range(25)}
    series |= {30.0: list(range(1, 11)), 31.0: list(range(10, 0, -1)), 32.0: [2] * 10, 33.0: [0] * 9 + [5]}
    rows = [
        (dt.date(2015 + y, r.randrange(1, 13), 5), at, 101) for at, counts in series.items() for y, n in enumerate(counts) for _ in range(n)
    ]
    out_of_range = [(dt.date(2014, 12, 31), 32.0, 1), (dt.date(2025, 1, 1), 32.0, 1), (None, 32.0, 1), (dt.date(2016, 1, 1), None, 1)]
    found = {row.latitude: row for row in trends.location_trends(tickets(spark, rows + out_of_range)).collect()}
    assert set(found) == {at for at, counts in series.items() if any(counts)}
    for at, row in found.items():
        counts = series[at]
        score = sum((b > a) - (b < a) for a, b in itertools.combinations(counts, 2))
        ties = sum(t * (t - 1) * (2 * t + 5) for t in (counts.count(x) for x in set(counts)))
        assert (row.ticket_count, row.trend_score) == (sum(counts), score)
        expected = (score - (1 if score > 0 else -1)) / math.sqrt((2250 - ties) / 18) if score else 0
        assert row.z_score == pytest.approx(expected)
    assert found[30.0].trend_score == 45 == -found[31.0].trend_score and found[32.0].z_score == 0


def test_planted_spikes_are_found_and_steady_districts_are_not(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(k) for k in range(3653)]
    busy = {day: 9 if day.weekday() < 5 else 2 for day in days}
    busy[dt.date(2019, 7, 2)], busy[dt.date(2020, 3, 4)], busy[dt.date(2021, 5, 8)] = 40, 0, 8
    rows = [(day, 40.0, 101) for day, n in busy.items() for _ in range(n)] + [(day, 40.0, 102) for day in days]
    # A district with tickets on few days usually has none.
    rows += [(dt.date(2018, 1, 1), 40.0, 103)] * 6 + [(dt.date(2018, 1, 2), 40.0, 103)] * 5 + [(days[0], 40.0, None)] * 50
    found = sorted(tuple(r) for r in trends.unusual_ticket_days(tickets(spark, rows)).collect())
    assert found == [
        (101, dt.date(2019, 7, 2), 40, 9.0, 0.0), (101, dt.date(2020, 3, 4), 0, 9.0, 0.0), (101, dt.date(2021, 5, 8), 8, 2.0, 0.0),
        (103, dt.date(2018, 1, 1), 6, 0.0, 0.0),
    ]


def test_sketches_estimate_the_locations_of_any_range(spark, scratch):
    r = random.Random(8)
    rows = [(dt.date(2016, 1, 1) + dt.timedelta(r.randrange(700)), r.randrange(9000) / 100, 1) for _ in range(30_000)]
    sketches.write_daily_sketches(tickets(spark, rows + [(None, 1.0, 1), (dt.date(2016, 1, 1), None, 1)]), scratch)
    ranges = [(dt.date(2016, 1, 1) + dt.timedelta(r.randrange(700)), dt.timedelta(r.randrange(1, 700))) for _ in range(60)]
    ranges = [(day, day + length) for day, length in ranges]
    ranges += [(dt.date(1, 1, 1), dt.date(9999, 12, 31)), (dt.date(2017, 1, 1), dt.date(2016, 1, 1)), (dt.date(2020, 1, 1), dt.date(2021, 1, 1))]
    found = sketches.distinct_locations(spark, scratch, spark.createDataFrame(ranges * 2, "start_date date, end_date date")).collect()
    assert len(found) == len(set(ranges))
    errors = []
    for row in found:
        exact = len({at for day, at, _ in rows if row.start_date <= day <= row.end_date})
        assert abs(row.estimated_locations - exact) <= 0.05 * exact
        errors.append(abs(row.estimated_locations - exact) / max(exact, 1))
    assert statistics.mean(errors) < 0.015


def test_sketches_of_requested_ranges(spark, tables):
    found = jobs.daily_count_sketches(spark, tables).collect()
    seen = spark.read.parquet(f"{tables}/parking_tickets.parquet").select("issue_date", "latitude", "longitude").dropna().collect()
    assert found
    for row in found:
        exact = len({(t.latitude, t.longitude) for t in seen if row.start_date <= t.issue_date <= row.end_date})
        assert abs(row.estimated_locations - exact) <= 0.05 * exact
