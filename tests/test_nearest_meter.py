import collections

import numpy as np
import pytest

from pyspark.sql import functions as F

from curbside import jobs
from curbside.operators import nearest
from curbside.operators.nearest import nearest_meter

TICKETS, METERS = "latitude double, longitude double", "meter_number string, latitude double, longitude double"


def metres(a, b):
    a, b = np.radians(np.array(a)), np.radians(np.array(b))
    inner = np.sin((a[:, None, 0] - b[:, 0]) / 2) ** 2
    inner += np.cos(a[:, None, 0]) * np.cos(b[:, 0]) * np.sin((a[:, None, 1] - b[:, 1]) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(inner, 1)))


def usable(latitude, longitude):
    return latitude is not None and longitude is not None and abs(latitude) <= 90 and abs(longitude) <= 180


def check(found, tickets, meters):
    """Compare with the distances of every location to every meter."""
    counts = collections.Counter(t for t in tickets if usable(*t))
    assert {(r.latitude, r.longitude): r.ticket_count for r in found} == counts and len(found) == len(counts)
    placed = [m for m in meters if usable(*m[1:])]
    least = metres([(r.latitude, r.longitude) for r in found], [m[1:] for m in placed]).min(axis=1)
    assert np.allclose([r.distance_m for r in found], least, rtol=1e-7, atol=1e-3)
    named = collections.defaultdict(list)
    for number, *place in placed:
        named[number].append(place)
    for row in found:
        own = metres([(row.latitude, row.longitude)], named[row.meter_number]).min()
        assert own == pytest.approx(row.distance_m, rel=1e-7, abs=1e-3)


def test_equals_all_distances_near_and_far(spark):
    r = np.random.default_rng(6)

    def scattered(latitude, longitude, count, degrees):
        places = np.c_[r.normal(latitude, degrees, count), r.normal(longitude, degrees, count)]
        return [(max(-90.0, min(90.0, a)), (b + 180) % 360 - 180) for a, b in places.tolist()]

    # Made-up places: a city with meters, a far-off town, the 180-degree line, both poles and everywhere else.
    meters = scattered(40.7, -73.9, 500, 0.05) + scattered(40.7, -73.9, 300, 0.0005) + scattered(-17, 180, 30, 0.01)
    meters = [(f"m{k}", *place) for k, place in enumerate(meters)]
    meters += [("p", 89.9, 10.0), ("q", 89.9, 10.0), (None, 10.0, 10.0), ("bad", None, 0.0), ("bad", float("nan"), 0.0), ("bad", 0.0, 200.0)]
    tickets = scattered(40.7, -73.9, 800, 0.06) + scattered(-17, -180, 200, 0.05) + scattered(52, 13, 50, 0.01)
    tickets += list(zip(r.uniform(-90, 90, 300).tolist(), r.uniform(-180, 180, 300).tolist()))
    tickets += [(0.0, 0.0)] * 400 + [(90.0, 0.0), (-90.0, 50.0), (40.7, -73.9), (None, 1.0), (float("nan"), 1.0), (95.0, 1.0)]
    found = nearest_meter(spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(meters * 2, METERS)).collect()
    check(found, tickets, meters)


def test_crowded_streets_are_not_compared_in_all_pairs(spark, monkeypatch):
    r = np.random.default_rng(7)
    # Made-up places: 600 locations and 600 meters within some 1,000 metres.
    places = (np.array([40.7, -73.9]) + r.uniform(0, 0.01, (1200, 2))).tolist()
    tickets, meters = [tuple(p) for p in places[:600]], [(f"m{k}", *p) for k, p in enumerate(places[600:])]
    compared = spark.sparkContext.accumulator(0)

    def counted(*point):
        compared.add(1)
        return float(metres([point[:2]], [point[2:]])[0, 0])

    monkeypatch.setattr(nearest, "distance_m", F.udf(counted, "double"))
    check(nearest_meter(spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(meters, METERS)).collect(), tickets, meters)
    assert 600 <= compared.value < 600 * 60


def test_without_usable_meters_locations_stay(spark):
    tickets = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0)], TICKETS)
    for meters in ([], [("m", None, 1.0), ("m", 91.0, 0.0)]):
        found = nearest_meter(tickets, spark.createDataFrame(meters, METERS)).collect()
        assert sorted(tuple(r) for r in found) == [(1.0, 2.0, 2, None, None), (3.0, 4.0, 1, None, None)]
    assert nearest_meter(tickets.limit(0), spark.createDataFrame([("m", 1.0, 1.0)], METERS)).count() == 0


def test_job_equals_all_distances(spark, tables):
    tickets = [tuple(r) for r in spark.read.parquet(f"{tables}/parking_tickets.parquet").select("latitude", "longitude").collect()]
    meters = jobs.scan_meters(spark, tables).selectExpr(
        "meter_number", "try_cast(trim(lat) AS double)", "try_cast(trim(long) AS double)"
    )
    check(jobs.nearest_meter(spark, tables).collect(), tickets, [tuple(r) for r in meters.collect()])
