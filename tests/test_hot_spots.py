import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.operators import hot_spots
from curbside.operators.groups import linked_groups

METRE = math.degrees(1 / 6_371_000)


def distances(points):
    latitude, longitude = np.radians(np.array(points)).T
    inner = np.sin((latitude[:, None] - latitude) / 2) ** 2
    inner += np.cos(latitude[:, None]) * np.cos(latitude) * np.sin((longitude[:, None] - longitude) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(inner, 1)))


def plain_hot_spots(tickets, share, reach=50):
    counts = collections.Counter(
        (a, b) for a, b in tickets if a is not None and b is not None and abs(a) <= 90 and abs(b) <= 180
    )
    points, tickets = list(counts), np.array(list(counts.values()))
    near = distances(points) <= reach
    busy = np.flatnonzero((near @ tickets) * share >= tickets.sum())
    left, spots = set(busy.tolist()), []
    while left:
        spot, todo = set(), [left.pop()]
        while todo:
            at = todo.pop()
            spot.add(at)
            found = [k for k in left if near[at, k]]
            left -= set(found)
            todo += found
        spots.append((*min(points[k] for k in spot), len(spot), int(tickets[list(spot)].sum())))
    return sorted(spots)


def found_hot_spots(spark, tickets, share):
    table = spark.createDataFrame(tickets, "latitude double, longitude double")
    return sorted(tuple(r) for r in hot_spots.hot_spots(table, share=share).collect())


def test_equals_a_plain_version_everywhere_on_the_globe(spark):
    r = np.random.default_rng(2)

    def around(latitude, longitude, count, metres):
        east = METRE / max(math.cos(math.radians(latitude)), 1e-9)
        places = np.c_[r.normal(latitude, metres * METRE, count), r.normal(longitude, metres * east, count)]
        return [(min(a, 90.0), (b + 180) % 360 - 180) for a, b in places.tolist()]

    # Made-up tickets: a crowded block, spread-out streets, both sides of 180 degrees, a pole, a chain of 120 steps.
    tickets = around(40.7, -73.9, 700, 15) + around(40.71, -73.9, 600, 400) + around(-17, 180, 400, 90)
    tickets += around(89.9999, 0, 300, 30) + [(0.0, 180.0), (0.0, -180.0)] * 20
    chain = [(40.0 + 49 * k * METRE, -70.0) for k in range(120)]
    tickets += chain * 5 + [(40.7, -73.9)] * 900 + [(None, 1.0), (1.0, None), (float("nan"), 0.0), (91.0, 0.0), (0.0, 181.0)]
    for share in (60, 400, 10**6):
        found, expected = found_hot_spots(spark, tickets, share), plain_hot_spots(tickets, share)
        assert found == expected
        if share == 400:
            assert (40.0, -70.0, 120, 600) in [(round(a, 9), *rest) for a, *rest in found]
    assert found_hot_spots(spark, [(None, None), (95.0, 0.0)], 10) == []


def test_links_are_closed_to_groups(spark):
    links = [(k, k + 1) for k in range(700)] + [(5000, k) for k in range(1000, 1400)] + [(7, 7), (2001, 2000), (2000, 2001)]
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {k: 0 for k in range(1, 701)} | {k: 1000 for k in [*range(1001, 1400), 5000]} | {2001: 2000}
    assert found == expected
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("name", ["tables", "odd_tables"])
def test_job_equals_a_plain_version(spark, request, name):
    folder = request.getfixturevalue(name)
    tickets = spark.read.parquet(f"{folder}/parking_tickets.parquet").select("latitude", "longitude").limit(2500)
    rows = [tuple(r) for r in tickets.collect()]
    assert found_hot_spots(spark, rows, 500) == plain_hot_spots(rows, 500)
    total = jobs.ticket_hot_spots(spark, folder).agg(F.sum("location_count"), F.sum("ticket_count")).first()
    assert total[0] >= 1 and total[1] >= total[0]
