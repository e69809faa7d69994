import collections
import random

import pytest

from curbside import jobs
from curbside.operators import layers
from curbside.operators.outlines import district_outlines

TICKET = "community_district int, latitude double, longitude double"


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def check(found, tickets):
    """Each outline turns left only, starts in the south and has all of its district's points inside."""
    points = collections.defaultdict(set)
    for district, latitude, longitude in tickets:
        if None not in (district, latitude, longitude) and abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude or longitude):
            points[district].add((round(longitude * 1e6), round(latitude * 1e6)))
    corners = collections.defaultdict(list)
    for r in sorted(found):
        corners[r.community_district].append((round(r.longitude * 1e6), round(r.latitude * 1e6)))
        assert r.corner == len(corners[r.community_district])
    assert set(corners) == set(points)
    for district, outline in corners.items():
        assert set(outline) <= points[district] and outline[0] == min(points[district], key=lambda p: (p[1], p[0]))
        if len(outline) < 3:
            ends = outline * 2
            assert all(turn(ends[0], ends[1], p) == 0 for p in points[district])
            assert min(points[district]) in outline and max(points[district]) in outline
            continue
        for a, b, c in zip(outline, outline[1:] + outline[:1], outline[2:] + outline[:2]):
            assert turn(a, b, c) > 0 and all(turn(a, b, p) >= 0 for p in points[district])


def test_outlines_hold_all_tickets(spark):
    r = random.Random(4)
    tickets = [(1, r.gauss(40, 0.1), r.gauss(-73, 0.1)) for _ in range(3000)]
    # Made-up places: a full square with points on its edges, a slanted line, two points, one point, none.
    tickets += [(2, 40 + a / 1000, -73 + b / 1000) for a in range(12) for b in range(12)] * 3
    tickets += [(3, 40 + k / 1000, -73 + 2 * k / 1000) for k in range(50)] + [(4, 1.0, 2.0), (4, 1.0, 3.0)] * 5 + [(5, -1.0, 2.0)] * 9
    tickets += [(6, 0.0, 0.0), (6, None, 1.0), (6, float("nan"), 1.0), (6, 91.0, 1.0), (None, 1.0, 1.0), (1, 0.0, 0.0)]
    found = district_outlines(spark.createDataFrame(tickets, TICKET).repartition(7)).collect()
    check(found, [t for t in tickets if t[1] == t[1]])
    assert collections.Counter(r.community_district for r in found)[2] == 4
    assert district_outlines(spark.createDataFrame([], TICKET)).count() == 0


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_job_draws_every_district_as_a_layer(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = jobs.district_outlines(spark, folder)
    tickets = spark.read.parquet(f"{folder}/parking_tickets.parquet").select("community_district", "latitude", "longitude")
    check(found.collect(), [tuple(r) for r in tickets.collect()])
    points = jobs.project_map_points(spark, folder)
    stacked = layers.stack_layers(points, {"districts": found, "meters": jobs.meters_drop_missing(spark, folder)})
    counts = {r.layer: r["count"] for r in stacked.groupBy("layer").count().collect()}
    assert counts["districts"] == found.count() and counts["violations"] == points.count() and counts["meters"] > 0
