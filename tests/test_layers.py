import pytest
from pyspark.sql import functions as F

from curbside.functions.text import shortest_decimal
from curbside.operators import layers, locations
from curbside.operators.meters import meter_points
from curbside.schema import LOCATION_KEYS
from tests import golden


def _counts(spark, values):
    rows = [(40.0 + i / 1000, -73.0, "21", "M", "N", 1, 101, v) for i, v in enumerate(values)]
    schema = "latitude double, longitude double, violation_code string, boro string, nta_name string, " \
             "city_council_district int, community_district int, violation_count long"
    return spark.createDataFrame(rows, schema)


def test_color_scale_stops_and_interpolation(spark):
    expected = {1: "#008000", 2: "#90EE90", 14: "#C8F7C8", 26: "#FFFFFF", 51: "#FF69B4", 76: "#DC143C",
                101: "#DC143C", 4790: "#8B0000"}
    got = {r.violation_count: r.color for r in layers.count_color(_counts(spark, list(expected))).collect()}
    assert got == expected


def test_equal_counts_sit_mid_scale(spark):
    got = {r.color for r in layers.count_color(_counts(spark, [7, 7, 7])).collect()}
    assert got == {"#B40A1F"}
    assert {r.position for r in layers.count_position(_counts(spark, [7, 7])).collect()} == {0.5}


def test_position_spans_zero_to_one(spark):
    got = sorted(r.position for r in layers.count_position(_counts(spark, [3, 5, 11])).collect())
    assert got == [0.0, 0.25, 1.0]


def test_extent_of_empty_counts_is_null(spark):
    empty = _counts(spark, [1]).where("false")
    row = layers.count_extent(empty).first()
    assert row.min_count is None and row.max_count is None


def test_point_tooltip_text(spark):
    schema = "latitude double, longitude double, violation_code string, nta_name string, " \
             "city_council_district int, community_district int, violation_count long"
    points = spark.createDataFrame([(40.74217, 0.0, "21", None, 3, 104, 12)], schema)
    tip = layers.point_tooltip(points).first().tooltip
    assert tip == (
        "<b>Latitude</b>: 40.74217<br><b>Longitude</b>: 0.0<br><b>Violation Code</b>: 21<br>"
        "<b>NTA Name</b>: <br><b>City Council District</b>: 3<br><b>Community District</b>: 104<br>"
        "<b>Count</b>: 12<br>"
    )


@pytest.mark.parametrize("value", [40.74217, -73.99311, 0.1, 1e-4, 123456.5, -0.0, 40.705, 1 / 3])
def test_shortest_decimal_reads_back(spark, value):
    text = spark.createDataFrame([(value,)], "v double").select(shortest_decimal(F.col("v"))).first()[0]
    assert float(text) == value
    assert "." in text and "E" not in text
    expected = repr(value) if "e" not in repr(value) else None
    if expected:
        assert text == expected


def test_tiny_and_huge_numbers_print_without_exponent(spark):
    expected = {
        0.00012345678901234567: "0.00012345678901234567", -2.5e-9: "-0.0000000025", 1e22: "1" + "0" * 22 + ".0",
        5e-324: "0." + "0" * 323 + "5", 123456789.125: "123456789.125", 0.0: "0.0",
    }
    rows = spark.createDataFrame([(v,) for v in expected], "v double").select("v", shortest_decimal(F.col("v")).alias("t"))
    assert {r.v: r.t for r in rows.collect()} == expected


def test_overlay_adds_meters_only_for_exact_true(spark):
    counts = locations.location_counts(golden.violations(spark))
    points = layers.project_map_points(counts)
    meters = meter_points(golden.meter_pages(spark)).select("latitude", "longitude")
    assert layers.overlay_layers(points, meters, "true").count() == 9
    for flag in ("True", "false", None, "yes"):
        assert layers.overlay_layers(points, meters, flag).count() == 7
    stacked = layers.overlay_layers(points, meters, "true")
    assert stacked.where(F.col("layer") == "meters").where(F.col("violation_code").isNotNull()).count() == 0


def test_project_keeps_rows_that_differ_only_in_borough(spark):
    counts = locations.location_counts(golden.violations(spark))
    assert layers.project_map_points(counts).count() == counts.count()
    assert "boro" not in layers.project_map_points(counts).columns


def test_colored_points_in_draw_order(spark):
    counts = locations.location_counts(golden.violations(spark))
    rows = layers.colored_map_points(counts).collect()
    assert [r.violation_count for r in rows] == sorted(r.violation_count for r in rows)
    assert rows[-1].color == "#8B0000" and rows[0].color == "#008000"


def test_yearly_frames_scale_within_each_year(spark):
    frames = layers.yearly_map_frames(golden.violations(spark)).collect()
    by_year = {}
    for r in frames:
        by_year.setdefault(r.issue_year, []).append(r)
    assert set(by_year) == {2014, 2015, 2016, 2017}
    assert {r.color for r in by_year[2015]} == {"#B40A1F"}  # one group of two tickets
    assert all(set(LOCATION_KEYS) <= set(r.asDict()) for r in frames)


def test_meter_ticket_cells_against_brute_force(spark):
    import collections
    import math
    from decimal import Decimal

    from curbside.operators.meters import meter_points

    def cell(degrees):
        return math.floor(Decimal(str(degrees)) * 100)

    v = golden.violations(spark)
    meters = meter_points(golden.meter_pages(spark)).select("latitude", "longitude")
    got = {(r.south, r.west): (r.ticket_count, r.meter_count) for r in layers.meter_ticket_cells(v, meters).collect()}
    cells = collections.defaultdict(lambda: [0, 0])
    for row in golden.VIOLATION_ROWS:
        if row[2] is not None and row[3] is not None:
            cells[(cell(row[2]), cell(row[3]))][0] += 1
    for r in meters.collect():
        cells[(cell(r.latitude), cell(r.longitude))][1] += 1
    assert got == {(y / 100, x / 100): tuple(n) for (y, x), n in cells.items()}


def test_a_point_on_a_cell_edge_belongs_to_the_cell_above(spark):
    points = spark.createDataFrame([(40.55, -73.65), (40.549, -73.651)], "latitude double, longitude double")
    cells = {(float(r.south), float(r.west)) for r in layers.meter_ticket_cells(points, points.limit(0)).collect()}
    assert cells == {(40.55, -73.65), (40.54, -73.66)}
