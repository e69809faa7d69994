import json

import pytest
from pyspark.errors import PySparkException

from curbside.operators import meters
from curbside.schema import METER_PAGES_SCHEMA
from curbside.sources import meters as meter_source
from tests import golden


def test_count_keeps_repeats_and_follows_the_cap(spark):
    pages = golden.meter_pages(spark)
    assert meters.meter_count(meters.meter_points(pages)).first()[0] == 2
    assert meters.meter_count(meters.meter_points(pages, n=3)).first()[0] == 1
    total = meters.meters_limit(pages).count()
    assert [meters.records_cut(pages, n).first()[0] for n in (None, 3, total, total + 1)] == [0, total - 3, 0, 0]


def test_records_beyond_fifty_thousand_stay_unless_capped(spark):
    body = json.dumps([{"meter_number": "m", "lat": "40.5", "long": "-73.9"}] * 501)
    pages = _pages(spark, [body] * 100)
    assert meters.meters_limit(pages).count() == 50_100
    assert meters.meters_limit(pages, 50_000).count() == 50_000
    assert meters.records_cut(pages, 50_000).first()[0] == 100


def test_tooltip_rounds_only_the_text(spark):
    first = meters.meter_tooltip(meters.meter_points(golden.meter_pages(spark))).orderBy("page_id", "position").first()
    assert first.tooltip == "<b>Latitude</b>: 40.71<br><b>Longitude</b>: -74.01<br>"
    assert first.latitude == 40.7128 and first.longitude == -74.0061


def _pages(spark, bodies):
    import datetime as dt

    return spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], METER_PAGES_SCHEMA
    )


def test_bad_pages_give_no_records_and_are_quarantined(spark):
    bodies = [
        json.dumps([{"meter_number": "a", "lat": " 40.5 ", "long": "-73.9"}]),
        '[{"meter_number": "b", "lat": "40.1"',  # truncated
        json.dumps({"meter_number": "c", "lat": "40.1"}),  # an object, not an array
        "[]",
        json.dumps([{"meter_number": "d", "lat": "-73.9l12", "long": ""}, {"meter_number": "e", "lat": "NaN"}]),
    ]
    pages = _pages(spark, bodies)
    records = meter_source.scan_meters(pages).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position, r.meter_number) for r in records] == [(1, 1, "a"), (5, 1, "d"), (5, 2, "e")]
    assert records[0].lat == " 40.5 "
    quarantine = {(r.page_id, r.position, r.reason) for r in meters.meter_quarantine(pages).collect()}
    assert quarantine == {(2, None, "bad_page"), (3, None, "bad_page"), (5, 1, "bad_coordinate")}


def test_only_one_whole_array_is_a_page(spark):
    # Deliberately malformed bodies, made up for the test.
    good = '[{"meter_number": "a", "lat": 40.5, "long": "-73.9"}]'
    bad = [good + " trailing", good + good, good + "]", good + "," + good, good.replace('"', "'"), '"text"', "", "null"]
    stray = '[{"meter_number": "b", "lat": "40.1"}, 5, null, {"meter_number": "c"}]'
    pages = _pages(spark, [good, stray, " " + good + "\n", *bad])
    records = meter_source.scan_meters(pages).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position, r.meter_number) for r in records] == [
        (1, 1, "a"), (2, 1, "b"), (2, 2, None), (2, 3, None), (2, 4, "c"), (3, 1, "a"),
    ]
    assert records[0].lat == "40.5"
    quarantine = [(r.page_id, r.reason) for r in meters.meter_quarantine(pages).orderBy("page_id").collect()]
    assert quarantine == [(4 + i, "bad_page") for i in range(len(bad))]


def test_lenient_and_strict_casts(spark):
    pages = _pages(spark, [json.dumps([{"lat": "abc", "long": "-73.9"}, {"lat": "\t40.5\n", "long": "NaN"}])])
    records = meter_source.scan_meters(pages)
    got = meters.meters_cast(records).orderBy("position").collect()
    assert got[0].latitude is None and got[0].longitude == -73.9
    assert got[1].latitude == 40.5
    assert got[1].longitude != got[1].longitude  # NaN
    assert meters.meters_drop_missing(meters.meters_cast(records)).count() == 0
    with pytest.raises(PySparkException):
        meters.meters_cast(records, strict=True).collect()


def test_limit_against_brute_force(spark):
    # Made-up pages of varying sizes, with empty and broken pages in between.
    bodies = []
    for page in range(40):
        if page % 7 == 3:
            bodies.append("[")
        elif page % 5 == 0:
            bodies.append("[]")
        else:
            bodies.append(json.dumps([{"meter_number": f"{page}-{i}", "lat": "40.5", "long": "-73.9"} for i in range(page % 6 + 1)]))
    pages = _pages(spark, bodies)
    everything = [
        (r.page_id, r.position) for r in meter_source.scan_meters(pages).orderBy("page_id", "position").collect()
    ]
    for n in (1, 2, 7, 25, len(everything), len(everything) + 10):
        got = sorted((r.page_id, r.position) for r in meters.meters_limit(pages, n).collect())
        assert got == everything[:n]
    assert meters.meters_limit(pages, None).count() == len(everything)


def test_empty_inputs_give_typed_results(spark):
    pages = _pages(spark, ["[]"])
    assert meters.meter_count(meters.meter_points(pages)).first()[0] == 0
    assert meters.meter_points(pages).count() == 0
    assert dict(meters.meter_points(pages).dtypes)["latitude"] == "double"


def test_layer_job_writes_quarantine_layer_and_count(spark, scratch):
    from curbside.plans.meter_layer import load_meter_layer

    pages = _pages(spark, [json.dumps([{"meter_number": "a", "lat": "40.5", "long": "-73.9"}]), "[{"])
    layer = load_meter_layer(spark, pages, f"{scratch}/meters")
    assert layer.count() == 1
    assert spark.read.parquet(f"{scratch}/meters/summary").first()["meter_count"] == 1
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/meters/quarantine").collect()] == [2]
