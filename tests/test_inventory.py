import datetime as dt
import json

from curbside.plans import inventory
from curbside.schema import METER_PAGES_SCHEMA


def page(page_id, *records):
    """A made-up page of meter records (number, latitude text, status)."""
    body = [{k: v for k, v in zip(("meter_number", "lat", "status"), r) if v != "absent"} | {"long": " -73.9\n"} for r in records]
    return page_id, dt.datetime(2024, 1, 1), json.dumps(body)


def test_pages_merge_one_after_another(spark, scratch):
    def merge(*pages):
        version = inventory.merge_pages(spark, spark.createDataFrame(list(pages), METER_PAGES_SCHEMA), scratch)
        return version, {r.meter_number: (r.latitude, r.longitude, r.status, r.page_id) for r in inventory.read_inventory(spark, scratch).collect()}

    assert inventory.read_inventory(spark, scratch).count() == 0
    first = page(1, ("a", "40.1", "on"), ("b", "40.2", "on"), ("a", " 40.3 ", "off"), (None, "1", "on"))
    third = page(3, ("b", "NaN", "absent"), ("B", "x", "on"))
    bad = (4, dt.datetime(2024, 1, 1), '[{"meter_number": "a"')
    _, found = merge(first, third, bad)
    expected = {"a": (40.3, -73.9, "off", 1), "b": (None, -73.9, None, 3), "B": (None, -73.9, "on", 3)}
    assert found == expected
    # Pages that are merged already change nothing, even with another body, and publish no version.
    assert merge(first, page(3, ("b", "9", "new"))) == (None, expected)
    # A page that comes late does not replace records of later pages.
    _, found = merge(first, third, page(2, ("a", "absent", "on"), ("b", "40.9", "on"), ("c", "40.9", "on")))
    assert found == expected | {"a": (None, -73.9, "on", 2), "c": (40.9, -73.9, "on", 2)}
    pages = inventory.merged_pages(spark, scratch)
    assert {(r.page_id, r.valid) for r in pages.collect()} == {(1, True), (2, True), (3, True), (4, False)} and pages.count() == 4
