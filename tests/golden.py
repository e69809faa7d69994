"""Small hand-made inputs with known answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from curbside.schema import CODE_FEED_SCHEMA, VIOLATION_SCHEMA

D = dt.date

# issue_date, violation_code, latitude, longitude, boro, nta_name, council, community
VIOLATION_ROWS = [
    (D(2015, 1, 1), "21", 40.70, -73.90, "Q", "Alpha", 30, 405),
    (D(2015, 6, 15), "21", 40.70, -73.90, "Q", "Alpha", 30, 405),
    (D(2016, 12, 31), "21", 40.70, -73.90, "Q", "Alpha", 30, 405),
    (D(2016, 1, 1), "4", 40.70, -73.90, "Q", "Alpha", 30, 405),
    (D(2017, 1, 1), "21", 40.75, -73.99, "M", "Beta", 3, 105),
    (D(2016, 5, 5), "21", 40.75, -73.99, "M", None, 3, 105),
    (D(2016, 7, 4), "38", 40.65, -73.95, "B", "Gamma", 40, 314),
    (D(2016, 8, 8), "37", 40.85, -73.88, None, "Delta", 15, 206),
    (D(2016, 9, 9), "99", None, -73.90, "BX", "Delta", 15, 206),
    (D(2016, 10, 10), "14", 40.58, None, "SI", "Epsilon", 50, 502),
    (D(2014, 12, 31), "10", 40.60, -74.00, "K", "Zeta", 43, 311),
]

# code, definition, source_order -> reordered to the feed's column order below
DEFINITION_ROWS = [
    ("21", "Street cleaning", 0),
    ("21", "Superseded text", 1),
    ("37", "Meter", 2),
    ("38", "Meter", 3),
    ("4", None, 4),
    ("4", "Never chosen", 5),
    ("14", "No standing", 6),
]

# source_order, lat, long
METER_ROWS = [
    (0, "40.7128", "-74.0061"),
    (1, None, "-73.9"),
    (2, "NaN", "-73.8"),
    (3, "40.7128", "-74.0061"),
    (4, "40.6", None),
]


def violations(spark):
    return spark.createDataFrame(VIOLATION_ROWS, VIOLATION_SCHEMA)


def definitions(spark):
    rows = [(order, code, text) for code, text, order in DEFINITION_ROWS]
    return spark.createDataFrame(rows, CODE_FEED_SCHEMA)


def meter_pages(spark, rows=METER_ROWS, per_page=2):
    """Pack meter records into JSON-array page bodies, ``per_page`` records a page."""
    import json

    from curbside.schema import METER_PAGES_SCHEMA

    pages = []
    for start in range(0, len(rows), per_page):
        records = []
        for _, lat, long in rows[start : start + per_page]:
            record = {"meter_number": f"m-{start}"}
            if lat is not None:
                record["lat"] = lat
            if long is not None:
                record["long"] = long
            records.append(record)
        pages.append((start // per_page + 1, dt.datetime(2024, 1, 1), json.dumps(records)))
    return spark.createDataFrame(pages, METER_PAGES_SCHEMA)
