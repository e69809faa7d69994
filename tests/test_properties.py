"""Properties of the core operators on generated tables, checked against plain Python.

The generated rows are made up: a handful of sites, dirty codes, nulls and repeats.
"""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curbside.operators import categories, filters, layers, locations
from curbside.operators.filters import Filters
from curbside.schema import VIOLATION_SCHEMA

SITES = [(40.7, -73.9), (40.75, -73.99), (0.0, 0.0), (40.7, -73.91)]
rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.dates(dt.date(2014, 1, 1), dt.date(2020, 12, 31))),
        st.sampled_from([None, "21", " 21", "021", "4", "38"]),
        st.sampled_from([None, *[s[0] for s in SITES]]),
        st.sampled_from([None, *[s[1] for s in SITES]]),
        st.sampled_from([None, "M", "Q", "q", "BX"]),
        st.sampled_from([None, "Alpha", "Alpha "]),
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, 101]),
    ),
    min_size=0,
    max_size=40,
).map(lambda rows: rows + rows[: len(rows) // 3])  # repeat some rows


def _groups(rows, keep=lambda r: True):
    return collections.Counter(r[1:] for r in rows if r[2] is not None and r[3] is not None and keep(r))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_counts_totals_numbering_and_filters(spark, rows):
    v = spark.createDataFrame(rows, VIOLATION_SCHEMA)
    counts = locations.location_counts(v)
    got = {
        (r.violation_code, r.latitude, r.longitude, r.boro, r.nta_name, r.city_council_district, r.community_district):
        r.violation_count for r in counts.collect()
    }
    expected = _groups(rows)
    assert got == {(k[0], k[1], k[2], k[3], k[4], k[5], k[6]): n for k, n in expected.items()}
    assert locations.total_records(v).first()[0] == sum(expected.values())

    numbered = [r.row_num for r in locations.number_locations(counts).collect()]
    assert sorted(numbered) == list(range(1, len(expected) + 1))

    per_code = {r.violation_code: r.group_count for r in categories.code_group_counts(counts).collect()}
    assert sum(per_code.values()) == sum(1 for k in expected if k[0] is not None)

    wide = Filters("2015-01-01", "2019-12-31")
    narrow = Filters("2015-01-01", "2019-12-31", codes=["21"], boroughs=["M", "Q"])
    assert locations.total_records(v, narrow).first()[0] <= locations.total_records(v, wide).first()[0]
    def in_range(r):
        return r[0] is not None and dt.date(2015, 1, 1) <= r[0] <= dt.date(2019, 12, 31)

    assert locations.total_records(v, wide).first()[0] == sum(_groups(rows, in_range).values())
    kept = filters.filter_codes(v, ["21"]).count()
    assert kept == sum(1 for r in rows if r[1] == "21")

    if expected:
        extent = layers.count_extent(counts).first()
        assert (extent.min_count, extent.max_count) == (min(expected.values()), max(expected.values()))


def test_empty_tables_give_typed_empty_results(spark):
    v = spark.createDataFrame([], VIOLATION_SCHEMA)
    counts = locations.location_counts(v)
    assert counts.count() == 0
    assert locations.total_records(v, Filters()).first()[0] == 0
    extent = layers.count_extent(counts).first()
    assert extent.min_count is None and extent.max_count is None
    assert locations.number_locations(counts).count() == 0
    assert layers.colored_map_points(counts).count() == 0
    assert categories.code_options(v).count() == 0
    definitions = spark.createDataFrame([], "source_order long, code string, definition string")
    assert categories.code_shares(counts, definitions).count() == 0


def _reference_coordinate(text):
    """The coordinate rule in plain Python: trimmed decimal or NaN, else null."""
    import math
    import re

    if text is None:
        return None
    trimmed = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed):
        return float(trimmed)
    if trimmed == "NaN":
        return math.nan
    return None


coordinate_text = st.one_of(
    st.none(),
    st.builds(
        lambda pad, sign, whole, frac, tail: f"{pad}{sign}{whole}.{frac}{tail}{pad}",
        st.sampled_from(["", " ", "\t", "  "]),
        st.sampled_from(["", "-", "+"]),
        st.integers(0, 180).map(str),
        st.integers(0, 999999).map(str),
        st.sampled_from(["", "e2", "E-1", "l", "x1", "."]),
    ),
    st.sampled_from(["", " ", "NaN", " NaN ", "nan", "Infinity", "-73.9l12", "40.7.1", "abc", "1,5"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(coordinate_text, min_size=1, max_size=30))
def test_coordinate_parsing_matches_the_rule(spark, texts):
    import math

    from pyspark.sql import functions as F

    from curbside.functions.coords import parse_coordinate

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_coordinate(F.col("t")).alias("v")).collect()}
    for i, text in enumerate(texts):
        expected = _reference_coordinate(text)
        if expected is None:
            assert got[i] is None, text
        elif math.isnan(expected):
            assert got[i] is not None and math.isnan(got[i]), text
        else:
            assert got[i] == expected, text


def _reference_color(count, low, high):
    """The colour rule with exact fractions, for comparison."""
    import math
    from fractions import Fraction

    from curbside.schema import COLOR_SCALE_UNITS, COLOR_STOPS

    units = Fraction(COLOR_SCALE_UNITS, 2) if high == low else Fraction((count - low) * COLOR_SCALE_UNITS, high - low)
    rgb = []
    for channel in range(3):
        value = None
        for (u0, c0), (u1, c1) in zip(COLOR_STOPS, COLOR_STOPS[1:]):
            if units < u1:
                v0, v1 = int(c0[1 + 2 * channel : 3 + 2 * channel], 16), int(c1[1 + 2 * channel : 3 + 2 * channel], 16)
                value = math.floor(v0 + (v1 - v0) * (units - u0) / (u1 - u0) + Fraction(1, 2))
                break
        if value is None:
            value = int(COLOR_STOPS[-1][1][1 + 2 * channel : 3 + 2 * channel], 16)
        rgb.append(value)
    return "#%02X%02X%02X" % tuple(rgb)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.lists(st.integers(1, 10**9), min_size=1, max_size=25))
def test_colors_match_exact_arithmetic(spark, counts):
    rows = [(40.0 + i / 1000, -73.0, "21", "M", "N", 1, 101, c) for i, c in enumerate(counts)]
    schema = ("latitude double, longitude double, violation_code string, boro string, nta_name string, "
              "city_council_district int, community_district int, violation_count long")
    got = layers.count_color(spark.createDataFrame(rows, schema)).collect()
    low, high = min(counts), max(counts)
    for r in got:
        assert r.color == _reference_color(r.violation_count, low, high), r.violation_count


latitudes = st.one_of(
    st.floats(-90, 90, allow_nan=False),
    st.sampled_from([float("nan"), 0.0, -0.0, 91.5, -120.0, 1e6, 40.74217, 40.7421]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lats=st.lists(latitudes, min_size=1, max_size=40), scale=st.sampled_from([1, 10, 1000]))
def test_banded_numbering_matches_a_global_window(spark, lats, scale):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(lat, -73.9 + i / 100, "21", None if i % 3 else "M", "N", 1, 101, i + 1) for i, lat in enumerate(lats)]
    schema = ("latitude double, longitude double, violation_code string, boro string, nta_name string, "
              "city_council_district int, community_district int, violation_count long")
    counts = spark.createDataFrame(rows, schema)
    expected = counts.withColumn(
        "row_num", F.row_number().over(Window.orderBy(*locations.key_order())).cast("long")
    )
    got = locations.number_locations(counts, scale)
    assert got.exceptAll(expected.select(got.columns)).count() == 0
    assert got.count() == expected.count()


request_strategy = st.tuples(
    st.sampled_from([None, "", "2015-01-01", "2016-06-30", "2019-02-30", "2016-1-1"]),
    st.sampled_from([None, "", "2016-12-31", "2020-12-31", "2014-01-01"]),
    st.lists(st.sampled_from(["21", " 21", "021", "4", "38", "", None]), max_size=4),
    st.lists(st.sampled_from(["M", "Q", "q", "BX", "Queens", None]), max_size=3),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, reqs=st.lists(request_strategy, min_size=1, max_size=6))
def test_request_batch_matches_brute_force(spark, rows, reqs):
    from curbside.plans import requests
    from curbside.schema import REQUESTS_SCHEMA

    def valid_day(text):
        try:
            return len(text) == 10 and dt.date.fromisoformat(text)
        except ValueError:
            return None

    logged = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), s, e, c, b, None) for i, (s, e, c, b) in enumerate(reqs)], REQUESTS_SCHEMA
    )
    got = {r.request_id: (r.total_records, r.location_groups)
           for r in requests.dashboard_batch(spark.createDataFrame(rows, VIOLATION_SCHEMA), logged).collect()}
    for i, (start, end, codes, boroughs) in enumerate(reqs):
        dated = bool(start) and bool(end)
        if dated and not (valid_day(start) and valid_day(end)):
            assert got[i] == (None, None)
            continue
        kept = [
            r for r in rows
            if r[2] is not None and r[3] is not None
            and (not dated or (r[0] is not None and valid_day(start) <= r[0] <= valid_day(end)))
            and (not codes or (r[1] is not None and r[1] in codes))
            and (not boroughs or (r[4] is not None and r[4] in boroughs))
        ]
        assert got[i] == (len(kept), len({r[1:] for r in kept})), (start, end, codes, boroughs)


ticket_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from([None, "ABC", "XYZ"]),
        st.sampled_from([dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 0, 0, 1)]),
        st.sampled_from([None, "21", "14", " 21"]),
        st.sampled_from([None, 40.7, 40.8]),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticket_rows)
def test_latest_versions_follow_the_rule(spark, rows):
    from curbside.operators import quality
    from curbside.schema import TICKET_COLUMNS, TICKET_SCHEMA

    full = [
        (n, plate, "NY", dt.date(2020, 1, 1), "0101A", code, "P", "Main St", lat, -73.9, "M", "A", 1, 101, loaded)
        for n, plate, loaded, code, lat in rows
    ]
    got = {r.summons_number: tuple(r) for r in quality.latest_ticket_versions(spark.createDataFrame(full, TICKET_SCHEMA)).collect()}

    def nulls_first(value):
        return (value is not None, value if value is not None else 0)

    others = [i for i, c in enumerate(TICKET_COLUMNS) if c not in ("summons_number", "loaded_at", "violation_code")]
    code, loaded = TICKET_COLUMNS.index("violation_code"), TICKET_COLUMNS.index("loaded_at")
    for number in {r[0] for r in full}:
        versions = [r for r in full if r[0] == number]
        best = min(
            versions,
            key=lambda r: (-r[loaded].timestamp(), r[code] is None, r[code] or "", *[nulls_first(r[i]) for i in others]),
        )
        assert got[number] == best
