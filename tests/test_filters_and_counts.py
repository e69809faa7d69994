import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbside.operators import filters, locations
from curbside.operators.filters import Filters
from tests import golden


def total(v, f):
    return locations.total_records(v, f).first()["total_records"]


def test_unfiltered_groups_and_total(spark):
    v = golden.violations(spark)
    counts = locations.location_counts(v)
    rows = counts.collect()
    assert len(rows) == 7
    assert sum(r.violation_count for r in rows) == 9
    assert {r.violation_count for r in rows} == {1, 3}
    assert total(v, Filters()) == 9


@pytest.mark.parametrize(
    "f, expected",
    [
        (Filters.years(2016, 2016), 5),
        (Filters("2016-01-01", None), 9),
        (Filters("2016-01-01", ""), 9),
        (Filters("2017-01-01", "2016-01-01"), 0),
        (Filters(codes=["21"]), 5),
        (Filters(boroughs=["Q", "M"]), 6),
        (Filters(boroughs=["M", "Q", "B", "BX", "SI"]), 7),
        (Filters.years(2016, 2016, codes=["21"], boroughs=["Q", "M"]), 2),
    ],
)
def test_total_under_filters(spark, f, expected):
    assert total(golden.violations(spark), f) == expected


def test_total_equals_sum_of_groups(spark):
    v = golden.violations(spark)
    f = Filters.years(2015, 2017, boroughs=["Q", "M"])
    groups = locations.location_counts(v, f).agg(F.sum("violation_count")).first()[0]
    assert groups == total(v, f)


def test_filter_text_is_only_a_value(spark):
    # Made-up injection text: it must match nothing rather than widen the filter.
    v = golden.violations(spark)
    assert total(v, Filters(codes=["21') OR 1=1 --"])) == 0
    assert filters.filter_codes(v, ["21') OR 1=1 --"]).count() == 0


def test_codes_match_byte_for_byte(spark):
    v = golden.violations(spark)
    assert filters.filter_codes(v, [" 21", "021", "21 "]).count() == 0
    assert filters.filter_codes(v, []).count() == v.count()
    assert filters.filter_boroughs(v, ["q", "MN"]).count() == 0


def test_null_code_counts_in_groups_but_not_options(spark):
    from curbside.operators import categories

    rows = golden.VIOLATION_ROWS + [(golden.D(2016, 1, 2), None, 40.70, -73.90, "Q", "Alpha", 30, 405)]
    from curbside.schema import VIOLATION_SCHEMA

    v = spark.createDataFrame(rows, VIOLATION_SCHEMA)
    counts = locations.location_counts(v)
    assert counts.where(F.col("violation_code").isNull()).count() == 1
    assert total(v, Filters()) == 10
    assert categories.distinct_codes(v).where(F.col("violation_code").isNull()).count() == 1
    assert categories.code_options(v).where(F.col("violation_code").isNull()).count() == 0
    assert categories.code_group_counts(counts).where(F.col("violation_code").isNull()).count() == 0


def test_numbering_in_key_order(spark):
    counts = locations.location_counts(golden.violations(spark))
    numbered = locations.number_locations(counts).orderBy("row_num").collect()
    assert [r.violation_code for r in numbered] == ["10", "38", "21", "4", "21", "21", "37"]
    assert numbered[4].nta_name is None
    assert [r.row_num for r in numbered] == list(range(1, 8))


@pytest.mark.parametrize("band_scale", [1, 10, 1000, 100000])
def test_banded_numbering_equals_global_window(spark, tables, band_scale):
    from curbside.jobs import location_counts as _location_counts

    counts = _location_counts(spark, tables)
    window = Window.orderBy(*locations.key_order())
    expected = counts.withColumn("row_num", F.row_number().over(window).cast("long"))
    got = locations.number_locations(counts, band_scale)
    assert got.exceptAll(expected.select(got.columns)).count() == 0
    assert got.count() == expected.count()


def test_draw_order_puts_busiest_last(spark, tables):
    from curbside.jobs import draw_order

    rows = draw_order(spark, tables).collect()
    counts = [r.violation_count for r in rows]
    assert counts == sorted(counts)
    assert counts[-1] == max(counts)


def test_adding_a_filter_never_adds_rows(spark, tables):
    from curbside.jobs import scan_violations as _violations

    v = _violations(spark, tables)
    loose = total(v, Filters("2016-01-01", "2018-12-31"))
    tight = total(v, Filters("2016-01-01", "2018-12-31", codes=["21"]))
    tighter = total(v, Filters("2016-01-01", "2018-12-31", codes=["21"], boroughs=["M"]))
    assert loose >= tight >= tighter


def test_top_locations_against_brute_force(spark, tables):
    import collections

    from curbside.jobs import scan_violations as _violations

    v = _violations(spark, tables)
    pairs = collections.Counter(
        (r.latitude, r.longitude) for r in v.collect() if r.latitude is not None and r.longitude is not None
    )
    expected = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:100]
    got = locations.top_locations(v, 100).orderBy("rank").collect()
    assert [(r.latitude, r.longitude, r.ticket_count) for r in got] == [(a, b, c) for (a, b), c in expected]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_year_change_against_brute_force(spark):
    v = golden.violations(spark)
    yearly = collections.Counter(
        (r[0].year, *r[1:]) for r in golden.VIOLATION_ROWS if r[0] is not None and r[2] is not None and r[3] is not None
    )
    got = {
        (r.issue_year, r.violation_code, r.latitude, r.longitude, r.boro, r.nta_name, r.city_council_district,
         r.community_district): (r.violation_count, r.previous_count, r.change)
        for r in locations.location_year_change(v).collect()
    }
    expected = {}
    for key, n in yearly.items():
        previous = yearly.get((key[0] - 1, *key[1:]), 0)
        expected[key] = (n, previous, n - previous)
    assert got == expected
    # The Alpha group has two tickets in 2015 and one code-21 ticket in 2016.
    assert got[(2016, "21", 40.70, -73.90, "Q", "Alpha", 30, 405)] == (1, 2, -1)


def test_a_single_date_bound_is_ignored_whatever_its_text():
    assert filters.Filters("", "2019-02-30").date_range is None
    assert filters.Filters("soon", None).date_range is None


@pytest.mark.parametrize("text", ["20160101", "2019-02-30", "2016-1-1", "2016-W01-1"])
def test_dates_take_one_form_only(text):
    with pytest.raises(ValueError):
        filters.Filters(text, "2016-12-31")
