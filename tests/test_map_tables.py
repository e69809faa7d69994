"""Stored map tiles and repaired map points."""

import datetime as dt

import pytest

from curbside import jobs
from curbside.operators.repair import repaired_map_points
from curbside.schema import VIOLATION_SCHEMA


def test_every_zoom_holds_the_same_tickets(spark, odd_tables):
    rows = jobs.map_tile_counts(spark, odd_tables).toPandas()
    totals = rows.groupby(["zoom", "issue_year", "violation_code", "boro"], dropna=False).violation_count.sum().unstack("zoom")
    assert list(totals.columns) == list(range(10, 17)) and totals.eq(totals[10], axis=0).all(axis=None)


@pytest.mark.parametrize("copies", [1, 200])
def test_points_take_the_most_frequent_value(spark, copies):
    # Made-up tickets of three locations: a tie, nulls that outnumber values, and no values at all.
    rows = [("21", 1.0, "M", "B", 5, 9), ("21", 1.0, "M", "A", 4, None), ("4", 1.0, None, "B", 4, None), (None, 1.0, "K", "A", 5, None)]
    rows += [("21", 2.0, None, None, None, None)] * 3 + [("21", 2.0, " ", "X ", None, 7), ("21", 2.0, " ", "X", None, 7), ("21", 2.0, "Q", "X", None, 6)]
    rows += [("9", 3.0, None, None, None, None), ("9", None, "M", "A", 1, 1)]
    table = [(None, code, at, 0.5 if at else 1.0, *rest) for code, at, *rest in rows] * copies
    found = repaired_map_points(spark.createDataFrame(table, VIOLATION_SCHEMA).repartition(3)).collect()
    assert {tuple(r)[:1] + tuple(r)[2:] for r in found} == {
        (1.0, "21", "M", "A", 4, 9, 2 * copies), (1.0, "4", "M", "A", 4, 9, copies), (1.0, None, "M", "A", 4, 9, copies),
        (2.0, "21", " ", "X", None, 7, 6 * copies), (3.0, "9", None, None, None, None, copies),
    }
    assert len(found) == 5
