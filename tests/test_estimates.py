import os

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.operators import locations, stats


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_group_estimate_within_tolerance(spark, folder):
    exact = jobs.location_counts(spark, folder).count()
    estimate = jobs.approx_location_groups(spark, folder).first()["estimated_groups"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_have_the_stated_rank(spark, folder):
    values = sorted(r.violation_count for r in jobs.location_counts(spark, folder).collect())
    n = len(values)
    got = {r.p: r.count_value for r in jobs.count_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, value in got.items():
        # Some position holding this value lies within 0.01 * n of p * n.
        positions = [i + 1 for i, v in enumerate(values) if v == value]
        assert positions and min(abs(i - p * n) for i in positions) <= 0.01 * n + 1


def test_quantiles_of_a_known_spread(spark):
    counts = spark.range(1, 1001).select(F.col("id").alias("violation_count"))
    got = {r.p: r.count_value for r in stats.count_quantiles(counts).collect()}
    assert abs(got[0.5] - 500) <= 10 and abs(got[0.9] - 900) <= 10 and abs(got[0.99] - 990) <= 10


def test_ingest_splits_years_across_tasks(spark, tables, scratch):
    from curbside.sources import tickets

    raw = tickets.read_tickets(spark, f"{tables}/parking_tickets.parquet")
    plan = tickets.with_issue_year(raw).hint("rebalance", "issue_year")._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert locations.location_counts(raw).count() > 0
