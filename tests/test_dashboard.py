from pyspark.sql import functions as F

from curbside.operators.filters import Filters
from curbside.plans.dashboard import write_dashboard
from tests import golden


def test_one_request_writes_all_results(spark, scratch):
    request = Filters(include_meters="true")
    sizes = write_dashboard(
        spark, golden.violations(spark), golden.definitions(spark), golden.meter_pages(spark), request, f"{scratch}/out"
    )
    assert {r.result: r.row_count for r in sizes.collect()} == {
        "map_points": 9, "shares": 4, "total": 1, "code_options": 7, "borough_options": 6,
    }
    points = spark.read.parquet(f"{scratch}/out/map_points")
    meters = points.where(F.col("layer") == "meters").collect()
    assert len(meters) == 2 and {m.color for m in meters} == {"#000000"}
    tickets = points.where(F.col("layer") == "violations")
    assert tickets.where(F.col("tooltip").isNull() | F.col("color").isNull()).count() == 0
    assert spark.read.parquet(f"{scratch}/out/total").first()[0] == 9


def test_meter_flag_must_be_exactly_true(spark, scratch):
    sizes = write_dashboard(
        spark, golden.violations(spark), golden.definitions(spark), golden.meter_pages(spark),
        Filters(include_meters="True"), f"{scratch}/out",
    )
    assert {r.result: r.row_count for r in sizes.collect()}["map_points"] == 7


def test_filters_apply_to_tickets_not_options(spark, scratch):
    request = Filters.years(2016, 2016, codes=["21"])
    sizes = write_dashboard(
        spark, golden.violations(spark), golden.definitions(spark), None, request, f"{scratch}/out"
    )
    got = {r.result: r.row_count for r in sizes.collect()}
    assert got["code_options"] == 7 and got["borough_options"] == 6
    assert spark.read.parquet(f"{scratch}/out/total").first()[0] == 2


def test_request_over_the_year_store_matches_the_raw_table(spark, tables, scratch):
    from curbside import jobs
    from curbside.operators.filters import FLAGSHIP
    from curbside.sources import tickets

    raw = tickets.read_tickets(spark, f"{tables}/parking_tickets.parquet")
    tickets.ingest_tickets(raw, f"{scratch}/store")
    stored = tickets.read_ticket_store(spark, f"{scratch}/store")
    definitions = jobs.scan_code_definitions(spark, tables)
    from_store = write_dashboard(spark, stored, definitions, None, FLAGSHIP, f"{scratch}/a")
    from_raw = write_dashboard(spark, jobs.scan_violations(spark, tables), definitions, None, FLAGSHIP, f"{scratch}/b")
    assert sorted(from_store.collect()) == sorted(from_raw.collect())
    a = spark.read.parquet(f"{scratch}/a/map_points")
    b = spark.read.parquet(f"{scratch}/b/map_points")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_as_json_lines(spark, scratch):
    request = Filters(include_meters="true")
    sizes = write_dashboard(
        spark, golden.violations(spark), golden.definitions(spark), golden.meter_pages(spark), request,
        f"{scratch}/out", fmt="json",
    )
    assert {r.result: r.row_count for r in sizes.collect()}["map_points"] == 9
    first = spark.read.text(f"{scratch}/out/total").first()[0]
    assert first == '{"total_records":9}'
