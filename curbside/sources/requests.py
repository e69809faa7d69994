"""Logged dashboard requests turned into the filters they ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.dates import given, parse_iso_day


def parse_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request with its effective filter and a validity flag.

    Dates apply only when both are given; then each must be a real
    ``YYYY-MM-DD`` calendar day or the request is invalid. Reversed bounds stay
    valid (they match nothing). The meter flag is on only for the exact text
    ``true``. Columns named in ``keep`` are carried along.
    """
    date_filter = given(F.col("start_date")) & given(F.col("end_date"))
    start = F.when(date_filter, parse_iso_day(F.col("start_date")))
    end = F.when(date_filter, parse_iso_day(F.col("end_date")))
    valid = ~date_filter | (start.isNotNull() & end.isNotNull())
    return requests.select(
        "request_id",
        date_filter.alias("date_filter"),
        F.when(valid, start).alias("start_day"),
        F.when(valid, end).alias("end_day"),
        F.size("violation_codes").cast("int").alias("code_count"),
        F.size("boroughs").cast("int").alias("borough_count"),
        F.coalesce(F.col("fetch_api_data") == F.lit("true"), F.lit(False)).alias("include_meters"),
        valid.alias("valid"),
        *keep,
    )


def request_filters(requests: DataFrame) -> DataFrame:
    """Valid requests with the lists they select: ``request_id``, dates, codes, boroughs."""
    parsed = parse_requests(requests, keep=("violation_codes", "boroughs")).where("valid")
    return parsed.select("request_id", "date_filter", "start_day", "end_day", "violation_codes", "boroughs")


# Reference SQL of request parsing, run by the tests in DuckDB.
_GIVEN = "start_date IS NOT NULL AND start_date <> '' AND end_date IS NOT NULL AND end_date <> ''"


def _day_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END"


PARSED_REQUESTS_CTE = (
    f"pr0 AS (SELECT *, ({_GIVEN}) AS date_filter, CASE WHEN {_GIVEN} THEN {_day_sql('start_date')} END AS sd,"
    f" CASE WHEN {_GIVEN} THEN {_day_sql('end_date')} END AS ed FROM dashboard_requests),"
    " pr AS (SELECT *, (NOT date_filter OR (sd IS NOT NULL AND ed IS NOT NULL)) AS valid FROM pr0)"
)
PARSE_REQUESTS_SQL = (
    f"WITH {PARSED_REQUESTS_CTE} SELECT request_id, date_filter, CASE WHEN valid THEN sd END AS start_day,"
    " CASE WHEN valid THEN ed END AS end_day, CAST(len(violation_codes) AS INTEGER) AS code_count,"
    " CAST(len(boroughs) AS INTEGER) AS borough_count, coalesce(fetch_api_data = 'true', false) AS include_meters,"
    " valid FROM pr"
)
