"""Data-quality reports over the raw ticket table: repeats, versions, dirt, load lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.dates import utc_date
from curbside.schema import BOROUGH_NAMES, GEOCODED_SQL, TICKET_COLUMNS


def distinct_rows(tickets: DataFrame) -> DataFrame:
    """Distinct full rows with their multiplicity; nulls compare equal."""
    return tickets.groupBy(*TICKET_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_summons_report(tickets: DataFrame) -> DataFrame:
    """Ticket numbers on two or more rows: how many rows, distinct versions, load span.

    Exact repeats are first collapsed with their multiplicity, then rolled up
    per number; both steps are hash aggregations that combine partially
    before their shuffle, so a number with very many rows never lands whole
    in one task, and the whole table is shuffled once.
    """
    rolled = distinct_rows(tickets).groupBy("summons_number").agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return rolled.where(F.col("row_count") >= 2)


def latest_ticket_versions(tickets: DataFrame) -> DataFrame:
    """One current row per ticket number: the most recently loaded version.

    Among versions loaded at the same moment the smallest code in byte order
    wins, null codes last; any remaining tie goes to the smallest row, column
    by column, so reruns pick the same version. The choice is a ``min`` over
    a struct whose leading fields encode those rules: one aggregation that
    combines partially per task, so a number with very many rows never lands
    whole in one task.
    """
    others = [c for c in TICKET_COLUMNS if c not in ("summons_number", "loaded_at", "violation_code")]
    choice = F.struct(
        (-F.unix_micros("loaded_at")).alias("newest_first"),
        F.col("violation_code").isNull().alias("null_code_last"),
        F.col("violation_code").alias("violation_code"),
        *[F.col(c) for c in others],
        F.col("loaded_at"),
    )
    latest = tickets.groupBy("summons_number").agg(F.min(choice).alias("_row"))
    return latest.select("summons_number", *[F.col(f"_row.{c}").alias(c) for c in TICKET_COLUMNS[1:]])


def ticket_profile(tickets: DataFrame) -> DataFrame:
    """One row counting the table's dirt: missing coordinates, null or unknown values,
    issue dates after load, repeated rows.

    Every measure is a function of the full row, so one aggregation over
    distinct rows with their multiplicities yields them all, plus the
    repeat count, in a single shuffle.
    """
    rows = distinct_rows(tickets)
    copies = F.col("_copies")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, copies)), F.lit(0)).cast("long")

    known = list(BOROUGH_NAMES)
    total = F.coalesce(F.sum(copies), F.lit(0)).cast("long")
    return rows.agg(
        total.alias("row_count"),
        rows_where(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
        rows_where(F.col("violation_code").isNull()).alias("null_code"),
        rows_where(F.col("boro").isNull()).alias("null_boro"),
        rows_where(F.col("boro").isNotNull() & ~F.col("boro").isin(known)).alias("unknown_boro"),
        rows_where(F.col("issue_date").isNull()).alias("null_issue_date"),
        rows_where(F.col("issue_date") > utc_date(F.col("loaded_at"))).alias("issue_after_load"),
        (total - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def load_lag_summary(tickets: DataFrame, late_days: int = 30) -> DataFrame:
    """Per issue year: rows, rows loaded more than ``late_days`` after issue, worst lag."""
    dated = tickets.where(F.col("issue_date").isNotNull()).select(
        F.year("issue_date").alias("issue_year"),
        F.datediff(utc_date(F.col("loaded_at")), F.col("issue_date")).alias("lag_days"),
    )
    return dated.groupBy("issue_year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("lag_days") > late_days, True)).alias("late_count"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def borough_year_totals(tickets: DataFrame) -> DataFrame:
    """Tickets per borough value and issue year, with and without coordinates."""
    geocoded = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        tickets.withColumn("issue_year", F.year("issue_date"))
        .groupBy("boro", "issue_year")
        .agg(F.count(F.lit(1)).alias("ticket_count"), F.count(F.when(geocoded, True)).alias("geocoded_count"))
    )


# Reference SQL of the quality reports, run by the tests in DuckDB.
_ALL = ", ".join(TICKET_COLUMNS)
_LOAD_DAY = "CAST(timezone('UTC', loaded_at) AS DATE)"
_KNOWN = ", ".join(f"'{b}'" for b in BOROUGH_NAMES)
DUPLICATE_SUMMONS_REPORT_SQL = (
    "SELECT summons_number, CAST(count(*) AS BIGINT) AS row_count,"
    f" CAST(count(DISTINCT ({_ALL})) AS BIGINT) AS distinct_versions, min(loaded_at) AS first_loaded_at,"
    " max(loaded_at) AS last_loaded_at FROM parking_tickets GROUP BY summons_number HAVING count(*) >= 2"
)
_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS FIRST" for c in TICKET_COLUMNS if c not in ("summons_number", "loaded_at", "violation_code")
)
LATEST_TICKET_VERSIONS_SQL = (
    f"SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY loaded_at DESC,"
    f" violation_code ASC NULLS LAST, {_TIE_BREAK}) AS rn FROM parking_tickets) WHERE rn = 1"
)
TICKET_PROFILE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS row_count,"
    " CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS BIGINT) AS missing_coordinates,"
    " CAST(count(*) FILTER (WHERE violation_code IS NULL) AS BIGINT) AS null_code,"
    " CAST(count(*) FILTER (WHERE boro IS NULL) AS BIGINT) AS null_boro,"
    f" CAST(count(*) FILTER (WHERE boro IS NOT NULL AND boro NOT IN ({_KNOWN})) AS BIGINT) AS unknown_boro,"
    " CAST(count(*) FILTER (WHERE issue_date IS NULL) AS BIGINT) AS null_issue_date,"
    f" CAST(count(*) FILTER (WHERE issue_date > {_LOAD_DAY}) AS BIGINT) AS issue_after_load,"
    f" CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM parking_tickets)) AS BIGINT)"
    " AS repeated_rows FROM parking_tickets"
)
LOAD_LAG_SUMMARY_SQL = (
    "SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, CAST(count(*) AS BIGINT) AS row_count,"
    f" CAST(count(*) FILTER (WHERE {_LOAD_DAY} - issue_date > 30) AS BIGINT) AS late_count,"
    f" CAST(max({_LOAD_DAY} - issue_date) AS INTEGER) AS max_lag_days"
    " FROM parking_tickets WHERE issue_date IS NOT NULL GROUP BY 1"
)
BOROUGH_YEAR_TOTALS_SQL = (
    "SELECT boro, CAST(year(issue_date) AS INTEGER) AS issue_year, CAST(count(*) AS BIGINT) AS ticket_count,"
    f" CAST(count(*) FILTER (WHERE {GEOCODED_SQL}) AS BIGINT) AS geocoded_count FROM parking_tickets GROUP BY 1, 2"
)
