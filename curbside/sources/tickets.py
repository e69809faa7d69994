"""The ticket fact table: typed scan and the year-partitioned ticket store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.schema import GEOCODED_SQL, TICKET_SCHEMA, VIOLATION_COLUMNS
from curbside.sources import store
from curbside.sources.tables import read_checked


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """All fifteen ticket columns, read against the declared schema."""
    return read_checked(spark, path, TICKET_SCHEMA, "parking_tickets")


def scan_violations(tickets: DataFrame) -> DataFrame:
    """The eight-column violations frame: one row per ticket row, values unchanged."""
    return tickets.select(*VIOLATION_COLUMNS)


def with_issue_year(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("issue_year", F.year("issue_date"))


def ingest_tickets(tickets: DataFrame, store_root: str) -> str:
    """Write every ticket row, repeats included, to a store partitioned by issue year.

    Each run writes a new version of the store and then makes it current, so a
    rerun replaces the previous contents instead of appending to them. Readers
    that filter on ``issue_year`` read only the matching partitions.

    Rows are grouped by year before writing so each task writes few year
    folders, but through a rebalance rather than a plain repartition: a plain
    hash on the year would send a whole year, possibly a third of all rows,
    to one task, while a rebalance lets adaptive execution (on by default)
    split each year into tasks of the advisory size.
    """
    year_grouped = with_issue_year(tickets).hint("rebalance", "issue_year")
    return store.publish(year_grouped, store_root, partition_by=["issue_year"])


def read_ticket_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The current version of a store written by :func:`ingest_tickets`."""
    return store.read_current(spark, store_root)


# Reference SQL of the per-year counts an ingest writes, run by the tests in DuckDB.
INGEST_TICKETS_SQL = (
    "SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, CAST(count(*) AS BIGINT) AS row_count,"
    f" CAST(count(*) FILTER (WHERE {GEOCODED_SQL}) AS BIGINT) AS geocoded_count FROM parking_tickets GROUP BY 1"
)
