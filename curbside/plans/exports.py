"""User-facing exports and the current-ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.quality import latest_ticket_versions
from curbside.schema import FLAGSHIP_SQL, TICKET_COLUMNS, TICKET_SCHEMA
from curbside.sources import store

# CSV settings that let any text round-trip: RFC 4180 quote doubling, no
# trimming of leading or trailing spaces, multi-line values, UTF-8, and
# timestamps with microseconds and an explicit offset.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(tickets: DataFrame, out_dir: str) -> None:
    """Write tickets as a CSV folder with a header line."""
    tickets.select(*TICKET_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(out_dir)


# Nulls are written as empty unquoted fields and empty text as a quoted "".
# When reading, a null marker that never occurs in text keeps the two apart:
# an unquoted empty field reads as the marker, which becomes null, while a
# quoted empty field stays empty text.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_exported_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read an exported CSV folder back with the ticket schema."""
    return spark.read.schema(TICKET_SCHEMA).options(**CSV_READ_OPTIONS).csv(out_dir)


def write_current_tickets(tickets: DataFrame, store_root: str) -> str:
    """Write the one-row-per-ticket-number table, sorted by number within each file.

    The choice of the current version already hash-partitions the rows by
    ticket number, so the table is written without another shuffle; sorted
    files let a lookup of one number skip row groups by their statistics.
    """
    current = latest_ticket_versions(tickets)
    return store.publish(current.sortWithinPartitions("summons_number"), store_root)


# Reference SQL of the flagship export, run by the tests in DuckDB.
EXPORT_FILTERED_TICKETS_SQL = f"SELECT {', '.join(TICKET_COLUMNS)} FROM parking_tickets WHERE {FLAGSHIP_SQL}"
