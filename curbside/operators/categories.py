"""Codes and boroughs: option lists, definitions, labels, aliases and shares.

Definitions and aliases are dimension tables. They are joined only after the
ticket side has been aggregated to one row per code, so a join never sees
ticket rows. Spark picks a broadcast join from their measured size and falls
back to a shuffle join when they are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.locations import count_groups
from curbside.schema import (
    BOROUGH_NAMES,
    COUNT_LABEL_FALLBACK,
    FIRST_DEFINITION_CTE,
    GEOCODED_SQL,
    LOCATION_COUNTS_CTE,
    OPTION_LABEL_FALLBACK,
)


def distinct_codes(v: DataFrame) -> DataFrame:
    """Distinct codes of the unfiltered table, null included, compared byte for byte."""
    return v.select("violation_code").distinct()


def distinct_boroughs(v: DataFrame) -> DataFrame:
    """Distinct borough values of the unfiltered table, null included."""
    return v.select("boro").distinct()


def numbered_options(values: DataFrame, column: str) -> DataFrame:
    """Non-null distinct values in byte order, with a 1-based ``option_order``.

    The input holds one row per distinct value (a code or borough vocabulary),
    so numbering it in one sorted window is cheap.
    """
    order = Window.orderBy(F.col(column).asc())
    return values.where(F.col(column).isNotNull()).select(
        F.row_number().over(order).cast("long").alias("option_order"), column
    )


def code_options(v: DataFrame) -> DataFrame:
    """The filter panel's sorted code list: ``10`` precedes ``4``; nulls are left out."""
    return numbered_options(distinct_codes(v), "violation_code")


def borough_options(v: DataFrame) -> DataFrame:
    """Sorted borough abbreviations found in the data; upper case before lower case."""
    return numbered_options(distinct_boroughs(v), "boro")


def borough_name(boro_col: str = "boro"):
    """Full borough name for a known abbreviation; other values pass through unchanged."""
    names = F.create_map(*[F.lit(x) for pair in BOROUGH_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, F.col(boro_col)), F.col(boro_col))


def decode_boroughs(boroughs: DataFrame) -> DataFrame:
    """Attach ``borough_name`` to each borough value; null stays null."""
    return boroughs.withColumn("borough_name", borough_name())


def borough_option_labels(v: DataFrame) -> DataFrame:
    """Borough options in order, each with its full name."""
    return decode_boroughs(borough_options(v))


def first_definition(definitions: DataFrame) -> DataFrame:
    """One record per code: the one earliest in the feed, even when its definition is null.

    ``min`` over ``(source_order, definition)`` picks that record in one
    aggregation that combines partially before the shuffle, instead of a
    window that would sort each code's records in one task.
    """
    first = (
        definitions.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.min(F.struct("source_order", "definition")).alias("first"))
    )
    return first.select("code", "first.definition", "first.source_order")


def _definitions_by_code(definitions: DataFrame) -> DataFrame:
    return first_definition(definitions).select(
        F.col("code").alias("_code"), F.col("definition").alias("_definition")
    )


def label_codes(codes: DataFrame, definitions: DataFrame, fallback) -> DataFrame:
    """Add ``label``: the code's first definition, else the fallback for that code."""
    joined = codes.join(
        _definitions_by_code(definitions), F.col("violation_code") == F.col("_code"), "left"
    )
    return joined.withColumn("label", F.coalesce(F.col("_definition"), fallback)).drop("_code", "_definition")


def count_fallback():
    before, after = COUNT_LABEL_FALLBACK.split("{code}")
    return F.concat(F.lit(before), F.col("violation_code"), F.lit(after))


def code_group_counts(counts: DataFrame) -> DataFrame:
    """Location groups per non-null code: a group of many tickets weighs as much as one."""
    return count_groups(counts.where(F.col("violation_code").isNotNull()), ["violation_code"], "group_count")


def describe_code_counts(counts: DataFrame, definitions: DataFrame) -> DataFrame:
    """Each code's group count with its label, or ``Description for code X not available.``"""
    labelled = label_codes(code_group_counts(counts), definitions, count_fallback())
    return labelled.select("violation_code", "label", "group_count")


def describe_code_options(v: DataFrame, definitions: DataFrame) -> DataFrame:
    """Every non-null code in the table with its label, or ``Description not available.``"""
    codes = distinct_codes(v).where(F.col("violation_code").isNotNull())
    return label_codes(codes, definitions, F.lit(OPTION_LABEL_FALLBACK)).select("violation_code", "label")


def shares_by_label(labelled: DataFrame, weight: str) -> DataFrame:
    """Sum ``weight`` per label and divide by the overall sum.

    Codes that share a label merge into one slice. The overall sum is a scalar
    subquery, computed once and used as a constant, not a join.
    """
    slices = labelled.groupBy("label").agg(F.sum(weight).cast("long").alias(weight))
    whole = slices.agg(F.sum(weight)).scalar()
    return slices.withColumn("share", F.try_divide(F.col(weight).cast("double"), whole.cast("double")))


def code_shares(counts: DataFrame, definitions: DataFrame) -> DataFrame:
    """The pie chart's slices: location groups per label and their share."""
    return shares_by_label(describe_code_counts(counts, definitions), "group_count").select(
        "label", "group_count", "share"
    )


def code_ticket_shares(v: DataFrame, definitions: DataFrame) -> DataFrame:
    """Labels weighted by geocoded tickets rather than by location groups."""
    coded = v.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("violation_code").isNotNull()
    )
    per_code = count_groups(coded, ["violation_code"], "ticket_count")
    labelled = label_codes(per_code, definitions, count_fallback())
    return shares_by_label(labelled, "ticket_count").select("label", "ticket_count", "share")


def code_aliases(v: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per alias label of each code in the filter panel.

    A code without a match, or with a null or empty alias list, keeps one row
    whose alias is null.
    """
    codes = distinct_codes(v).where(F.col("violation_code").isNotNull())
    matched = codes.join(
        labels.select(F.col("code").alias("_code"), "aliases"), F.col("violation_code") == F.col("_code"), "left"
    )
    return matched.select("violation_code", F.explode_outer("aliases").alias("alias"))


def definition_conflicts(definitions: DataFrame) -> DataFrame:
    """Codes with two or more feed records, and the definition the dashboard uses."""
    coded = definitions.where(F.col("code").isNotNull())
    stats = coded.groupBy("code").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("definition").alias("distinct_definitions"),
        F.min(F.struct("source_order", "definition")).alias("first"),
    )
    return stats.where(F.col("record_count") >= 2).select(
        "code", "record_count", "distinct_definitions", F.col("first.definition").alias("chosen_definition")
    )


def unknown_codes(v: DataFrame, definitions: DataFrame) -> DataFrame:
    """Ticket codes that match no feed record byte for byte, with their ticket counts."""
    per_code = count_groups(v.where(F.col("violation_code").isNotNull()), ["violation_code"], "ticket_count")
    known = definitions.where(F.col("code").isNotNull()).select(F.col("code").alias("violation_code")).distinct()
    return per_code.join(known, "violation_code", "left_anti")


# Reference SQL of the code and borough queries, run by the tests in DuckDB.
_BOROUGH_CASE = (
    "CASE boro " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in BOROUGH_NAMES.items()) + " ELSE boro END"
)
_COUNT_LABEL = "coalesce(d.definition, 'Description for code ' || c.violation_code || ' not available.')"
DISTINCT_CODES_SQL = "SELECT DISTINCT violation_code FROM parking_tickets"
DISTINCT_BOROUGHS_SQL = "SELECT DISTINCT boro FROM parking_tickets"
CODE_OPTIONS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY violation_code) AS BIGINT) AS option_order, violation_code"
    " FROM (SELECT DISTINCT violation_code FROM parking_tickets WHERE violation_code IS NOT NULL)"
)
BOROUGH_OPTIONS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY boro) AS BIGINT) AS option_order, boro"
    " FROM (SELECT DISTINCT boro FROM parking_tickets WHERE boro IS NOT NULL)"
)
BOROUGH_OPTION_LABELS_SQL = f"SELECT option_order, boro, {_BOROUGH_CASE} AS borough_name FROM ({BOROUGH_OPTIONS_SQL})"
DECODE_BOROUGHS_SQL = f"SELECT boro, {_BOROUGH_CASE} AS borough_name FROM (SELECT DISTINCT boro FROM parking_tickets)"
FIRST_DEFINITION_SQL = f"WITH {FIRST_DEFINITION_CTE} SELECT * FROM d"
_GROUP_COUNTS = (
    "SELECT violation_code, CAST(count(*) AS BIGINT) AS group_count FROM l"
    " WHERE violation_code IS NOT NULL GROUP BY violation_code"
)
CODE_GROUP_COUNTS_SQL = f"WITH {LOCATION_COUNTS_CTE} {_GROUP_COUNTS}"
DESCRIBE_CODE_COUNTS_SQL = (
    f"WITH {LOCATION_COUNTS_CTE}, {FIRST_DEFINITION_CTE}, c AS ({_GROUP_COUNTS})"
    f" SELECT c.violation_code, {_COUNT_LABEL} AS label, c.group_count FROM c LEFT JOIN d ON c.violation_code = d.code"
)
DESCRIBE_CODE_OPTIONS_SQL = (
    f"WITH {FIRST_DEFINITION_CTE}, c AS (SELECT DISTINCT violation_code FROM parking_tickets"
    " WHERE violation_code IS NOT NULL) SELECT c.violation_code,"
    " coalesce(d.definition, 'Description not available.') AS label FROM c LEFT JOIN d ON c.violation_code = d.code"
)
CODE_SHARES_SQL = (
    f"WITH {LOCATION_COUNTS_CTE}, {FIRST_DEFINITION_CTE}, c AS ({_GROUP_COUNTS}),"
    f" s AS (SELECT {_COUNT_LABEL} AS label, CAST(sum(c.group_count) AS BIGINT) AS group_count"
    " FROM c LEFT JOIN d ON c.violation_code = d.code GROUP BY 1)"
    " SELECT label, group_count, group_count / (SELECT sum(group_count) FROM s) AS share FROM s"
)
CODE_TICKET_SHARES_SQL = (
    f"WITH {FIRST_DEFINITION_CTE}, c AS (SELECT violation_code, count(*) AS ticket_count FROM parking_tickets"
    f" WHERE {GEOCODED_SQL} AND violation_code IS NOT NULL GROUP BY 1),"
    f" s AS (SELECT {_COUNT_LABEL} AS label, CAST(sum(c.ticket_count) AS BIGINT) AS ticket_count"
    " FROM c LEFT JOIN d ON c.violation_code = d.code GROUP BY 1)"
    " SELECT label, ticket_count, ticket_count / (SELECT sum(ticket_count) FROM s) AS share FROM s"
)
CODE_ALIASES_SQL = (
    "SELECT c.violation_code, unnest(CASE WHEN len(k.aliases) > 0 THEN k.aliases ELSE [NULL] END) AS alias"
    " FROM (SELECT DISTINCT violation_code FROM parking_tickets WHERE violation_code IS NOT NULL) c"
    " LEFT JOIN code_labels k ON c.violation_code = k.code"
)
DEFINITION_CONFLICTS_SQL = (
    f"WITH {FIRST_DEFINITION_CTE} SELECT f.code, CAST(count(*) AS BIGINT) AS record_count,"
    " CAST(count(DISTINCT f.definition) AS BIGINT) AS distinct_definitions, any_value(d.definition) AS chosen_definition"
    " FROM code_feed f JOIN d ON f.code = d.code GROUP BY f.code HAVING count(*) >= 2"
)
UNKNOWN_CODES_SQL = (
    "SELECT violation_code, CAST(count(*) AS BIGINT) AS ticket_count FROM parking_tickets"
    " WHERE violation_code IS NOT NULL AND violation_code NOT IN"
    " (SELECT code FROM code_feed WHERE code IS NOT NULL) GROUP BY 1"
)
