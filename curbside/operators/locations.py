"""Ticket counts per map location, totals, numbering and draw order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.dates import clock_hour
from curbside.operators.filters import Filters, filter_combined, filter_geocoded
from curbside.schema import (
    FLAGSHIP_SQL,
    GEOCODED_SQL,
    KEYS_ORDER_SQL,
    KEYS_SQL,
    LOCATION_COUNTS_CTE,
    LOCATION_KEYS,
)


def key_order(keys: list[str] = LOCATION_KEYS) -> list[Column]:
    """Ascending order on the given keys, nulls first, strings in byte order."""
    return [F.col(k).asc_nulls_first() for k in keys]


def count_groups(v: DataFrame, keys: list[str], name: str = "violation_count") -> DataFrame:
    """Rows per distinct key tuple; a null key value forms its own group.

    The aggregation is partial before the shuffle, so a location holding a
    large share of all rows sends one row per map task, not all its rows.
    """
    return v.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def location_counts(v: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Tickets per latitude, longitude, code, borough, neighbourhood and districts.

    Only geocoded rows count, after the request's filters when given.
    """
    kept = filter_geocoded(v) if filters is None else filter_combined(v, filters)
    return count_groups(kept, LOCATION_KEYS)


def location_counts_by_year(v: DataFrame) -> DataFrame:
    """Location counts split by calendar year of issue; null dates form their own year."""
    with_year = filter_geocoded(v).withColumn("issue_year", F.year("issue_date"))
    return count_groups(with_year, ["issue_year", *LOCATION_KEYS])


def location_year_change(v: DataFrame) -> DataFrame:
    """Each location group's tickets in an issue year beside the previous calendar year.

    ``previous_count`` is 0 when the group had no tickets the year before, and
    ``change`` is the difference. Tickets are counted once; each count then looks
    back at its group's last year with tickets, which counts if it is the year before.
    """
    yearly = location_counts_by_year(v).where(F.col("issue_year").isNotNull())
    years = Window.partitionBy(*LOCATION_KEYS).orderBy("issue_year")
    follows = F.lag("issue_year").over(years) == F.col("issue_year") - 1
    previous = F.when(follows, F.lag("violation_count").over(years)).otherwise(F.lit(0)).cast("long")
    return yearly.select("issue_year", *LOCATION_KEYS, "violation_count", previous.alias("previous_count")).withColumn(
        "change", F.col("violation_count") - F.col("previous_count")
    )


def hourly_ticket_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per hour of day of the violation time, with and without coordinates.

    Times that are missing or malformed form one group with a null hour, so
    the counts still add up to every ticket.
    """
    geocoded = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        tickets.withColumn("issue_hour", clock_hour(F.col("violation_time")).cast("int"))
        .groupBy("issue_hour")
        .agg(F.count(F.lit(1)).alias("ticket_count"), F.count(F.when(geocoded, True)).alias("geocoded_count"))
    )


def total_records(v: DataFrame, filters: Filters | None = None) -> DataFrame:
    """One row: tickets that pass the filter, coordinates required; 0 when none."""
    kept = filter_geocoded(v) if filters is None else filter_combined(v, filters)
    return kept.agg(F.count(F.lit(1)).alias("total_records"))


def total_from_counts(counts: DataFrame) -> DataFrame:
    """The same total, summed from location counts that are already computed."""
    return counts.agg(F.coalesce(F.sum("violation_count"), F.lit(0)).cast("long").alias("total_records"))


def draw_order(counts: DataFrame) -> DataFrame:
    """Sort by count ascending so the busiest points are drawn last; ties on the keys."""
    return counts.orderBy(F.col("violation_count").asc(), *key_order())


def number_locations(counts: DataFrame, band_scale: int = 1000) -> DataFrame:
    """Add ``row_num``, the 1-based position in latitude, longitude, ... key order.

    A single global window would pull every group into one task. Instead the
    groups are cut into latitude bands, ``floor(latitude * band_scale)``,
    which follow the sort order: each band is numbered in its own task, and a
    running sum of band sizes gives each band its offset. Latitudes outside
    [-90, 90] (typos) go to one band below or above, and NaN to the last, so
    the order is kept and there are at most ``180 * band_scale + 3`` bands:
    the offsets table has a fixed bound and is broadcast. A location of many
    groups stays within one band, so ``band_scale`` bounds the work per task
    by the groups of one latitude strip.
    """
    lat = F.col("latitude")
    lowest, highest = -90 * band_scale - 1, 90 * band_scale + 1
    band = (
        F.when(F.isnan(lat), F.lit(highest + 1))
        .when(lat < F.lit(-90.0), F.lit(lowest))
        .when(lat > F.lit(90.0), F.lit(highest))
        .otherwise(F.floor(lat * F.lit(band_scale)))
        .cast("long")
    )
    # Latitude is never null here; saying so keeps Spark from inferring a
    # null filter on one branch only, so both branches share one shuffle.
    band = F.coalesce(band, F.lit(highest + 1).cast("long"))
    banded = counts.withColumn("_band", band)
    sizes = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_band", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_band").orderBy(*key_order())
    numbered = banded.withColumn("_within", F.row_number().over(within)).join(F.broadcast(offsets), "_band")
    return numbered.select(
        (F.col("_offset") + F.col("_within")).cast("long").alias("row_num"),
        *LOCATION_KEYS,
        "violation_count",
    )


def top_locations(v: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` exact (latitude, longitude) pairs with the most geocoded tickets.

    Ties rank by latitude, then longitude. The per-pair counts are aggregated
    partially before the shuffle, and only ``n`` rows per task reach the final
    top-n merge.
    """
    pairs = count_groups(filter_geocoded(v), ["latitude", "longitude"], "ticket_count")
    ranked = pairs.orderBy(F.col("ticket_count").desc(), F.col("latitude").asc(), F.col("longitude").asc()).limit(n)
    order = Window.orderBy(F.col("ticket_count").desc(), F.col("latitude").asc(), F.col("longitude").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "latitude", "longitude", "ticket_count"
    )


# Reference SQL of the location queries, run by the tests in DuckDB.
LOCATION_COUNTS_SQL = f"WITH {LOCATION_COUNTS_CTE} SELECT * FROM l"
FLAGSHIP_LOCATION_COUNTS_SQL = (
    f"SELECT {KEYS_SQL}, CAST(count(*) AS BIGINT) AS violation_count FROM parking_tickets"
    f" WHERE {FLAGSHIP_SQL} GROUP BY {KEYS_SQL} ORDER BY violation_count, {KEYS_ORDER_SQL}"
)
TOTAL_RECORDS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_records FROM parking_tickets WHERE {FLAGSHIP_SQL}"
DRAW_ORDER_SQL = f"WITH {LOCATION_COUNTS_CTE} SELECT * FROM l ORDER BY violation_count, {KEYS_ORDER_SQL}"
NUMBER_LOCATIONS_SQL = (
    f"WITH {LOCATION_COUNTS_CTE} SELECT CAST(row_number() OVER (ORDER BY {KEYS_ORDER_SQL}) AS BIGINT)"
    f" AS row_num, * FROM l"
)
LOCATION_COUNTS_BY_YEAR_SQL = (
    f"SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, {KEYS_SQL},"
    f" CAST(count(*) AS BIGINT) AS violation_count FROM parking_tickets WHERE {GEOCODED_SQL}"
    f" GROUP BY ALL"
)
TOP_LOCATIONS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, latitude, longitude) AS INTEGER) AS rank,"
    " latitude, longitude, ticket_count FROM (SELECT latitude, longitude, CAST(count(*) AS BIGINT)"
    f" AS ticket_count FROM parking_tickets WHERE {GEOCODED_SQL} GROUP BY ALL)"
    " ORDER BY rank LIMIT 100"
)
HOURLY_TICKET_COUNTS_SQL = (
    "SELECT CAST(CASE WHEN regexp_full_match(violation_time, '[0-9]{4}[AP]')"
    " AND CAST(substr(violation_time, 1, 2) AS INTEGER) <= 12 AND CAST(substr(violation_time, 3, 2) AS INTEGER) <= 59"
    " THEN CAST(substr(violation_time, 1, 2) AS INTEGER) % 12"
    " + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END END AS INTEGER) AS issue_hour,"
    " CAST(count(*) AS BIGINT) AS ticket_count,"
    f" CAST(count(*) FILTER (WHERE {GEOCODED_SQL}) AS BIGINT) AS geocoded_count FROM parking_tickets GROUP BY 1"
)
LOCATION_YEAR_CHANGE_SQL = (
    f"WITH y AS (SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, {KEYS_SQL},"
    f" CAST(count(*) AS BIGINT) AS violation_count FROM parking_tickets WHERE {GEOCODED_SQL}"
    " AND issue_date IS NOT NULL GROUP BY ALL)"
    f" SELECT a.issue_year, {', '.join('a.' + k for k in LOCATION_KEYS)}, a.violation_count,"
    " CAST(coalesce(b.violation_count, 0) AS BIGINT) AS previous_count,"
    " CAST(a.violation_count - coalesce(b.violation_count, 0) AS BIGINT) AS change"
    " FROM y a LEFT JOIN y b ON a.issue_year = b.issue_year + 1 AND "
    + " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in LOCATION_KEYS)
)
