"""Ticket counts over time: lasting trends per location and unusual days per district."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.filters import filter_date_range, filter_geocoded
from curbside.operators.locations import count_groups
from curbside.schema import GEOCODED_SQL

# The years that the dashboard covers.
FIRST_YEAR, LAST_YEAR = 2015, 2024
# A day is unusual from this many typical gaps on; a gap counts as at least 1 ticket.
UNUSUAL_GAPS = 5


def _in_years(v: DataFrame, first: int, last: int) -> DataFrame:
    return filter_date_range(filter_geocoded(v), f"{first}-01-01", f"{last}-12-31")


def location_trends(v: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Mann-Kendall test of each location's tickets per year; years without tickets count as 0.

    ``trend_score`` is the number of pairs of years in which the later one has more
    tickets, less those in which it has fewer. ``z_score`` relates it to what chance
    would give, with equal years taken into account: beyond 2 or below -2, a steady
    rise or fall is likely.
    """
    years = range(first_year, last_year + 1)
    yearly = _in_years(v, first_year, last_year).withColumn("year", F.year("issue_date")).groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("ticket_count"), *[F.count_if(F.col("year") == year).alias(f"in_{year}") for year in years]
    )
    series = [F.col(f"in_{year}") for year in years]
    score = sum((F.signum(later - earlier) for earlier, later in combinations(series, 2)), F.lit(0)).cast("int")
    # Summed over its members, a value that occurs t times adds t (t - 1) (2t + 5).
    equal = [sum(((one == other).cast("int") for other in series), F.lit(-1)) for one in series]
    ties = sum((others * (2 * others + 7) for others in equal), F.lit(0))
    n = len(years)
    spread = F.sqrt((F.lit(n * (n - 1) * (2 * n + 5)) - ties) / 18)
    scored = yearly.select("latitude", "longitude", "ticket_count", score.alias("trend_score"), spread.alias("spread"))
    # With equal years throughout, score and spread are both 0.
    z = F.when(F.col("trend_score") == 0, 0.0).otherwise(
        (F.col("trend_score") - F.signum("trend_score")) / F.col("spread")
    )
    return scored.select("latitude", "longitude", "ticket_count", "trend_score", z.alias("z_score"))


def unusual_ticket_days(v: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Days on which a community district got far more or fewer tickets than is usual there on that weekday.

    What is usual is the median of all its days of that weekday, days without
    tickets included, and the typical gap is the median distance from it. Unlike
    averages, neither moves with the unusual days themselves.
    """
    placed = _in_years(v, first_year, last_year).where(F.col("community_district").isNotNull())
    counts = count_groups(placed, ["community_district", "issue_date"], "ticket_count")
    days = F.sequence(F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year, 12, 31)))
    calendar = counts.select("community_district").distinct().select("*", F.explode(days).alias("issue_date"))
    every = calendar.join(counts, ["community_district", "issue_date"], "left").select(
        "community_district", "issue_date", F.coalesce("ticket_count", F.lit(0)).alias("ticket_count"),
        F.dayofweek("issue_date").alias("weekday"),
    )
    # One row per district and weekday, which holds its few hundred days.
    weekdays = every.groupBy("community_district", "weekday").agg(
        F.median("ticket_count").alias("expected_count"), F.collect_list(F.struct("issue_date", "ticket_count")).alias("days")
    )
    gap = F.abs(F.col("day.ticket_count") - F.col("expected_count"))
    apart = weekdays.select("community_district", "weekday", "expected_count", F.explode("days").alias("day")).withColumn("gap", gap)
    typical = apart.groupBy("community_district", "weekday").agg(
        F.median("gap").alias("typical_gap"), F.first("expected_count").alias("expected_count"),
        F.collect_list(F.struct("day", "gap")).alias("days"),
    )
    return (
        typical.select("community_district", "expected_count", "typical_gap", F.explode("days").alias("d"))
        .where(F.col("d.gap") > UNUSUAL_GAPS * F.greatest("typical_gap", F.lit(1.0)))
        .select("community_district", "d.day.issue_date", "d.day.ticket_count", "expected_count", "typical_gap")
    )


# Reference SQL, run by the tests in DuckDB.
_YEARS_SQL = f"{GEOCODED_SQL} AND issue_date BETWEEN DATE '{FIRST_YEAR}-01-01' AND DATE '{LAST_YEAR}-12-31'"
LOCATION_TRENDS_SQL = (
    f"WITH g AS (SELECT latitude, longitude, year(issue_date) AS y, count(*) AS n FROM parking_tickets WHERE {_YEARS_SQL}"
    " GROUP BY ALL), l AS (SELECT latitude, longitude, sum(n) AS total FROM g GROUP BY ALL),"
    f" s AS (SELECT l.latitude, l.longitude, y.y, coalesce(g.n, 0) AS n FROM l CROSS JOIN range({FIRST_YEAR},"
    f" {LAST_YEAR + 1}) AS y(y) LEFT JOIN g ON g.latitude = l.latitude AND g.longitude = l.longitude AND g.y = y.y),"
    " k AS (SELECT a.latitude, a.longitude, sum(sign(b.n - a.n)) AS s FROM s a JOIN s b ON a.latitude = b.latitude"
    " AND a.longitude = b.longitude AND a.y < b.y GROUP BY ALL),"
    " t AS (SELECT latitude, longitude, sum(c * (c - 1) * (2 * c + 5)) AS t FROM (SELECT latitude, longitude, n,"
    " count(*) AS c FROM s GROUP BY ALL) GROUP BY ALL)"
    " SELECT latitude, longitude, CAST(total AS BIGINT) AS ticket_count, CAST(s AS INTEGER) AS trend_score,"
    " CASE WHEN s = 0 THEN 0.0::DOUBLE ELSE (s - sign(s)) / sqrt((2250 - t) / 18) END AS z_score"
    " FROM l JOIN k USING (latitude, longitude) JOIN t USING (latitude, longitude)"
)
UNUSUAL_TICKET_DAYS_SQL = (
    "WITH g AS (SELECT community_district AS c, issue_date AS d, count(*) AS n FROM parking_tickets"
    f" WHERE {_YEARS_SQL} AND community_district IS NOT NULL GROUP BY ALL),"
    f" s AS (SELECT c.c, CAST(r.d AS DATE) AS d, coalesce(g.n, 0) AS n FROM (SELECT DISTINCT c FROM g) c CROSS JOIN range(DATE"
    f" '{FIRST_YEAR}-01-01', DATE '{LAST_YEAR + 1}-01-01', INTERVAL 1 DAY) AS r(d) LEFT JOIN g ON g.c = c.c AND g.d = r.d),"
    " m AS (SELECT *, median(n) OVER (PARTITION BY c, dayofweek(d)) AS e FROM s),"
    " w AS (SELECT *, median(abs(n - e)) OVER (PARTITION BY c, dayofweek(d)) AS t FROM m)"
    " SELECT c AS community_district, d AS issue_date, CAST(n AS BIGINT) AS ticket_count, CAST(e AS DOUBLE) AS"
    f" expected_count, CAST(t AS DOUBLE) AS typical_gap FROM w WHERE abs(n - e) > {UNUSUAL_GAPS} * greatest(t, 1)"
)
