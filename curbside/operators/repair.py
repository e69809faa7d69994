"""Map points with one settled borough, neighbourhood and pair of districts per location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.locations import location_counts
from curbside.schema import GEOCODED_SQL

PLACE = ["latitude", "longitude"]
SETTLED = ["boro", "nta_name", "city_council_district", "community_district"]


def settled_values(counts: DataFrame, columns: list[str]) -> DataFrame:
    """For each location and column, the value on most tickets; the smallest on a tie, null only if there is none.

    ``counts`` are tickets per location and any further values (``violation_count``).
    """
    # One row for each column's value: all columns are then settled in the same two steps.
    values = F.array(*[
        F.struct(F.lit(k).alias("column"), *[F.when(F.lit(c == own), F.col(c)).alias(c) for c in columns])
        for k, own in enumerate(columns)
    ])
    tickets = (
        counts.select(*PLACE, "violation_count", F.explode(values).alias("value")).select(*PLACE, "violation_count", "value.*")
        .where(" OR ".join(f"{c} IS NOT NULL" for c in columns))
        .groupBy(*PLACE, "column", *columns).agg(F.sum("violation_count").alias("tickets"))
    )
    best = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(-F.col("tickets"), F.col(c).alias("value"))))["value"].alias(c)
        for c in columns
    ]
    return tickets.groupBy(*PLACE).agg(*best)


def repaired_map_points(v: DataFrame) -> DataFrame:
    """Geocoded tickets per location and code, with the location's settled values.

    Tickets are counted per group before anything is shuffled, so a location with a
    large share of all tickets sends no more rows than others of as many groups.
    """
    # Dealt by location once, the counts need no further shuffle to be settled and joined.
    counts = location_counts(v).repartition(*PLACE)
    points = counts.groupBy(*PLACE, "violation_code").agg(F.sum("violation_count").alias("violation_count"))
    return points.join(settled_values(counts, SETTLED), PLACE, "left").select(
        *PLACE, "violation_code", *SETTLED, "violation_count"
    )


# Reference SQL, run by the tests in DuckDB.
REPAIRED_MAP_POINTS_SQL = (
    f"WITH g AS (SELECT * FROM parking_tickets WHERE {GEOCODED_SQL}), "
    + ", ".join(
        f"s{k} AS (SELECT latitude, longitude, {c} FROM (SELECT latitude, longitude, {c}, row_number() OVER"
        f" (PARTITION BY latitude, longitude ORDER BY count(*) DESC, {c}) AS place FROM g WHERE {c} IS NOT NULL"
        f" GROUP BY latitude, longitude, {c}) WHERE place = 1)"
        for k, c in enumerate(SETTLED)
    )
    + ", p AS (SELECT latitude, longitude, violation_code, CAST(count(*) AS BIGINT) AS violation_count FROM g GROUP BY ALL)"
    + f" SELECT latitude, longitude, violation_code, {', '.join(SETTLED)}, violation_count FROM p"
    + "".join(f" LEFT JOIN s{k} USING (latitude, longitude)" for k in range(len(SETTLED)))
)
