"""Map layers: shown columns, colour scale, hover text and the meter overlay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.color import scale_position, units_color_sql, with_scale_color
from curbside.functions.text import display_text, tooltip
from curbside.operators.locations import count_groups, key_order
from curbside.operators.meters import METER_CELLS_CTE, METER_POINTS_CTE, meter_tooltip
from curbside.schema import (
    COLOR_SCALE_UNITS,
    FLAGSHIP_SQL,
    GEOCODED_SQL,
    KEYS_ORDER_SQL,
    KEYS_SQL,
    LOCATION_COUNTS_CTE,
    LOCATION_KEYS,
    METER_COLOR,
    POINT_TOOLTIP_FIELDS,
    SHOWN_KEYS,
)


def project_map_points(counts: DataFrame) -> DataFrame:
    """The seven columns a map point shows; the borough is dropped and rows are not merged."""
    return counts.select(*SHOWN_KEYS, "violation_count")


def count_extent(counts: DataFrame) -> DataFrame:
    """One row: least and greatest count, the colour scale's domain; nulls when empty."""
    return counts.agg(
        F.min("violation_count").cast("long").alias("min_count"),
        F.max("violation_count").cast("long").alias("max_count"),
    )


def _with_extent(counts: DataFrame) -> DataFrame:
    """Add ``_lo`` and ``_hi``, the least and greatest count over all rows.

    The extent is one scalar subquery, computed once and used as a constant,
    not a join; its input shuffle is the same as the counts' own, so Spark
    reuses it instead of aggregating the tickets twice.
    """
    extent = counts.agg(F.struct(F.min("violation_count").alias("lo"), F.max("violation_count").alias("hi")))
    staged = counts.withColumn("_extent", extent.scalar())
    return staged.withColumn("_lo", F.col("_extent.lo")).withColumn("_hi", F.col("_extent.hi")).drop("_extent")


def count_position(counts: DataFrame) -> DataFrame:
    """Each count scaled to [0, 1] over the range of counts; 0.5 when all are equal."""
    ranged = _with_extent(counts)
    position = scale_position(F.col("violation_count"), F.col("_lo"), F.col("_hi"))
    return ranged.withColumn("position", position).drop("_lo", "_hi")


def count_color(counts: DataFrame) -> DataFrame:
    """Each count's colour on the green-white-red scale over the range of counts."""
    ranged = _with_extent(counts)
    return with_scale_color(ranged, F.col("violation_count"), F.col("_lo"), F.col("_hi")).drop("_lo", "_hi")


def point_tooltip(points: DataFrame) -> DataFrame:
    """Hover text of a ticket point from its seven shown values; null prints as empty."""
    types = dict(points.dtypes)
    items = [(label, display_text(F.col(name), types[name])) for label, name in POINT_TOOLTIP_FIELDS]
    return points.withColumn("tooltip", tooltip(items))


def colored_map_points(counts: DataFrame) -> DataFrame:
    """The ticket layer: shown columns, colour and hover text, in draw order.

    The colour scale spans the counts given, so pass the filtered counts for a
    filtered map. The busiest points come last so they are drawn on top.
    """
    colored = point_tooltip(count_color(counts))
    ordered = colored.orderBy(F.col("violation_count").asc(), *key_order())
    return ordered.select(*SHOWN_KEYS, "violation_count", "color", "tooltip")


def yearly_map_frames(v: DataFrame) -> DataFrame:
    """One coloured map frame per issue year, each on its own colour scale.

    The per-year extents hold one row per year (at most 10,000 possible
    calendar years), so they are broadcast to the groups.
    """
    geocoded = v.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    dated = geocoded.where(F.col("issue_date").isNotNull()).withColumn("issue_year", F.year("issue_date"))
    counts = count_groups(dated, ["issue_year", *LOCATION_KEYS])
    extents = counts.groupBy("issue_year").agg(
        F.min("violation_count").alias("_lo"), F.max("violation_count").alias("_hi")
    )
    framed = counts.join(F.broadcast(extents), "issue_year")
    colored = with_scale_color(framed, F.col("violation_count"), F.col("_lo"), F.col("_hi"))
    return colored.select("issue_year", *LOCATION_KEYS, "violation_count", "color")


def stack_layers(points: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Ticket points under ``layer='violations'``, and each further layer under its name.

    Columns a layer lacks are null.
    """
    stacked = points.withColumn("layer", F.lit("violations"))
    for name, rows in others.items():
        stacked = stacked.unionByName(rows.withColumn("layer", F.lit(name)), allowMissingColumns=True)
    return stacked


def overlay_layers(points: DataFrame, meters: DataFrame | None, include_meters) -> DataFrame:
    """Stack the meter layer under ``layer='meters'`` when the flag is exactly ``true``.

    Ticket filters never apply to meters; columns a layer lacks are null.
    """
    return stack_layers(points, {} if include_meters != "true" or meters is None else {"meters": meters})


def map_layer(counts: DataFrame, meters: DataFrame | None, include_meters) -> DataFrame:
    """Everything the map draws: coloured ticket points, then black meter points."""
    tickets = point_tooltip(count_color(counts)).select(*SHOWN_KEYS, "violation_count", "color", "tooltip")
    meter_rows = None
    if meters is not None:
        meter_rows = meter_tooltip(meters).select(
            "latitude", "longitude", "tooltip", F.lit(METER_COLOR).alias("color"), "page_id", "position"
        )
    return overlay_layers(tickets, meter_rows, include_meters)


# Reference SQL of the map-layer queries, run by the tests in DuckDB.
_SHOWN_SQL = ", ".join(SHOWN_KEYS)
_UNITS = (
    f"CASE WHEN hi = lo THEN {COLOR_SCALE_UNITS} ELSE (violation_count - lo) * {COLOR_SCALE_UNITS} END AS num,"
    " CASE WHEN hi = lo THEN 2 ELSE hi - lo END AS den"
)
_EXTENT = "e AS (SELECT min(violation_count) AS lo, max(violation_count) AS hi FROM l)"
_TOOLTIP_SQL = " || ".join(
    f"'<b>{label}</b>: ' || coalesce(CAST({name} AS VARCHAR), '') || '<br>'" for label, name in POINT_TOOLTIP_FIELDS
)
PROJECT_MAP_POINTS_SQL = f"WITH {LOCATION_COUNTS_CTE} SELECT {_SHOWN_SQL}, violation_count FROM l"
COUNT_EXTENT_SQL = (
    f"WITH {LOCATION_COUNTS_CTE} SELECT CAST(min(violation_count) AS BIGINT) AS min_count,"
    " CAST(max(violation_count) AS BIGINT) AS max_count FROM l"
)
COUNT_POSITION_SQL = (
    f"WITH {LOCATION_COUNTS_CTE}, {_EXTENT} SELECT l.*, CASE WHEN hi = lo THEN 0.5"
    " ELSE (violation_count - lo) / (hi - lo) END AS position FROM l, e"
)
COUNT_COLOR_SQL = (
    f"WITH {LOCATION_COUNTS_CTE}, {_EXTENT}, u AS (SELECT l.*, {_UNITS} FROM l, e)"
    f" SELECT {KEYS_SQL}, violation_count, {units_color_sql('num', 'den')} AS color FROM u"
)
POINT_TOOLTIP_SQL = f"WITH {LOCATION_COUNTS_CTE} SELECT {_SHOWN_SQL}, violation_count, {_TOOLTIP_SQL} AS tooltip FROM l"
COLORED_MAP_POINTS_SQL = (
    f"WITH l AS (SELECT {KEYS_SQL}, CAST(count(*) AS BIGINT) AS violation_count FROM parking_tickets"
    f" WHERE {FLAGSHIP_SQL} GROUP BY {KEYS_SQL}), {_EXTENT}, u AS (SELECT l.*, {_UNITS} FROM l, e)"
    f" SELECT {_SHOWN_SQL}, violation_count, {units_color_sql('num', 'den')} AS color, {_TOOLTIP_SQL} AS tooltip"
    f" FROM u ORDER BY violation_count, {KEYS_ORDER_SQL}"
)
YEARLY_MAP_FRAMES_SQL = (
    f"WITH l AS (SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, {KEYS_SQL},"
    f" CAST(count(*) AS BIGINT) AS violation_count FROM parking_tickets WHERE {GEOCODED_SQL}"
    f" AND issue_date IS NOT NULL GROUP BY ALL), e AS (SELECT issue_year, min(violation_count) AS lo,"
    f" max(violation_count) AS hi FROM l GROUP BY issue_year), u AS (SELECT l.*, {_UNITS} FROM l JOIN e USING (issue_year))"
    f" SELECT issue_year, {KEYS_SQL}, violation_count, {units_color_sql('num', 'den')} AS color FROM u"
)
OVERLAY_LAYERS_SQL = (
    f"WITH {LOCATION_COUNTS_CTE}, {METER_POINTS_CTE}"
    f" SELECT 'violations' AS layer, {_SHOWN_SQL}, violation_count FROM l UNION ALL"
    " SELECT 'meters', latitude, longitude, NULL, NULL, NULL, NULL, NULL FROM mp"
)


def _cell(df: DataFrame, cells_per_degree: int) -> DataFrame:
    # In decimals, since 40.55 * 100 falls just short of 4055 in doubles.
    return df.select(*[
        F.floor(F.col(c).try_cast("decimal(20,12)") * F.lit(cells_per_degree)).cast("long").alias(name)
        for c, name in (("latitude", "cell_y"), ("longitude", "cell_x"))
    ])


def meter_ticket_cells(v: DataFrame, meters: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Geocoded tickets and meters per grid cell of ``1 / cells_per_degree`` degrees.

    Both sides are counted per cell first (aggregations that combine per
    task), and only the per-cell counts are joined, on the cell key: cells
    with tickets and no meters show where tickets cluster away from meters.
    ``south`` and ``west`` are the cell's lower edges.
    """
    tickets = _cell(v.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()), cells_per_degree)
    ticket_cells = tickets.groupBy("cell_y", "cell_x").agg(F.count(F.lit(1)).alias("ticket_count"))
    meter_cells = _cell(meters, cells_per_degree).groupBy("cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("meter_count")
    )
    joined = ticket_cells.join(meter_cells, ["cell_y", "cell_x"], "full_outer")
    return joined.select(
        (F.col("cell_y") / F.lit(cells_per_degree)).alias("south"),
        (F.col("cell_x") / F.lit(cells_per_degree)).alias("west"),
        F.coalesce("ticket_count", F.lit(0)).alias("ticket_count"),
        F.coalesce("meter_count", F.lit(0)).alias("meter_count"),
    )


METER_TICKET_CELLS_SQL = (
    f"WITH {METER_CELLS_CTE}, t AS (SELECT floor(CAST(latitude AS DECIMAL(20,12)) * 100) AS cy, floor(CAST(longitude AS DECIMAL(20,12)) * 100) AS cx,"
    f" count(*) AS n FROM parking_tickets WHERE {GEOCODED_SQL} GROUP BY 1, 2),"
    " mcell AS (SELECT floor(CAST(latitude AS DECIMAL(20,12)) * 100) AS cy, floor(CAST(longitude AS DECIMAL(20,12)) * 100) AS cx, count(*) AS n FROM mp GROUP BY 1, 2)"
    " SELECT coalesce(t.cy, mcell.cy) / 100 AS south, coalesce(t.cx, mcell.cx) / 100 AS west,"
    " CAST(coalesce(t.n, 0) AS BIGINT) AS ticket_count, CAST(coalesce(mcell.n, 0) AS BIGINT) AS meter_count"
    " FROM t FULL OUTER JOIN mcell ON t.cy = mcell.cy AND t.cx = mcell.cx"
)
