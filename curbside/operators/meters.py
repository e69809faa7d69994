"""The meter layer: record cap, coordinate parsing, cleaning and counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.coords import is_coordinate_text, is_present, parse_coordinate
from curbside.functions.text import two_decimals, tooltip
from curbside.schema import METER_RECORD_CAP
from curbside.sources.meters import METER_RECORDS_CTE, explode_records, parse_pages


def meters_limit(pages: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` meter records in page, then array, order; before any cleaning.

    Every page that contributes holds at least one record, so the first ``n``
    records lie within the first ``n`` non-empty pages. Only those pages (one
    small row each) are ranked; a running sum over them gives how many records
    each may contribute, and only their bodies are exploded. The work on the
    ranking step is bounded by ``n``, not by the number of pages.
    Without ``n`` all records stay.
    """
    parsed = parse_pages(pages)
    if n is None:
        return explode_records(parsed)
    sizes = parsed.where("valid").select("page_id", F.size("records").alias("_records")).where("_records > 0")
    first_pages = sizes.orderBy("page_id").limit(n)
    before = Window.orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        first_pages.withColumn("_before", F.coalesce(F.sum("_records").over(before), F.lit(0)))
        .where(F.col("_before") < F.lit(n))
        .select("page_id", (F.lit(n) - F.col("_before")).alias("_take"))
    )
    # The quota has at most n rows, so it is always safe to broadcast. Pages
    # are joined to it before parsing, so only the chosen bodies parse again.
    chosen = parse_pages(pages.join(F.broadcast(quota), "page_id"))
    records = explode_records(chosen, keep=["_take"])
    return records.where(F.col("position") <= F.col("_take")).drop("_take")


def records_cut(pages: DataFrame, n: int | None) -> DataFrame:
    """One row: how many meter records a cap of ``n`` leaves out; 0 without a cap."""
    total = F.coalesce(F.sum(F.size("records")), F.lit(0)).cast("long")
    cut = F.lit(0).cast("long") if n is None else F.greatest(total - F.lit(n), F.lit(0).cast("long"))
    return parse_pages(pages).where("valid").agg(cut.alias("records_cut"))


def meters_cast(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``lat`` and ``long`` text into ``latitude`` and ``longitude`` doubles.

    Surrounding white space is ignored and ``NaN`` reads as NaN. Text that is
    not a decimal number reads as null, or fails the job when ``strict``.
    """
    return records.withColumn("latitude", parse_coordinate(F.col("lat"), strict)).withColumn(
        "longitude", parse_coordinate(F.col("long"), strict)
    )


def meters_drop_missing(meters: DataFrame) -> DataFrame:
    """Drop records whose latitude or longitude is missing or NaN; repeats stay."""
    return meters.where(is_present(F.col("latitude")) & is_present(F.col("longitude")))


def meter_points(pages: DataFrame, n: int | None = None, strict: bool = False) -> DataFrame:
    """Cap, then parse, then clean: the meter layer the map draws."""
    return meters_drop_missing(meters_cast(meters_limit(pages, n), strict))


def meter_count(meters: DataFrame) -> DataFrame:
    """One row: the number of meters left on the map; 0 when none."""
    return meters.agg(F.count(F.lit(1)).alias("meter_count"))


def meter_tooltip(meters: DataFrame) -> DataFrame:
    """Hover text with both coordinates to two decimals; stored values stay unrounded."""
    text = tooltip([("Latitude", two_decimals(F.col("latitude"))), ("Longitude", two_decimals(F.col("longitude")))])
    return meters.withColumn("tooltip", text)


def bad_coordinates(records: DataFrame) -> DataFrame:
    """Records whose lat or long text is present but not a decimal number (NaN allowed)."""

    def bad(name: str):
        return F.col(name).isNotNull() & ~is_coordinate_text(F.col(name))

    return records.where(bad("lat") | bad("long")).select("page_id", "position")


def meter_quarantine(pages: DataFrame) -> DataFrame:
    """Bad pages (position null) and records with unparseable coordinates, all of them."""
    parsed = parse_pages(pages)
    pages_out = parsed.where(~F.col("valid")).select(
        "page_id", F.lit(None).cast("int").alias("position"), F.lit("bad_page").alias("reason")
    )
    records_out = bad_coordinates(explode_records(parsed)).withColumn("reason", F.lit("bad_coordinate"))
    return pages_out.unionByName(records_out)


# Reference SQL of the meter queries, run by the tests in DuckDB.
def _parse_sql(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    return (
        rf"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN CAST({trimmed} AS DOUBLE) WHEN {trimmed} = 'NaN' THEN CAST('NaN' AS DOUBLE) END"
    )


def _bad_sql(text: str) -> str:
    return f"({text} IS NOT NULL AND {_parse_sql(text)} IS NULL)"


_CAST_CTE = f"mc AS (SELECT page_id, position, meter_number, {_parse_sql('lat')} AS latitude, {_parse_sql('long')} AS longitude FROM m)"
_KEPT = "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"
METERS_LIMIT_SQL = f"WITH {METER_RECORDS_CTE} SELECT * FROM m ORDER BY page_id, position LIMIT {METER_RECORD_CAP}"
METERS_CAST_SQL = f"WITH {METER_RECORDS_CTE}, {_CAST_CTE} SELECT page_id, position, latitude, longitude FROM mc"
METERS_DROP_MISSING_SQL = f"{METERS_CAST_SQL} WHERE {_KEPT}"
METER_POINTS_CTE = (
    f"{METER_RECORDS_CTE}, ml AS (SELECT * FROM m ORDER BY page_id, position LIMIT {METER_RECORD_CAP}),"
    f" mp AS (SELECT page_id, position, meter_number, {_parse_sql('lat')} AS latitude,"
    f" {_parse_sql('long')} AS longitude FROM ml WHERE {_parse_sql('lat')} IS NOT NULL"
    f" AND {_parse_sql('long')} IS NOT NULL AND NOT isnan({_parse_sql('lat')}) AND NOT isnan({_parse_sql('long')}))"
)
METER_COUNT_SQL = f"WITH {METER_POINTS_CTE} SELECT CAST(count(*) AS BIGINT) AS meter_count FROM mp"
METER_TOOLTIP_SQL = (
    f"WITH {METER_POINTS_CTE} SELECT page_id, position, latitude, longitude,"
    " printf('<b>Latitude</b>: %.2f<br><b>Longitude</b>: %.2f<br>', latitude, longitude) AS tooltip FROM mp"
)
LOAD_METER_LAYER_SQL = (
    f"WITH {METER_POINTS_CTE} SELECT page_id, position, meter_number, latitude, longitude,"
    " printf('<b>Latitude</b>: %.2f<br><b>Longitude</b>: %.2f<br>', latitude, longitude) AS tooltip FROM mp"
)
METER_QUARANTINE_SQL = (
    f"WITH {METER_RECORDS_CTE} SELECT page_id, CAST(NULL AS INTEGER) AS position, 'bad_page' AS reason"
    " FROM meter_pages WHERE NOT (json_valid(body) AND json_type(body) = 'ARRAY') UNION ALL"
    f" SELECT page_id, position, 'bad_coordinate' FROM m WHERE {_bad_sql('lat')} OR {_bad_sql('long')}"
)
# Every parsed meter with both coordinates, without the display cap.
METER_CELLS_CTE = f"{METER_RECORDS_CTE}, {_CAST_CTE}, mp AS (SELECT * FROM mc WHERE {_KEPT})"
