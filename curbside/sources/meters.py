"""Decoding raw meter-inventory pages into meter records.

Each page body should be a JSON array of record objects. A body that is
truncated, not JSON, not an array or followed by other text yields no records
and is reported as a bad page. Each element is decoded on its own, so one that
is not an object costs a page none of its other records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.schema import METER_RECORD_SCHEMA

RECORD_COLUMNS = ["page_id", "position", "meter_number", "lat", "long"]


# Spark's JSON reader takes single quotes and bare NaN by default; JSON has neither.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``records`` (array of record structs, null for a bad body) and ``valid``.

    The reader stops at the end of the first JSON value and ignores what
    follows. The body is therefore read as the first of two elements of an
    array: only a body that is one whole array leaves the second in its place.

    Coordinates are text as a rule and stay as they are. Numbers without quotes
    are read as doubles, so 40.70 becomes ``40.7``.
    """
    framed = F.concat(F.lit("["), F.col("body"), F.lit(',["end of page"]]'))
    parts = F.from_json(framed, "array<array<string>>", STRICT_JSON)
    whole = (F.size(parts) == F.lit(2)) & (F.get(parts, F.lit(1)) == F.array(F.lit("end of page")))
    elements = F.when(whole, F.get(parts, F.lit(0)))
    records = F.transform(elements, lambda e: F.from_json(e, METER_RECORD_SCHEMA, STRICT_JSON))
    return pages.withColumn("records", records).withColumn("valid", F.col("records").isNotNull())


def explode_records(parsed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per record of each valid page, with its 1-based position in the array."""
    exploded = parsed.where("valid").select("page_id", *keep, F.posexplode("records").alias("_pos", "_record"))
    return exploded.select(
        "page_id",
        (F.col("_pos") + F.lit(1)).cast("int").alias("position"),
        F.col("_record.meter_number").alias("meter_number"),
        F.col("_record.lat").alias("lat"),
        F.col("_record.long").alias("long"),
        *keep,
    )


def scan_meters(pages: DataFrame) -> DataFrame:
    """Meter records with coordinates still as text, white space kept."""
    return explode_records(parse_pages(pages))


def bad_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON array, to be quarantined."""
    return parse_pages(pages).where(~F.col("valid")).select("page_id")


# Reference SQL of the page decoding, run by the tests in DuckDB.
METER_RECORDS_CTE = (
    "mj AS (SELECT page_id, json_transform(body, '[{\"meter_number\": \"VARCHAR\", \"lat\": \"VARCHAR\","
    " \"long\": \"VARCHAR\"}]') AS recs FROM meter_pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'),"
    " mr AS (SELECT page_id, CAST(generate_subscripts(recs, 1) AS INTEGER) AS position, unnest(recs) AS rec FROM mj),"
    " m AS (SELECT page_id, position, rec.meter_number AS meter_number, rec.lat AS lat, rec.long AS long FROM mr)"
)
SCAN_METERS_SQL = f"WITH {METER_RECORDS_CTE} SELECT * FROM m"
