"""A stored inventory of parking meters, kept current page by page.

A merge takes the pages that the ledger does not name yet, keeps the last record
of each meter among them and the inventory, and publishes that as a new version.
The ledger is written last. Should a merge stop before that, its pages are merged
again, which changes nothing: a record's page and position decide, not when it came.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.coords import is_present, parse_coordinate
from curbside.sources import store
from curbside.sources.meters import parse_pages

COLUMNS = ["meter_number", "latitude", "longitude", "on_street", "status", "page_id"]
INVENTORY = (
    "meter_number string, latitude double, longitude double, on_street string, status string, page_id long, position int"
)


def last_records(parsed: DataFrame) -> DataFrame:
    """The last record of each meter number, by page and position; ``parsed`` comes from ``parse_pages``."""
    records = parsed.where("valid").select("page_id", F.posexplode("records").alias("position", "r"))

    def coordinate(name: str):
        value = parse_coordinate(F.col(f"r.{name}"))
        return F.when(is_present(value), value)

    typed = records.where(F.col("r.meter_number").isNotNull()).select(
        "r.meter_number", coordinate("lat").alias("latitude"), coordinate("long").alias("longitude"),
        "r.on_street", "r.status", "page_id", "position",
    )
    return _newest(typed)


def _newest(records: DataFrame) -> DataFrame:
    others = [c for c in records.columns if c != "meter_number"]
    newest = F.max_by(F.struct(*others), F.struct("page_id", "position"))
    return records.groupBy("meter_number").agg(newest.alias("r")).select("meter_number", "r.*")


def merged_pages(spark: SparkSession, root: str) -> DataFrame:
    """``page_id`` of each page merged so far, and whether it was ``valid``; the others are in quarantine."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/_pages")
    except AnalysisException:
        return spark.createDataFrame([], "page_id long, valid boolean")


def merge_pages(spark: SparkSession, pages: DataFrame, root: str) -> str | None:
    """Merge the new ones among ``pages`` into the inventory at ``root``; return its new version's path, if any."""
    root = root.rstrip("/")
    new = parse_pages(pages.join(merged_pages(spark, root).select("page_id"), "page_id", "left_anti"))
    seen = store.written(new.select("page_id", "valid").distinct(), "new-meter-pages")
    if seen.isEmpty():
        return None
    version = store.publish(_newest(_inventory(spark, root).unionByName(last_records(new))), f"{root}/inventory")
    seen.write.mode("append").parquet(f"{root}/_pages")
    return version


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    try:
        return store.read_current(spark, f"{root.rstrip('/')}/inventory")
    except (AnalysisException, FileNotFoundError):
        return spark.createDataFrame([], INVENTORY)


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per meter, from its last record."""
    return _inventory(spark, root).select(*COLUMNS)


# Reference SQL of the inventory after all pages are merged, run by the tests in DuckDB.
METER_INVENTORY_SQL = (
    "WITH j AS (SELECT page_id, json_transform(body, '[{\"meter_number\": \"VARCHAR\", \"lat\": \"VARCHAR\", \"long\": \"VARCHAR\","
    " \"on_street\": \"VARCHAR\", \"status\": \"VARCHAR\"}]') AS recs FROM meter_pages"
    " WHERE json_valid(body) AND json_type(body) = 'ARRAY'),"
    " r AS (SELECT page_id, generate_subscripts(recs, 1) AS position, unnest(recs) AS rec FROM j),"
    " l AS (SELECT *, row_number() OVER (PARTITION BY rec.meter_number ORDER BY page_id DESC, position DESC) AS place"
    " FROM r WHERE rec.meter_number IS NOT NULL)"
    " SELECT rec.meter_number AS meter_number,"
    + ",".join(
        f" CASE WHEN isfinite(TRY_CAST(trim(rec.{c}, ' \t\n\r') AS DOUBLE)) THEN TRY_CAST(trim(rec.{c}, ' \t\n\r') AS DOUBLE)"
        f" END AS {name}"
        for c, name in (("lat", "latitude"), ("long", "longitude"))
    )
    + ", rec.on_street AS on_street, rec.status AS status, page_id FROM l WHERE place = 1"
)
