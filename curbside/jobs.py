"""Ready-to-run dashboard jobs over a folder of Parquet tables.

Each job takes a session and the folder that holds ``parking_tickets``,
``code_feed``, ``code_labels``, ``meter_pages`` and ``dashboard_requests``
(one ``<name>.parquet`` each), reads what it needs against the declared
schemas, and returns the job's result as a DataFrame. Jobs that write stores
or exports put them under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import session
from curbside.functions.dates import parse_iso_day
from curbside.operators import (
    categories,
    filters,
    hot_spots,
    layers,
    locations,
    meters,
    nearest,
    outlines,
    quality,
    repair,
    stats,
    street_names,
    trends,
)
from curbside.operators.filters import FLAGSHIP
from curbside.plans import dashboard, exports, inventory, merge, meter_layer, requests, sketches, tiles
from curbside.schema import LOCATION_KEYS, METER_RECORD_CAP, SHOWN_KEYS, TICKET_SCHEMA
from curbside.sources import meters as meter_source
from curbside.sources import store
from curbside.sources import tickets as ticket_source
from curbside.sources.requests import parse_requests as parse_request_filters
from curbside.sources.tables import check_every_file, read_table, table_path
from curbside.streaming import counts, versions


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parking_tickets")


def _violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_source.scan_violations(_tickets(spark, tables_dir))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_feed")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_pages")


def _location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_counts(_violations(spark, tables_dir))


# --- scans ---------------------------------------------------------------


def scan_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-column violations frame every dashboard query starts from."""
    return _violations(spark, tables_dir)


def scan_code_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The definition feed as (code, definition, source_order), order kept."""
    return _feed(spark, tables_dir).select("code", "definition", "source_order")


def scan_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per meter record of every page that is a JSON array; text unchanged.

    Pages that are not JSON arrays give no records; their page ids are written
    to a quarantine folder for follow-up.
    """
    pages = _pages(spark, tables_dir)
    meter_source.bad_pages(pages).write.mode("errorifexists").parquet(
        f"{session.work_dir(spark, 'meter_scan')}/quarantine"
    )
    return meter_source.scan_meters(pages)


# --- filters -------------------------------------------------------------


def filter_geocoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with both coordinates."""
    return filters.filter_geocoded(_violations(spark, tables_dir))


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets issued 2016-01-01 through 2018-12-31 (the flagship dates), no coordinate filter."""
    return filters.filter_date_range(_violations(spark, tables_dir), FLAGSHIP.start_date, FLAGSHIP.end_date)


def filter_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets issued in the calendar years 2017 through 2019."""
    return filters.filter_year_range(_violations(spark, tables_dir), 2017, 2019)


def filter_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with one of the flagship codes 4, 16, 17, 21 or 33, byte for byte."""
    return filters.filter_codes(_violations(spark, tables_dir), FLAGSHIP.codes)


def filter_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets in the flagship boroughs M, Q or BX, byte for byte."""
    return filters.filter_boroughs(_violations(spark, tables_dir), FLAGSHIP.boroughs)


def filter_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship request's whole filter, coordinates included."""
    return filters.filter_combined(_violations(spark, tables_dir), FLAGSHIP)


# --- location counts -----------------------------------------------------


def flagship_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and how often codes 4, 16, 17, 21, 33 were issued in M, Q, BX in 2016-2018."""
    return locations.draw_order(locations.location_counts(_violations(spark, tables_dir), FLAGSHIP))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded tickets per location group over the whole table."""
    return _location_counts(spark, tables_dir)


def total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship request's total."""
    return locations.total_records(_violations(spark, tables_dir), FLAGSHIP)


def number_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered location groups. The counts feed both the band sizes and the
    numbering, so they are computed once and checkpointed to the shared folder."""
    session.checkpoint_root(spark)
    return locations.number_locations(_location_counts(spark, tables_dir).checkpoint())


def draw_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All location groups, busiest last."""
    return locations.draw_order(_location_counts(spark, tables_dir))


def location_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded tickets per issue year and location group."""
    return locations.location_counts_by_year(_violations(spark, tables_dir))


def location_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location group's tickets per issue year beside the year before."""
    return locations.location_year_change(_violations(spark, tables_dir))


def location_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each location's tickets rise or fall steadily from 2015 to 2024."""
    return trends.location_trends(_violations(spark, tables_dir))


def unusual_ticket_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with far more or fewer tickets than a district usually has on that weekday."""
    return trends.unusual_ticket_days(_violations(spark, tables_dir))


def daily_count_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily sketches of ticket locations; estimate the locations of every date range users asked for."""
    root = session.work_dir(spark, "daily_sketches")
    sketches.write_daily_sketches(_violations(spark, tables_dir), root)
    logged = read_table(spark, tables_dir, "dashboard_requests")
    days = [parse_iso_day(F.col(c)).alias(c) for c in ("start_date", "end_date")]
    return sketches.distinct_locations(spark, root, logged.select(*days).dropna())


def hourly_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per hour of day, for the dashboard's time-of-day view."""
    return locations.hourly_ticket_counts(_tickets(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 busiest exact locations."""
    return locations.top_locations(_violations(spark, tables_dir), 100)


def ticket_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy locations at most 50 m apart, joined to hot spots."""
    return hot_spots.hot_spots(_tickets(spark, tables_dir))


def approx_location_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of location groups (HyperLogLog, within 5%)."""
    return stats.approx_location_groups(_violations(spark, tables_dir))


def count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9 and 0.99 of location counts."""
    return stats.count_quantiles(_location_counts(spark, tables_dir))


# --- codes and boroughs --------------------------------------------------


def distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes of the whole table, null included."""
    return categories.distinct_codes(_violations(spark, tables_dir))


def distinct_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct borough values of the whole table, null included."""
    return categories.distinct_boroughs(_violations(spark, tables_dir))


def code_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted non-null codes of the whole table, numbered."""
    return categories.code_options(_violations(spark, tables_dir))


def borough_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted non-null borough values of the whole table."""
    return categories.borough_options(_violations(spark, tables_dir))


def borough_option_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted borough options with their full names."""
    return categories.borough_option_labels(_violations(spark, tables_dir))


def decode_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough value with its full name; unknown values pass through."""
    return categories.decode_boroughs(categories.distinct_boroughs(_violations(spark, tables_dir)))


def first_definition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first feed record of each code."""
    return categories.first_definition(_feed(spark, tables_dir))


def code_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location groups per non-null code: the pie weights."""
    return categories.code_group_counts(_location_counts(spark, tables_dir))


def describe_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's location groups with its label."""
    return categories.describe_code_counts(_location_counts(spark, tables_dir), _feed(spark, tables_dir))


def describe_code_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code in the filter panel with its label."""
    return categories.describe_code_options(_violations(spark, tables_dir), _feed(spark, tables_dir))


def code_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pie slices over the unfiltered location groups."""
    return categories.code_shares(_location_counts(spark, tables_dir), _feed(spark, tables_dir))


def code_ticket_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label shares weighted by geocoded tickets."""
    return categories.code_ticket_shares(_violations(spark, tables_dir), _feed(spark, tables_dir))


def code_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias labels of each code in the filter panel, one row per label."""
    labels = read_table(spark, tables_dir, "code_labels")
    return categories.code_aliases(_violations(spark, tables_dir), labels)


def definition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with several feed records and the definition in use."""
    return categories.definition_conflicts(_feed(spark, tables_dir))


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket codes with no feed record, with ticket counts."""
    return categories.unknown_codes(_violations(spark, tables_dir), _feed(spark, tables_dir))


# --- map layers ----------------------------------------------------------


def project_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven columns a map point shows, one row per location group."""
    return layers.project_map_points(_location_counts(spark, tables_dir))


def count_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest location count."""
    return layers.count_extent(_location_counts(spark, tables_dir))


def count_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location group with its position in [0, 1] on the scale."""
    return layers.count_position(_location_counts(spark, tables_dir))


def count_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location group with its colour on the scale."""
    return layers.count_color(_location_counts(spark, tables_dir))


def point_tooltip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every map point with its hover text."""
    return layers.point_tooltip(layers.project_map_points(_location_counts(spark, tables_dir)))


def colored_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship request's ticket layer, coloured over its own range of counts."""
    counts = locations.location_counts(_violations(spark, tables_dir), FLAGSHIP)
    return layers.colored_map_points(counts)


def yearly_map_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One coloured map frame per issue year."""
    return layers.yearly_map_frames(_violations(spark, tables_dir))


def overlay_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered ticket points with the meter layer stacked on, flag ``true``."""
    points = layers.project_map_points(_location_counts(spark, tables_dir))
    meter_rows = meters.meter_points(_pages(spark, tables_dir), METER_RECORD_CAP).select("latitude", "longitude")
    stacked = layers.overlay_layers(points, meter_rows, "true")
    return stacked.select("layer", *SHOWN_KEYS, "violation_count")


def meter_ticket_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and meters per 0.01-degree cell, over every parsed meter (no display cap)."""
    records = meters.meters_cast(meter_source.scan_meters(_pages(spark, tables_dir)))
    return layers.meter_ticket_cells(_violations(spark, tables_dir), meters.meters_drop_missing(records))


def map_tile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ticket counts per map tile of every zoom and return them, read back."""
    root = session.work_dir(spark, "map_tiles")
    tiles.write_tile_counts(_tickets(spark, tables_dir), root)
    return tiles.read_tile_counts(spark, root)


def repaired_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per location and code, with one borough, neighbourhood and pair of districts per location."""
    return repair.repaired_map_points(_violations(spark, tables_dir))


def district_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the outline of each community district's tickets as a map layer and return it, read back."""
    root = session.work_dir(spark, "district_layer")
    store.publish(outlines.district_outlines(_tickets(spark, tables_dir)), root)
    return store.read_current(spark, root)


def nearest_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket location with its closest meter, over every parsed meter (no display cap)."""
    records = meters.meters_cast(meter_source.scan_meters(_pages(spark, tables_dir)))
    return nearest.nearest_meter(_tickets(spark, tables_dir), records)


# --- meters --------------------------------------------------------------


def meters_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50,000 meter records in page order, before cleaning."""
    first = meters.meters_limit(_pages(spark, tables_dir), METER_RECORD_CAP)
    return first.select("page_id", "position", "meter_number", "lat", "long")


def meters_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter record with parsed coordinates; malformed text reads as null."""
    records = meter_source.scan_meters(_pages(spark, tables_dir))
    return meters.meters_cast(records, strict=False).select("page_id", "position", "latitude", "longitude")


def meters_drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter record with both coordinates present and not NaN."""
    records = meters.meters_cast(meter_source.scan_meters(_pages(spark, tables_dir)))
    return meters.meters_drop_missing(records).select("page_id", "position", "latitude", "longitude")


def meter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters left on the map after the cap and cleaning."""
    return meters.meter_count(meters.meter_points(_pages(spark, tables_dir), METER_RECORD_CAP))


def meter_tooltip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map meters with two-decimal hover text."""
    points = meters.meter_tooltip(meters.meter_points(_pages(spark, tables_dir), METER_RECORD_CAP))
    return points.select("page_id", "position", "latitude", "longitude", "tooltip")


def meter_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad meter pages and records with unparseable coordinates."""
    return meters.meter_quarantine(_pages(spark, tables_dir))


def load_meter_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine bad meter input and write the capped, cleaned meter layer."""
    out = session.work_dir(spark, "meter_layer")
    return meter_layer.load_meter_layer(spark, _pages(spark, tables_dir), out, METER_RECORD_CAP)


def meter_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all meter pages into a stored inventory and return it, read back."""
    root = session.work_dir(spark, "meter_inventory")
    inventory.merge_pages(spark, _pages(spark, tables_dir), root)
    return inventory.read_inventory(spark, root)


# --- ticket quality ------------------------------------------------------


def street_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of street names of which one may be a misspelling of the other."""
    return street_names.street_name_variants(_tickets(spark, tables_dir))


def duplicate_summons_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket numbers on several rows: rows, versions, load span."""
    return quality.duplicate_summons_report(_tickets(spark, tables_dir))


def latest_ticket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current-ticket table and return it, read back."""
    root = session.work_dir(spark, "current_tickets")
    exports.write_current_tickets(_tickets(spark, tables_dir), root)
    return store.read_current(spark, root)


def ticket_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting missing, unknown, late-issued and repeated rows."""
    return quality.ticket_profile(_tickets(spark, tables_dir))


def load_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue year: rows, rows loaded over 30 days late, worst lag."""
    return quality.load_lag_summary(_tickets(spark, tables_dir))


def borough_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per borough value and issue year, with and without coordinates."""
    return quality.borough_year_totals(_tickets(spark, tables_dir))


# --- requests ------------------------------------------------------------


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request's effective filter and validity."""
    return parse_request_filters(read_table(spark, tables_dir, "dashboard_requests"))


def dashboard_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and number of map locations for every logged request, in one pass."""
    logged = read_table(spark, tables_dir, "dashboard_requests")
    return requests.dashboard_batch(_violations(spark, tables_dir), logged)


def request_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map location counts for every valid logged request."""
    logged = read_table(spark, tables_dir, "dashboard_requests")
    return requests.request_location_counts(_violations(spark, tables_dir), logged)


def request_captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions of every logged request: years, violation descriptions, borough names."""
    return requests.request_captions(read_table(spark, tables_dir, "dashboard_requests"), _feed(spark, tables_dir))


def request_cost_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each logged request costs and how often its filter recurs."""
    logged = read_table(spark, tables_dir, "dashboard_requests")
    return requests.request_cost_profile(_violations(spark, tables_dir), logged)


def dashboard_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the flagship request with the meter layer on; one row per written result."""
    out = session.work_dir(spark, "dashboard")
    return dashboard.write_dashboard(
        spark, _violations(spark, tables_dir), _feed(spark, tables_dir), _pages(spark, tables_dir), FLAGSHIP, out,
        meter_cap=METER_RECORD_CAP,
    )


# --- stores and exports --------------------------------------------------


def ingest_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load tickets into a year-partitioned store; per-year row counts of what was written.

    Each folder of tables has one store, so loading it again replaces what the
    store holds.
    """
    check_every_file(spark, table_path(tables_dir, "parking_tickets"), TICKET_SCHEMA)
    root = session.store_dir(spark, "ticket_store", tables_dir)
    written = spark.read.parquet(ticket_source.ingest_tickets(_tickets(spark, tables_dir), root))
    geocoded = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return written.groupBy(F.col("issue_year").cast("int").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count(F.when(geocoded, True)).alias("geocoded_count")
    )


def export_filtered_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the flagship request's tickets as CSV; return the export, read back."""
    out = session.work_dir(spark, "export")
    kept = filters.filter_combined(_tickets(spark, tables_dir), FLAGSHIP)
    exports.export_csv(kept, out)
    return exports.read_exported_csv(spark, out)


def merge_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all daily load batches of tickets into a location-count store and fold it."""
    root = session.work_dir(spark, "location_store")
    merge.merge_location_counts(spark, merge.with_load_batch(_tickets(spark, tables_dir)), root)
    merge.fold_location_store(spark, root)
    return merge.read_location_store(spark, root)


# --- streams -------------------------------------------------------------


def _ticket_files(tables_dir: str) -> str:
    # As a pattern, which this name alone matches, the path finds one file as well as a folder of files.
    path = table_path(tables_dir, "parking_tickets")
    return f"{path[:-1]}[{path[-1]}]"


def stream_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all tickets that have arrived into running counts per location group."""
    work = session.work_dir(spark, "stream_location_counts")
    query = counts.start_location_counts(spark, _ticket_files(tables_dir), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return counts.read_location_counts(spark, f"{work}/out")


def stream_total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all tickets that have arrived into the running total of the flagship request."""
    work = session.work_dir(spark, "stream_total_records")
    query = counts.start_total_records(spark, _ticket_files(tables_dir), f"{work}/out", f"{work}/checkpoint", FLAGSHIP)
    query.awaitTermination()
    return counts.read_total_records(spark, f"{work}/out")


def stream_current_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all tickets that have arrived into counts of their current versions per location group."""
    work = session.work_dir(spark, "stream_current_counts")
    query = versions.start_current_counts(spark, _ticket_files(tables_dir), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return versions.read_current_counts(spark, f"{work}/out")
