"""Declared schemas, grouping keys and display constants."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw ticket table, as loaded by the ticket feed.
TICKET_SCHEMA = T.StructType(
    [
        T.StructField("summons_number", T.LongType()),
        T.StructField("plate_id", T.StringType()),
        T.StructField("registration_state", T.StringType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("violation_time", T.StringType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("issuing_agency", T.StringType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("boro", T.StringType()),
        T.StructField("nta_name", T.StringType()),
        T.StructField("city_council_district", T.IntegerType()),
        T.StructField("community_district", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]

# The eight columns every dashboard query starts from.
VIOLATION_COLUMNS = [
    "issue_date",
    "violation_code",
    "latitude",
    "longitude",
    "boro",
    "nta_name",
    "city_council_district",
    "community_district",
]
VIOLATION_SCHEMA = T.StructType([TICKET_SCHEMA[c] for c in VIOLATION_COLUMNS])

# Code definitions in the order the lookup service returned them.
CODE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_order", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("definition", T.StringType()),
    ]
)

# Caller-supplied alias labels per code.
CODE_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
    ]
)

# Raw responses of the meter-inventory service.
METER_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# One meter record inside a page body; every field arrives as text.
METER_RECORD_FIELDS = [
    "meter_number",
    "lat",
    "long",
    "on_street",
    "side_of_street",
    "meter_hours",
    "status",
]
METER_RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in METER_RECORD_FIELDS])

# Logged dashboard requests with their raw parameters.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("violation_codes", T.ArrayType(T.StringType())),
        T.StructField("boroughs", T.ArrayType(T.StringType())),
        T.StructField("fetch_api_data", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "parking_tickets": TICKET_SCHEMA,
    "code_feed": CODE_FEED_SCHEMA,
    "code_labels": CODE_LABELS_SCHEMA,
    "meter_pages": METER_PAGES_SCHEMA,
    "dashboard_requests": REQUESTS_SCHEMA,
}

# A map point is one group of these seven values, compared exactly.
LOCATION_KEYS = [
    "latitude",
    "longitude",
    "violation_code",
    "boro",
    "nta_name",
    "city_council_district",
    "community_district",
]
# The columns a map point shows: the location keys without the borough.
SHOWN_KEYS = [k for k in LOCATION_KEYS if k != "boro"]

# Borough abbreviations and the names the dashboard shows for them.
BOROUGH_NAMES = {
    "Q": "Queens",
    "B": "Brooklyn",
    "SI": "Staten Island",
    "BX": "Bronx",
    "M": "Manhattan",
}

# The map's colour scale: (position in units, colour), where the units run
# from 0 at the smallest count to COLOR_SCALE_UNITS at the largest.
COLOR_SCALE_UNITS = 4789
COLOR_STOPS = [
    (0, "#008000"),
    (1, "#90EE90"),
    (25, "#FFFFFF"),
    (50, "#FF69B4"),
    (75, "#DC143C"),
    (100, "#DC143C"),
    (4789, "#8B0000"),
]
METER_COLOR = "#000000"

# Hover-text labels of a ticket point, in display order, with their columns.
POINT_TOOLTIP_FIELDS = [
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Violation Code", "violation_code"),
    ("NTA Name", "nta_name"),
    ("City Council District", "city_council_district"),
    ("Community District", "community_district"),
    ("Count", "violation_count"),
]

# Fallback labels when a code has no usable definition.
COUNT_LABEL_FALLBACK = "Description for code {code} not available."
OPTION_LABEL_FALLBACK = "Description not available."
# Captions of a request without both dates, and of an empty list.
ALL_YEARS_CAPTION = "2015 - 2024"
NOTHING_CHOSEN_CAPTION = "None"

# The dashboard's record cap on the meter layer.
METER_RECORD_CAP = 50_000

# SQL fragments shared by the reference queries that tests run in DuckDB.
KEYS_SQL = ", ".join(LOCATION_KEYS)
KEYS_ORDER_SQL = ", ".join(f"{k} ASC NULLS FIRST" for k in LOCATION_KEYS)
GEOCODED_SQL = "latitude IS NOT NULL AND longitude IS NOT NULL"
FLAGSHIP_SQL = (
    f"{GEOCODED_SQL} AND issue_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'"
    " AND violation_code IN ('4', '16', '17', '21', '33') AND boro IN ('M', 'Q', 'BX')"
)
LOCATION_COUNTS_CTE = (
    f"l AS (SELECT {KEYS_SQL}, CAST(count(*) AS BIGINT) AS violation_count"
    f" FROM parking_tickets WHERE {GEOCODED_SQL} GROUP BY {KEYS_SQL})"
)
FIRST_DEFINITION_CTE = (
    "d AS (SELECT code, definition, source_order FROM (SELECT *, row_number() OVER"
    " (PARTITION BY code ORDER BY source_order) AS rn FROM code_feed WHERE code IS NOT NULL) WHERE rn = 1)"
)
VIOLATIONS_SQL = "SELECT " + ", ".join(VIOLATION_COLUMNS) + " FROM parking_tickets"
