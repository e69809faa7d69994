"""One dashboard request end to end: every result the page shows, written out.

The filtered location counts are computed once, written, and read back, so
the map, the pie shares and the total all start from the stored table instead
of re-running the ticket scan and aggregation (and a lost executor re-reads
the written table rather than recomputing it). The option lists ignore every
filter and are computed from the whole ticket table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.categories import borough_option_labels, code_options, code_shares
from curbside.operators.filters import Filters
from curbside.operators.layers import map_layer
from curbside.operators.locations import location_counts, total_from_counts
from curbside.operators.meters import METER_POINTS_CTE, meter_points
from curbside.schema import FIRST_DEFINITION_CTE, FLAGSHIP_SQL, KEYS_SQL, SHOWN_KEYS

RESULTS = ["map_points", "shares", "total", "code_options", "borough_options"]


def write_dashboard(
    spark: SparkSession,
    violations: DataFrame,
    definitions: DataFrame,
    meter_pages: DataFrame | None,
    filters: Filters,
    out_dir: str,
    fmt: str = "parquet",
    meter_cap: int | None = None,
) -> DataFrame:
    """Write all five results of one request under ``out_dir``; return their row counts.

    ``out_dir`` must be a new folder; each result goes to its own sub-folder,
    as Parquet or, with ``fmt="json"``, as JSON lines for web clients. Map
    points are written in draw order: ticket points by count, busiest last,
    then meter points in record order. ``meter_cap`` keeps the first so many
    meter records only.
    """
    out = out_dir.rstrip("/")
    location_path = f"{out}/_location_counts"
    location_counts(violations, filters).write.mode("errorifexists").parquet(location_path)
    counts = spark.read.parquet(location_path)

    meters = meter_points(meter_pages, meter_cap) if (meter_pages is not None and filters.meters_on) else None
    points = map_layer(counts, meters, filters.include_meters)
    draw = [
        F.when(F.col("layer") == F.lit("violations"), F.lit(0)).otherwise(F.lit(1)),
        F.col("violation_count").asc(),
        *[F.col(k).asc_nulls_first() for k in SHOWN_KEYS],
    ]
    if meters is not None:
        draw += [F.col("page_id").asc(), F.col("position").asc()]
    outputs = {
        "map_points": points.orderBy(*draw),
        "shares": code_shares(counts, definitions),
        "total": total_from_counts(counts),
        "code_options": code_options(violations),
        "borough_options": borough_option_labels(violations),
    }

    def write(name: str) -> tuple[str, int]:
        path = f"{out}/{name}"
        outputs[name].write.mode("errorifexists").format(fmt).save(path)
        return name, spark.read.schema(outputs[name].schema).format(fmt).load(path).count()

    # The five results are independent jobs; running them side by side keeps
    # the cluster busy while each one's last tasks finish.
    with ThreadPoolExecutor(max_workers=len(RESULTS)) as pool:
        sizes = list(pool.map(write, RESULTS))
    return spark.createDataFrame(sizes, "result string, row_count long")


# Reference SQL of the written row counts for the flagship request with
# meters on, run by the tests in DuckDB.
DASHBOARD_REQUEST_SQL = (
    f"WITH l AS (SELECT {KEYS_SQL}, count(*) AS violation_count FROM parking_tickets WHERE {FLAGSHIP_SQL}"
    f" GROUP BY {KEYS_SQL}), {METER_POINTS_CTE}, {FIRST_DEFINITION_CTE},"
    " labels AS (SELECT DISTINCT coalesce(d.definition, 'Description for code ' || l.violation_code"
    " || ' not available.') AS label FROM l LEFT JOIN d ON l.violation_code = d.code"
    " WHERE l.violation_code IS NOT NULL)"
    " SELECT 'map_points' AS result, CAST((SELECT count(*) FROM l) + (SELECT count(*) FROM mp) AS BIGINT)"
    " AS row_count UNION ALL SELECT 'shares', CAST((SELECT count(*) FROM labels) AS BIGINT)"
    " UNION ALL SELECT 'total', CAST(1 AS BIGINT)"
    " UNION ALL SELECT 'code_options', CAST((SELECT count(DISTINCT violation_code) FROM parking_tickets) AS BIGINT)"
    " UNION ALL SELECT 'borough_options', CAST((SELECT count(DISTINCT boro) FROM parking_tickets) AS BIGINT)"
)
