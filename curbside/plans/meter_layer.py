"""Loading the meter layer: decode pages, quarantine bad input, write the layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.meters import meter_points, meter_quarantine, meter_tooltip, records_cut

log = logging.getLogger(__name__)

LAYER_COLUMNS = ["page_id", "position", "meter_number", "latitude", "longitude", "tooltip"]


def load_meter_layer(
    spark: SparkSession, pages: DataFrame, out_dir: str, n: int | None = None
) -> DataFrame:
    """Write the quarantine and the capped, cleaned meter layer; return the layer.

    Pages that are not JSON arrays and records with unparseable coordinates
    go to ``out_dir/quarantine``; unparseable coordinates are kept out of the
    layer, never fatal. The layer goes to ``out_dir/layer``; its meter count
    and the number of records beyond the cap go to ``out_dir/summary``.
    """
    out = out_dir.rstrip("/")
    meter_quarantine(pages).write.mode("errorifexists").parquet(f"{out}/quarantine")
    layer = meter_tooltip(meter_points(pages, n)).select(*LAYER_COLUMNS)
    layer.write.mode("errorifexists").parquet(f"{out}/layer")
    written = spark.read.parquet(f"{out}/layer")
    kept = written.count()
    cut = 0 if n is None else records_cut(pages, n).first()["records_cut"]
    summary = spark.createDataFrame([(kept, cut)], "meter_count long, records_cut long")
    summary.write.mode("errorifexists").parquet(f"{out}/summary")
    log.info("meter layer: %d meters kept, %d records beyond the cap", kept, cut)
    return written
