"""Cheap estimates over location counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.filters import filter_geocoded
from curbside.schema import LOCATION_KEYS


def approx_location_groups(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of map location groups, with HyperLogLog++ sketches.

    Each task keeps a fixed-size sketch and the sketches merge, so the cost is
    one pass over the rows with no shuffle of the rows themselves.
    """
    key = F.struct(*LOCATION_KEYS)
    return filter_geocoded(v).agg(F.approx_count_distinct(key, rsd).cast("double").alias("estimated_groups"))


def count_quantiles(counts: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of location counts; rank error at most ``1 / accuracy``."""
    values = F.percentile_approx("violation_count", list(probabilities), accuracy)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    row = counts.agg(F.arrays_zip(probs.alias("p"), values.alias("count_value")).alias("q"))
    return row.select(F.explode("q").alias("q")).select(
        F.col("q.p").alias("p"), F.col("q.count_value").cast("long").alias("count_value")
    )
