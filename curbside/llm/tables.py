"""Reading input tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import session

LARGE_GROUPS = 10_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: what is computed once is not computed again for a
    second use, and a lost executor loses none of it.
    """
    spark = df.sparkSession
    path = session.work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, null where it is not in ``groups``.

    ``groups`` has one row for each value of ``on``, with how many rows it has in
    ``size``, and should have been written before. Groups with more than one in
    ``LARGE_GROUPS`` of these rows are broadcast: there are fewer than that many.
    Their rows stay where they are, so none is brought together in one task.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    large = F.col(size) * LARGE_GROUPS > total
    few = F.broadcast(groups.where(large))
    others = rows.join(few, on, "left_anti").join(groups.where(~large), on, "left")
    return rows.join(few, on).unionByName(others)


def text_key(text) -> list:
    """Two 64-bit hashes that together stand for a text; null and empty text are alike."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("second"), text).alias("text_b")]


def ascii_lower(column):
    """Lower-case A-Z only, as host names and byte-wise text keys need."""
    return F.translate(column, UPPER, UPPER.lower())
