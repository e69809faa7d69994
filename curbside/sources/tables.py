"""Typed reads of the input tables, checked against their declared schemas."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # Nullability is not part of the declaration: every column may be null.
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(found.elementType, declared.elementType)
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(
            f.name in found_fields and _same_type(found_fields[f.name], f.dataType) for f in declared.fields
        )
    return found == declared


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found_fields = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_fields:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found_fields[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found_fields[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, declared: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` as exactly the declared columns.

    The schema merged from all files' footers is compared with the declaration
    first, so a column that no file has, or that any file types differently,
    fails the job. :func:`check_every_file` also finds columns that only some
    files lack.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{what or path}: files differ in the type of a column") from error
    check_schema(found, declared, what or path)
    return spark.read.schema(declared).parquet(path)


def check_every_file(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise SchemaMismatch if any file of the Parquet table at ``path`` lacks a declared column.

    A column that a file lacks reads as null throughout. One aggregation over
    the table finds the files with such a column, and only their own footers
    are then looked at. Meant for loading new files, once.
    """
    counts = read_checked(spark, path, declared).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[F.count(c).alias(c) for c in declared.names]
    )
    for row in counts.where(F.least(*declared.names) == 0).select("file").toLocalIterator():
        file = unquote(row["file"])
        check_schema(spark.read.parquet(file).schema, declared, file)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the dashboard's input tables from a folder of Parquet tables."""
    return read_checked(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], name)


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the input tables, checked against their schemas, as temporary views.

    Besides the five inputs, ``violations`` (the eight-column frame every
    dashboard query starts from) and ``location_counts`` (geocoded tickets per
    location group) are registered, so the dashboard's data can be queried
    with ``spark.sql``. Returns the view names.
    """
    from curbside.operators.locations import location_counts
    from curbside.sources.tickets import scan_violations

    names = []
    for name in TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        names.append(name)
    violations = scan_violations(read_table(spark, tables_dir, "parking_tickets"))
    violations.createOrReplaceTempView("violations")
    location_counts(violations).createOrReplaceTempView("location_counts")
    return names + ["violations", "location_counts"]
