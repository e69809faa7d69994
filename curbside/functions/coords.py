"""Parsing coordinate text into doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(text: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) around a text value."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_coordinate_text(text: Column) -> Column:
    """True when the trimmed text is a decimal number or ``NaN``; null for null."""
    trimmed = strip_space(text)
    return trimmed.rlike(DECIMAL_PATTERN) | (trimmed == F.lit("NaN"))


def parse_coordinate(text: Column, strict: bool = False) -> Column:
    """Read coordinate text as a double, ignoring surrounding white space.

    ``NaN`` reads as NaN. Null stays null. Any other text that is not a decimal
    number, empty text included, reads as null, or fails the query when
    ``strict`` is set.
    """
    trimmed = strip_space(text)
    parsed = (
        F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))
        .when(trimmed == F.lit("NaN"), F.lit(float("nan")))
    )
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("double")).when(
        is_coordinate_text(text), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("malformed coordinate text: "), text)).cast("double"))


def is_present(value: Column) -> Column:
    """A parsed coordinate that is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)
