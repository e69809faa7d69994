"""Number formatting and hover text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double reads back from at most this many significant digits.
_SIGNIFICANT_DIGITS = 17


def shortest_decimal(value: Column) -> Column:
    """The shortest plain decimal that reads back as ``value``, at least one fraction digit.

    ``40.74217`` prints as ``40.74217`` and ``0.0`` as ``0.0``; no exponent is
    used. For magnitudes in [0.001, 10^7) Spark's own text of a double is
    already that shortest plain form, which covers every coordinate. Other
    values try 1, 2, ... significant digits in order; the first that read back
    equal say how many fraction digits the plain form needs.
    """
    size = F.abs(value)
    plain = (size >= F.lit(1e-3)) & (size < F.lit(1e7))
    as_is = plain | (value == 0) | F.isnan(value) | (size == F.lit(float("inf")))
    fractions = []
    for digits in range(_SIGNIFICANT_DIGITS):
        text = F.format_string(f"%.{digits}e", value)
        exponent = F.substring_index(text, "e", -1).cast("int")
        fractions.append(F.when(text.cast("double") == value, F.lit(digits) - exponent))
    layout = F.concat(F.lit("%."), F.greatest(F.coalesce(*fractions), F.lit(1)).cast("string"), F.lit("f"))
    return F.when(as_is, value.cast("string")).otherwise(F.call_function("format_string", layout, value))


def two_decimals(value: Column) -> Column:
    """Fixed two-decimal text, rounding half away from zero."""
    return F.format_string("%.2f", value)


def display_text(value: Column, kind: str) -> Column:
    """Text of a value in hover text: doubles as shortest decimals, null as empty."""
    text = shortest_decimal(value) if kind == "double" else value.cast("string")
    return F.coalesce(text, F.lit(""))


def tooltip(items: list[tuple[str, Column]]) -> Column:
    """Concatenate ``<b>{label}</b>: {text}<br>`` for each (label, text) item."""
    parts: list[Column] = []
    for label, text in items:
        parts += [F.lit(f"<b>{label}</b>: "), text, F.lit("<br>")]
    return F.concat(*parts)
