"""The map's green-white-red colour scale as one column expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.schema import COLOR_SCALE_UNITS, COLOR_STOPS


def _rgb(hex_color: str) -> tuple[int, int, int]:
    return tuple(int(hex_color[i : i + 2], 16) for i in (1, 3, 5))


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor division of longs by a positive long."""
    exact_multiple = numerator - F.pmod(numerator, denominator)
    return F.call_function("div", exact_multiple, denominator)


def scale_units(count: Column, low: Column, high: Column, span: int = COLOR_SCALE_UNITS) -> tuple[Column, Column]:
    """Position of ``count`` on the scale as the exact fraction ``num / den``.

    ``units = (count - low) * span / (high - low)``, or the middle of the
    scale, ``span / 2``, when every count is equal.
    """
    spread = (high - low).cast("long")
    flat = spread == F.lit(0)
    num = F.when(flat, F.lit(span).cast("long")).otherwise((count - low).cast("long") * F.lit(span))
    den = F.when(flat, F.lit(2).cast("long")).otherwise(spread)
    return num, den


def with_scale_color(
    df: DataFrame, count: Column, low: Column, high: Column, name: str = "color", stops=COLOR_STOPS,
    span: int = COLOR_SCALE_UNITS,
) -> DataFrame:
    """Add column ``name``: the colour of ``count`` on a scale from ``low`` to ``high``.

    The position on the scale is computed once per row as two helper
    columns, which the colour expression then reads many times.
    """
    num, den = scale_units(count, low, high, span)
    staged = df.withColumn("_units_num", num).withColumn("_units_den", den)
    colored = staged.withColumn(name, units_color(F.col("_units_num"), F.col("_units_den"), stops))
    return colored.drop("_units_num", "_units_den")


def units_color(num: Column, den: Column, stops=COLOR_STOPS) -> Column:
    """Colour ``#RRGGBB`` at position ``num / den`` on the scale given by ``stops``.

    Between two neighbouring stops each RGB channel is linear in units and
    rounded as ``floor(x + 0.5)``; on a stop it is that stop's colour. The
    arithmetic is on exact integers, so values on a stop are never off by one.
    """

    def channel(index: int) -> Column:
        value = None
        for (u0, c0), (u1, c1) in zip(stops, stops[1:]):
            v0, v1 = _rgb(c0)[index], _rgb(c1)[index]
            width = F.lit(u1 - u0) * den
            offset = num - F.lit(u0) * den
            # floor(v0 + (v1 - v0) * offset / width + 1/2) without rounding error.
            rounded = F.lit(v0) + floor_div(F.lit(2 * (v1 - v0)) * offset + width, F.lit(2) * width)
            in_segment = num < F.lit(u1) * den
            value = F.when(in_segment, rounded) if value is None else value.when(in_segment, rounded)
        return value.otherwise(F.lit(_rgb(stops[-1][1])[index]))

    return F.format_string("#%02X%02X%02X", channel(0), channel(1), channel(2))


def scale_position(count: Column, low: Column, high: Column) -> Column:
    """``(count - low) / (high - low)`` in [0, 1], or 0.5 when every count is equal."""
    spread = high - low
    return F.when(spread == F.lit(0), F.lit(0.5)).otherwise(
        F.try_divide((count - low).cast("double"), spread.cast("double"))
    )


def units_color_sql(num: str, den: str, stops=COLOR_STOPS) -> str:
    """The same colour rule as SQL text over two integer expressions, for reference queries."""

    def channel(index: int) -> str:
        cases = []
        for (u0, c0), (u1, c1) in zip(stops, stops[1:]):
            v0, v1 = _rgb(c0)[index], _rgb(c1)[index]
            width = f"({u1 - u0} * {den})"
            cases.append(
                f"WHEN {num} < {u1} * {den} THEN CAST({v0} + floor((2 * {v1 - v0} * ({num} - {u0} * {den})"
                f" + {width}) / (2 * {width})) AS INTEGER)"
            )
        return f"CASE {' '.join(cases)} ELSE {_rgb(stops[-1][1])[index]} END"

    return f"printf('#%02X%02X%02X', {channel(0)}, {channel(1)}, {channel(2)})"
