"""Outlines of districts: the smallest convex shape around their tickets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.sphere import is_placed

# Points are compared in whole millionths of a degree, so turns are exact.
UNITS = 1_000_000
POINTS = "community_district int, east long, north long"
CORNERS = "community_district int, corner int, latitude double, longitude double"
# How many tasks share the merging of one district's first outlines.
MERGERS = 16


def convex_corners(points: np.ndarray) -> np.ndarray:
    """Corners of the convex hull of whole-number points (east, north), anticlockwise from the southernmost.

    Of several southernmost corners the westernmost comes first. Points on the
    straight edge between two corners are left out.
    """
    # In order of north, then east, the first point is where the outline starts.
    points = np.unique(points[:, ::-1], axis=0)[:, ::-1]
    if len(points) < 3:
        return points

    def chain(ordered: list[list[int]]) -> list[list[int]]:
        corners: list[list[int]] = []
        for point in ordered:
            while len(corners) > 1 and _turn(corners[-2], corners[-1], point) <= 0:
                corners.pop()
            corners.append(point)
        return corners[:-1]

    ordered = points.tolist()
    return np.array(chain(ordered) + chain(ordered[::-1]))


def _turn(a: list[int], b: list[int], c: list[int]) -> int:
    """Positive if the way from a over b to c turns left."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The corners of each district's points in one task; only corners are kept between batches."""
    kept: dict[int, np.ndarray] = {}
    for batch in batches:
        for district, own in batch.groupby("community_district"):
            points = own[["east", "north"]].to_numpy()
            kept[district] = convex_corners(np.concatenate([kept[district], points]) if district in kept else points)
    for district, corners in kept.items():
        yield pd.DataFrame({"community_district": district, "east": corners[:, 0], "north": corners[:, 1]})


def _numbered(district: tuple, points: pd.DataFrame) -> pd.DataFrame:
    corners = convex_corners(points[["east", "north"]].to_numpy())
    return pd.DataFrame({
        "community_district": district[0], "corner": np.arange(1, len(corners) + 1),
        "latitude": corners[:, 1] / UNITS, "longitude": corners[:, 0] / UNITS,
    })


def district_outlines(tickets: DataFrame) -> DataFrame:
    """One row per corner of each community district's outline, numbered anticlockwise.

    Coordinates are rounded to a millionth of a degree. Tickets without a district
    or a place in range are left out, as are those at exactly (0, 0), which stands
    for no place. Points on one line have its ends as corners.

    Every task first reduces its tickets to one outline per district, so a district
    with most of the tickets sends no more points than others.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    placed = tickets.where(F.col("community_district").isNotNull() & is_placed(latitude, longitude))

    def units(value):
        # Decimal arithmetic rounds halves of the number as written, away from zero.
        return F.round(value.cast("string").cast("decimal(30, 20)"), 6) * UNITS

    points = placed.where((latitude != 0) | (longitude != 0)).select(
        "community_district", units(longitude).cast("long").alias("east"), units(latitude).cast("long").alias("north")
    )
    first = points.mapInPandas(_outlines, POINTS)
    dealt = first.repartition("community_district", F.pmod(F.xxhash64("east", "north"), F.lit(MERGERS)))
    return dealt.mapInPandas(_outlines, POINTS).groupBy("community_district").applyInPandas(_numbered, CORNERS)
