"""The closest parking meter of every ticket location."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.sphere import distance_m, is_placed, xyz
from curbside.operators.hot_spots import placed_locations
from curbside.sources.store import spread, written

# The cube around the Earth is halved this many times along each axis, step by step:
# a cube's side is then about 3 km after the fourth step and 50 m after the last.
HALVINGS = (3, 6, 9, 12, 14, 16, 18)
AXES = ("x", "y", "z")
# Up to so many halvings the Earth's surface crosses fewer than 100,000 cubes.
BROADCAST_HALVINGS = 6
# Bounds are compared with some room for rounding: a share, and a length in Earth radii.
SLACK = 1e-9
ROOM = 1e-12


def _cube(halvings: int) -> Column:
    """Number of the cube that holds a point of the unit sphere, after so many halvings."""
    cells = 1 << HALVINGS[-1]

    def on_axis(axis: str) -> Column:
        finest = F.least(F.floor((F.col(axis) + 1) / 2 * cells), F.lit(cells - 1))
        return F.shiftright(finest, HALVINGS[-1] - halvings)

    return reduce(lambda number, axis: number * (1 << 20) + on_axis(axis), AXES, F.lit(0).cast("long"))


def _cubes(points: DataFrame, name: str, coarse: int, fine: int) -> DataFrame:
    """The occupied cubes (``name``) with their ``parent_<name>`` and the bounds of their points on each axis."""
    box = [f(axis).alias(f"{name}_{f.__name__}_{axis}") for axis in AXES for f in (F.min, F.max)]
    cubes = points.groupBy(_cube(coarse).alias(f"parent_{name}"), _cube(fine).alias(name)).agg(*box)
    return F.broadcast(cubes) if fine <= BROADCAST_HALVINGS else cubes


def _least_apart(a: str, b: str) -> Column:
    """No point of box ``a`` is closer to one of box ``b``; squared."""
    gaps = [
        F.greatest(
            F.col(f"{a}_min_{x}") - F.col(f"{b}_max_{x}") - ROOM, F.col(f"{b}_min_{x}") - F.col(f"{a}_max_{x}") - ROOM, F.lit(0.0)
        )
        for x in AXES
    ]
    return sum((gap * gap for gap in gaps[1:]), gaps[0] * gaps[0])


def _most_apart(a: str, b: str) -> Column:
    """No point of box ``a`` is farther from one of box ``b``; squared."""
    spans = [
        F.greatest(F.col(f"{a}_max_{x}") - F.col(f"{b}_min_{x}"), F.col(f"{b}_max_{x}") - F.col(f"{a}_min_{x}"))
        for x in AXES
    ]
    return sum((span * span for span in spans[1:]), spans[0] * spans[0])


def nearest_meter(tickets: DataFrame, meters: DataFrame) -> DataFrame:
    """Each ticket location with its tickets, its closest meter and the distance to that.

    ``meters`` has ``meter_number``, ``latitude`` and ``longitude``. Meters and
    locations out of range take no part; without any meter, ``distance_m`` and
    ``meter_number`` are null. Of several closest meters the smallest number counts.

    Locations are looked up together with their neighbours in one small cube. From
    the whole Earth down to small cubes, locations and meters are divided alike, and
    only those cubes of meters are followed that may hold the closest one of some
    location. So a location far from all meters is no harder than others, and each
    is compared with few meters, however many there are around it.
    """

    def with_position(table: DataFrame) -> DataFrame:
        at = [column.alias(axis) for axis, column in zip(AXES, xyz(F.col("latitude"), F.col("longitude")))]
        return table.select("*", *at)

    finest = HALVINGS[-1]
    locations = with_position(placed_locations(tickets))
    locations = written(locations.withColumn("group", _cube(finest)), "ticket-locations", spread_by="group")
    placed = meters.where(is_placed(F.col("latitude"), F.col("longitude")))
    points = with_position(placed.groupBy("latitude", "longitude").agg(F.min("meter_number").alias("meter_number")))
    points = written(points.withColumn("cube", _cube(finest)), "meter-points")

    # At first all locations and all meters are in one cube, at most a diameter apart.
    near = _cubes(locations, "group", 0, 0).select("group", F.lit(0).cast("long").alias("cube"), F.lit(12.0).alias("reach"))
    for coarse, fine in zip((0, *HALVINGS), HALVINGS):
        pairs = (
            near.select(F.col("group").alias("parent_group"), F.col("cube").alias("parent_cube"), "reach")
            .join(_cubes(locations, "group", coarse, fine), "parent_group")
            .join(_cubes(points, "cube", coarse, fine), "parent_cube")
            .select("group", "cube", "reach", _least_apart("group", "cube").alias("least"), _most_apart("group", "cube").alias("most"))
        )
        # Some cube has a meter no farther than this from every location of the group.
        reach = F.min("most").over(Window.partitionBy("group"))
        within = F.col("least") <= F.col("reach") * (1 + SLACK)
        near = pairs.where(within).withColumn("reach", reach).where(within).select("group", "cube", "reach")
    distance = distance_m(*[F.col(c) for c in ("latitude", "longitude", "to_latitude", "to_longitude")])
    targets = points.select("cube", "meter_number", *[F.col(c).alias(f"to_{c}") for c in ("latitude", "longitude", *AXES)])
    # Meters within the chosen cubes are joined to the groups first, then to each location.
    candidates = spread(near.join(targets, "cube").drop("cube"), "group")
    straight = F.sqrt(sum(((F.col(axis) - F.col(f"to_{axis}")) ** 2 for axis in AXES), F.lit(0.0)))
    place = ["group", "latitude", "longitude"]
    closest = (
        locations.select(*place, *AXES).join(candidates, "group")
        .where(straight <= F.sqrt("reach") * (1 + SLACK) + ROOM)
        .groupBy(*place)
        .agg(F.min(F.struct(distance.alias("distance_m"), "meter_number")).alias("closest"))
    )
    return locations.select(*place, "ticket_count").join(closest, place, "left").select(
        "latitude", "longitude", "ticket_count", "closest.distance_m", "closest.meter_number"
    )
