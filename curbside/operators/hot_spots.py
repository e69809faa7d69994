"""Hot spots: busy ticket locations joined with those close by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.sphere import Grid, distance_m, is_placed
from curbside.operators.groups import linked_groups
from curbside.operators.locations import count_groups
from curbside.sources.store import written

REACH_M = 50.0
# A location is busy if it and those within reach hold one in so many of all tickets.
BUSY_SHARE = 10_000


def placed_locations(tickets: DataFrame) -> DataFrame:
    """Tickets per exact location (``ticket_count``), for locations in range."""
    placed = tickets.where(is_placed(F.col("latitude"), F.col("longitude")))
    return count_groups(placed, ["latitude", "longitude"], "ticket_count")


def _with_distance(near: DataFrame, others: DataFrame) -> DataFrame:
    """Rows of ``near`` beside each of ``others`` in their ``near_cell``, with the distance."""
    others = others.select(
        F.col("cell").alias("near_cell"), F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"),
        F.col("ticket_count").alias("to_count"),
    )
    return near.join(others, "near_cell").withColumn(
        "distance", distance_m(*[F.col(c) for c in ("latitude", "longitude", "to_latitude", "to_longitude")])
    )


def busy_locations(locations: DataFrame, reach_m: float = REACH_M, share: int = BUSY_SHARE) -> DataFrame:
    """The locations that, with all others within reach, hold at least one in ``share`` of all tickets.

    Totals decide most cases. Where even the few large blocks around a location
    hold too few tickets, it is not busy. Any two locations of a small cell are
    within reach, so all locations of a cell with enough tickets are. Enough
    tickets can lie in few places only, so few locations are left whose
    distances to others count.
    """
    cells, blocks = Grid(reach_m), Grid(reach_m, 2 * reach_m)
    point = F.col("latitude"), F.col("longitude")
    locations = written(
        locations.select("*", cells.cell(*point).alias("cell"), blocks.cell(*point).alias("block")),
        "ticket-locations", spread_by="cell",
    )
    total = locations.agg(F.coalesce(F.sum("ticket_count"), F.lit(0))).first()[0]

    def enough(tickets: Column) -> Column:
        return tickets * share >= total

    keys = ["latitude", "longitude", "ticket_count", "cell"]
    in_block = locations.groupBy("block").agg(F.sum("ticket_count").alias("most"))
    around = locations.select(*keys, F.explode(blocks.near_cells(*point)).alias("block")).join(in_block, "block")
    in_cell = locations.groupBy("cell").agg(F.sum("ticket_count").alias("least"))
    possible = written(
        around.groupBy(*keys).agg(F.sum("most").alias("most")).where(enough(F.col("most"))).drop("most").join(in_cell, "cell"),
        "reachable-tickets",
    )
    unsure = possible.where(~enough(F.col("least"))).select("*", F.explode(cells.near_cells(*point)).alias("near_cell"))
    # Tickets of the own cell are all within reach and already counted.
    pairs = _with_distance(unsure.where("near_cell != cell"), locations).where(F.col("distance") <= reach_m)
    found = pairs.groupBy(*keys, "least").agg(F.sum("to_count").alias("near_count"))
    sure = possible.where(enough(F.col("least")))
    return sure.select(*keys).unionByName(found.where(enough(F.col("least") + F.col("near_count"))).select(*keys))


def hot_spots(tickets: DataFrame, reach_m: float = REACH_M, share: int = BUSY_SHARE) -> DataFrame:
    """Busy locations joined to hot spots by chains of steps within reach: one row per hot spot.

    ``latitude`` and ``longitude`` are those of its southernmost busy location, the
    westernmost on a tie; ``location_count`` and ``ticket_count`` cover its busy
    locations. A busy location without busy ones near is a hot spot by itself.
    """
    busy = written(busy_locations(placed_locations(tickets), reach_m, share), "busy-locations")
    near = Grid(reach_m).near_cells(F.col("latitude"), F.col("longitude"))
    # Locations of one cell belong together anyway, so only cells are linked, each pair from one side.
    ahead = busy.select("*", F.explode(near).alias("near_cell")).where("near_cell > cell")
    links = _with_distance(ahead, busy).where(F.col("distance") <= reach_m).select("cell", "near_cell").distinct()
    groups = linked_groups(links).withColumnRenamed("node", "cell")
    return (
        busy.join(groups, "cell", "left")
        .groupBy(F.coalesce("root", "cell").alias("spot"))
        .agg(
            F.min(F.struct("latitude", "longitude")).alias("corner"),
            F.count(F.lit(1)).alias("location_count"),
            F.sum("ticket_count").alias("ticket_count"),
        )
        .select("corner.latitude", "corner.longitude", "location_count", "ticket_count")
    )
