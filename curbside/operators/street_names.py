"""Street names that may be misspellings of one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.locations import count_groups
from curbside.sources.store import written

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MOST_EDITS = 2


def plain_name(name: Column) -> Column:
    """A street name in lower case (A-Z only), with single spaces and none around."""
    return F.trim(F.regexp_replace(F.translate(name, UPPER, UPPER.lower()), " +", " "))


def _pieces(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of each piece of a name, one more piece than there may be edits."""
    count = MOST_EDITS + 1
    cuts = [F.floor(length * k / count).cast("int") for k in range(count + 1)]
    return [(start, end - start) for start, end in zip(cuts, cuts[1:])]


def street_name_variants(tickets: DataFrame) -> DataFrame:
    """Pairs of names at most two edits apart that hold the same digits, with the tickets under each.

    ``name`` is the one on more tickets, on a tie the smaller. An edit inserts,
    deletes or replaces one character.

    Names are cut into three pieces. Two edits can touch two of them, so two names
    that match share the third, moved by two places at most. Only names that share
    a piece, and whose digits and lengths fit, are compared.
    """
    street = plain_name(F.col("street_name"))
    names = count_groups(tickets.select(street.alias("name")).where("name != ''"), ["name"], "tickets")
    names = written(
        names.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")).withColumn("length", F.length("name")),
        "street-names", spread_by="name",
    )
    own = F.array(*[
        F.struct(F.lit(k).alias("piece"), F.substring(F.col("name"), start + 1, size).alias("text"))
        for k, (start, size) in enumerate(_pieces(F.col("length")))
    ])
    filed = names.select("name", "tickets", "digits", "length", F.explode(own).alias("p")).select("*", "p.*").drop("p")

    # A name looks among those of its own length and up to two characters longer.
    longer = names.select("*", F.explode(F.array(*[F.lit(k) for k in range(MOST_EDITS + 1)])).alias("more"))
    other = F.col("length") + F.col("more")
    looked_for = F.array(*[
        F.struct(F.lit(k).alias("piece"), F.substring(F.col("name"), start + 1 + moved, size).alias("text"))
        for k, (start, size) in enumerate(_pieces(other))
        for moved in range(-MOST_EDITS, MOST_EDITS + 1)
    ])
    asking = (
        longer.select(
            F.col("name").alias("a"), F.col("tickets").alias("a_tickets"), "digits", other.alias("length"),
            F.explode(F.array_distinct(looked_for)).alias("p"),
        )
        .select("*", "p.*").drop("p")
    )
    pairs = asking.join(filed, ["digits", "length", "piece", "text"]).where(
        (F.length("a") < F.col("length")) | (F.col("a") < F.col("name"))
    )
    distance = F.levenshtein("a", "name", MOST_EDITS)
    near = pairs.select("a", "a_tickets", "name", "tickets", distance.alias("distance")).where("distance > 0").distinct()
    first = F.struct(F.col("a_tickets").alias("tickets"), F.col("a").alias("name"))
    second = F.struct("tickets", "name")
    swapped = (F.col("tickets") > F.col("a_tickets")) | ((F.col("tickets") == F.col("a_tickets")) & (F.col("name") < F.col("a")))
    ordered = near.select(
        "distance", F.when(swapped, second).otherwise(first).alias("main"), F.when(swapped, first).otherwise(second).alias("other")
    )
    return ordered.select(
        "main.name", F.col("other.name").alias("variant"), "distance", F.col("main.tickets").alias("name_tickets"),
        F.col("other.tickets").alias("variant_tickets"),
    )
