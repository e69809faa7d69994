"""Render logged conversations as training text, once each.

A chat service that logs the whole conversation after every reply leaves many
snapshots, each the start of a longer one. Turns are hashed, and the hashes of
turns 1..k are rolled into one for every k. A conversation whose full hash is
such a prefix of a longer one is a snapshot; an anti-join drops it, and what is
left is rendered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import tables

# Turns without a conversation id belong to no real conversation, and there may be
# very many of them; they are handled in parts of so many.
PART_TURNS = 1000
START, END = "<|im_start|>", "<|im_end|>"


def _same(*pairs: tuple[str, str]) -> Column:
    return reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs])


def ordered(turns: DataFrame) -> DataFrame:
    """Each different turn once, with ``row``, which rises in order of conversation, number, role and text.

    ``block`` tells which stretch of that order a row is in; rows of a block are
    numbered without gaps.
    """
    columns = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*columns).distinct().orderBy(*columns).withColumn("row", F.monotonically_increasing_id())
    return tables.kept(rows, "turns").withColumn("block", F.shiftright("row", 33))


def block_starts(rows: DataFrame) -> DataFrame:
    """For each ``of_conv`` and ``of_block``, what to add to ``row`` for the turn's position in its conversation.

    Blocks are counted and then put in a row, so no conversation is numbered in one task.
    """
    counts = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        F.col("conv_id").alias("of_conv"),
        F.col("block").alias("of_block"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_row")).alias("shift"),
    )


def in_parts(rows: DataFrame, starts: DataFrame, part_turns: int | None = None) -> DataFrame:
    """The rows whose block is among ``starts``, with the ``part`` of the conversation that they belong to."""
    place = F.col("row") + F.col("shift")
    part = F.when(F.col("conv_id").isNull(), F.floor(place / (part_turns or PART_TURNS))).otherwise(
        F.floor(place / part_turns) if part_turns else F.lit(0)
    )
    joined = rows.join(starts, _same(("conv_id", "of_conv"), ("block", "of_block")))
    return joined.select(*rows.columns, part.cast("long").alias("part"))


def _turn_hash(seed: int) -> Column:
    # A null is hashed as such: xxhash64 alone would skip it.
    fields = [x for c in ("turn", "role", "text") for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *fields)


def snapshots(turns: DataFrame) -> DataFrame:
    """The id, as ``snapshot``, of each conversation that is the start of a longer one.

    ``turns`` are different turns in parts. A rolled hash is the exclusive or of
    the hashes of all turns up to a number. Each covers the turn's number, so
    their order counts.
    """
    hashed = turns.select("conv_id", "part", "turn", _turn_hash(1).alias("a"), _turn_hash(2).alias("b"))
    # In a struct, a null number is told from the lack of a next part.
    number = F.struct("turn")
    parts = hashed.groupBy("conv_id", "part").agg(
        F.bit_xor("a").alias("part_a"), F.bit_xor("b").alias("part_b"),
        F.min(number).alias("first_turn"), F.max("turn").alias("last_turn"),
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("conv_id").alias("of_conv"),
        F.col("part").alias("of_part"),
        F.coalesce(F.bit_xor("part_a").over(before), F.lit(0)).alias("before_a"),
        F.coalesce(F.bit_xor("part_b").over(before), F.lit(0)).alias("before_b"),
        F.bit_xor("part_a").over(whole).alias("full_a"),
        F.bit_xor("part_b").over(whole).alias("full_b"),
        F.lead("first_turn").over(whole.orderBy("part")).alias("next_turn"),
        F.max("last_turn").over(whole).alias("end_turn"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    rolled = hashed.select(
        "conv_id", "part", "turn", F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b")
    )
    prefixes = (
        rolled.join(parts, _same(("conv_id", "of_conv"), ("part", "of_part")))
        .where(F.coalesce(F.col("turn") < F.col("end_turn"), F.col("end_turn").isNotNull()))
        # Turns of one number count together, also when the next part has more of them.
        .where(~number.eqNullSafe(F.col("next_turn")))
        .select(
            F.col("a").bitwiseXOR(F.col("before_a")).alias("full_a"),
            F.col("b").bitwiseXOR(F.col("before_b")).alias("full_b"),
        )
        .distinct()
    )
    whole_ones = parts.where(F.col("of_part") == 0)
    return whole_ones.join(prefixes, ["full_a", "full_b"], "left_semi").select(F.col("of_conv").alias("snapshot"))


def render_conversations(
    turns: DataFrame, start: str = START, end: str = END, part_turns: int | None = None
) -> DataFrame:
    """Text of every conversation that no longer one begins with: ``conv_id``, ``part``, ``n_turns``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    - Turns go by number, then role, then text; null numbers come first.
    - A turn logged twice with the same content counts once.
    - Equal conversations under different ids all stay: none is longer.
    - Turns without a conversation id form one conversation with a null id.
    - Null roles and texts are rendered empty.
    - Part 0 is the whole conversation. Only where ``part_turns`` is given are
      longer ones cut into parts of so many turns, each a text of its own. Turns
      without a conversation id always come in parts.
    """
    rows = ordered(turns)
    starts = block_starts(rows)
    found = snapshots(in_parts(rows, starts, part_turns))
    kept = in_parts(rows, starts.join(found, _same(("of_conv", "snapshot")), "left_anti"), part_turns)
    rendered = F.transform(
        F.sort_array("turns"),
        lambda t: F.concat(
            F.lit(start), F.coalesce(t["role"], F.lit("")), F.lit("\n"), F.coalesce(t["text"], F.lit("")),
            F.lit(end + "\n"),
        ),
    )
    return (
        kept.groupBy("conv_id", "part")
        .agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns"))
        .select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"), F.concat_ws("", rendered).alias("text"))
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every logged conversation that is not a snapshot of a longer one."""
    return render_conversations(tables.read(spark, tables_dir, "conversations"))
