"""SimHash fingerprints of whole texts, and a search for those a few bits away.

Every word votes on each bit with the sign of its hash's bit and a weight that
grows with the word's length, so that common short words say little. The search
keeps one table per choice of blocks: fingerprints within the radius agree on at
least one choice in full, so equal keys find them all.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import tables

BITS = 128
RADIUS = 3
BLOCKS = 4
# Word lengths beyond this weigh no more. Votes of 8 million words fit their counters.
LONGEST_WORD = 15
# Documents that are put in order together; bands of them are then chained.
BAND_ROWS = 1000
# Beyond so many bands, they get longer instead. Their borders come from a sample of so many rows for each.
MOST_BANDS = 2000
BORDER_ROWS = 20
# A search asks for every document whose id is divisible by this.
ASKED = 100

# Two counters of 32 bits each in one long: that of a bit and of the bit 32 above it.
_LANES = (1 << 32) | 1
_LOW = (1 << 32) - 1


def _hashes(word: Column) -> list[Column]:
    return [F.xxhash64(word), F.xxhash64(F.lit("second half"), word)]


def _vote_sums(word: Column) -> list[Column]:
    """Sums that hold, for every bit, the weight of the words that set it; and the weight of all."""
    length = F.least(F.char_length(word), F.lit(LONGEST_WORD)).cast("long")
    weight = length * length
    sums = [
        F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_LANES)) * weight).alias(f"votes_{part}_{i}")
        for part, h in enumerate(_hashes(word))
        for i in range(32)
    ]
    return [*sums, F.sum(weight).alias("weight")]


def _majority(part: int) -> Column:
    """The 64 bits of one half: set where more than half of the weight voted for it."""
    bits = []
    for i in range(32):
        votes = F.col(f"votes_{part}_{i}")
        for bit, count in ((i, votes.bitwiseAND(F.lit(_LOW))), (i + 32, F.shiftrightunsigned(votes, 32))):
            value = (1 << bit) if bit < 63 else -(1 << 63)
            bits.append(F.when(2 * count > F.col("weight"), F.lit(value)).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def fingerprint_texts(texts: DataFrame, key: list[str], text: str) -> DataFrame:
    """Return the ``key`` columns, which tell rows apart, and the fingerprint's halves ``bits_a``, ``bits_b``.

    Words are what white space separates, in lower case. A text without words
    gets fingerprint zero. Equal texts get equal fingerprints.
    """
    words = texts.select(*key, F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")).alias("word"))
    votes = words.groupBy(*key).agg(*_vote_sums(F.col("word")))
    return votes.select(*key, _majority(0).alias("bits_a"), _majority(1).alias("bits_b"))


def distance(a: list[Column], b: list[Column]) -> Column:
    """Differing bits of two fingerprints, each given by its halves."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b)), F.lit(0))


def likeness(a: list[Column], b: list[Column]) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def _block_keys(radius: int, blocks: int) -> Column:
    width = BITS // blocks
    mask = F.lit((1 << width) - 1)
    pieces = [
        F.shiftrightunsigned(half, shift).bitwiseAND(mask)
        for half in ("bits_a", "bits_b")
        for shift in range(0, 64, width)
    ]
    return F.array(*[
        F.xxhash64(F.lit(number), *chosen) for number, chosen in enumerate(combinations(pieces, blocks - radius))
    ])


def search(asked: DataFrame, prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All ``prints`` within the radius of each fingerprint asked for, itself included.

    Both tables have ``bits_a`` and ``bits_b``; repeats are handled once. Returns
    ``asked_a``, ``asked_b``, ``bits_a``, ``bits_b`` and ``distance``.
    """
    if not 0 <= radius < blocks or blocks not in (4, 8, 16):
        raise ValueError("blocks must be 4, 8 or 16, and more than the radius")
    keyed = [
        table.select("bits_a", "bits_b").distinct().select("*", F.explode(_block_keys(radius, blocks)).alias("key"))
        for table in (asked, prints)
    ]
    asking = keyed[0].select(F.col("bits_a").alias("asked_a"), F.col("bits_b").alias("asked_b"), "key")
    apart = distance([F.col("asked_a"), F.col("asked_b")], [F.col("bits_a"), F.col("bits_b")])
    return (
        asking.join(keyed[1], "key")
        .select("asked_a", "asked_b", "bits_a", "bits_b", apart.alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )


def _band(rows: DataFrame, key: str) -> Column:
    """Number of the band that a row is in, by borders that leave about equally many rows in each band."""
    total = rows.count()
    bands = min(max(1, total // BAND_ROWS), MOST_BANDS)
    sample = rows.select(key).sample(min(1.0, bands * BORDER_ROWS / max(1, total)), seed=1).orderBy(key).collect()
    kind = rows.schema[key].dataType
    picked = [sample[len(sample) * i // bands][0] for i in range(1, bands)] if sample else []
    borders = F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in border.asDict().items()]).cast(kind) for border in picked
    ])
    if not picked:
        return F.lit(0)
    # Binary search for the number of borders up to the row's key.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(picked).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(borders, at + step - 1) <= F.col(key), at + step).otherwise(at)
    )


def with_next(rows: DataFrame, number: str, tie: str, carried: str) -> DataFrame:
    """Add ``next``: column ``carried`` of the row that follows in descending ``number``; the first follows the last.

    Also adds ``band`` and ``place``, which together name the row. Rows are put
    in order in bands of about equally many, and the first row of each band is
    copied to the end of the band before. Null numbers come last; ``tie`` orders
    equal ones.
    """
    falling = F.coalesce(F.bitwise_not(F.col(number).cast("long")), F.lit(0).cast("long"))
    key = F.struct(F.col(number).isNull().alias("missing"), falling.alias("falling"), F.col(tie).alias("tie"))
    rows = rows.withColumn("_key", key)
    rows = rows.withColumn("_band", _band(rows, "_key"))
    tops = rows.groupBy("_band").agg(F.min("_key").alias("_top"))
    onward = Window.orderBy("_band")
    tops = tops.select("_top", F.coalesce(
        F.lag("_band").over(onward),
        F.last("_band").over(onward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("_before"))
    # Written, so that its size is known: a short table then goes to all tasks and the rows stay put.
    tops = tables.kept(tops, "band-tops")
    own = F.struct(F.lit(False).alias("copy"), F.col("_band").alias("band"))
    copied = F.struct(F.lit(True).alias("copy"), F.col("_before").alias("band"))
    placed = rows.join(tops, rows["_key"] == tops["_top"], "left").select(
        "*", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copied))).alias("_in")
    )
    order = Window.partitionBy("_in.band").orderBy("_in.copy", "_key")
    return (
        placed.select("*", F.lead(carried).over(order).alias("next"), F.row_number().over(order).alias("place"))
        .where(~F.col("_in.copy"))
        .withColumn("band", F.col("_in.band"))
        .drop("_key", "_band", "_top", "_before", "_in")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of a version whose second half comes from the next document.

    The edited version shows how the likeness of fingerprints follows that of
    texts. ``near_documents`` is the number of other documents within the search
    radius, for every hundredth document.
    """
    text = F.coalesce("text", F.lit(""))
    documents = tables.read(spark, tables_dir, "documents").select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("tie"), F.char_length(text).cast("long").alias("n_chars")
    )
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next", F.lit(1), half)
    )
    versions = with_next(documents, "doc_id", "tie", "text").select(
        "band", "place", "doc_id", "tie", "n_chars", "text", edited.alias("edited")
    )
    key = ["band", "place", "doc_id", "tie", "n_chars", "edited_sha256", "is_edited"]
    versions = versions.select("*", F.sha2("edited", 256).alias("edited_sha256")).select(
        *key[:-1], F.explode(F.create_map(F.lit(False), "text", F.lit(True), "edited")).alias("is_edited", "version")
    )
    both = fingerprint_texts(versions, key, "version").groupBy(*key[:-1]).agg(*[
        F.max(F.when(F.col("is_edited") == is_edited, F.col(half))).alias(half.replace("bits", name))
        for is_edited, name in ((False, "bits"), (True, "edited"))
        for half in ("bits_a", "bits_b")
    ])
    both = tables.kept(both.drop("band", "place"), "fingerprints").withColumn("bits", F.struct("bits_a", "bits_b"))

    asked = F.col("doc_id") % ASKED == 0
    copies = both.groupBy("bits_a", "bits_b").agg(F.count("*").alias("n"))
    near = (
        search(both.where(asked), copies).join(copies, ["bits_a", "bits_b"])
        .groupBy(F.col("asked_a").alias("bits_a"), F.col("asked_b").alias("bits_b"))
        .agg((F.sum("n") - 1).alias("near"))
    )
    own, changed = [F.col("bits_a"), F.col("bits_b")], [F.col("edited_a"), F.col("edited_b")]

    def as_text(halves: list[Column]) -> Column:
        return F.lower(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in halves]))

    return with_next(both, "doc_id", "tie", "bits").join(near, ["bits_a", "bits_b"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(own).alias("fingerprint"),
        as_text(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, [F.col("next.bits_a"), F.col("next.bits_b")]).alias("near_next"),
        F.when(asked, F.col("near")).alias("near_documents"),
    )
