"""Group documents whose SimHash fingerprints differ in a few bits.

Two fingerprints within the radius are found by meeting in the middle: each
sends out every variant of itself within half the radius, and near ones share a
variant. An odd radius cannot be halved, so the bits are dealt into three
sections and one is left out at a time: whichever bits differ, leaving out a
section that holds one of them brings the others within an even radius.
Fingerprints that meet are compared bit by bit, and links are closed to groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import components, tables

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
SECTIONS = 3
HASH_SEED = 42
# Shingles whose bits are counted at once; also bounds the memory a long text takes.
_CHUNK = 255 * 256


def _votes(digests: bytes) -> np.ndarray:
    """How many of the 8-byte hashes have each of the 64 bits set, highest bit first."""
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    whole = len(bits) // 255 * 255
    # Sums of 255 bits fit a byte, which adds up many columns at a time.
    packed = bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8)
    return packed.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    Words are what ASCII white space separates, with A-Z lower-cased. A bit is
    set if more than half of the shingles' hashes have it set.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, votes = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _CHUNK):
        spans = zip(starts[i : i + _CHUNK], ends[i : i + _CHUNK])
        votes += _votes(b"".join([digest(joined[a:z], HASH_SEED) for a, z in spans]))
    return int(np.packbits(2 * votes > len(starts)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long; a null text is an empty one."""

    @F.pandas_udf("long")
    def simhashes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return simhashes(F.coalesce(text, F.lit("")))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(bits: Column, radius: int) -> Column:
    """Every variant of a fingerprint within half the radius, as an array of longs."""
    sections = SECTIONS if radius % 2 else 1
    made = []
    for section in range(sections):
        used = [i for i in range(BITS) if sections == 1 or i % sections != section]
        mask = F.lit(_signed(sum(1 << i for i in used)))
        for flips in range(radius // 2 + 1):
            for chosen in combinations(used, flips):
                made.append(bits.bitwiseAND(mask).bitwiseXOR(F.lit(_signed(sum(1 << i for i in chosen)))))
    return F.array(*made)


class _Groups:
    """Tells whether a link joins two groups that earlier links left apart."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        above = self.above
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    def joins(self, a: int, b: int) -> bool:
        a, b = self.top(a), self.top(b)
        if a != b:
            self.above[max(a, b)] = min(a, b)
        return a != b


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; counted unsigned, since NumPy counts a signed number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _near_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of fingerprints with the same key that lie within the radius and connect all that do.

    ``keys`` is sorted. Members near the first of their key are tied to it; the
    others are held against all members of that key.
    """
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(keys)])))
    first = np.repeat(prints[starts], sizes)
    apart = _apart(prints, first)
    near = (apart > 0) & (apart <= radius)
    found = [np.stack((first[near], prints[near]), axis=1)]
    far = np.add.reduceat((apart > radius).astype(np.int64), starts)
    for k in np.flatnonzero((far > 0) & (sizes > 2)):
        members = np.unique(prints[starts[k] : starts[k] + sizes[k]])
        left = members[_apart(members, prints[starts[k]]) > radius]
        for i in range(0, len(left), 256):
            some = left[i : i + 256]
            x, y = np.nonzero(_apart(some[:, None], members[None, :]) <= radius)
            pairs = np.stack((some[x], members[y]), axis=1)
            found.append(pairs[pairs[:, 0] != pairs[:, 1]])
    return np.unique(np.concatenate(found), axis=0)


def _links(radius: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links among rows sorted by variant, leaving out those that earlier ones imply."""
        groups = _Groups()
        keys = prints = np.empty(0, np.int64)

        def checked(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            pairs = _near_pairs(keys, prints, radius).tolist() if len(keys) else []
            return pd.DataFrame([p for p in pairs if groups.joins(*p)], columns=["a", "b"], dtype="int64")

        for batch in batches:
            keys = np.concatenate((keys, batch["variant"].to_numpy()))
            prints = np.concatenate((prints, batch["bits"].to_numpy()))
            if len(keys):
                # The last variant may go on in the next batch.
                whole = np.searchsorted(keys, keys[-1])
                yield checked(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield checked(keys, prints)

    return find


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``bits`` within the radius."""
    return (
        prints.select("bits", F.explode(_variants(F.col("bits"), radius)).alias("variant"))
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInPandas(_links(radius), "a long, b long")
    )


def group_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``bits`` (the fingerprint) and ``component_id``, one row per row of ``documents``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits, and ``component_id`` is the smallest ``doc_id`` that links lead to.

    - Null and empty texts have fingerprint 0 and are linked like any other.
    - Rows with a null ``doc_id`` are grouped too but never name a group; a
      group without any id has a null ``component_id``.
    - Other columns than ``doc_id`` and ``text`` are ignored.
    """
    marked = tables.kept(
        documents.select("doc_id", fingerprint(documents["text"], shingle_words).alias("bits")), "fingerprints"
    )
    # Copies share a fingerprint: from here on each is handled once.
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    found = components.connected_components(near_fingerprints(distinct.select("bits"), radius))
    rooted = distinct.join(found, distinct["bits"] == found["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The documents without those near an earlier one: of each group the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` are one document and stay or go together; rows
    without one stay.
    """
    copies = group_near_copies(documents).where("doc_id > component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return group_near_copies(tables.read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
