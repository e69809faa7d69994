"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is cut by the vocabulary's split pattern. A piece that is a token as it
stands is found by one probe of a minimal perfect hash. Any other piece starts
as a linked list of its bytes, and a heap hands out the neighbours to merge, the
lowest rank first and the leftmost of equals.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm import tables

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text whose ids a worker remembers before it sets them aside, for as many more.
REMEMBERED_CHARS = 4_000_000


class PerfectHash:
    """Maps each of n known keys to a slot of its own among n, with one probe.

    Keys are thrown into buckets. From the largest bucket on, a shift is sought
    that sends all its keys to free slots; a bucket of one key names its slot.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        thrown: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            mixed = xxhash.xxh3_64_intdigest(key)
            thrown[mixed % self.buckets].append((mixed, i))
        self.shifts = [0] * self.buckets
        self.slots = [-1] * self.size
        free = iter(range(self.size))
        for bucket in sorted(range(self.buckets), key=lambda b: -len(thrown[b])):
            members = thrown[bucket]
            if len(members) == 1:
                slot = next(s for s in free if self.slots[s] < 0)
                self.shifts[bucket] = -1 - slot
                self.slots[slot] = members[0][1]
            elif members:
                shift = 0
                while True:
                    taken = {self._slot(mixed, shift) for mixed, _ in members}
                    if len(taken) == len(members) and all(self.slots[s] < 0 for s in taken):
                        break
                    shift += 1
                self.shifts[bucket] = shift
                for mixed, i in members:
                    self.slots[self._slot(mixed, shift)] = i

    def _slot(self, mixed: int, shift: int) -> int:
        return ((mixed >> 20) + shift * ((mixed >> 42) | 1)) % self.size

    def find(self, key: bytes) -> int:
        """Position of a known key; of an unknown one, that of some other key."""
        mixed = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[mixed % self.buckets]
        return self.slots[-1 - shift if shift < 0 else self._slot(mixed, shift)]


class Codec:
    """Encodes texts to ids and ids to bytes. ``vocabulary`` is the text of a rank file."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN) -> None:
        lines = [line.split() for line in vocabulary.splitlines() if line]
        self.tokens = [base64.b64decode(token) for token, _ in lines]
        self.ids = [int(rank) for _, rank in lines]
        self.ranks = dict(zip(self.tokens, self.ids))
        self.bytes_of = dict(zip(self.ids, self.tokens))
        self.hash = PerfectHash(self.tokens)
        # Ranks of all pairs of bytes, which every merge begins with.
        self.pairs = [self.ranks.get(bytes(divmod(pair, 256))) for pair in range(1 << 16)]
        self.pieces = regex.compile(pattern).findall
        self.spans = regex.compile(r" (?=\S)").split
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.merged: dict[bytes, tuple[int, ...]] = {}
        self.known_chars = 0

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a piece that is no token: merge neighbours, lowest rank first."""
        rank, n = self.ranks.get, len(piece)
        # The part that starts at i ends at end[i]; 0 marks a start that was merged away.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        # An entry is one number: the rank, then where the pair starts and stops.
        bits = n.bit_length()
        places, high = (1 << bits) - 1, 2 * bits
        pairs = self.pairs
        heap = [
            r << high | i << bits | i + 2
            for i, (a, b) in enumerate(zip(piece, piece[1:])) if (r := pairs[a << 8 | b]) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, stop = entry >> bits & places, entry & places
            middle = end[i]
            if not middle or middle == n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            before[stop] = i
            if stop < n and (r := rank(piece[i : end[stop]])) is not None:
                heappush(heap, r << high | i << bits | end[stop])
            left = before[i]
            if left >= 0 and (r := rank(piece[left:stop])) is not None:
                heappush(heap, r << high | left << bits | stop)
        ids, i = [], 0
        while i < n:
            ids.append(rank(piece[i : end[i]]))
            i = end[i]
        return tuple(ids)

    def encode_span(self, span: str) -> bytes:
        ids = array("I")
        for match in self.pieces(span):
            piece = match.encode("utf-8", "replace")
            at = self.hash.find(piece)
            if self.tokens[at] == piece:
                ids.append(self.ids[at])
            elif found := self.merged.get(piece):
                ids.extend(found)
            else:
                self.merged[piece] = found = self.merge(piece)
                ids.extend(found)
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers.

        A space before a character that is not white space begins a piece, also
        at the end of a run of white space. So a text is cut there and nowhere
        else, and spans seen before are not encoded again.
        """
        first, *rest = self.spans(text)
        known, older = self.known, self.older
        for span in set(rest).difference(known):
            known[span] = older.get(span) or self.encode_span(" " + span)
            self.known_chars += len(span)
        ids = self.encode_span(first) + b"".join(map(known.__getitem__, rest))
        if self.known_chars > REMEMBERED_CHARS:
            # Spans that keep coming up are taken over from the older ones; the rest is forgotten.
            self.older, self.known, self.merged, self.known_chars = known, {}, {}, 0
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def _vocabulary(spark: SparkSession, path: str | None):
    """The rank file, sent once to every executor: about a megabyte."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit numbers; null counts as empty."""
    vocabulary = _vocabulary(spark, vocabulary_path)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary.value)
        for texts in batches:
            yield texts.map(codec.encode)

    return encoded(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, vocabulary_path: str | None = None) -> Column:
    """The bytes that token ids stand for; null ids stay null."""
    vocabulary = _vocabulary(spark, vocabulary_path)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary.value)
        for ids in batches:
            yield ids.map(codec.decode, na_action="ignore")

    return decoded(ids)


DIGESTS = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType()),
])


def round_trip_digests(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """Encode and decode a text column, and keep only the token count and digests of ids and bytes.

    The ids are digested as decimals with a space between. Texts are handled one
    by one, so a worker never holds the ids of a whole batch.
    """
    vocabulary = _vocabulary(spark, vocabulary_path)

    @F.pandas_udf(DIGESTS)
    def digested(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary.value)
        decimal = {i: str(i) for i in codec.ids}.__getitem__
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text)
                written = " ".join(map(decimal, np.frombuffer(ids, "<u4").tolist()))
                rows.append((
                    len(ids) // 4,
                    hashlib.sha256(written.encode()).hexdigest(),
                    hashlib.sha256(codec.decode(ids)).hexdigest(),
                ))
            yield pd.DataFrame(rows, columns=DIGESTS.fieldNames())

    return digested(F.coalesce(text, F.lit("")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    documents = tables.read(spark, tables_dir, "documents")
    return documents.select("doc_id", round_trip_digests(spark, F.col("text")).alias("found")).select("doc_id", "found.*")
