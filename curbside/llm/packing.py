"""Pack tokenised documents into training sequences of one length.

Whole sequences are cut off long documents first. What remains of each document
falls into one of 64 size classes; their histogram is planned by column
generation (``cutting_stock``), and documents, ranked within their class, take
the places that the patterns offer. The small gaps this leaves are filled from
the last sequences, whose documents are cut to measure, and the tokens left at
the very end form sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from curbside.llm import cutting_stock, tables

VOCABULARY = "word_bpe_49k.json"
LENGTH = 4096
CLASSES = 64
END_ID = 2
# Characters of text whose ids a worker remembers before it starts afresh.
REMEMBERED_CHARS = 6_000_000
# Pieces of words that are encoded as one text.
JOINED_PIECES = 1000
# Finds anything but Latin letters, digits and common punctuation, such as marks that combine with a letter.
UNUSUAL = re.compile(r"[^!-~\u00a1-\u024f\u2010-\u2027]").search
# Sequences whose running totals are added up together.
BLOCK = 8192

_tokenizers: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that never join text across a space or newline.

    ``definition`` splits words by a pattern and marks the last token of each
    piece with a suffix. So the pieces of many words are encoded in one go, in
    lower case, and each is encoded once however many words it is part of.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Pieces come in lower case and composed, so their tokenizer only has to part them at spaces.
        self.piece_tokenizer = Tokenizer.from_str(definition)
        self.piece_tokenizer.encode_special_tokens = True
        self.piece_tokenizer.normalizer = normalizers.Sequence([])
        self.piece_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ])
        rules = json.loads(definition)
        self.cut = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        suffix = rules["model"]["end_of_word_suffix"]
        self.ends_piece = np.zeros(1 << 16, bool)
        self.ends_piece[[i for token, i in rules["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        self.known_chars = self.piece_chars = 0

    def _encode_pieces(self, pieces: list[str]) -> None:
        """Remember the ids of pieces, none of which the pattern splits further."""
        parts = [pieces[at : at + JOINED_PIECES] for at in range(0, len(pieces), JOINED_PIECES)]
        found = self.piece_tokenizer.encode_batch_fast(list(map(" ".join, parts)), add_special_tokens=False)
        for part, encoding in zip(parts, found):
            ids = np.array(encoding.ids, "<u2")
            ends = (2 * np.flatnonzero(self.ends_piece[ids]) + 2).tolist()
            ids = ids.tobytes()
            self.pieces.update(zip(part, [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        self.piece_chars += sum(map(len, pieces))

    def _encode_words(self, words: list[str]) -> None:
        """Remember the ids of words."""
        cut, others = {}, []
        for word in words:
            if UNUSUAL(word):
                others.append(word)
            else:
                lower = word.lower()
                if lower.isalpha():
                    cut[word] = (lower,)
                elif lower[-1] in ".," and lower[:-1].isalpha():
                    cut[word] = (lower[:-1], lower[-1])
                else:
                    cut[word] = self.cut(lower)
        if self.piece_chars > REMEMBERED_CHARS:
            self.pieces, self.piece_chars = {}, 0
        self._encode_pieces(list(set(chain.from_iterable(cut.values())).difference(self.pieces)))
        ids = self.pieces.__getitem__
        for word, pieces in cut.items():
            self.known[word] = ids(pieces[0]) if len(pieces) == 1 else b"".join(map(ids, pieces))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u2").tobytes()
        self.known_chars += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit numbers."""
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {"": b""}, 0
        encoded = []
        for text in texts:
            # Case makes no difference; lower-casing ASCII at once leaves fewer words to remember.
            words = (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
            encoded.append((words, list(map(self.known.get, words))))
        if new := {word for words, ids in encoded for word, x in zip(words, ids) if x is None}:
            self._encode_words(list(new))
        return [
            b"".join([self.known[word] if x is None else x for word, x in zip(words, ids)])
            for words, ids in encoded
        ]


def _tokenizer(definition: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if definition not in _tokenizers:
        if Tokenizer.from_str(definition).get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary must fit 16-bit ids")
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def tokenize(documents: DataFrame, definition_path: str | None = None, length: int = LENGTH) -> DataFrame:
    """Token ids of every document, with its place among those of its kind in the same task.

    ``row`` names the document, ``task`` the task that read it. ``size_class``
    is that of the tokens beyond whole sequences, ``rank`` counts earlier
    documents of that class in the task, ``whole_before`` earlier whole sequences.
    """
    with open(definition_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    unit = length // CLASSES

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _tokenizer(definition.value), TaskContext.get().partitionId()
        row, whole, ranks = task << 33, 0, [0] * (CLASSES + 1)
        for batch in batches:
            # A few hundred texts at a time keep memory low whatever their length.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + END_ID.to_bytes(2, "little") for x in tokenizer.encode(part.column("text").to_pylist())]
                places = []
                for x in ids:
                    size, rest = divmod(len(x) // 2, length)
                    kind = -(-rest // unit)
                    places.append((row, task, len(x) // 2, kind, ranks[kind], whole))
                    row, whole, ranks[kind] = row + 1, whole + size, ranks[kind] + 1
                columns = [pa.array(c, pa.int64()) for c in zip(*places)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns, pa.array(ids, pa.binary())], names=schema.fieldNames()
                )

    numbers = ("row", "task", "n_tokens", "size_class", "rank", "whole_before")
    schema = T.StructType([
        documents.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in numbers], T.StructField("ids", T.BinaryType())
    ])
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encoded, schema)


def _running_start(rows: DataFrame, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all lower ``sequence`` numbers, block by block."""
    rows = rows.withColumn("block", F.floor(F.col("sequence") / BLOCK))
    def before(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    blocks = rows.groupBy("block").agg(F.sum(amount).alias("total")).select(
        "block", F.coalesce(F.sum("total").over(before(Window.orderBy("block"))), F.lit(0)).alias("block_start")
    )
    inside = F.coalesce(F.sum(amount).over(before(Window.partitionBy("block").orderBy("sequence"))), F.lit(0))
    return rows.withColumn("inside", inside).join(blocks, "block").select(
        *[c for c in rows.columns if c != "block"], (F.col("block_start") + F.col("inside")).alias(name)
    )


def _place(bins: list[tuple[cutting_stock.Pattern, int]]) -> Column:
    """Sequence and order there of the document with ``size_class`` and ``rank``, by the planned patterns."""
    first = np.cumsum([0, *[n for _, n in bins]])
    offers = {}
    for size in {size for pattern, _ in bins for size in pattern}:
        using = [k for k, (pattern, _) in enumerate(bins) if size in pattern]
        ends = np.cumsum([bins[k][0][size] * bins[k][1] for k in using])
        offers[size] = (ends, np.array([first[k] for k in using]), np.array([bins[k][1] for k in using]))

    schema = T.StructType([T.StructField("sequence", T.LongType()), T.StructField("turn", T.LongType())])

    @F.pandas_udf(schema)
    def placed(kinds: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(kinds), 2), np.int64)
        kinds, ranks = kinds.to_numpy(), ranks.to_numpy()
        for kind in np.unique(kinds):
            chosen = kinds == kind
            ends, firsts, copies = offers[int(kind)]
            k = np.searchsorted(ends, ranks[chosen], side="right")
            inside = ranks[chosen] - np.where(k > 0, ends[k - 1], 0)
            out[chosen, 0] = firsts[k] + inside % copies[k]
            out[chosen, 1] = (inside // copies[k]) * (CLASSES + 1) + kind
        return pd.DataFrame(out, columns=["sequence", "turn"])

    return placed("size_class", "rank")


def _powers_of_two(total: int) -> list[int]:
    return [1 << k for k in reversed(range(total.bit_length())) if total >> k & 1]


def lay_out(tokens: DataFrame, length: int = LENGTH) -> DataFrame:
    """Pieces of the tokenised documents: ``row``, ``start``, ``length``, ``sequence_id``, ``offset``.

    Only counts per size class reach the driver. Every sequence is full, but for
    at most twelve at the end whose lengths are different powers of two.
    """
    spark = tokens.sparkSession
    # Documents were ranked within their task; tasks are now put in a row.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = tokens.groupBy("task", "size_class").agg(F.count("*").alias("n"))
    ranks = counts.select("task", "size_class", F.coalesce(
        F.sum("n").over(Window.partitionBy("size_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    ).alias("ranked"))
    whole = F.floor(F.col("n_tokens") / length)
    cut = tokens.where(F.col("n_tokens") >= length).groupBy("task").agg(F.sum(whole).alias("n"))
    firsts = cut.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    n_whole = cut.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pieces = tokens.where(F.col("n_tokens") >= length).join(firsts, "task").select(
        "row", "whole_before", "first", F.explode(F.sequence(F.lit(0).cast("long"), whole - 1)).alias("i")
    ).select(
        "row", (F.col("i") * length).alias("start"), F.lit(length).cast("long").alias("length"),
        (F.col("first") + F.col("whole_before") + F.col("i")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )

    demand = {r[0]: r[1] for r in counts.where("size_class > 0").groupBy("size_class").agg(F.sum("n")).collect()}
    if not demand:
        return pieces
    place = _place(cutting_stock.plan(demand, CLASSES))
    rest = (F.col("n_tokens") % length).alias("rest")
    placed = (
        tokens.where("size_class > 0").join(ranks, ["task", "size_class"])
        .select("row", "n_tokens", rest, "size_class", (F.col("ranked") + F.col("rank")).alias("rank"))
        .select("row", (F.col("n_tokens") - F.col("rest")).alias("start"), "rest", place.alias("place"))
        .select("row", "start", "rest", "place.*")
    )
    in_sequence = Window.partitionBy("sequence").orderBy("turn")
    placed = tables.kept(placed.select(
        "row", "start", "rest", "sequence", (F.sum("rest").over(in_sequence) - F.col("rest")).alias("offset")
    ), "packed")
    fills = placed.groupBy("sequence").agg(F.sum("rest").alias("fill"))
    total = placed.agg(F.sum("rest")).first()[0]
    n_full, tail = divmod(total, length)

    stays = F.col("sequence") < n_full
    # The gaps of the sequences that stay, end to end, are as long as the documents of the others.
    gaps = _running_start(
        fills.where(stays).select("sequence", "fill", (F.lit(length) - F.col("fill")).alias("size")), "size", "from"
    ).where("size > 0")
    gaps_end = n_full * length - (fills.where(stays).agg(F.coalesce(F.sum("fill"), F.lit(0))).first()[0])
    last, at = [], gaps_end
    for k, size in enumerate(_powers_of_two(tail)):
        last.append((n_full + k, 0, size, at))
        at += size
    gaps = gaps.select("sequence", "fill", "size", "from").union(
        spark.createDataFrame(last, "sequence long, fill long, size long, from long")
    )
    moved = placed.where(~stays).join(
        _running_start(fills.where(~stays), "fill", "first").select("sequence", "first"), "sequence"
    ).select("row", "start", "rest", (F.col("first") + F.col("offset")).alias("doc_from"))

    def stretches(begin: str, size: str) -> Column:
        """Numbers of the stretches of one sequence's length that an interval touches."""
        return F.explode(F.sequence(
            F.floor(F.col(begin) / length), F.floor((F.col(begin) + F.col(size) - 1) / length)
        )).alias("stretch")

    begin = F.greatest("doc_from", "from")
    end = F.least(F.col("doc_from") + F.col("rest"), F.col("from") + F.col("size"))
    fitted = (
        moved.select("*", stretches("doc_from", "rest")).join(gaps.select("*", stretches("from", "size")), "stretch")
        # An overlap counts in the stretch where it begins.
        .where((begin < end) & (F.floor(begin / length) == F.col("stretch")))
        .select(
            "row", (F.col("start") + begin - F.col("doc_from")).alias("start"), (end - begin).alias("length"),
            (F.col("sequence") + n_whole).alias("sequence_id"), (F.col("fill") + begin - F.col("from")).alias("offset"),
        )
    )
    staying = placed.where(stays).select(
        "row", "start", F.col("rest").alias("length"), (F.col("sequence") + n_whole).alias("sequence_id"), "offset"
    )
    return pieces.union(staying).union(fitted)


def pack(documents: DataFrame, definition_path: str | None = None, length: int = LENGTH) -> DataFrame:
    """Return a row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Each
    document's ids end with an end token, so a null or empty text is that token
    alone. ``ids`` are the piece's token ids as little-endian unsigned 32-bit
    numbers. Repeated rows and ids are packed as documents of their own.
    """
    tokens = tables.kept(tokenize(documents, definition_path, length), "tokens")
    spans = F.struct("start", "length", "sequence_id", "offset")
    pieces = lay_out(tokens.drop("ids", "doc_id"), length).groupBy("row").agg(F.collect_list(spans).alias("pieces"))
    whole = tokens.select("row", "doc_id", F.col("n_tokens").alias("doc_tokens"), "ids").join(pieces, "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("pieces")
                spans = lists.flatten()
                parent = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                starts, lengths = (spans.field(c).to_numpy(zero_copy_only=False) for c in ("start", "length"))
                ids = [np.frombuffer(x, "<u2").astype("<u4") for x in part.column("ids").to_pylist()]
                made = [ids[p][a : a + n].tobytes() for p, a, n in zip(parent.tolist(), starts.tolist(), lengths.tolist())]
                take = pa.array(parent)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(take), part.column("doc_tokens").take(take),
                    *[spans.field(c) for c in ("start", "length", "sequence_id", "offset")], pa.array(made, pa.binary()),
                ], names=schema.fieldNames())

    numbers = ("doc_tokens", "start", "length", "sequence_id", "offset")
    schema = T.StructType([
        documents.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in numbers], T.StructField("ids", T.BinaryType())
    ])
    return whole.select("doc_id", "doc_tokens", "pieces", "ids").mapInArrow(cut, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack(tables.read(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
