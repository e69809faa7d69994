"""Drop lines that many documents share: menus, licence notes, boilerplate.

Every document is split at newlines. A line's key is the line without ASCII
white space at both ends and with A-Z lower-cased. Keys are hashed, the number
of documents holding each hash is counted over the whole corpus, and lines whose
key reaches the threshold go from every document. The others stay in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm import tables

MIN_DOCUMENTS = 10


def _line_hashes(text: str) -> list[bytes]:
    # bytes.lower() and bytes.strip() know ASCII only, which is the rule for keys.
    digest = xxhash.xxh3_128_digest
    lines = text.encode("utf-8", "surrogatepass").lower().split(b"\n")
    return [digest(key) if (key := line.strip()) else b"" for line in lines]


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def distinct_line_hashes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct 128-bit keys of each text's lines, without that of empty lines."""
    for batch in texts:
        yield pd.Series([list(set(_line_hashes(text)) - {b""}) for text in batch])


KEPT = T.StructType([
    T.StructField("kept", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("n_dropped", T.LongType()),
])


@F.pandas_udf(KEPT)
def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Each text without the lines whose key is listed beside it, and the line counts."""
    for texts, dropped in batches:
        rows = []
        for text, keys in zip(texts, dropped):
            if keys is None or len(keys) == 0:
                rows.append((text, text.count("\n") + 1, 0))
                continue
            keys = set(keys)
            lines = text.split("\n")
            left = [line for line, key in zip(lines, _line_hashes(text)) if key not in keys]
            rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
        yield pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])


def drop_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, text: str = "text") -> DataFrame:
    """Return the input's rows as ``document`` (a struct), with ``kept``, ``n_lines`` and ``n_dropped``.

    - Each row counts as one document, so a repeated row counts again.
    - A null or empty text is one empty line. Lines with an empty key always stay.
    - A document that loses all lines keeps its row, with ``kept`` empty.
    - Other columns, whatever their names, are untouched inside ``document``.
    """
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("document"),
        F.coalesce(documents[text], F.lit("")).alias("line_text"),
    )
    lines = rows.select(
        *tables.text_key(F.col("line_text")), F.explode(distinct_line_hashes("line_text")).alias("line")
    )
    lines = tables.kept(lines, "line-keys")
    common = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("line")
    # Written too, so that the join below reads both sides as they are and can split a hot line.
    common = tables.kept(common, "common-lines")
    # What a text loses depends on the text alone, so copies share one row here.
    losses = (
        lines.join(common, "line")
        .groupBy("text_a", "text_b")
        .agg(F.collect_set("line").alias("dropped"))
    )
    return (
        rows.select("*", *tables.text_key(F.col("line_text")))
        .join(losses, ["text_a", "text_b"], "left")
        .select("document", without_lines("line_text", "dropped").alias("result"))
        .select("document", "result.*")
    )


def without_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with common lines gone from ``text`` and ``n_chars`` brought up to date."""
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    found = drop_common_lines(documents, min_documents)
    return found.select(*[
        F.when(F.col("n_dropped") > 0, changed[c]).otherwise(F.col(f"document.{c}")).alias(c)
        if c in changed else F.col("document")[c].alias(c)
        for c in documents.columns
    ])


def document_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many go as common, and a digest of the text that stays."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(documents).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
