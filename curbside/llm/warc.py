"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back.

Records are put together in frames of about a megabyte. Each frame is compressed
on its own, and a table at the end of a bundle tells where frames start, so one
record is read by decompressing one frame. Any Zstandard reader sees a bundle as
one WARC file: the table lies in a frame that readers skip.

A page whose payload another record holds already is kept as a revisit of it.

The index names each record's bundle, frame and offset in the frame. It also
decides which bundles count: a task that is lost may leave a bundle behind, but
no index row leads there, and the task's next attempt writes under a new name.
"""

from __future__ import annotations

import datetime
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import session
from curbside.llm import tables

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# One task reads about so many frames of a bundle.
TASK_FRAMES = 64
# Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_PREFIX = "urn:page:"

# The seekable format: a skippable frame of sizes, then their number, flags and a mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")

INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORD = (
    "record_id string, record_type string, refers_to string, url string, payload binary,"
    " payload_bytes long, payload_digest string"
)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or address, and the folder's path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def warc_record(
    record_id: str, url: str | None, payload: bytes, digest: str, date: str, refers_to: str | None = None
) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if url is not None:
        # Line breaks and spaces would end the field; what is printable stays as it is.
        fields["WARC-Target-URI"] = quote(url, safe="!\"#$%&'()*+,/:;<=>?@[\\]^`{|}")
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD`` from one WARC record."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    refers_to = fields.get("WARC-Refers-To")
    return (
        fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], refers_to and refers_to[1:-1], fields.get("WARC-Target-URI"),
        None if refers_to else payload, int(_fields(http)["Content-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    )


class Bundle:
    """A file of independent Zstandard frames that ends with their seek table."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.sizes: list[tuple[int, int]] = []
        self.written = 0
        self.waiting = bytearray()

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Take a record and return its frame, offset there and length."""
        place = len(self.sizes), len(self.waiting), len(record)
        self.waiting += record
        if len(self.waiting) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.waiting:
            frame = self.compressor.compress(bytes(self.waiting))
            self.file.write(frame)
            self.sizes.append((len(frame), len(self.waiting)))
            self.written += len(frame)
            self.waiting = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        table += FOOTER.pack(len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def frame_ranges(file) -> list[tuple[int, int]]:
    """Start and compressed length of each frame, from the seek table at the end of an open bundle."""
    end = file.size()
    count, flags, mark = FOOTER.unpack(file.read_at(FOOTER.size, end - FOOTER.size))
    if mark != SEEKABLE:
        raise ValueError("the file has no seek table")
    entry = struct.Struct("<III" if flags & 0x80 else "<II")
    table = file.read_at(count * entry.size, end - FOOTER.size - count * entry.size)
    ranges, start = [], 0
    for length, *_ in entry.iter_unpack(table):
        ranges.append((start, length))
        start += length
    return ranges


def write_archive(records: DataFrame, folder: str, date: datetime.datetime | None = None) -> DataFrame:
    """Write records to bundles in ``folder`` and return their index (``INDEX``).

    ``records`` has ``record_id``, ``url``, ``payload`` (binary), ``digest`` (SHA-256,
    hexadecimal) and ``refers_to``, the id of the record with the same payload or
    null. ``date`` is that of the capture: now, if none is given. A record longer
    than a frame gets one of its own.
    """
    date = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    _make_folder(folder)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        bundle = None
        for batch in batches:
            places = []
            for record_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                if bundle is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    bundle = Bundle(store, f"{path}/{name}")
                record = warc_record(record_id, url, payload, digest, date, refers_to)
                places.append((record_id, name, *bundle.add(record)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pd.DataFrame(places, columns=["record_id", "bundle", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    columns = records.select("record_id", "url", "payload", "digest", "refers_to")
    return tables.kept(columns.mapInPandas(written, INDEX), "archive-index")


def _make_folder(folder: str) -> None:
    store, path = _store(folder)
    store.create_dir(path)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records (``RECORD``) that rows of an index lead to; each frame is decompressed once.

    A revisit has no payload of its own, only the payload's length and digest.
    """

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        decompressor = zstandard.ZstdDecompressor()
        name, file, ranges = None, None, []
        for batch in batches:
            for frame in batch.itertuples():
                if frame.bundle != name:
                    name, file = frame.bundle, store.open_input_file(f"{path}/{frame.bundle}")
                    ranges = frame_ranges(file)
                start, length = ranges[frame.frame]
                data = decompressor.decompress(file.read_at(length, start))
                found = [parse_record(data[p["offset"] : p["offset"] + p["length"]]) for p in frame.places]
                yield pd.DataFrame(found, columns=[field.split()[0] for field in RECORD.split(", ")])

    # A frame holds about a megabyte of records, which bounds each list.
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    # Index rows are far smaller than what they lead to, so tasks are cut by frames and not by size.
    stretch = ["bundle", F.floor(F.col("frame") / TASK_FRAMES)]
    tasks = max(1, index.select(*stretch).distinct().count())
    return frames.repartition(tasks, *stretch).sortWithinPartitions("bundle", "frame").mapInPandas(opened, RECORD)


def with_originals(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages as records for :func:`write_archive`; repeated payloads refer to the page with the smallest id.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.

    - A null or empty ``html`` is an empty payload.
    - Payloads of fewer than ``least_bytes`` bytes are stored each time.
    - Rows that repeat the smallest id are all stored.
    - Pages without an id are stored and never referred to.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (
        records.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(F.col("page_id") > F.col("first"), F.concat(F.lit(RECORD_PREFIX), F.col("first")))
    return tables.join_groups(records, tables.kept(shared, "payloads"), "digest", "copies").select(
        F.concat(F.lit(RECORD_PREFIX), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "url", "payload", "digest", original.alias("refers_to"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and return each page's payload length, digest and record type."""
    folder = session.work_dir(spark, "archive")
    index = write_archive(with_originals(tables.read(spark, tables_dir, "pages")), folder)

    def page(record_id: str):
        return F.substring(record_id, len(RECORD_PREFIX) + 1, 20).try_cast("long")

    return read_records(index, folder).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
