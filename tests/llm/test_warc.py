import hashlib
import os

import pytest
import zstandard
from pyspark.sql import functions as F

from curbside.llm import warc

SHARED = "<p>" + "shared words " * 20


@pytest.fixture()
def pages(spark):
    """Made-up pages: copies, short and empty ones, nulls, line breaks in an address, clashing column names."""
    rows = [(i, f"http://site.example/{i}", SHARED) for i in range(10, 50)]
    rows += [(1, "http://a.example/\r\nX: y z", "short"), (2, None, "short"), (3, "http://a.example/é", None), (4, "", "")]
    rows += [(5, "http://long.example", "long é\r\n\r\n " * 300_000), (10, "http://again.example", SHARED)]
    rows += [(None, "http://no-id.example", SHARED), (6, "http://once.example", "one of a kind " * 10)]
    return spark.createDataFrame([(*row, "other") for row in rows], "page_id long, url string, html string, digest string")


def test_pages_come_back_and_copies_refer_to_the_first(spark, pages, scratch):
    index = warc.write_archive(warc.with_originals(pages.repartition(3)), scratch)
    found = warc.read_records(index, scratch).collect()
    given = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert len(found) == pages.count()
    for record in found:
        page_id = int(record.record_id.removeprefix(warc.RECORD_PREFIX) or -1)
        payload = given.get(page_id if page_id >= 0 else None)
        assert record.payload_bytes == len(payload) and record.payload_digest == hashlib.sha256(payload).hexdigest()
        if page_id > 10:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", "urn:page:10", None)
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)


def test_one_record_is_read_from_its_frame(spark, pages, scratch, monkeypatch):
    index = warc.write_archive(warc.with_originals(pages.coalesce(1)), scratch)
    assert index.agg(F.max("frame")).first()[0] > 0
    [record] = warc.read_records(index.where("record_id = 'urn:page:6'"), scratch).collect()
    assert record.url == "http://once.example" and bytes(record.payload) == b"one of a kind " * 10


def test_a_bundle_is_one_warc_file_for_other_readers(pages, scratch):
    warc.write_archive(warc.with_originals(pages.coalesce(1)), scratch)
    [bundle] = [name for name in os.listdir(scratch) if name.endswith(".warc.zst")]
    with open(os.path.join(scratch, bundle), "rb") as file:
        data = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    records = 0
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ") and b"\r\nX: y" not in head
        length = int(head.rsplit(b"Content-Length: ", 1)[1])
        assert rest[length : length + 4] == b"\r\n\r\n"
        data, records = rest[length + 4 :], records + 1
    assert records == pages.count()


def test_an_empty_table_gives_an_empty_archive(pages, scratch):
    index = warc.write_archive(warc.with_originals(pages.limit(0)), scratch)
    assert warc.read_records(index, scratch).count() == 0
