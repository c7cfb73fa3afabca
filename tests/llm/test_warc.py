"""Archives: a round trip, records shared by equal payloads, and reads cut at any byte."""

import gzip
import hashlib
import io
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from cargolens.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, first long"


def test_round_trip(spark, scratch_dir):
    long_page = "<p>Größe 日本</p>" * 40
    pages = [(1, "http://a.invalid/ä b\r\nX: y", long_page), (2, None, long_page), (3, "u", None), (4, "u", "short"), (5, "u", "short")]
    pages += [(1, "again", long_page), (6, "u", ""), (None, "u", long_page), (7, "u", "x" * 300_000), (8, "u", "WARC/1.1\r\n\r\n\x1f" * 30)]
    folder = f"{scratch_dir}/archives"
    files = warc.write_pages(spark.createDataFrame([(*p, "d", 0) for p in pages], SCHEMA), folder)
    got = warc.read_archives(files, folder, split_bytes=700).withColumn("id", warc.page_id("record_id")).collect()
    assert len(got) == len(pages)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = 1 if html == long_page and page_id not in (None, 1) else None
        expected.append((str(page_id), len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response"))
        assert any(r.id == page_id and (r.payload is None if first else r.payload == payload) for r in got)
    assert sorted((str(r.id), r.payload_bytes, r.digest, r.record_type) for r in got) == sorted(expected)
    assert {r.refers_to for r in got if r.record_type == "revisit"} == {"urn:page:1"}


def test_no_pages(spark, scratch_dir):
    folder = f"{scratch_dir}/none"
    files = warc.write_pages(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(files, folder).select(F.col("record_id")).count() == 0


def test_every_record_is_read_once_however_a_file_is_cut():
    records = [b"WARC/1.1\r\n" + bytes([n]) * n * 7 for n in range(1, 40)]
    # Made up: a stored payload that holds the gzip magic, which must not be taken for a record.
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    records.insert(5, b"WARC/1.1\r\n" + b"\x1f\x8b\x08" * 50)
    packed = b"".join(
        packer.compress(r) + packer.flush() if n == 5 else gzip.compress(r) for n, r in enumerate(records)
    )
    for size in (1, 13, 100, 999, len(packed)):
        source = pa.PythonFile(io.BytesIO(packed), "r")
        found = [m for start in range(0, len(packed), size) for m in warc.members(source, start, start + size)]
        assert found == records
