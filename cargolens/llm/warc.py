"""WARC archives: writing pages, and reading archives split by byte ranges.

Every record is a gzip member of its own.  A reading task gets a byte range of a
file, scans it for the gzip magic, and takes the first candidate whose decoded
data begins with a WARC header as the first record.  It owns the records that start
inside its range and reads the last one to its end, so each record is read exactly
once, however the file is cut.

Pages with equal payloads are archived once: the one with the smallest id holds
the payload, the others revisit it.

Defined results: NULL html is an empty payload.  A page without id, or with the
smallest id of its payload, holds the payload itself, repeated rows too.  Pages
without url have no target.  No pages give no records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.files import new_file, open_file
from cargolens.sources.tables import store

LEAST_SHARED = 100
SPLIT_BYTES = 8 << 20
_READ = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_URN = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE = ":/?#[]@!$&'()*+,;=%~"
_RECORD = "record_id string, record_type string, refers_to string, target string, digest string, payload_bytes long, payload binary"


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def _record(page: dict, date: str) -> bytes:
    """One page as a gzip member."""
    payload = page["payload"]
    revisit = page["refers_to"] is not None
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    known = "" if page["page_id"] is None else page["page_id"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_URN}{known}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe=_URL_SAFE),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": f"<{_URN}{page['refers_to']}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def write_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder``, one file per task.

    Returns the files written: ``file``, ``size``.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = store(
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first"),
        "repeated-payloads",
    )
    marked = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        size = 0
        with new_file(folder, name) as out:
            for batch in batches:
                for n in range(batch.num_rows):
                    record = _record(batch.slice(n, 1).to_pylist()[0], date)
                    size += len(record)
                    out.write(record)
        yield pa.RecordBatch.from_pylist([{"file": name, "size": size}])

    columns = marked.select("page_id", "url", "payload", "digest", "refers_to")
    return store(columns.mapInArrow(run, "file string, size long"), "archive-files")


def _first_member(source: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record that starts in the range begins."""
    while start < end:
        source.seek(start)
        data = source.read(min(_READ, end - start) + len(_MAGIC) - 1)
        at = data.find(_MAGIC)
        while at >= 0:
            source.seek(start + at)
            try:
                if zlib.decompressobj(31).decompress(source.read(_READ), 5) == b"WARC/":
                    return start + at
            except zlib.error:
                pass
            at = data.find(_MAGIC, at + 1)
        start += _READ
    return None


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that start in a byte range of an archive."""
    position = _first_member(source, start, end)
    if position is None:
        return
    source.seek(position)
    waiting = b""
    while position < end:
        waiting = waiting or source.read(_READ)
        if not waiting:
            return
        decoder, parts = zlib.decompressobj(31), []
        while not decoder.eof:
            if not waiting:
                raise EOFError(f"the record at byte {position} is cut off")
            parts.append(decoder.decompress(waiting))
            position += len(waiting) - len(decoder.unused_data)
            waiting = decoder.unused_data or (b"" if decoder.eof else source.read(_READ))
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target": fields.get("warc-target-uri"),
        "digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of the archives ``files`` (``file``, ``size``) in ``folder``, read in byte ranges."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = files.where("size > 0").select("file", F.explode(starts).alias("start"))
    n = max(1, ranges.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema(
            [(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string())) for f in _RECORD.split(", ")]
        )
        for batch in batches:
            for part in batch.to_pylist():
                with open_file(folder, part["file"]) as source:
                    rows, held = [], 0
                    for record in members(source, part["start"], part["start"] + split_bytes):
                        rows.append(_parsed(record))
                        held += len(record)
                        if held > split_bytes:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return ranges.repartition(n).mapInArrow(run, _RECORD)


def page_id(urn: str) -> Column:
    """The page id in a record's URN; NULL for pages without one."""
    return F.expr(f"try_cast(substring({urn}, {len(_URN) + 1}) as bigint)")
