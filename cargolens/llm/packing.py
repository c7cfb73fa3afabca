"""Packing tokenised documents into fixed-length training sequences.

Each partition keeps a fixed number of open windows.  A document's ids fill whole
windows first; what is left goes into the open window that it fits best.  When it
fits none, the fullest window is topped up with the front part of it and emitted,
so no emitted window is padded.  At the end of a partition its open windows are
merged, and the one that remains partly filled is merged with those of up to a
thousand other partitions.  Only the last sequence of such a merge is padded.

Memory is bounded by the open windows and one document.

Defined results: NULL and empty texts are the closing id alone.  Repeated rows are
packed each for itself.  An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tokens import encoder
from cargolens.sources.tables import store

LENGTH = 1024
OPEN_WINDOWS = 16
CLOSING_ID = 0
MERGED_PARTITIONS = 1024
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, open int"
_MERGED_IDS = 1 << 62


class Piece(NamedTuple):
    """A run of one document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Windows:
    """The open windows of one partition; ``add`` and ``merge`` return the windows that became full."""

    def __init__(self, length: int = LENGTH, most: int = OPEN_WINDOWS):
        self._length, self._most = length, most
        self._open: list[list[Piece]] = []
        self._gaps: list[int] = []

    def _put(self, k: int, piece: Piece) -> list[list[Piece]]:
        self._open[k].append(piece)
        self._gaps[k] -= len(piece.ids)
        if self._gaps[k]:
            return []
        self._gaps.pop(k)
        return [self._open.pop(k)]

    def add(self, piece: Piece) -> list[list[Piece]]:
        full = []
        while len(piece.ids) >= self._length:
            front, piece = piece.cut(self._length)
            full.append([front])
        size = len(piece.ids)
        if not size:
            return full
        fitting = [k for k, gap in enumerate(self._gaps) if gap >= size]
        if fitting:
            return full + self._put(min(fitting, key=self._gaps.__getitem__), piece)
        if len(self._open) == self._most:
            fullest = min(range(self._most), key=self._gaps.__getitem__)
            front, piece = piece.cut(self._gaps[fullest])
            full += self._put(fullest, front)
        self._open.append([])
        self._gaps.append(self._length)
        return full + self._put(len(self._open) - 1, piece)

    def merge(self) -> tuple[list[list[Piece]], list[Piece]]:
        """Close all windows: the full ones, and the pieces of the one left partly filled."""
        left = [piece for window in self._open for piece in window]
        rest = Windows(self._length, most=1)
        full = [window for piece in left for window in rest.add(piece)]
        self._open, self._gaps = [], []
        return full, [piece for window in rest.unfinished() for piece in window]

    def unfinished(self) -> list[list[Piece]]:
        """The windows that still have room."""
        return self._open


def _rows(windows: list[list[Piece]], first_id: int, keep_ids: bool, is_open: int = -1) -> list[tuple]:
    rows = []
    for n, window in enumerate(windows):
        offset = 0
        for piece in window:
            raw = piece.ids.astype("<u4").tobytes()
            ids = raw if keep_ids or is_open >= 0 else None
            size = len(piece.ids)
            rows.append((piece.doc_id, piece.start, size, zlib.crc32(raw), piece.doc_tokens, first_id + n, offset, ids, is_open))
            offset += size
    return rows


def pack(
    docs: DataFrame, vocabulary_dir: str, length: int = LENGTH, open_windows: int = OPEN_WINDOWS, keep_ids: bool = True
) -> DataFrame:
    """The pieces of all sequences: where each lies in its document and in its sequence, and its ids.

    ``ids`` are little-endian unsigned 32-bit values; without ``keep_ids`` only
    their checksum is returned.
    """
    fields = [name.split()[0] for name in _SCHEMA.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        kinds = [pa.binary() if f == "ids" else pa.int32() if f == "open" else pa.int64() for f in fields]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        encode, windows, made = encoder(vocabulary_dir).encode, Windows(length, open_windows), partition << 38
        rows: list[tuple] = []
        for incoming in batches:
            for doc_id, text in zip(incoming.column("doc_id"), incoming.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(CLOSING_ID))
                full = windows.add(Piece(doc_id.as_py(), 0, ids, len(ids)))
                rows += _rows(full, made, keep_ids)
                made += len(full)
                if len(rows) >= 4096:
                    yield batch(rows)
                    rows = []
        full, left = windows.merge()
        rows += _rows(full, made, keep_ids) + _rows([left], partition, True, partition // MERGED_PARTITIONS)
        if rows:
            yield batch(rows)

    def merge(key: tuple, left: pa.Table) -> pa.Table:
        last, full = Windows(length, most=1), []
        for row in left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            ids = np.frombuffer(row["ids"], "<u4")
            full += last.add(Piece(row["doc_id"], row["start"], ids, row["doc_tokens"]))
        rows = _rows([*full, *last.unfinished()], _MERGED_IDS + (key[0].as_py() << 38), keep_ids)
        return pa.Table.from_batches([batch(rows)])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    packed = store(texts.mapInArrow(run, _SCHEMA), "packed-pieces")
    merged = packed.where("open >= 0").groupBy("open").applyInArrow(merge, _SCHEMA)
    return packed.where("open < 0").unionByName(merged).drop("open")
