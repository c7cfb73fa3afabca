"""Exact top-k inner-product search over a bit-sliced index.

Vectors are quantised to integers.  The index keeps, for a block of vectors, one
bitmap per component and bit: bit r of a slice belongs to the block's r-th vector.
A query adds the slices it needs, shifted by the bits of its own components, with
carry-save bitmap arithmetic; that gives the scores of the whole block as slices.
The best rows are then selected from the most significant slice downward.  Rows
that still tie after the last slice have equal scores, and the smallest ids win.

The stated queries meet the index block by block; each block returns at most k rows
per query, from which the overall best are ranked.  Memory is bounded by one block
of vectors and one chunk of queries.

The number of tasks grows with the index blocks, and only beyond 16,384 queries with
the queries too.

Defined results: an empty table gives no rows.  Only ``vec_id`` and ``embedding`` are
read, so other columns may have any name.  Rows without id, NULL vectors, and vectors
holding NULL or non-finite components take no part.  Shorter vectors count as padded with zeros.
Identical repeated rows count once.  Scores must fit 63 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm import vectors as blockwise
from cargolens.llm.vectors import finite, in_batches, matrix, scaled

K = 10
SCALE = 1024
BLOCK_ROWS = 1 << 14
QUERY_ROWS = 64


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, each component as ``floor(scale * x)``, of the vectors that take part."""
    taking_part = vectors.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")))
    return taking_part.select("vec_id", scaled(F.col("embedding"), scale).alias("v")).distinct()


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each component's smallest value, and the slices (component, bit, 64-row word) of what lies above it."""
    low = values.min(axis=0) if values.size else np.zeros(values.shape[1], np.int64)
    above = values - low
    bits = max(1, int(above.max(initial=0)).bit_length())
    above = np.pad(above, ((0, -len(values) % 64), (0, 0))).T
    slices = np.stack([np.packbits((above >> b) & 1, axis=1, bitorder="little") for b in range(bits)], axis=1)
    return low, np.ascontiguousarray(slices).view(np.uint64)


def score_slices(query: np.ndarray, low: np.ndarray, slices: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The slices of every row's inner product with ``query``, lowest first, and a constant to add.

    A negative component adds the complement of its slices, which keeps all sums positive.
    """
    dims, bits, _ = slices.shape
    both = np.concatenate([slices, ~slices])
    size = np.abs(query)
    at = np.where(query < 0, np.arange(dims) + dims, np.arange(dims))
    constant = int(query @ low) - ((1 << bits) - 1) * int(size[query < 0].sum())
    using = [at[(size >> a) & 1 == 1] for a in range(int(size.max(initial=0)).bit_length())]
    sums, carried = [], []
    power = 0
    while power < len(using) + bits - 1 or carried:
        terms = [both[rows, power - a] for a, rows in enumerate(using) if 0 <= power - a < bits]
        column = np.concatenate([*terms, *carried, both[:0, 0]])
        carried = []
        while len(column) > 2:
            n = len(column) // 3
            x, y, z = column[:n], column[n : 2 * n], column[2 * n : 3 * n]
            carried.append((x & y) | ((x ^ y) & z))
            column = np.concatenate([x ^ y ^ z, column[3 * n :]])
        if len(column) == 2:
            carried.append(column[:1] & column[1:])
            column = column[:1] ^ column[1:]
        sums.append(column[0] if len(column) else np.zeros(slices.shape[2], np.uint64))
        power += 1
    return sums, constant


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(sums: list[np.ndarray], taking_part: np.ndarray, k: int) -> np.ndarray:
    """The rows with the k highest sums; among equal ones at the boundary, those that come first."""
    sure, tied = np.zeros_like(taking_part), taking_part
    for bits in reversed(sums):
        more = sure | (tied & bits)
        found = int(np.bitwise_count(more).sum())
        if found > k:
            tied = tied & bits
        else:
            sure, tied = more, tied & ~bits
    chosen = _positions(sure)
    return np.concatenate([chosen, _positions(tied)[: k - len(chosen)]])


def _search(batch: dict, k: int) -> list[tuple[int, int, int]]:
    """The k best rows of one block for every query of one chunk."""
    ids = np.frombuffer(batch["ids"], np.int64)
    low = np.frombuffer(batch["low"], np.int64)
    slices = np.frombuffer(batch["slices"], np.uint64).reshape(len(low), batch["bits"], -1)
    query_ids = np.frombuffer(batch["query_ids"], np.int64)
    queries = np.frombuffer(batch["queries"], np.int64).reshape(len(query_ids), -1)
    shared = min(queries.shape[1], len(low))
    found = []
    for query_id, query in zip(query_ids.tolist(), queries):
        part = np.packbits(np.pad(ids != query_id, (0, -len(ids) % 64)), bitorder="little").view(np.uint64)
        sums, constant = score_slices(query[:shared], low[:shared], slices[:shared])
        for row in best_rows(sums, part, k).tolist():
            word, bit = row >> 6, row & 63
            score = sum((int(s[word]) >> bit & 1) << p for p, s in enumerate(sums)) + constant
            found.append((query_id, int(ids[row]), score))
    return found


def search(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """The k best other vectors for each vector of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``.
    """
    rows = quantised(vectors, scale)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, BLOCK_ROWS):
            table = table.sort_by("vec_id").combine_chunks()
            low, slices = bit_slices(matrix(table["v"]))
            ids = table["vec_id"].to_numpy()
            row = {"ids": ids.tobytes(), "low": low.tobytes(), "bits": slices.shape[1], "slices": slices.tobytes()}
            yield pa.RecordBatch.from_pylist([row])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, QUERY_ROWS):
            row = {"query_ids": table["vec_id"].to_numpy().tobytes(), "queries": matrix(table["v"]).tobytes()}
            yield pa.RecordBatch.from_pylist([row])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        for batch in batches:
            for n in range(batch.num_rows):
                found = _search(batch.slice(n, 1).to_pylist()[0], k)
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=kind)

    n_blocks = blockwise.n_blocks(vectors, BLOCK_ROWS)
    index = rows.repartition(n_blocks).mapInArrow(build, "ids binary, low binary, bits long, slices binary")
    n_tasks = blockwise.n_blocks(vectors.where(is_query), blockwise.QUERIES_PER_TASK)
    asked = rows.where(is_query).repartition(n_tasks).mapInArrow(gather, "query_ids binary, queries binary")
    found = blockwise.meet(index, asked).mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
