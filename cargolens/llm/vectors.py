"""Helpers for jobs that compare stated query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Queries that one task compares with one block of vectors.
QUERIES_PER_TASK = 1 << 14


def finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component ``x`` as the integer ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector, shorter ones padded with zeros."""
    rows = [v.values.to_numpy() for v in vectors]
    padded = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        padded[i, : len(row)] = row
    return padded


def in_batches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``most`` rows; the last one may be shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= most:
            table = pa.Table.from_batches(held)
            yield table.slice(0, most)
            held = table.slice(most).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def n_blocks(rows: DataFrame, size: int) -> int:
    """How many blocks of ``size`` rows hold ``rows``, at least one."""
    return -(-rows.count() // size) or 1


def meet(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of vectors with every chunk of queries, one task for each pair of their partitions.

    ``queries`` has few partitions, each of ``QUERIES_PER_TASK``, so the number of tasks
    grows with the blocks.
    """
    return blocks.hint("shuffle_replicate_nl").crossJoin(queries)
