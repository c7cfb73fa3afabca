"""Hard negatives: vectors of another label that score almost as high as a positive.

Anchors meet all vectors in tiles of quantised 64-bit integers, which are multiplied by
Strassen's scheme: seven products of half the size instead of eight, down to small
leaves.  Odd sizes are padded with zeros.  Integer additions are exact, so the scores are
too.  A first pass finds each anchor's best positives.  Their scores bound the windows in
which the second pass looks for negatives.  Every tile keeps only the best few per anchor or
window; such short lists can be merged in any order, which Spark does by ranking.

Memory is bounded by one tile and its scores.  Nothing is gathered on the driver.

Defined results: rows without id or label, NULL vectors, and vectors with NULL or
non-finite components take no part.  Of rows that share an id, the one with the smallest
label, then vector, counts; so repeated rows count once.  Shorter vectors count as padded
with zeros.  Equal scores are ordered by id.  An anchor without positives, or a window
without negatives, gives no rows, nor does an empty table.  Scores must fit 63 bits.  Only
``vec_id``, ``embedding`` and ``label`` are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm import vectors
from cargolens.sources.tables import store

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
WINDOW_PERCENT = 80

BLOCK_ROWS = 1 << 12
CHUNK_ROWS = 1 << 8
LEAF = 32
_NONE = np.iinfo(np.int64).min


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, by Strassen's recursion."""
    if min(*a.shape, len(b)) <= LEAF:
        return a @ b.T
    rows, columns = len(a), len(b)
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = products(a11 + a22, b11 + b22)
    m2 = products(a21 + a22, b11)
    m3 = products(a11, b12 - b22)
    m4 = products(a22, b21 - b11)
    m5 = products(a11 + a12, b22)
    m6 = products(a21 - a11, b11 + b12)
    m7 = products(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; among equal ones the first columns."""
    scores = np.where(allowed, scores, _NONE)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        allowed = allowed & (scores >= least)
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _tiles(rows: DataFrame, size: int, bounds: int = 0) -> DataFrame:
    """``rows`` in tiles of ``size``, sorted by id, each one row of binary columns."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in vectors.in_batches(batches, size):
            table = table.sort_by("vec_id").combine_chunks()
            columns = {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(), "v": vectors.matrix(table["v"])}
            if bounds:
                columns["bounds"] = np.array([[*b, *[_NONE] * (bounds - len(b))] for b in table["bounds"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_pylist([{name: values.tobytes() for name, values in columns.items()}])

    return rows.mapInArrow(build, "ids binary, labels binary, v binary" + ", bounds binary" * bool(bounds))


def _scored(tile: dict) -> tuple[np.ndarray, ...]:
    """The anchors' and the rows' ids, whether their labels agree, and all scores of one pair of tiles."""
    ids, labels, anchors, anchor_labels = (np.frombuffer(tile[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
    rows = np.frombuffer(tile["v"], np.int64).reshape(len(ids), -1)
    asked = np.frombuffer(tile["anchor_v"], np.int64).reshape(len(anchors), -1)
    shared = min(rows.shape[1], asked.shape[1])
    return anchors, ids, anchor_labels[:, None] == labels, products(asked[:, :shared], rows[:, :shared])


def _positives(tile: dict, k: int) -> list[np.ndarray]:
    anchors, ids, same, scores = _scored(tile)
    row, column = best(scores, same & (anchors[:, None] != ids), k)
    return [anchors[row], ids[column], scores[row, column]]


def _negatives(tile: dict, k: int, percent: int) -> list[np.ndarray]:
    """The best rows in every window of every anchor; windows are numbered like the positives they belong to."""
    anchors, ids, same, scores = _scored(tile)
    bounds = np.frombuffer(tile["anchor_bounds"], np.int64).reshape(len(anchors), -1)
    found = []
    for place, most in enumerate(bounds.T):
        known = (most != _NONE)[:, None]
        most = np.where(known, most[:, None], 0)
        row, column = best(scores, known & ~same & (scores <= most) & (100 * scores >= percent * most), k)
        found.append([anchors[row], np.full(len(row), place + 1), ids[column], scores[row, column]])
    return [np.concatenate(column) for column in zip(*found)]


def _over_tiles(index: DataFrame, anchors: DataFrame, columns: list[str], search) -> DataFrame:
    """``search`` applied to every pair of tiles; it returns ``columns`` of integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                found = search(batch.slice(n, 1).to_pylist()[0])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], columns)

    named = anchors.toDF(*[f"anchor_{c}" for c in anchors.columns])
    return vectors.meet(index, named).mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _ranked(found: DataFrame, keys: list[str], row_id: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: int = WINDOW_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """The hardest negatives for the rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``) that ``is_anchor`` selects.

    An anchor's positives are the other rows of its label with the highest inner products.
    For each of them the rows of other labels with the highest scores from ``percent`` of the
    positive's score up to it are returned: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    known = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vectors.finite(F.col("embedding")))
    sole = known.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vectors.scaled(F.col("embedding"), scale).alias("v")).alias("row"))
    rows = store(sole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    asked = rows.where(is_anchor)
    n_tasks = vectors.n_blocks(asked, vectors.QUERIES_PER_TASK)
    index = _tiles(rows.repartition(vectors.n_blocks(rows, BLOCK_ROWS)), BLOCK_ROWS)

    found = _over_tiles(
        index, _tiles(asked.repartition(n_tasks), CHUNK_ROWS), ["anchor_id", "positive_id", "positive_score"], lambda t: _positives(t, positives)
    )
    chosen = store(_ranked(found, ["anchor_id"], "positive_id", "positive_score", positives).withColumnRenamed("rank", "place"), "positives")

    by_place = F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"]
    bounds = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(by_place.alias("bounds"))
    windows = asked.join(bounds, "vec_id").repartition(n_tasks)
    found = _over_tiles(
        index,
        _tiles(windows, CHUNK_ROWS, positives),
        ["anchor_id", "place", "negative_id", "negative_score"],
        lambda t: _negatives(t, negatives, percent),
    )
    hardest = _ranked(found, ["anchor_id", "place"], "negative_id", "negative_score", negatives)
    return hardest.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
