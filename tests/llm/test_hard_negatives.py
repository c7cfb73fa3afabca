"""Hard negatives against a full sort of all scores, and Strassen's products against plain ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.llm import hard_negatives, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, v string, row int, bounds int"


def plain(rows, percent=80):
    taking = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            values = np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int).tolist()
            taking[vec_id] = min(taking.get(vec_id, (label, values)), (label, values))
    out = []
    for a in (i for i in taking if i % 5 == 0):
        scores = {i: sum(x * y for x, y in zip(taking[a][1], v)) for i, (_, v) in taking.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if taking[i][0] == taking[a][0]][:5]:
            window = [i for i in ranked if taking[i][0] != taking[a][0] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(window[:5], 1)]
    return sorted(out)


def test_equals_a_full_sort(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(0, 0.3, 12) + 0.4).tolist(), int(rng.integers(0, 4))) for i in range(160)]
    rows += [(200 + i, rows[3][1], i % 2) for i in range(20)]  # ties
    rows += [(300, None, 1), (305, [None] * 12, 1), (310, [float("nan")] * 12, 1), (315, [float("inf")] * 12, 1), (320, rows[0][1], None)]
    rows += [(None, rows[0][1], 1), (325, [0.5, -1.0], 1), (330, [], 2), (335, [0.0] * 12, 0), (340, [-0.9] * 12, 3), (345, rows[7][1], 99)]
    rows += [rows[5], rows[5], (10, rows[6][1], 3)]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 9)
    monkeypatch.setattr(vectors, "QUERIES_PER_TASK", 20)
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = hard_negatives.mine(table, F.col("vec_id") % 5 == 0)
    expected = plain(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, got.collect())) == expected
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("sizes", [(1, 1, 1), (33, 35, 37), (100, 70, 129), (64, 64, 64), (40, 200, 5)])
def test_recursive_products_are_exact(sizes):
    rng = np.random.default_rng(2)
    rows, dims, columns = sizes
    a, b = rng.integers(-(2**27), 2**27, (rows, dims)), rng.integers(-(2**27), 2**27, (columns, dims))
    assert (hard_negatives.products(a, b) == a @ b.T).all()
