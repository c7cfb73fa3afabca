"""Top-k search against a full sort of all inner products."""

import numpy as np
from pyspark.sql import functions as F

from cargolens.llm import topk

SCHEMA = "vec_id long, embedding array<float>, v string, score int"


def plain(rows, k):
    """All scores, sorted; repeated rows once."""
    taking = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            taking[vec_id] = np.floor(np.array(vector, np.float32).astype(float) * 1024).astype(int)
    out = []
    for q in (i for i in taking if i % 5 == 0):
        scores = []
        for i, v in taking.items():
            if i != q:
                n = min(len(v), len(taking[q]))
                scores.append((-int(v[:n] @ taking[q][:n]), i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_a_full_sort(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(0, 0.3, 12).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(15)]  # ties
    rows += [(300, None), (305, [None] * 12), (310, [float("nan")] * 12), (315, [float("inf")] * 12), (None, rows[0][1])]
    rows += [(320, [0.5, -1.0]), (325, []), (330, [0.0] * 12), (335, [90.0] * 12), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 70)
    got = topk.search(docs, F.col("vec_id") % 5 == 0, k=10)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], "x", 1), (1, [2.0], "x", 1)], SCHEMA)
    assert [tuple(r) for r in topk.search(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024**2)]
    assert topk.search(few.limit(0), F.col("vec_id") == 0).count() == 0
