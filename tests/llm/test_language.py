"""Language identification: held-out accuracy on made-up texts, whole texts, and odd rows."""

import random

import numpy as np
from corpus_rows import frame, odd_texts
from pyspark.sql import functions as F

from cargolens.llm import language

WORDS = {
    "en": "the of and to in that is was with for house river stone morning".split(),
    "de": "der die und das ist nicht mit für ein Haus Fluß Stein Morgen auch".split(),
    "es": "el la de que y en un por con casa río piedra mañana también".split(),
}


def made_up(n, seed):
    rng = random.Random(seed)
    langs = [rng.choice(list(WORDS)) for _ in range(n)]
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(4, 200))), lang) for i, lang in enumerate(langs)]


def test_held_out_accuracy(spark):
    rows = made_up(600, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, F.col("doc_id") % 5 != 0).collect()}
    held_out = [r for r in rows if r[0] % 5 == 0]
    assert sum(found[i].lang_pred == lang for i, _, lang in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_whole_texts_are_scored_in_batches(monkeypatch):
    network = language.ByteNetwork(["a", "b"], seed=3)
    texts = [b"", b"x", bytes(range(1, 200)) * 40, b"end"]
    whole = language._scored(texts, network)
    monkeypatch.setattr(language, "_BATCH", 3)
    assert np.allclose(language._scored(texts, network), whole, atol=1e-4)


def test_odd_rows_and_nothing_to_learn_from(spark):
    docs = frame(spark, [*odd_texts(), (90, "123 ... !")])
    found = language.identify(docs, F.lit(True), sample=20).collect()
    assert len(found) == docs.count()
    assert all((r.lang_pred, r.score) == ("und", 0) for r in found if r.doc_id in (60, 61, 62, 90))
    assert {r.lang_pred for r in language.identify(docs, F.lit(False)).collect()} == {"und"}
    assert language.identify(docs.limit(0), F.lit(True)).count() == 0
