"""Raked weights against their targets, and the draw."""

import numpy as np
import pytest
from corpus_rows import frame, odd_texts
from pyspark.sql import functions as F

from cargolens.llm import mixing


def test_margins_meet_their_targets(spark):
    cells = spark.createDataFrame(
        [(s, lang, 10 + 7 * i + 13 * j * i) for i, s in enumerate(["a", "b", None]) for j, lang in enumerate(["en", "fr"])],
        "source string, lang string, tokens long",
    )
    wanted = {"source": {"a": 0.2, "b": 0.5, None: 0.3}, "lang": {"en": 0.6, "fr": 0.4}}
    targets = {m: spark.createDataFrame(list(t.items()), "value string, target double") for m, t in wanted.items()}
    raked = mixing.rake(cells, targets)
    for margin, shares in wanted.items():
        got = {r[0]: r[1] for r in raked.groupBy(margin).agg(F.sum("weight")).collect()}
        assert got == pytest.approx(shares, rel=1e-3)
    assert raked.first().deviation <= mixing.TOLERANCE


def test_targets_that_cannot_be_met_are_reported(spark):
    cells = spark.createDataFrame([("a", "en", 5), ("b", "fr", 5)], "source string, lang string, tokens long")
    wanted = {"source": [("a", 0.9), ("b", 0.1)], "lang": [("en", 0.5), ("fr", 0.5)]}
    targets = {m: spark.createDataFrame(t, "value string, target double") for m, t in wanted.items()}
    assert mixing.rake(cells, targets).first().deviation > 0.1


def test_an_unreachable_target_does_not_end_the_fitting_of_the_others(spark):
    held = {("a", "en"): 60_000, ("a", "fr"): 10_000, ("b", "en"): 12_000, ("b", "fr"): 30_000, ("rare", "en"): 100}
    cells = spark.createDataFrame([(*c, n) for c, n in held.items()], "source string, lang string, tokens long")
    wanted = {"source": {"a": 0.495, "b": 0.495, "rare": 0.01}, "lang": {"en": 0.4, "fr": 0.6}}
    targets = {m: spark.createDataFrame(list(t.items()), "value string, target double") for m, t in wanted.items()}
    raked = mixing.rake(cells, targets, drawn=0.5).cache()
    got = {m: {r[0]: r[1] for r in raked.groupBy(m).agg(F.sum("weight")).collect()} for m in wanted}
    assert got["lang"] == pytest.approx(wanted["lang"], rel=1e-3)
    assert got["source"]["rare"] == pytest.approx(100 / (0.5 * sum(held.values())), rel=1e-3)
    assert got["source"]["a"] == pytest.approx(0.495, rel=0.02) and got["source"]["b"] == pytest.approx(0.495, rel=0.02)
    assert raked.first().deviation > 1


def test_large_targets_are_met_despite_many_rare_sources(spark):
    rng = np.random.default_rng(3)
    sizes = (1e6 / np.arange(1, 121) ** 1.6).round()
    cells = spark.createDataFrame(
        [(f"s{i}", lang, int(n * share * rng.uniform(0.5, 1.5)) + 1) for i, n in enumerate(sizes) for lang, share in (("en", 0.7), ("fr", 0.3))],
        "source string, lang string, tokens long",
    )
    evenness = {"source": 0.7, "lang": 0.8}
    targets = mixing.tempered(cells, evenness, 0.6)
    raked = mixing.rake(cells, targets, 0.6).cache()
    assert raked.agg(F.sum("weight")).first()[0] == pytest.approx(1, rel=0.01)
    for margin, power in evenness.items():
        held = {r[0]: r[1] for r in cells.groupBy(margin).agg(F.sum("tokens")).collect()}
        whole = sum(held.values())
        most = {v: n / whole / 0.6 for v, n in held.items()}
        tempered = {v: (n / whole) ** power for v, n in held.items()}
        wanted = plain_targets(tempered, most)
        assert {r.value: r.target for r in targets[margin].collect()} == pytest.approx(wanted)
        got = {r[0]: r[1] for r in raked.groupBy(margin).agg(F.sum("weight")).collect()}
        assert all(got[v] == pytest.approx(t, rel=0.02) for v, t in wanted.items() if t > 0.01)


def plain_targets(shares, most):
    """Scaled shares of sum 1 within their bounds, found by halving the interval of the scale."""
    low, high = 0.0, 1e6
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(most[v], middle * s) for v, s in shares.items()) < 1 else (low, middle)
    return {v: min(most[v], low * s) for v, s in shares.items()}


def test_topics(spark):
    # Made-up texts.
    texts = {"An open LICENCE, 1999": "licence", "write to a.b@x.invalid": "contact", "see https://x.invalid in 2001": "contact"}
    texts |= {"@ home": "prose", "in 12345 steps": "figures", "in 123 steps": "prose", "": "prose", None: "prose"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.topic for r in docs.select("text", mixing.topic(F.col("text")).alias("topic")).collect()} == texts


def test_sampled_tokens_follow_the_targets(spark):
    rows = [(i, f"text number {i} of this corpus" * 3) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"source": F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("doc_id") % 7)), "lang": F.lit("en")}
    )
    mixed = mixing.mix(docs, {"source": 0.5}).cache()
    before = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum("tokens")).collect()}
    after = {r[0]: r[1] for r in mixed.where("sampled").groupBy("source").agg(F.sum("tokens")).collect()}
    roots = {s: n**0.5 for s, n in before.items()}
    for source, root in roots.items():
        assert after[source] / sum(after.values()) == pytest.approx(root / sum(roots.values()), rel=0.06)


def test_a_rare_source_does_not_shrink_the_others(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("text number "), F.col("id")).alias("text"),
        F.when(F.col("id") < 3, "rare").when(F.col("id") % 3 == 0, "hot").otherwise("other").alias("source"),
        F.lit("en").alias("lang"),
    )
    mixed = mixing.mix(docs, {"source": 0.5}, drawn=0.6)
    chance = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.max("probability")).collect()}
    assert chance["rare"] == pytest.approx(1) and chance["hot"] > chance["other"] > 0.5
    drawn = mixed.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0]
    assert drawn == pytest.approx(0.6, rel=0.02)


def test_odd_rows_and_no_rows(spark):
    docs = frame(spark, odd_texts())
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(0 < r.probability <= 1 + 1e-9 for r in rows)
    kept = mixing.sample_mix(docs)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert mixing.sample_mix(frame(spark, [])).count() == 0
