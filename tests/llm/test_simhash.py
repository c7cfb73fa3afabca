"""Fingerprints and groups against brute force over all pairs."""

import random
import re

import numpy as np
import xxhash
from corpus_rows import frame, odd_texts

from cargolens.llm import simhash
from cargolens.operators.components import components
from cargolens.sources.tables import store


def plain_fingerprint(text, size=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(values):
    """The smallest value reachable from each, by links of at most three bits."""
    values = sorted(values)
    array = np.array(values, dtype=np.int64).view(np.uint64)
    root = {}
    for i, v in enumerate(values):
        if v in root:
            continue
        todo = [i]
        root[v] = v
        while todo:
            near = np.flatnonzero(np.bitwise_count(array ^ array[todo.pop()]) <= 3)
            for k in near:
                if values[k] not in root:
                    root[values[k]] = v
                    todo.append(k)
    return root


def clustered(n, seed):
    rng = random.Random(seed)
    values = []
    while len(values) < n:
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 40])):
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
            values.append(value - (1 << 64) if value >> 63 else value)
    return sorted(set(values))


def roots_by_spark(spark, values, crowded):
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    found = {r.node: r.root for r in components(simhash.links(fps, crowded)).collect()}
    return {v: found.get(v, v) for v in values}


def test_links_connect_all_within_three_bits(spark):
    values = clustered(1500, 1)
    assert roots_by_spark(spark, values, simhash.CROWDED) == plain_roots(values)


def test_crowded_buckets_lose_no_link(spark):
    values = clustered(250, 2)
    assert roots_by_spark(spark, values, crowded=2) == plain_roots(values)


def test_groups_of_odd_documents(spark):
    rows = odd_texts()
    got = simhash.groups(frame(spark, rows)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in prints]
    assert sorted((str(r.doc_id), r.fp) for r in got) == sorted((str(i), f) for i, f in signed)
    root = plain_roots({f for _, f in signed})
    smallest = {}
    for i, f in signed:
        if i is not None:
            smallest[root[f]] = min(i, smallest.get(root[f], i))
    assert all(r.component_id == smallest.get(root[r.fp]) for r in got)


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(random.Random(5).choices(["Alpha", "beta", "gamma\n", "x" * 90], k=900))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "_BLOCK", 64)
    assert simhash.fingerprint(text.encode()) == whole
    assert whole & (2**64 - 1) == plain_fingerprint(text)


def test_one_row_stays_per_group(spark):
    docs = frame(spark, odd_texts())
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {r.root for r in simhash.groups(docs).collect()}
    assert kept.count() == len(groups)
    ids = [r.doc_id for r in kept.collect()]
    assert 40 in ids and 41 not in ids
    assert simhash.keep_one_per_group(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b").unionByName(spark.sql("select 900L a, 900L b"))
    found = {r.node: r.root for r in components(chain).collect()}
    assert found == {i: 0 for i in range(1, 301)}


def test_spread_fingerprints_are_not_broadcast(spark, capsys):
    fps = store(spark.createDataFrame([(v,) for v in clustered(50, seed=5)], "fp long"), "few-fingerprints")
    simhash.links(fps).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, capsys, monkeypatch):
    def explained(df, job):
        df.explain()
        return store(df, job)

    monkeypatch.setattr(simhash, "store", explained)
    simhash.groups(frame(spark, odd_texts())).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") >= 3 and "BroadcastHashJoin" not in plan
