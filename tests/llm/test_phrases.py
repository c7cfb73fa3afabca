"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from corpus_rows import frame, odd_texts

from cargolens.llm import phrases

LEAST = 5


def plain_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def plain(rows, most):
    counts, totals = plain_counts(rows)
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= LEAST}
        covered = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * covered[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["the", "of", "New", "york", "straße", "Élan", "tide", "stone", "a", "b"]
    passage = " ".join(rng.choice(words) + str(i) for i in range(40))
    rows = odd_texts()
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", ", ", "\n"]) for _ in range(80))
        rows.append((100 + i, f"{text}\n{passage if i % 3 else passage.upper()}!"))
    return frame(spark, rows)


@pytest.mark.parametrize("counters", [1 << 20, 64])
def test_equals_a_plain_count(spark, docs, counters):
    """Also when so few counters are left that hardly any rare pair is recognised."""
    got = phrases.collocations(docs, LEAST, 40, counters=counters)
    assert sorted(map(tuple, got.collect())) == plain([(r["text"], r["lang"]) for r in docs.collect()], 40)


def test_long_texts_are_read_in_blocks_that_end_with_a_piece(monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK", 50)
    texts = ["One piece. " * 20, None, "No break " * 30, "ß, É\nend"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": pa.array([t and t.encode() for t in texts], pa.binary())})
    blocks = [block for _, block in phrases._blocks(iter([batch]))]
    pieces = [p for block in blocks for p in block.split(b"\n")]
    assert len(blocks) > 4
    assert [p for p in pieces if p] == [p.encode().lower() for t in texts for p in re.split("[.,\n]", t or "") if p]


def test_unbranched_runs_become_whole_passages(spark):
    passage = [f"w{i}" for i in range(30)]
    rows = [(i, f"x{i} {' '.join(passage)} y{i}. z") for i in range(6)]
    counted = phrases.counts(phrases.walks(frame(spark, rows).drop("lang").selectExpr("text", "'en' as lang"), LEAST, 1 << 20), LEAST)
    assert [(r["words"], r["n"]) for r in phrases.paths(counted).collect()] == [(passage, 6)]


def test_empty_table(spark, docs):
    assert phrases.collocations(docs.limit(0), counters=1 << 20).count() == 0
