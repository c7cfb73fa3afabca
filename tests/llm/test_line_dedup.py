"""Dropped lines against a plain count over small documents with odd rows."""

import re
from collections import defaultdict

from corpus_rows import frame, odd_texts

from cargolens.llm import line_dedup

NO_ID = -(2**63)


def key(line):
    line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), line)


def plain(rows, min_chars=40, min_docs=5):
    found = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(NO_ID if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = NO_ID if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < min_chars or len(found[key(x)]) < min_docs or max(found[key(x)]) == own]
        out.append((str(doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_equals_a_plain_count(spark):
    rows = odd_texts()
    docs = frame(spark, rows)
    got = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs)).select("row.*", "n_lines", "n_dropped").collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text or "") for r in got) == plain(rows)
    assert sum(r.n_dropped for r in got) > 10


def test_bitmaps_hold_only_words_with_a_dropped_line(spark):
    shared = "a line that is long enough and that every document holds"
    rows = [(i, "\n".join([*map(str, range(200)), shared])) for i in range(6)]
    maps = line_dedup.keep_bitmaps(frame(spark, rows)).collect()
    assert {r.doc for r in maps} == set(range(5))
    assert all(r.keep == {3: ~(1 << 8)} and r.n_dropped == 1 for r in maps)


def test_columns_stay_and_an_empty_table_gives_none(spark):
    docs = frame(spark, [])
    out = line_dedup.dedup_lines(docs)
    assert out.columns == docs.columns and out.count() == 0


def test_counts_split_one_line_over_partitions(spark):
    docs = frame(spark, odd_texts())
    plan = line_dedup.keep_bitmaps(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
