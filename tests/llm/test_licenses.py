"""Licence detection against a plain scan of all rules, and signatures on well-known notices."""

import re

import pytest
from corpus_rows import frame, odd_texts
from pyspark.sql import functions as F

from cargolens.llm import licenses
from cargolens.llm.license_rules import COUNTED, RULES

NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2.0",
    "// SPDX-License-Identifier: MIT": "mit",
    "Released under the MIT License.": "mit",
    "This program is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Text: Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "CC BY-NC 4.0": "cc-by,cc-by-nc",
    "CC-BY. All rights reserved.": "cc-by,reserved",
    "Alle Rechte vorbehalten": "reserved",
    "dual licence: MIT License or Apache License 2.0": "apache-2.0,mit",
    "the apache helicopter was granted a licence in general": "",
}


def plain(text):
    """Every rule on every text, compared pairwise."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    found_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    spaced = f" {' '.join(found_words)} "
    found = []
    for place, rule in enumerate([*RULES, *COUNTED]):
        for m in re.finditer(f"(?<= ){rule.pattern}(?= )", spaced):
            start = spaced[: m.start()].count(" ") - 1
            found.append((start, start + 1 + m.group().count(" "), place, rule))
    kept = [d for d in found if not any(o[2] < d[2] and o[0] <= d[0] and o[1] >= d[1] for o in found)]
    base = [d for d in found if d[2] >= len(RULES)]
    return (
        len(found_words),
        len(base),
        min((d[0] for d in base), default=None),
        max((d[0] for d in base), default=None),
        ",".join(sorted({d[3].label for d in base})),
        ",".join(sorted({d[3].label for d in [*kept, *base]})),
        max((d[3].confidence for d in kept), default=0.0),
        sorted((d[0], d[1], d[3].label) for d in kept),
    )


@pytest.fixture(scope="module")
def rows():
    notices = list(NOTICES)
    together = " ... ".join(notices)
    dense = "CC BY general public license all rights reserved GPL MIT license " * 300
    return [*odd_texts(), *[(100 + i, n) for i, n in enumerate(notices)], (200, together), (201, together[::-1]), (202, dense)]


def test_equals_a_plain_scan(spark, rows):
    got = licenses.scan(frame(spark, rows))
    got = got.withColumn("found", F.transform("found", lambda d: F.struct(d["start"], d["stop"], d["label"])))
    result = [(r[0], *r[1:8], sorted(tuple(d) for d in r["found"])) for r in got.collect()]
    assert sorted(result, key=repr) == sorted([(i, *plain(t)) for i, t in rows], key=repr)


def test_crowded_texts_compare_all_detections(spark, rows, monkeypatch):
    monkeypatch.setattr(licenses, "_NEAR", 2)
    docs = frame(spark, [r for r in rows if r[0] in (200, 203)])
    [got] = licenses.scan(docs).collect()
    assert sorted((d["start"], d["stop"], d["label"]) for d in got["found"]) == plain(dict(rows)[200])[-1]


def test_known_notices(spark):
    texts = frame(spark, list(enumerate(NOTICES)))
    assert [r["labels"] for r in licenses.scan(texts).orderBy("doc_id").collect()] == list(NOTICES.values())


def test_every_match_holds_its_keyword():
    for rule in [*RULES, *COUNTED]:
        assert rule.keyword in re.findall(r"[^ ()|?:\[\]]+", rule.pattern), rule


def test_empty_table(spark):
    assert licenses.scan(frame(spark, odd_texts()).limit(0)).count() == 0
