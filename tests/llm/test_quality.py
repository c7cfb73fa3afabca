"""The quality measures against a plain count, and the verdict on clean and junk texts."""

import re
from collections import Counter

from corpus_rows import frame, odd_texts

from cargolens.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
        n < 10 or 100 * len(covered) > 20 * n,
    )


def test_measures_equal_a_plain_count(spark):
    rows = odd_texts()
    got = quality.judge(frame(spark, rows)).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = sorted((str(r.doc_id), *[r[c] for c in columns]) for r in got)
    assert found == sorted((str(i), *plain(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_clean_prose_stays_and_junk_goes(spark):
    clean = " ".join(f"the house of number{i} is in a valley{i}, and it was old{i}" for i in range(9))
    junk = {
        2: " ".join(f"word{i}###" for i in range(60)),
        3: " ".join(f"noun{i}" for i in range(80)),
        4: " ".join("x" * 30 + str(i) for i in range(20)),
        5: "few words",
    }
    docs = frame(spark, [(1, clean), *junk.items()])
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]
    assert quality.keep_good(docs).columns == docs.columns


def test_good_texts_in_a_language_without_stop_words_stay(spark):
    polish = " ".join(f"rzeka{i} płynie przez dolinę{i}, stary młyn{i} stoi nad wodą{i}" for i in range(9))
    junk = " ".join(f"słowo{i}###" for i in range(60))
    rows = [(1, polish, "pl"), (2, polish, None), (3, polish, "en-GB"), (4, junk, "pl")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [1, 2]


def test_empty_table(spark):
    assert quality.judge(frame(spark, [])).count() == 0


def test_runs_without_user_functions(spark):
    plan = quality.judge(frame(spark, odd_texts()))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
