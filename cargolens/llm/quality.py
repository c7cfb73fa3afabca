"""Quality rules: a threshold table compiled into one Spark projection.

Every measure of a text (word count and length, symbols, stop words, repeated
lines, repeated five-word passages) is a built-in column expression, and so is
the verdict; no user function runs and nothing is shuffled.

Stop words are known for a few languages; a text marked as any other language, or as none,
is judged by the other rules alone.

Defined results: an empty table gives no rows, and very long texts are measured whole.
NULL, empty and blank texts have no words and fail the base rules.  Repeated rows are judged alike.  Other columns of the table are not read.
Five-word windows are compared by 64-bit hash within one text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.text import ASCII_SPACE, let, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Frequent function words by language; texts of other languages are not judged by them.
STOP_WORDS = {
    "en": "a an and as at be by for from in is it of on or that the this to was with",
    "fr": "au ce dans de des du elle en est et il la le les par pas pour que qui sur un une",
    "de": "als auf das dem den der die ein eine für im ist mit nicht sich und von zu",
    "es": "al como con del el es la las lo los más no para por se su y",
}
_ALL_STOP_WORDS = sorted({word for words_of_one in STOP_WORDS.values() for word in words_of_one.split()})


class Rule(NamedTuple):
    """Bounds on a ratio; texts with fewer than ``from_words`` words are not judged by it."""

    measure: str
    least: float
    most: float
    from_words: int


RULES = (
    Rule("mean_word_length", 2.0, 12.0, 10),
    Rule("symbols_per_word", 0.0, 0.1, 10),
    Rule("stop_word_share", 0.04, 1.0, 50),
    Rule("repeated_line_share", 0.0, 0.5, 10),
)


def _repeated_words(text_words: Column) -> Column:
    """Words covered by windows of five words that occur twice or more in the text."""
    windows = F.transform(
        F.slice(text_words, F.lit(1), F.greatest(F.size(text_words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[text_words[i + k] for k in range(1, WINDOW)]),
    )

    def covered(found: Column) -> Column:
        sorted_pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated_starts(pairs: Column) -> Column:
            twice = F.filter(
                pairs,
                lambda p, k: F.coalesce(F.get(pairs, k - 1)["h"] == p["h"], F.lit(False))
                | F.coalesce(F.get(pairs, k + 1)["h"] == p["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda p: p["i"]))

        def total(starts: Column) -> Column:
            steps = F.transform(
                starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))
            )
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(sorted_pairs, repeated_starts), total)

    return let(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)),
    )


def _measures(text: Column) -> Column:
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    of_words = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(*_ALL_STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long")
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols"))


def verdict(text: Column, lang: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct with the measures of a text, ``base_failed``, and ``kept``: whether it passes every rule."""
    has_stop_words = F.coalesce(F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(*STOP_WORDS), F.lit(False))

    def judged(m: Column) -> Column:
        w, lines = m["words"], m["lines"]
        n = w["n_words"]
        ratios = {
            "mean_word_length": w["word_chars"] / n,
            "symbols_per_word": m["n_symbols"] / n,
            "stop_word_share": w["n_stop_words"] / n,
            "repeated_line_share": lines["n_dup_lines"] / lines["n_lines"],
        }
        base_failed = (n < MIN_WORDS) | (100 * w["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
        passed = ~base_failed
        for rule in rules:
            spared = n < rule.from_words
            if rule.measure == "stop_word_share":
                spared = spared | ~has_stop_words
            passed = passed & F.when(spared, True).otherwise(
                ratios[rule.measure].between(rule.least, rule.most)
            )
        return F.struct(
            n.alias("n_words"),
            w["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            lines["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            w["n_stop_words"].alias("n_stop_words"),
            lines["n_lines"].alias("n_lines"),
        )

    return let(_measures(text), judged)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measures and the verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``)."""
    return docs.select("doc_id", verdict(F.col("text"), F.col("lang"), rules).alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns."""
    return docs.where(verdict(F.col("text"), F.col("lang"), rules)["kept"])
