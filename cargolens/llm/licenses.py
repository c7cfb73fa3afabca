"""Licence notices found in texts, by ordered signature rules.

A text is reduced to its words.  Only rules whose keyword is among them are tried, so
most texts meet no pattern at all.  Where detections overlap, one that lies inside
another is dropped if the other's rule comes earlier in the table: ``gnu general public
license version 3`` does not also count as ``general public license``.  A few phrases
are counted wherever they stand, whatever becomes of the detection.

Everything happens in one projection of built-in expressions: nothing is shuffled, and
memory is bounded by one text and its detections.

Defined results: NULL, empty and wordless texts have no words, no detections, empty label
lists and score 0.  An empty table gives no rows.  Repeated rows are scanned alike.  Very
long texts are scanned whole.  Only ``doc_id`` and ``text`` are read, so other columns may
have any name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.license_rules import COUNTED, RULES, Rule
from cargolens.llm.text import ascii_lower, let

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Control characters never stand in words, so they can mark where a match begins and ends.
_BEGIN, _END = "\x01", "\x02"
_NEAR = 64


def words(text: Column) -> Column:
    """The runs of ASCII letters, digits and all non-ASCII characters, in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_IN_WORDS), "")


def _rule_table(rules: Sequence[Rule], counted: Sequence[Rule]) -> Column:
    """All rules in the order of their priority; the counted phrases come last."""
    return F.array(
        *[
            F.struct(
                F.lit(place).alias("place"),
                F.lit(r.label).alias("label"),
                F.lit(r.keyword).alias("keyword"),
                F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern"),
                F.lit(r.confidence).alias("confidence"),
                F.lit(place >= len(rules)).alias("counted"),
            )
            for place, r in enumerate([*rules, *counted])
        ]
    )


def _n_spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(text: Column, rule: Column) -> Column:
    """Where ``rule`` matches: the first word and the one after the last, with the rule's fields.

    ``text`` has a space before, between and after its words.
    """
    marked = F.regexp_replace(text, rule["pattern"], F.lit(f"{_BEGIN}$0{_END}"))

    def located(parts: Column) -> Column:
        """Each part after the first begins with a match; the words before it are those of all earlier parts."""
        spaces = F.transform(parts, _n_spaces)
        places = F.aggregate(
            F.slice(spaces, F.lit(1), F.size(parts) - 1),
            F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("starts")),
            lambda seen, n: F.struct(
                (seen["sum"] + n).alias("sum"), F.concat(seen["starts"], F.array(seen["sum"] + n - 1)).alias("starts")
            ),
        )["starts"]
        return F.zip_with(
            places,
            F.slice(parts, F.lit(2), F.size(parts) - 1),
            lambda start, part: F.struct(
                start.alias("start"),
                rule["place"].alias("place"),
                (start + 1 + _n_spaces(F.substring_index(part, _END, 1))).alias("stop"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
                rule["counted"].alias("counted"),
            ),
        )

    return let(F.split(marked, _BEGIN), located)


def _without_contained(found: Column) -> Column:
    """``found``, sorted by start and rule, without detections that lie inside one of an earlier rule.

    One that contains another comes before it, and starts less than the longest detection's
    length earlier.  Where more than ``_NEAR`` detections start that close together, all are compared.
    """

    def kept(longest: Column) -> Column:
        crowded = F.exists(
            F.transform(found, lambda d, i: F.coalesce(F.get(found, i + _NEAR)["start"] - d["start"] < longest, F.lit(False))),
            lambda near: near,
        )

        def within(reach: Column) -> Column:
            return F.filter(
                found,
                lambda d, i: ~F.exists(
                    F.slice(found, F.greatest(F.lit(1), i + 1 - reach), F.least(i, reach)),
                    lambda other: (other["place"] < d["place"]) & (other["stop"] >= d["stop"]),
                ),
            )

        return let(F.when(crowded, F.size(found)).otherwise(_NEAR), within)

    return let(F.array_max(F.transform(found, lambda d: d["stop"] - d["start"])), kept)


def detections(text_words: Column, rules: Sequence[Rule] = RULES, counted: Sequence[Rule] = COUNTED) -> Column:
    """All matches of the rules and counted phrases in a text's words, sorted by place."""
    table = _rule_table(rules, counted)
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in [*rules, *counted]})])

    def tried(present: Column) -> Column:
        spaced = F.concat(F.lit(" "), F.array_join(text_words, " "), F.lit(" "))
        active = F.filter(table, lambda rule: F.array_contains(present, rule["keyword"]))
        return F.array_sort(let(spaced, lambda text: F.flatten(F.transform(active, lambda rule: _matches(text, rule)))))

    return let(F.array_intersect(text_words, keywords), lambda present: F.when(F.size(present) > 0, tried(present)))


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES, counted: Sequence[Rule] = COUNTED) -> DataFrame:
    """The licence notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` of the counted phrases; ``labels``, these and the rules' ones;
    ``score``, the confidence of the surest detection; and ``found``, the detections kept,
    each with the words it spans (``start`` to before ``stop``, from 0).
    """

    def summary(text_words: Column) -> Column:
        found = F.coalesce(detections(text_words, rules, counted), F.array())

        def judged(all_found: Column) -> Column:
            base = F.filter(all_found, lambda d: d["counted"])
            starts = F.transform(base, lambda d: d["start"].cast("long"))
            kept = _without_contained(all_found)
            return F.struct(
                F.size(text_words).cast("long").alias("n_words"),
                F.size(base).cast("long").alias("n_base"),
                F.array_min(starts).alias("first_word"),
                F.array_max(starts).alias("last_word"),
                _labels(base).alias("base_labels"),
                let(kept, lambda k: F.struct(_labels(F.concat(k, base)).alias("labels"), k.alias("found"))).alias("kept"),
            )

        return let(found, judged)

    scanned = docs.select("doc_id", let(words(F.col("text")), summary).alias("s"))
    score = F.coalesce(F.array_max(F.transform("s.kept.found", lambda d: d["confidence"])), F.lit(0.0))
    return scanned.select(
        "doc_id",
        "s.n_words",
        "s.n_base",
        "s.first_word",
        "s.last_word",
        "s.base_labels",
        "s.kept.labels",
        score.alias("score"),
        F.transform("s.kept.found", lambda d: d.dropFields("place", "counted")).alias("found"),
    )
