"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, doc string, body string, fp long, root long, keep string, pos int, value string, topic2 string, probability string"
SHARED = "This line of text is long enough, and it stands in many of the documents."


def odd_texts(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Invented prose with shared lines, copies, near copies, junk, NULL, blank and very long texts."""
    rng = random.Random(seed)
    stock = ["the", "of", "and", "stone", "river", "Élan", "straße", "walks", "slowly", "###", "a|b", "niño", "is", "日本"]

    def prose(n: int) -> str:
        return "".join(rng.choice(stock) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))

    rows: list[tuple[int | None, str | None]] = [(i, prose(rng.randint(1, 120))) for i in range(1, 30)]
    base = " ".join(f"{rng.choice(stock)}{i}" for i in range(200))
    rows += [(40, base), (41, base), (42, base + " end"), (43, "start " + base)]
    rows += [(50 + i, f"{prose(5)}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{prose(4)}\n{SHARED}") for i in range(7)]
    rows += [(60, None), (61, ""), (62, " \n\t "), (63, "x" * 50_000), (64, "one two"), (65, "\n".join([SHARED] * 130))]
    rows += [(66, "same words again and again " * 30), (None, prose(30)), (None, None), (None, SHARED)]
    rows += [(5, rows[4][1]), (6, "another text under a known id\n" + SHARED), (-3, SHARED)]
    return rows


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table with further columns whose names the operators use inside."""
    full = [(i, t, "en" if n % 3 else None, f"s{n % 4}" if n % 5 else None, 1, "r", "d", "b", 1, 2, "k", 3, "v", "t", "p") for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)
