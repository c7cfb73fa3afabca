"""Mixing documents to target shares of sources, languages and topics.

The corpus is reduced to cells (one per combination of categories) with their
token counts.  Iterative proportional fitting then rakes the cell weights: each
sweep scales them to meet the targets of one margin after the other, until all
margins agree.  A weight is the cell's share of the tokens to draw, so it never
exceeds what the cell holds: a rare source is kept whole and the others make up for
it, instead of all others being cut down to its size.  The targets allow for that from
the start, so that they can be met.  A document's inclusion
probability is the tokens wanted from its cell over those it holds; documents are
drawn by a hash of id and text, so a re-run draws the same ones.

Only the cell table is shuffled and swept; it has one row per combination of
categories, however many documents there are.

Defined results: an empty table gives no rows.  Very long texts are searched whole.  The
original columns come back in one struct, so their names cannot clash.  NULL is a category of its own.  Repeated rows share their draw.
Texts without tokens count as one token.  When a target cannot be met exactly
because combinations are missing or rare, the sweeps go on for all other categories
and end once they hardly move any weight; ``deviation`` tells how far the worst margin
is from its target.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.sources.tables import store


# How strongly each margin is evened out: target share = observed share to this power, rescaled.
EVENNESS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
# Share of all tokens to draw.
DRAWN = 0.6
TOLERANCE = 1e-4
# Share of the total weight that a sweep may still move when targets cannot be met together.
SETTLED = 1e-3
SEED = 17

# Words that give the topic "licence" away, in whatever case.
LICENCE_WORDS = ("license", "licence", "copyright", "warrant")


def _holds_any(text: Column, words: tuple[str, ...]) -> Column:
    return reduce(or_, [F.contains(text, F.lit(word)) for word in words])


def topic(text: Column) -> Column:
    """``licence``, ``contact`` (mail or web addresses), ``figures`` (numbers of four digits), or else ``prose``.

    Plain word searches come first; they cost far less than patterns over whole texts.
    """
    whole = F.coalesce(text, F.lit(""))
    mail = F.contains(whole, F.lit("@")) & whole.rlike(r"[\w.]@\w")
    return (
        F.when(_holds_any(F.lower(whole), LICENCE_WORDS), "licence")
        .when(_holds_any(whole, ("http://", "https://")) | mail, "contact")
        .when(whole.rlike("[0-9]{4}"), "figures")
        .otherwise("prose")
    )


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taken as one for four bytes, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def _within_reach(shares: DataFrame) -> DataFrame:
    """``value, target`` for the tempered ``share`` of each value, none above ``most``, what it can give.

    What scarce values cannot give is spread over all others in proportion, which may
    exhaust further ones; each pass over the small table settles at least one of them.
    """
    scale, before = 1.0, None
    while scale != before:
        scarce = F.col("share") * F.lit(scale) >= F.col("most")
        given, left = shares.agg(F.sum(F.when(scarce, F.col("most")).otherwise(0)), F.sum(F.when(scarce, 0).otherwise(F.col("share")))).first()
        before, scale = scale, max(scale, (1 - given) / left) if left else scale
    return shares.select("value", F.least("most", F.col("share") * F.lit(scale)).alias("target"))


def tempered(cells: DataFrame, evenness: Mapping[str, float] = EVENNESS, drawn: float = DRAWN) -> dict[str, DataFrame]:
    """Targets per margin (``value``, ``target``), from observed token shares raised to a power.

    No target exceeds what its category holds of the ``drawn`` share of all tokens.
    """
    targets = {}
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    for margin, power in evenness.items():
        held = cells.groupBy(F.col(margin).alias("value")).agg((F.sum("tokens") / F.lit(total)).alias("held"))
        weighted = store(held.select("value", (F.col("held") / drawn).alias("most"), F.pow("held", F.lit(power)).alias("t")), "mix-shares")
        whole = weighted.agg(F.sum("t")).first()[0] or 1.0
        shares = weighted.select("value", "most", (F.col("t") / F.lit(whole)).alias("share"))
        targets[margin] = store(_within_reach(shares), "mix-targets")
    return targets


def rake(
    cells: DataFrame, targets: Mapping[str, DataFrame], drawn: float | None = None, tolerance: float = TOLERANCE
) -> DataFrame:
    """``cells`` (categories, ``tokens``) with the ``weight`` that meets the targets, and ``deviation``.

    When ``drawn``, a share of all tokens, is to be drawn, no weight exceeds ``most``,
    what the cell can give.  A category without a target gets weight zero.

    The sweeps end when every margin is within ``tolerance`` of its targets, or when the
    worst one no longer gains and a sweep moves at most ``SETTLED`` of the total weight.
    """
    total = cells.agg(F.sum("tokens").alias("all"))
    most = F.coalesce(F.col("tokens") / (F.col("all") * F.lit(drawn)), F.lit(float("inf")))
    share = F.col("tokens") / F.col("all")
    cells = cells.join(F.broadcast(total)).select(*cells.columns, most.alias("most"), share.alias("weight"))
    before = None
    while True:
        deviation = F.lit(0.0)
        cells = cells.withColumn("last", F.col("weight"))
        for margin, wanted in targets.items():
            sums = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("weight").alias("sum"))
            scale = sums.join(wanted, sums["value"].eqNullSafe(wanted["value"])).select(
                sums["value"], (F.col("target") / F.col("sum")).alias("scale")
            )
            cells = (
                cells.join(scale, cells[margin].eqNullSafe(scale["value"]), "left")
                .withColumn("weight", F.least("most", F.coalesce(F.col("weight") * F.col("scale"), F.lit(0.0))))
                .withColumn(f"off_{margin}", F.abs(F.coalesce("scale", F.lit(1.0)) - 1))
                .drop("value", "scale")
            )
            deviation = F.greatest(deviation, F.col(f"off_{margin}"))
        cells = store(cells.withColumn("off", deviation).drop(*[f"off_{m}" for m in targets]), "raked-cells")
        worst, moved, weight = cells.agg(F.max("off"), F.sum(F.abs(F.col("weight") - F.col("last"))), F.sum("weight")).first()
        cells = cells.drop("off", "last")
        stuck = before is not None and worst >= 0.99 * before
        if worst is None or worst <= tolerance or (stuck and moved <= SETTLED * weight):
            return cells.withColumn("deviation", F.lit(worst).cast("double"))
        before = worst


def mix(
    docs: DataFrame, evenness: Mapping[str, float] = EVENNESS, drawn: float = DRAWN, seed: int = SEED
) -> DataFrame:
    """The draw for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns the struct ``row`` of the original columns, the categories, ``tokens``,
    ``probability`` (0 to 1), ``sampled`` and the ``deviation`` of the margins.
    """
    columns = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    known = docs.select(
        columns, "source", "lang", topic(F.col("text")).alias("topic"), token_estimate(F.col("text")).alias("tokens")
    )
    margins = list(evenness)
    cells = store(known.groupBy(*margins).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    raked = rake(cells, tempered(cells, evenness, drawn), drawn)
    chances = store(
        raked.select(
            *[F.col(m).alias(f"cell_{m}") for m in margins], (F.col("weight") / F.col("most")).alias("probability"), "deviation"
        ),
        "mix-chances",
    )
    same = [known[m].eqNullSafe(chances[f"cell_{m}"]) for m in margins]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) / F.lit(float(2**53))
    return known.join(chances, same).select(
        "row", *margins, "tokens", "probability", (draw < F.col("probability")).alias("sampled"), "deviation"
    )


def sample_mix(
    docs: DataFrame, evenness: Mapping[str, float] = EVENNESS, drawn: float = DRAWN, seed: int = SEED
) -> DataFrame:
    """The drawn rows of ``docs``, with all their columns."""
    return mix(docs, evenness, drawn, seed).where("sampled").select("row.*")
