"""Dialogues rendered once from the perspective of every participant.

In each rendering one speaker is the assistant and the others are users with names;
only what the assistant says is to be learned.  System turns stay as they are and
are nobody's perspective.

A rendering is a run of segments, one per turn, each with its place in the whole
text.  So no conversation is gathered in one row: places are summed up first within
pieces of 1,024 turn numbers, then over the pieces.

Defined results: NULL speakers are one participant called ``unknown``, NULL texts
are empty turns, and turns without number come last.  Turns that share a number are
ordered by speaker and text; repeated rows are repeated turns.  Rows without
conversation id form one conversation.  A conversation of system turns alone has no
participant and gives no rows, nor does an empty table.  Very long texts are rendered whole.
Other columns are not read.  Both halves of control marks inside names and texts are broken up,
and line breaks in names become spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.sources.tables import store


SYSTEM = "system"
PIECE = 1024
END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that can neither open nor close a control mark."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def _plain_name(name: Column) -> Column:
    """A speaker's name that stays inside its header line."""
    return _plain(F.regexp_replace(name, r"[\r\n\x0B\f\x85\u2028\u2029]+", " "))


def perspectives(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) in every rendering of its conversation.

    Returns ``conv_id, assistant`` (the rendering), ``position`` (from 0), ``speaker``,
    ``segment`` (the text rendered), ``start`` (its first character in the whole
    rendering), and ``loss_start, loss_end``, the characters to learn from, NULL
    where there are none.
    """
    said = store(
        turns.select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"),
        ),
        "dialogue-turns",
    )
    present = said.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("conv"), F.col("speaker").alias("assistant")).distinct()
    own = F.col("speaker") == F.col("assistant")
    head = (
        F.when(F.col("speaker") == SYSTEM, "<|system|>\n")
        .when(own, "<|assistant|>\n")
        .otherwise(F.concat(F.lit("<|user "), _plain_name(F.col("speaker")), F.lit("|>\n")))
    )
    rendered = said.join(present, said["conv_id"].eqNullSafe(present["conv"])).select(
        "conv_id",
        "assistant",
        "turn",
        "speaker",
        "text",
        F.floor(F.col("turn") / PIECE).alias("piece"),
        own.alias("own"),
        F.char_length(head).alias("head_chars"),
        F.concat(head, _plain(F.col("text")), F.lit(END)).alias("segment"),
    )
    rendering = ["conv_id", "assistant"]
    sizes = rendered.groupBy(*rendering, "piece").agg(F.sum(F.char_length("segment")).alias("chars"), F.count("*").alias("turns"))
    earlier = Window.partitionBy(*rendering).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(
        F.col("conv_id").alias("c"),
        F.col("assistant").alias("a"),
        F.col("piece").alias("p"),
        F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("chars_before"),
        F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("turns_before"),
    )
    so_far = Window.partitionBy(*rendering, "piece").orderBy("turn", "speaker", "text")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.withColumns(
        {
            "chars": F.coalesce(F.sum(F.char_length("segment")).over(before), F.lit(0)),
            "row": F.row_number().over(so_far) - 1,
        }
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("assistant") == F.col("a")) & (F.col("piece") == F.col("p"))
    start = F.col("chars_before") + F.col("chars")
    return placed.join(bases, same).select(
        "conv_id",
        "assistant",
        (F.col("turns_before") + F.col("row")).alias("position"),
        "speaker",
        "segment",
        start.alias("start"),
        F.when(F.col("own"), start + F.col("head_chars")).alias("loss_start"),
        F.when(F.col("own"), start + F.char_length("segment")).alias("loss_end"),
    )
