"""Shared helpers of the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.operators.dedup import distinct_lines


def prepare(lines: DataFrame, columns: list[str], deduplicate: bool) -> DataFrame:
    """The needed columns of the order lines, one row per line when ``deduplicate``.

    Pass ``deduplicate=False`` for input that already holds each
    ``order_item_id`` once, such as the curated table.
    """
    if deduplicate:
        return distinct_lines(lines, columns)
    return lines.select(*dict.fromkeys(["order_item_id", *columns]))


def is_late() -> Column:
    """The stored late flag says late; a NULL flag is not late."""
    return F.col("late_delivery_risk") == 1


def late_count(alias: str = "late") -> Column:
    """Lines flagged late (NULL flags are not late)."""
    return F.count_if(is_late()).alias(alias)
