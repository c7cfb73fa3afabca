"""Removing repeated rows of a key.

The order-line export repeats about 1% of its lines as identical rows, so
every analysis first keeps one row per ``order_item_id``.  Selecting the
needed columns before deduplicating keeps the shuffle narrow: only the
columns an analysis reads cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_item_id`` with the given columns (all when None).

    Rows sharing an ``order_item_id`` are identical copies, so any one of
    them stands for the line, and removing repeated whole rows of the
    selected columns (which include ``order_item_id``) is the same as keeping
    one row per ``order_item_id``.  Spark plans a row-level ``distinct`` as
    a hash aggregation with no aggregate buffers: partial per input
    partition, one shuffle, final; no sort, and no hot key since every line
    id is its own group.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["order_item_id", *columns]))
        lines = lines.select(*keep)
    return lines.distinct()
