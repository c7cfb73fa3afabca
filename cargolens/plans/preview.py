"""Previews of the raw export, for checking by eye.

A preview is a limit: Spark stops reading as soon as it has the rows, so it
costs a few file blocks whatever the table size.  Which rows come back is
not fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargolens.sources.schema import ORDER_LINE_COLUMNS


def preview_columns(lines: DataFrame, columns: list[str] | None = None, n: int = 100) -> DataFrame:
    """Any ``n`` rows with an explicit column list (default: the 53 source columns present, in source order)."""
    if columns is None:
        columns = [c for c in ORDER_LINE_COLUMNS if c in lines.columns]
    return lines.select(*columns).limit(n)


def preview_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` whole rows, every column."""
    return lines.limit(n)
