"""Previous / next row within a key's ordered history, without one task per key.

``lag`` and ``lead`` over ``Window.partitionBy(customer)`` send each
customer's whole history to one task.  One shared guest-checkout account can
hold a large share of all lines, and that task would then sort and hold a
large share of the data set.

:func:`with_neighbor` splits every key's history into ordered *pieces*
(``piece`` is a monotone function of the sort order, for example the hour of
the order time) and works in three steps:

1. Per (key, piece), the first and last row by the sort order, as a
   struct ``min``/``max`` aggregated partially on the map side; a hot key
   shrinks to one row per piece and input partition before its shuffle,
   and copies of a row cannot change a ``min``/``max``.
2. Per key, the neighbouring piece's edge row, by ``lag``/``lead`` over this
   small piece table, whose size per key is bounded by the number of pieces
   (calendar hours), not by data volume.
3. ``lag``/``lead`` inside each (key, piece), with the first (last) row of a
   piece taking its value from the neighbouring piece's edge row.

Only step 3 shuffles whole rows, once, hash-partitioned on (key, piece);
the join with the small edge table and the window reuse that partitioning.
The result equals an unsplit ``lag``/``lead`` over the key's full sort
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_columns(by: list[str]) -> tuple[list[Column], list[str]]:
    """Non-NULL stand-ins for possibly-NULL key columns: a NULL flag plus the value as text."""
    exprs, names = [], []
    for i, c in enumerate(by):
        exprs.append(F.col(c).isNull().alias(f"_sq_null{i}"))
        exprs.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_sq_key{i}"))
        names += [f"_sq_null{i}", f"_sq_key{i}"]
    return exprs, names


def with_neighbor(
    df: DataFrame,
    by: list[str],
    order: list[str],
    values: list[str],
    piece: Column,
    direction: str = "previous",
    prefix: str = "prev_",
    deduplicate: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: its value on the previous (or next) row.

    Rows are ordered by ``order`` ascending, NULLs first, within each
    ``by`` group; NULL keys form a group of their own.  ``order`` must
    identify a row within its group, and ``piece`` must never decrease along
    that order (ties in ``piece`` are fine).  The first (last) row of a group
    gets NULL.  With ``deduplicate`` identical rows are kept once, within the
    same shuffle.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    key_exprs, keys = _key_columns(by)
    part = [*keys, "_sq_piece"]
    keyed = df.select("*", *key_exprs, piece.cast("long").alias("_sq_piece"))
    base = keyed.repartition(*part)
    if deduplicate:
        base = base.distinct()

    edge_fields = [*order, *values]
    edge = F.struct(*[F.col(c).alias(f"e{i}") for i, c in enumerate(edge_fields)])
    if direction == "previous":
        edges = keyed.groupBy(*part).agg(F.max(edge).alias("_sq_edge"))
        w_pieces = Window.partitionBy(*keys).orderBy("_sq_piece")
        edges = edges.select(*part, F.lag("_sq_edge").over(w_pieces).alias("_sq_other"))
    else:
        edges = keyed.groupBy(*part).agg(F.min(edge).alias("_sq_edge"))
        w_pieces = Window.partitionBy(*keys).orderBy("_sq_piece")
        edges = edges.select(*part, F.lead("_sq_edge").over(w_pieces).alias("_sq_other"))

    joined = base.join(edges, on=part, how="inner")
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    shift = F.lag if direction == "previous" else F.lead
    at_edge = shift(F.lit(1)).over(w).isNull()
    out = joined
    for v in values:
        i = edge_fields.index(v, len(order)) if v in order else edge_fields.index(v)
        from_other = F.col("_sq_other").getField(f"e{i}")
        out = out.withColumn(prefix + v, F.when(at_edge, from_other).otherwise(shift(F.col(v)).over(w)))
    return out.drop(*part, "_sq_other")


def with_row_number(df: DataFrame, by: list[str], order: list[str], piece: Column, out: str = "row_number") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``by`` group in ``order`` (NULLs first).

    Same splitting as :func:`with_neighbor`: rows are counted per (key,
    piece) with a partial aggregation, the counts of earlier pieces are
    summed over the small piece table, and rows are numbered inside their
    piece.  ``order`` must identify a row within its group.
    """
    key_exprs, keys = _key_columns(by)
    part = [*keys, "_sq_piece"]
    keyed = df.select("*", *key_exprs, piece.cast("long").alias("_sq_piece"))
    sizes = keyed.groupBy(*part).agg(F.count("*").alias("_sq_n"))
    earlier = Window.partitionBy(*keys).orderBy("_sq_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.coalesce(F.sum("_sq_n").over(earlier), F.lit(0)).alias("_sq_offset"))
    joined = keyed.repartition(*part).join(offsets, on=part, how="inner")
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return joined.withColumn(out, F.row_number().over(w) + F.col("_sq_offset")).drop(*part, "_sq_offset")
