"""Curating the raw export and applying the correction feed.

* :func:`curate_order_lines` validates raw rows, sets bad ones aside with a
  reason, and keeps one row per line.
* :func:`merge_line_changes` applies updates and deletes per line in
  change order.  The merge is an aggregation per line (the last non-NULL
  value of each field by ``(changed_at, change_id)``, and whether any
  delete exists) followed by one join, so it gives the same table whatever
  order change rows arrive in and however often they are replayed.
* :func:`lines_as_of` is the same merge limited to changes made up to an
  instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import month_start
from cargolens.functions.rounding import money_double, r2_ratio
from cargolens.plans._sql import r2 as sql_r2
from cargolens.sources.schema import CHANGEABLE_COLUMNS, ORDER_LINE_COLUMNS

# Validation rules in the order they are checked; a row gets the first reason that applies.
REJECT_RULES: list[tuple[str, str]] = [
    ("missing_order_id", "order_id IS NULL"),
    ("missing_order_date", "order_date IS NULL"),
    ("missing_scheduled_days", "days_for_shipment_scheduled IS NULL"),
    ("negative_scheduled_days", "days_for_shipment_scheduled < 0"),
    ("negative_real_days", "days_for_shipping_real < 0"),
]


def reject_reason() -> Column:
    """The first validation rule a row breaks, or NULL for a good row."""
    reason = None
    for name, condition in REJECT_RULES:
        test = F.expr(condition)
        reason = F.when(test, F.lit(name)) if reason is None else reason.when(test, F.lit(name))
    return reason


def curate_order_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine) from the raw 53-column export.

    ``curated`` holds one row per distinct ``order_item_id`` among good
    rows, values unchanged.  ``quarantine`` holds each distinct bad row once
    with its ``reject_reason``.  Rows sharing an ``order_item_id`` are
    identical copies, so removing repeated whole rows keeps one per line.
    Lines are dealt by ``order_item_id``, which also serves joins by line: the wide rows
    are shuffled once.
    """
    checked = raw.select(*ORDER_LINE_COLUMNS).withColumn("reject_reason", reject_reason())
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    curated = good.repartition("order_item_id").distinct()
    quarantine = checked.where(F.col("reject_reason").isNotNull()).distinct()
    return curated, quarantine


def change_parts(changes: DataFrame) -> DataFrame:
    """What each change says about its line: a delete, and new values with their place in change order."""
    is_update = F.col("op") == "U"
    return changes.select(
        "order_item_id",
        (F.col("op") == "D").alias("_deleted"),
        *[
            F.when(is_update & F.col(c).isNotNull(), F.struct("changed_at", "change_id", c)).alias(f"_new_{c}")
            for c in CHANGEABLE_COLUMNS
        ],
    )


def latest_changes(parts: DataFrame) -> DataFrame:
    """Per line: whether any delete exists, and each field's last non-NULL update value.

    Only maxima are taken, so copies and the order of arrival change nothing,
    and results can be merged again with later changes.
    """
    fields = ["_deleted", *[f"_new_{c}" for c in CHANGEABLE_COLUMNS]]
    return parts.groupBy("order_item_id").agg(*[F.max(f).alias(f) for f in fields])


def apply_latest(curated: DataFrame, latest: DataFrame) -> DataFrame:
    """``curated`` with each line's latest changes applied, without the deleted lines.

    The changes are hashed, one small row a line, so the wide lines need no sort.
    """
    joined = curated.join(latest.hint("shuffle_hash"), "order_item_id", "left")
    return joined.where(~F.coalesce(F.col("_deleted"), F.lit(False))).select(
        *[
            F.coalesce(F.col(f"_new_{c}").getField(c), F.col(c)).alias(c) if c in CHANGEABLE_COLUMNS else F.col(c)
            for c in ORDER_LINE_COLUMNS
        ]
    )


def unmatched_changes(curated: DataFrame, changes: DataFrame) -> DataFrame:
    """The change rows that name no curated line, each distinct row once."""
    return changes.distinct().join(curated.select("order_item_id"), "order_item_id", "left_anti").select(*changes.columns)


def merge_line_changes(curated: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged lines, unmatched change rows).

    An update sets each field it holds non-NULL; a delete removes the line,
    and changes after a delete cannot bring it back.  Change rows naming no
    curated line are returned as the second table (each distinct row once).
    """
    return apply_latest(curated, latest_changes(change_parts(changes))), unmatched_changes(curated, changes)


def lines_as_of(curated: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every line as it stood at ``as_of``: only changes made at or before it take part."""
    made = changes.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    merged, _ = merge_line_changes(curated, made)
    return merged


def restated_monthly_figures(curated: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly lines, late share, sales and profit as first exported and after all corrections.

    Each line carries both states through one join with its latest changes, so
    lines are neither merged into a second table nor compared with one.  A line is
    changed if it was deleted or ends with another value than it had.
    """
    both = curated.join(latest_changes(change_parts(changes)), "order_item_id", "left")
    kept = ~F.coalesce("_deleted", F.lit(False))
    after = {c: F.coalesce(F.col(f"_new_{c}").getField(c), F.col(c)) for c in CHANGEABLE_COLUMNS}
    differs = ~kept
    for c, value in after.items():
        differs = differs | ~value.eqNullSafe(F.col(c))
    before = {c: F.col(c) for c in CHANGEABLE_COLUMNS}
    figures = [F.count_if(differs).alias("changed_lines")]
    for side, there, values in (("before", F.lit(True), before), ("after", kept, after)):
        figures += [
            F.count_if(there).alias(f"lines_{side}"),
            F.count_if(there & (values["late_delivery_risk"] == 1)).alias(f"late_{side}"),
            money_double(F.sum(F.when(there, values["sales"]))).alias(f"sales_{side}"),
            money_double(F.sum(F.when(there, values["order_profit_per_order"]))).alias(f"profit_{side}"),
        ]
    monthly = both.groupBy(month_start("order_date").alias("order_month")).agg(*figures)
    return monthly.select(
        "order_month",
        "lines_before",
        "lines_after",
        "changed_lines",
        "late_before",
        "late_after",
        r2_ratio("late_before", "lines_before").alias("late_rate_before"),
        r2_ratio("late_after", "lines_after").alias("late_rate_after"),
        "sales_before",
        "sales_after",
        "profit_before",
        "profit_after",
    )


_CURATED_SQL = "curated AS (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL AND order_date IS NOT NULL " \
    "AND days_for_shipment_scheduled IS NOT NULL AND days_for_shipment_scheduled >= 0 " \
    "AND (days_for_shipping_real IS NULL OR days_for_shipping_real >= 0))"

INGEST_ORDER_LINES_SQL = f"WITH {_CURATED_SQL} SELECT * FROM curated"


def _merge_sql(change_filter: str) -> str:
    cols = []
    for c in ORDER_LINE_COLUMNS:
        if c in CHANGEABLE_COLUMNS:
            cols.append(
                f"COALESCE((SELECT x.{c} FROM ch x WHERE x.order_item_id = l.order_item_id AND x.op = 'U' "
                f"AND x.{c} IS NOT NULL ORDER BY x.changed_at DESC, x.change_id DESC LIMIT 1), l.{c}) AS {c}"
            )
        else:
            cols.append(f"l.{c}")
    return (
        f"WITH {_CURATED_SQL}, ch AS (SELECT DISTINCT * FROM line_changes WHERE {change_filter}) "
        f"SELECT {', '.join(cols)} FROM curated l "
        f"WHERE NOT EXISTS (SELECT 1 FROM ch d WHERE d.order_item_id = l.order_item_id AND d.op = 'D')"
    )


UPSERT_LINE_CHANGES_SQL = _merge_sql("TRUE")

# The instant the registered as-of query reconstructs.
AS_OF_DEFAULT = dt.datetime(2017, 1, 1)

LINES_AS_OF_SQL = _merge_sql(f"changed_at <= TIMESTAMP '{AS_OF_DEFAULT:%Y-%m-%d %H:%M:%S}'")

_SIDE_SQL = """SELECT date_trunc('month', order_date)::DATE AS m, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS late, SUM(sales)::DOUBLE AS s, SUM(order_profit_per_order)::DOUBLE AS p
    FROM {} GROUP BY 1"""

RESTATED_MONTHLY_FIGURES_SQL = f"""
WITH first AS ({INGEST_ORDER_LINES_SQL}), final AS ({UPSERT_LINE_CHANGES_SQL}),
b AS ({_SIDE_SQL.format("first")}), a AS ({_SIDE_SQL.format("final")}),
same AS (SELECT date_trunc('month', order_date)::DATE AS m, COUNT(*) AS n
         FROM (SELECT * FROM first INTERSECT SELECT * FROM final) GROUP BY 1)
SELECT b.m AS order_month, b.n AS lines_before, COALESCE(a.n, 0) AS lines_after, b.n - COALESCE(same.n, 0) AS changed_lines,
       b.late AS late_before, COALESCE(a.late, 0) AS late_after, {sql_r2("b.late", "b.n")} AS late_rate_before,
       {sql_r2("a.late", "a.n")} AS late_rate_after, b.s AS sales_before, a.s AS sales_after,
       b.p AS profit_before, a.p AS profit_after
FROM b LEFT JOIN a USING (m) LEFT JOIN same USING (m)
"""
