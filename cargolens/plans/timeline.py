"""What happened to an order, and when: one history from all feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import hour_bucket
from cargolens.operators.sequence import with_row_number


def order_timeline(lines: DataFrame, events: DataFrame, changes: DataFrame) -> DataFrame:
    """Every dated entry of each order (ordered, shipped, tracked, corrected), numbered from 1 in time order.

    Entries without a time are left out, and so are corrections of unknown lines.  Copies of a row add
    nothing.  An order's entries are numbered piece by piece, by hour, so an order with very many
    tracking events is not held by one task.
    """
    no_line = F.lit(None).cast("long").alias("order_item_id")
    dated = [
        lines.select("order_id", F.col(column).alias("happened_at"), F.lit(entry).alias("entry"), no_line)
        for column, entry in (("order_date", "ORDERED"), ("shipping_date", "SHIPPED"))
    ]
    tracked = events.select("order_id", F.col("event_time").alias("happened_at"), F.upper("event_type").alias("entry"), "order_item_id")
    kind = F.when(F.col("op") == "D", "LINE_REMOVED").otherwise("LINE_CORRECTED").alias("entry")
    corrected = changes.select("order_item_id", F.col("changed_at").alias("happened_at"), kind).distinct()
    owners = lines.select("order_id", "order_item_id").distinct()
    corrected = corrected.join(owners, "order_item_id")
    entries = reduce(DataFrame.unionByName, [*dated, tracked, corrected]).where("happened_at is not null").distinct()
    order = ["happened_at", "entry", "order_item_id"]
    numbered = with_row_number(entries, ["order_id"], order, hour_bucket("happened_at"), "step")
    return numbered.select("order_id", F.col("step").cast("int").alias("step"), *order)


ORDER_TIMELINE_SQL = """
WITH entries AS (
  SELECT order_id, order_date AS happened_at, 'ORDERED' AS entry, NULL::BIGINT AS order_item_id FROM order_lines
  UNION SELECT order_id, shipping_date, 'SHIPPED', NULL FROM order_lines
  UNION SELECT order_id, event_time, upper(event_type), order_item_id FROM shipment_events
  UNION SELECT l.order_id, changed_at, CASE op WHEN 'U' THEN 'LINE_CORRECTED' ELSE 'LINE_REMOVED' END, c.order_item_id
    FROM line_changes c JOIN order_lines l ON l.order_item_id = c.order_item_id)
SELECT order_id,
  row_number() OVER (PARTITION BY order_id ORDER BY happened_at, entry, order_item_id NULLS FIRST)::INTEGER AS step,
  happened_at, entry, order_item_id
FROM entries WHERE happened_at IS NOT NULL
"""
