"""Alerts on orders that the carrier had not picked up by the promised shipping day.

The order-line export and the carrier events are read as one stream.  Each
micro-batch is reduced to one row per order (due date, first pick-up, first
cancellation, last arrival) and added to the orders known so far, which are
merged on read.  Every field is a minimum or maximum, so repeated
rows and the order of arrival change nothing, and a late event that disproves an
alert takes it back: alerts are derived from the current rows when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.sources.merged import merge_batch, read_merged
from cargolens.sources.readers import ORDER_LINES, SHIPMENT_EVENTS, stream_table, table_path
from cargolens.sources.tables import new_run_dir

ORDER_SCHEMA = (
    "order_id long, due_date date, picked_up_at timestamp_ntz, cancelled_at timestamp_ntz, "
    "tracked boolean, last_received timestamp_ntz"
)


def _promises(lines: DataFrame) -> DataFrame:
    due = F.date_add(F.col("order_date").cast("date"), F.col("days_for_shipment_scheduled"))
    return lines.select("order_id", due.alias("due_date"))


def _progress(events: DataFrame) -> DataFrame:
    kind, at = F.upper("event_type"), F.col("event_time")
    return events.select(
        "order_id",
        F.when(kind == "PICKED_UP", at).alias("picked_up_at"),
        F.when(kind == "CANCELLED", at).alias("cancelled_at"),
        at.isNotNull().alias("tracked"),
        F.col("received_at").alias("last_received"),
    )


def merge_orders(rows: DataFrame) -> DataFrame:
    """One row per order from any number of partial ones."""
    return rows.groupBy("order_id").agg(
        F.min("due_date").alias("due_date"),
        F.min("picked_up_at").alias("picked_up_at"),
        F.min("cancelled_at").alias("cancelled_at"),
        F.max("tracked").alias("tracked"),
        F.max("last_received").alias("last_received"),
    )


def stream_order_pickups(
    spark: SparkSession,
    lines_source: str,
    events_source: str,
    orders_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> None:
    """Keep due date and pick-up of every order current in the table at ``orders_dir``."""
    lines = _promises(stream_table(spark, lines_source, ORDER_LINES))
    events = _progress(stream_table(spark, events_source, SHIPMENT_EVENTS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(merge_orders(batch), orders_dir, batch_id, merge_orders)

    both = lines.unionByName(events, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_dir}/pickups")
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()


def overdue_pickups(orders: DataFrame) -> DataFrame:
    """The tracked orders neither picked up nor cancelled by their due date, once the events go beyond that date.

    ``days_overdue`` is NULL while an order still waits.
    """
    feed_end = orders.agg(F.max("last_received").cast("date")).first()[0]
    due = F.col("due_date")
    in_time = F.least(F.col("picked_up_at"), F.col("cancelled_at")).cast("date") <= due
    late = orders.where(F.col("order_id").isNotNull() & F.col("tracked") & (due < F.lit(feed_end).cast("date")))
    return late.where(~F.coalesce(in_time, F.lit(False))).select(
        "order_id", "due_date", "picked_up_at", F.datediff(F.col("picked_up_at").cast("date"), due).alias("days_overdue")
    )


OVERDUE_PICKUPS_SQL = """
SELECT o.order_id, o.due_date, e.picked_up_at, CAST(CAST(e.picked_up_at AS DATE) - o.due_date AS INTEGER) AS days_overdue
FROM (
    SELECT order_id, min(CAST(order_date AS DATE) + days_for_shipment_scheduled) AS due_date
    FROM order_lines GROUP BY order_id
) o
JOIN (
    SELECT order_id, min(event_time) FILTER (upper(event_type) = 'PICKED_UP') AS picked_up_at
    FROM shipment_events WHERE event_time IS NOT NULL GROUP BY order_id
) e ON e.order_id = o.order_id
WHERE o.due_date < (SELECT CAST(max(received_at) AS DATE) FROM shipment_events)
  AND NOT EXISTS (
    SELECT 1 FROM shipment_events s
    WHERE s.order_id = o.order_id AND upper(s.event_type) IN ('PICKED_UP', 'CANCELLED')
      AND CAST(s.event_time AS DATE) <= o.due_date
  )
"""


def stream_overdue_pickups_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alerts at the end of the present input; with the folder of an earlier run, only new files are read."""
    out = out_dir or new_run_dir(spark, "stream_overdue_pickups")
    lines, events = (table_path(source_dir, name) for name in (ORDER_LINES, SHIPMENT_EVENTS))
    stream_order_pickups(spark, lines, events, f"{out}/order_pickups", f"{out}/checkpoints")
    return overdue_pickups(read_merged(spark, f"{out}/order_pickups", spark.createDataFrame([], ORDER_SCHEMA).schema, merge_orders))
