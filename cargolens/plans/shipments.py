"""Carrier tracking: latest status per order, transit times, and a check of recorded shipping days.

Carriers redeliver some events (same ``event_id``); every job keeps the copy
received first and compares event types case-insensitively.  Per-order
results come from aggregations keyed by order, with partial aggregation
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import at_micros, day_gap, hour_bucket, micros_since_epoch, month_start
from cargolens.functions.rounding import r2_ratio
from cargolens.operators.sequence import with_neighbor
from cargolens.plans._common import prepare
from cargolens.plans._sql import LINES_CTE, r2 as sql_r2

# Tracking stages in the order a parcel passes them.
TRACKING_STAGES = ["LABEL_CREATED", "PICKED_UP", "IN_TRANSIT", "OUT_FOR_DELIVERY", "DELIVERED"]

# Event types after which a shipment's tracking has ended.
FINAL_EVENTS = ["DELIVERED", "RETURNED", "CANCELLED"]

EVENT_FIELDS = ["order_id", "order_item_id", "event_type", "event_time", "received_at", "carrier", "location_country"]


def first_copies(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``received_at``, type upper-cased.

    Only ``columns`` are read and shuffled besides the id and the arrival; by
    default all, with the details flattened to ``facility`` and ``note``.

    Among copies received at the same instant a copy with an event time is
    preferred, then the smallest by the remaining fields, so the choice is
    deterministic.  The copy is chosen with a struct ``min`` led by
    ``received_at``, a partial aggregation, so copies meet only after being
    reduced per input partition.
    """
    if columns is None:
        details = [F.col("details.facility").alias("facility"), F.col("details.note").alias("note")]
        flat = events.select("event_id", *EVENT_FIELDS, *details)
    else:
        needed = {*columns, "event_type", "event_time", "received_at"}
        flat = events.select("event_id", *[c for c in EVENT_FIELDS if c in needed])
    rest = [c for c in flat.columns if c not in ("event_id", "received_at")]
    first = flat.groupBy("event_id").agg(
        F.min(F.struct("received_at", F.col("event_time").isNull().alias("_untimed"), *rest)).alias("_c")
    )
    return first.select(
        "event_id",
        *[
            F.upper(F.col("_c.event_type")).alias("event_type") if c == "event_type" else F.col(f"_c.{c}").alias(c)
            for c in [c for c in flat.columns if c != "event_id"]
        ],
    )


def shipment_latest_status(events: DataFrame) -> DataFrame:
    """Per order: type and time of the latest event, distinct events, first delivery time, and any exception.

    Events without a time are ignored.  The latest event is the one with
    the latest time, then the latest arrival, then the largest event id.
    """
    e = first_copies(events, ["order_id"]).where(F.col("event_time").isNotNull())
    return latest_status(e)


def latest_status(e: DataFrame) -> DataFrame:
    """Latest-status aggregation over distinct, upper-cased, timed events."""
    return status_columns(merge_status(status_parts(e)))


def status_parts(e: DataFrame) -> DataFrame:
    """What each event says about its order's status, ready for :func:`merge_status`."""
    return e.select(
        "order_id",
        F.struct("event_time", "received_at", "event_id", "event_type").alias("last"),
        F.lit(1).cast("long").alias("events"),
        F.when(F.col("event_type") == "DELIVERED", F.col("event_time")).alias("delivered_at"),
        F.when(F.col("event_type") == "EXCEPTION", 1).otherwise(0).alias("has_exception"),
    )


def merge_status(parts: DataFrame) -> DataFrame:
    """One row per order from any number of partial ones, in whatever order they came."""
    return parts.groupBy("order_id").agg(
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
        F.min("delivered_at").alias("delivered_at"),
        F.max("has_exception").alias("has_exception"),
    )


def status_columns(merged: DataFrame) -> DataFrame:
    """The status table as reports read it."""
    return merged.select(
        "order_id",
        F.col("last.event_type").alias("last_event_type"),
        F.col("last.event_time").alias("last_event_time"),
        "events",
        "delivered_at",
        "has_exception",
    )


def carrier_transit_times(events: DataFrame) -> DataFrame:
    """Per carrier: orders picked up and delivered, mean and longest hours in transit, orders with exceptions or returns.

    Pickup is an order's earliest PICKED_UP event (its carrier is the
    order's carrier) and delivery its earliest DELIVERED event; only orders
    with both, delivered no earlier than picked up, count.
    """
    e = first_copies(events, ["order_id", "carrier"]).where(F.col("event_time").isNotNull())
    t = F.col("event_type")
    per_order = e.groupBy("order_id").agg(
        F.min(F.when(t == "PICKED_UP", F.struct("event_time", "event_id", "carrier"))).alias("_pickup"),
        F.min(F.when(t == "DELIVERED", F.col("event_time"))).alias("_delivered"),
        F.max(F.when(t.isin("EXCEPTION", "RETURNED"), 1).otherwise(0)).alias("_trouble"),
    )
    done = per_order.where(
        F.col("_pickup").isNotNull()
        & F.col("_delivered").isNotNull()
        & (F.col("_delivered") >= F.col("_pickup.event_time"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("_pickup.event_time"), F.col("_delivered")) / F.lit(3_600_000_000.0)
    return done.groupBy(F.col("_pickup.carrier").alias("carrier")).agg(
        F.count("*").alias("orders"),
        F.avg(hours).alias("avg_transit_hours"),
        F.max(hours).alias("max_transit_hours"),
        F.count_if(F.col("_trouble") == 1).alias("exception_orders"),
    )


def delivery_event_check(lines: DataFrame, events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines whose recorded shipping days disagree with the calendar days from order to carrier pickup.

    Per order, the order time is the earliest of its lines and the pickup
    the earliest PICKED_UP event.  Listed are lines of orders with both
    whose ``days_for_shipping_real`` is NULL or differs.
    """
    d = prepare(lines, ["order_id", "order_date", "days_for_shipping_real"], deduplicate)
    ordered = d.groupBy("order_id").agg(F.min("order_date").alias("_ordered"))
    pickups = (
        first_copies(events, ["order_id"])
        .where((F.col("event_type") == "PICKED_UP") & F.col("event_time").isNotNull())
        .groupBy("order_id")
        .agg(F.min("event_time").alias("_pickup"))
    )
    days = (
        ordered.join(pickups, "order_id")
        .where(F.col("_ordered").isNotNull())
        .select("order_id", day_gap("_ordered", "_pickup").alias("event_days"))
    )
    return (
        d.join(days, "order_id")
        .where(F.col("days_for_shipping_real").isNull() | (F.col("days_for_shipping_real") != F.col("event_days")))
        .select("order_item_id", "order_id", "days_for_shipping_real", "event_days")
    )


def carrier_event_gap_alerts(events: DataFrame, max_gap_hours: int = 72) -> DataFrame:
    """Shipments whose tracking went quiet for more than ``max_gap_hours`` before a final status.

    Per order, timed events (first copies) are ordered by time, then event
    id.  Each gap of more than ``max_gap_hours`` between consecutive events
    is listed when it ends at or before the order's first final event
    (delivered, returned or cancelled), or when the order has no final
    event.  An order without a final event whose last event lies more than
    ``max_gap_hours`` before the latest event of the whole feed is listed
    as well, with no next event: a parcel that may be lost.

    Consecutive events come from the piece-wise neighbour operator, so an
    order with a very long history is not sorted in one task; per-order
    values are partial aggregations.
    """
    e = first_copies(events, ["order_id", "carrier"]).where(F.col("event_time").isNotNull())
    e = e.select("event_id", "order_id", "event_type", "event_time", "carrier")
    limit = max_gap_hours * 3_600_000_000
    seq = with_neighbor(
        e,
        by=["order_id"],
        order=["event_time", "event_id"],
        values=["event_type", "event_time", "carrier"],
        piece=hour_bucket("event_time"),
        direction="previous",
        prefix="_prev_",
    )
    gap_us = F.timestamp_diff("MICROSECOND", F.col("_prev_event_time"), F.col("event_time"))
    gaps = seq.where(F.col("_prev_event_time").isNotNull() & (gap_us > limit))
    per = e.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type").isin(FINAL_EVENTS), F.col("event_time"))).alias("_final"),
        F.max(F.struct("event_time", "event_id", "event_type", "carrier")).alias("_last"),
    )
    open_ = F.col("_final").isNull()
    in_transit = gaps.join(per, "order_id").where(open_ | (F.col("event_time") <= F.col("_final")))
    in_transit = in_transit.select(
        "order_id",
        F.col("_prev_carrier").alias("carrier"),
        F.col("_prev_event_type").alias("last_event_type"),
        F.col("_prev_event_time").alias("last_event_time"),
        F.col("event_type").alias("next_event_type"),
        F.col("event_time").alias("next_event_time"),
        (gap_us / 3_600_000_000.0).alias("gap_hours"),
        open_.cast("int").alias("still_open"),
    )
    # Fetched once; a scalar subquery would be evaluated again at every use.
    feed_end = at_micros(e.agg(F.max(micros_since_epoch("event_time"))).first()[0])
    silent_us = F.timestamp_diff("MICROSECOND", F.col("_last.event_time"), feed_end)
    silent = per.where(open_ & (silent_us > limit)).select(
        "order_id",
        F.col("_last.carrier").alias("carrier"),
        F.col("_last.event_type").alias("last_event_type"),
        F.col("_last.event_time").alias("last_event_time"),
        F.lit(None).cast("string").alias("next_event_type"),
        F.lit(None).cast("timestamp_ntz").alias("next_event_time"),
        (silent_us / 3_600_000_000.0).alias("gap_hours"),
        F.lit(1).alias("still_open"),
    )
    return in_transit.unionByName(silent)


def order_tracking_funnel(lines: DataFrame, events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per market and order month: orders, orders with any tracking, and the percentage reaching each stage.

    An order's market is the greatest market of its lines and its month
    that of its earliest line; orders without an order time are left out.
    An order reaches a stage when it has an event of that type (first
    copies, any event time).  Percentages are of all the group's orders,
    tracked or not.  Lines roll up to orders and events to per-order stage
    flags with partial aggregations; the two per-order tables are joined
    on the order id.
    """
    d = prepare(lines, ["order_id", "market", "order_date"], deduplicate)
    orders = d.groupBy("order_id").agg(F.max("market").alias("market"), F.min("order_date").alias("_first"))
    orders = orders.where(F.col("_first").isNotNull())
    stages = first_copies(events, ["order_id"]).groupBy("order_id").agg(
        *[F.max((F.col("event_type") == s).cast("int")).alias(f"_s{i}") for i, s in enumerate(TRACKING_STAGES)]
    )
    joined = orders.join(stages.withColumn("_tracked", F.lit(1)), "order_id", "left")
    per = joined.groupBy("market", month_start("_first").alias("order_month")).agg(
        F.count("*").alias("orders"),
        F.count("_tracked").alias("tracked_orders"),
        *[F.sum(F.coalesce(F.col(f"_s{i}"), F.lit(0))).alias(f"_n{i}") for i in range(len(TRACKING_STAGES))],
    )
    return per.select(
        "market",
        "order_month",
        "orders",
        "tracked_orders",
        *[
            r2_ratio(F.col(f"_n{i}") * 100, "orders").alias(f"{s.lower()}_percent")
            for i, s in enumerate(TRACKING_STAGES)
        ],
    )


_FIRST_COPIES = """
ev AS (SELECT * EXCLUDE (q) FROM (
        SELECT event_id, order_id, order_item_id, upper(event_type) AS event_type, event_time, received_at, carrier,
               location_country, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at, event_time IS NULL, order_id,
                                                  order_item_id NULLS FIRST, event_type, event_time) AS q
        FROM shipment_events) WHERE q = 1)
"""

SHIPMENT_LATEST_STATUS_SQL = f"""
WITH {_FIRST_COPIES},
e AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
r AS (SELECT order_id, event_type, event_time,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, received_at DESC, event_id DESC) AS q
      FROM e)
SELECT r.order_id, r.event_type AS last_event_type, r.event_time AS last_event_time,
       (SELECT COUNT(DISTINCT x.event_id) FROM e x WHERE x.order_id = r.order_id)::BIGINT AS events,
       (SELECT MIN(x.event_time) FROM e x WHERE x.order_id = r.order_id AND x.event_type = 'DELIVERED') AS delivered_at,
       (CASE WHEN EXISTS (SELECT 1 FROM e x WHERE x.order_id = r.order_id AND x.event_type = 'EXCEPTION')
             THEN 1 ELSE 0 END)::INTEGER AS has_exception
FROM r WHERE q = 1
"""

CARRIER_TRANSIT_TIMES_SQL = f"""
WITH {_FIRST_COPIES},
e AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
p AS (SELECT order_id, event_time AS pickup, carrier FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS q
        FROM e WHERE event_type = 'PICKED_UP') WHERE q = 1),
d AS (SELECT order_id, MIN(event_time) AS delivered FROM e WHERE event_type = 'DELIVERED' GROUP BY order_id),
x AS (SELECT DISTINCT order_id FROM e WHERE event_type IN ('EXCEPTION', 'RETURNED')),
o AS (SELECT p.order_id, p.carrier, date_diff('microsecond', p.pickup, d.delivered) / 3600000000.0 AS hours,
             x.order_id IS NOT NULL AS trouble
      FROM p JOIN d ON p.order_id = d.order_id LEFT JOIN x ON p.order_id = x.order_id
      WHERE d.delivered >= p.pickup)
SELECT carrier, COUNT(*)::BIGINT AS orders, AVG(hours)::DOUBLE AS avg_transit_hours,
       MAX(hours)::DOUBLE AS max_transit_hours, COUNT(*) FILTER (WHERE trouble)::BIGINT AS exception_orders
FROM o GROUP BY carrier
"""

DELIVERY_EVENT_CHECK_SQL = f"""
WITH {LINES_CTE}, {_FIRST_COPIES},
o AS (SELECT order_id, MIN(order_date) AS ordered FROM lines GROUP BY order_id),
p AS (SELECT order_id, MIN(event_time) AS pickup FROM ev WHERE event_type = 'PICKED_UP' GROUP BY order_id),
k AS (SELECT o.order_id, date_diff('day', o.ordered::DATE, p.pickup::DATE)::INTEGER AS event_days
      FROM o JOIN p ON o.order_id = p.order_id WHERE o.ordered IS NOT NULL AND p.pickup IS NOT NULL)
SELECT l.order_item_id, l.order_id, l.days_for_shipping_real, k.event_days
FROM lines l JOIN k ON l.order_id = k.order_id
WHERE l.days_for_shipping_real IS NULL OR l.days_for_shipping_real <> k.event_days
"""

CARRIER_EVENT_GAP_ALERTS_SQL = f"""
WITH {_FIRST_COPIES},
e AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
s AS (SELECT order_id, event_type, event_time,
             LAG(event_type) OVER w AS prev_type, LAG(event_time) OVER w AS prev_time, LAG(carrier) OVER w AS prev_carrier
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)),
f AS (SELECT order_id,
             MIN(event_time) FILTER (WHERE event_type IN ('DELIVERED', 'RETURNED', 'CANCELLED')) AS final_time
      FROM e GROUP BY order_id),
l AS (SELECT order_id, event_type, event_time, carrier FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS q FROM e)
      WHERE q = 1)
SELECT s.order_id, s.prev_carrier AS carrier, s.prev_type AS last_event_type, s.prev_time AS last_event_time,
       s.event_type AS next_event_type, s.event_time AS next_event_time,
       date_diff('microsecond', s.prev_time, s.event_time) / 3600000000.0 AS gap_hours,
       (CASE WHEN f.final_time IS NULL THEN 1 ELSE 0 END)::INTEGER AS still_open
FROM s JOIN f ON s.order_id = f.order_id
WHERE s.prev_time IS NOT NULL AND date_diff('microsecond', s.prev_time, s.event_time) > 72 * 3600000000
  AND (f.final_time IS NULL OR s.event_time <= f.final_time)
UNION ALL
SELECT l.order_id, l.carrier, l.event_type, l.event_time, NULL, NULL,
       date_diff('microsecond', l.event_time, (SELECT MAX(event_time) FROM e)) / 3600000000.0, 1
FROM l JOIN f ON l.order_id = f.order_id
WHERE f.final_time IS NULL
  AND date_diff('microsecond', l.event_time, (SELECT MAX(event_time) FROM e)) > 72 * 3600000000
"""

_STAGE_FLAGS = ", ".join(
    f"MAX(CASE WHEN event_type = '{st}' THEN 1 ELSE 0 END) AS s{i}" for i, st in enumerate(TRACKING_STAGES)
)
_STAGE_PERCENTS = ", ".join(
    f"{sql_r2(f'100 * COALESCE(SUM(s.s{i}), 0)', 'COUNT(*)')} AS {st.lower()}_percent"
    for i, st in enumerate(TRACKING_STAGES)
)

ORDER_TRACKING_FUNNEL_SQL = f"""
WITH {LINES_CTE}, {_FIRST_COPIES},
o AS (SELECT order_id, MAX(market) AS market, MIN(order_date) AS first_date FROM lines GROUP BY order_id
      HAVING MIN(order_date) IS NOT NULL),
s AS (SELECT order_id, {_STAGE_FLAGS} FROM ev GROUP BY order_id)
SELECT o.market, date_trunc('month', o.first_date)::DATE AS order_month, COUNT(*)::BIGINT AS orders,
       COUNT(s.order_id)::BIGINT AS tracked_orders, {_STAGE_PERCENTS}
FROM o LEFT JOIN s ON o.order_id = s.order_id
GROUP BY o.market, date_trunc('month', o.first_date)
"""
