"""Parcels under way: how long delivery takes, how many are in transit at once, and where tracking leaves the normal path.

A parcel is what one carrier tracks for one order.  Redelivered copies of an event say
nothing new about any of these reports, so they need no separate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import at_micros, hour_bucket, micros_since_epoch
from cargolens.plans.shipments import FINAL_EVENTS, TRACKING_STAGES
from cargolens.sources.tables import shared_dir


def _parcels(events: DataFrame) -> DataFrame:
    """Per carrier and order that was picked up: ``start``, and the first ``delivered`` and ``withdrawn`` time from then on.

    Which final events count depends on the pick-up, so they are joined with it: an order
    with very many events is then split over tasks instead of being sorted in one.
    """
    timed = events.where(F.col("event_time").isNotNull()).select(
        "carrier", "order_id", F.upper("event_type").alias("event_type"), "event_time"
    )
    key = ["carrier", "order_id"]
    starts = timed.where("event_type = 'PICKED_UP'").groupBy(*key).agg(F.min("event_time").alias("start"))
    finals = timed.where(F.col("event_type").isin(*FINAL_EVENTS))
    ends = finals.join(starts, key).where("event_time >= start").groupBy(*key).agg(
        F.min(F.when(F.col("event_type") == "DELIVERED", F.col("event_time"))).alias("delivered"),
        F.min(F.when(F.col("event_type") != "DELIVERED", F.col("event_time"))).alias("withdrawn"),
    )
    return starts.join(ends, key, "left")


def delivery_time_survival(events: DataFrame) -> DataFrame:
    """Per carrier and number of days that occurs: the chance that a parcel is still undelivered after them.

    The product-limit estimate: among the parcels that were under way for at least so many
    days, the share not delivered on the last of them, multiplied over all days up to this
    one.  A parcel that was returned, cancelled or is still under way counts as undelivered
    for as long as it was observed, and drops out afterwards; so it neither counts as
    delivered nor makes delivery look faster.  Days are midnights passed since the pick-up.
    """
    seen_until = at_micros(events.agg(F.max(micros_since_epoch("event_time"))).first()[0])
    end = F.coalesce("delivered", "withdrawn", seen_until)
    observed = _parcels(events).select(
        "carrier", F.date_diff(end, "start").alias("days"), F.col("delivered").isNotNull().alias("done")
    )
    daily = observed.groupBy("carrier", "days").agg(
        F.count_if("done").alias("delivered"), F.count_if(~F.col("done")).alias("not_delivered")
    )
    in_order = Window.partitionBy("carrier").orderBy("days")
    from_here = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = daily.withColumn("at_risk", F.sum(F.col("delivered") + F.col("not_delivered")).over(from_here))
    return at_risk.select(
        "carrier",
        "days",
        "at_risk",
        "delivered",
        "not_delivered",
        F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far).alias("undelivered_share"),
    )


def peak_orders_in_transit(events: DataFrame) -> DataFrame:
    """Per carrier: the most orders under way at one instant, from when, and until when.

    Starts and ends are summed up per instant, and the running total is taken in two steps:
    over the carrier's hours, then inside each hour.  So no task holds all of a carrier's
    events.  After the first instant of the peak the next change can only be downward, which
    ends it; ``peak_until`` is NULL if nothing changes any more.
    """
    shared_dir(events.sparkSession)
    end = F.least("delivered", "withdrawn")
    spans = _parcels(events).select("carrier", "start", end.alias("end")).where("end is null or end > start")
    edges = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    steps = spans.select("carrier", F.inline(edges)).where("at is not null")
    changes = steps.groupBy("carrier", "at").agg(F.sum("step").alias("step")).where("step != 0")
    changes = changes.withColumn("hour", hour_bucket("at")).checkpoint()
    hours = changes.groupBy("carrier", "hour").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy("carrier").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("carrier", "hour", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("carrier", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("within", F.sum("step").over(within)).join(before, ["carrier", "hour"])
    orders = (F.col("before") + F.col("within")).alias("orders")
    highest = running.select("carrier", "at", orders).groupBy("carrier").agg(F.max("orders").alias("peak_orders"), F.min_by("at", F.struct(-F.col("orders"), "at")).alias("peak_from"))
    later = changes.join(highest, "carrier").where("at > peak_from").groupBy("carrier").agg(F.min("at").alias("peak_until"))
    return highest.join(later, "carrier", "left").select("carrier", "peak_orders", "peak_from", "peak_until")


def _named(entries: list[tuple[Column, str]]) -> Column:
    """The names whose condition holds, sorted."""
    names = F.array(*[F.when(F.coalesce(condition, F.lit(False)), name) for condition, name in entries])
    return F.array_sort(F.array_compact(names))


def tracking_path_deviations(events: DataFrame) -> DataFrame:
    """Per order: tracking steps that are missing, extra or in the wrong order.

    A step is missing if a later one has an event.  Extra are types outside the normal path
    and steps with several event ids; transit scans may repeat or be absent.  Two steps are
    swapped if the later one's earliest time is before the other's.  Each order is reduced to
    a few values per type while still spread over tasks, so its number of events does not matter.
    """
    kind = F.upper("event_type").alias("kind")
    per_type = events.groupBy("order_id", kind).agg(
        F.min("event_time").alias("first"), (F.min("event_id") != F.max("event_id")).alias("repeated")
    )
    path = TRACKING_STAGES
    orders = per_type.groupBy("order_id").agg(
        F.collect_set(F.when(~F.col("kind").isin(*path), F.col("kind"))).alias("others"),
        *[F.min(F.when(F.col("kind") == step, F.struct("first", "repeated"))).alias(step) for step in path],
    )
    once = [step for step in path if step != "IN_TRANSIT"]
    present = {step: F.col(step).isNotNull() for step in path}
    missing = []
    for step in once[:-1]:
        later = F.lit(False)
        for following in path[path.index(step) + 1 :]:
            later = later | present[following]
        missing.append((~present[step] & later, step))
    swapped = [
        (F.col(f"{late}.first") < F.col(f"{early}.first"), f"{late} before {early}")
        for i, early in enumerate(path)
        for late in path[i + 1 :]
    ]
    named = orders.select(
        "order_id",
        _named(missing).alias("missing_steps"),
        F.array_sort(F.concat("others", _named([(F.col(f"{step}.repeated"), step) for step in once]))).alias("extra_steps"),
        _named(swapped).alias("swapped_steps"),
    )
    lists = ["missing_steps", "extra_steps", "swapped_steps"]
    return named.withColumn("deviations", F.size(lists[0]) + F.size(lists[1]) + F.size(lists[2]))


_PARCELS = """timed AS (SELECT DISTINCT carrier, order_id, upper(event_type) AS kind, event_time FROM shipment_events
    WHERE event_time IS NOT NULL),
  starts AS (SELECT carrier, order_id, min(event_time) AS started FROM timed WHERE kind = 'PICKED_UP' GROUP BY ALL)"""

DELIVERY_TIME_SURVIVAL_SQL = f"""
WITH {_PARCELS},
  ends AS (
    SELECT s.*,
      (SELECT min(event_time) FROM timed t WHERE t.carrier = s.carrier AND t.order_id = s.order_id
         AND kind = 'DELIVERED' AND event_time >= started) AS delivered_at,
      (SELECT min(event_time) FROM timed t WHERE t.carrier = s.carrier AND t.order_id = s.order_id
         AND kind IN ('RETURNED', 'CANCELLED') AND event_time >= started) AS withdrawn_at
    FROM starts s),
  parcels AS (
    SELECT carrier, delivered_at IS NOT NULL AS done, CAST(date_diff('day', started,
      coalesce(delivered_at, withdrawn_at, (SELECT max(event_time) FROM timed))) AS INTEGER) AS days
    FROM ends),
  counts AS (
    SELECT d.carrier, d.days, count(*) AS at_risk, count(*) FILTER (p.days = d.days AND done) AS delivered,
      count(*) FILTER (p.days = d.days AND NOT done) AS not_delivered
    FROM (SELECT DISTINCT carrier, days FROM parcels) d JOIN parcels p ON p.carrier = d.carrier AND p.days >= d.days
    GROUP BY ALL)
SELECT c.carrier, c.days, c.at_risk, c.delivered, c.not_delivered,
  (SELECT product(1 - b.delivered / b.at_risk) FROM counts b WHERE b.carrier = c.carrier AND b.days <= c.days)
    AS undelivered_share
FROM counts c
"""

PEAK_ORDERS_IN_TRANSIT_SQL = f"""
WITH {_PARCELS},
  spans AS (
    SELECT s.*, (SELECT min(event_time) FROM timed t WHERE t.carrier = s.carrier AND t.order_id = s.order_id
      AND kind IN ('DELIVERED', 'RETURNED', 'CANCELLED') AND event_time >= started) AS ended
    FROM starts s),
  steps AS (
    SELECT carrier, started AS instant, 1 AS step FROM spans WHERE ended IS NULL OR ended > started
    UNION ALL SELECT carrier, ended, -1 FROM spans WHERE ended > started),
  running AS (
    SELECT DISTINCT carrier, instant, sum(step) OVER (PARTITION BY carrier ORDER BY instant) AS orders FROM steps),
  peaks AS (
    SELECT carrier, orders, min(instant) AS peak_from FROM running r
    WHERE orders = (SELECT max(orders) FROM running o WHERE o.carrier = r.carrier) GROUP BY ALL)
SELECT carrier, CAST(orders AS BIGINT) AS peak_orders, peak_from,
  (SELECT min(instant) FROM running r WHERE r.carrier = p.carrier AND r.instant > peak_from AND r.orders < p.orders) AS peak_until
FROM peaks p
"""
