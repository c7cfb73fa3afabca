"""Which carrier facilities the parcel flow depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import hour_bucket
from cargolens.operators.sequence import with_neighbor
from cargolens.sources.tables import shared_dir

# Share of a facility's importance that it passes on along the parcels' ways.
PASSED_ON = 0.85


def facility_importance(events: DataFrame, accuracy: float = 1e-6) -> DataFrame:
    """Per facility: orders that stop there, and its importance for the flow of parcels; importance adds up to 1.

    A facility passes its importance on to those that its parcels visit next, in proportion to
    their number; what the last facilities of all ways hold is spread over all.  The steps are repeated until every value is
    within ``accuracy`` of its limit, relative to itself.  The difference between two steps bounds
    what all later ones can still change.

    An order's events are split by hour to find each stop's predecessor, so one order with very many
    events is spread over tasks.  The steps work on the table of distinct ways between
    facilities, which does not grow with the parcels.
    """
    shared_dir(events.sparkSession)
    stops = events.select("order_id", "event_time", F.col("details.facility").alias("facility")).dropna()
    moves = with_neighbor(
        stops, ["order_id"], ["event_time", "facility"], ["facility"], hour_bucket("event_time"), deduplicate=True
    ).where("prev_facility != facility")
    flow = moves.groupBy(F.col("prev_facility").alias("source"), "facility").agg(F.count("*").alias("parcels")).checkpoint()
    leaving = flow.groupBy("source").agg(F.sum("parcels").alias("leaving"))
    ways = flow.join(leaving, "source").select("source", "facility", (F.col("parcels") / F.col("leaving")).alias("share")).checkpoint()
    orders = stops.select("order_id", "facility").distinct().groupBy("facility").agg(F.count("*").alias("orders")).checkpoint()

    n = orders.count()
    ranked = orders.withColumn("importance", F.lit(1.0 / max(n, 1)))
    while n:
        giving = ranked.select(F.col("facility").alias("source"), "importance")
        arriving = ways.join(giving, "source").groupBy("facility").agg(F.sum(F.col("importance") * F.col("share")).alias("arriving"))
        step = ranked.join(arriving, "facility", "left").na.fill(0.0, ["arriving"]).checkpoint()
        spread = 1 - step.agg(F.sum("arriving")).first()[0]
        value = F.lit((1 - PASSED_ON + PASSED_ON * spread) / n) + PASSED_ON * F.col("arriving")
        moved = step.agg(F.sum(F.abs(value - F.col("importance")))).first()[0]
        ranked = step.select("facility", "orders", value.alias("importance"))
        if moved * PASSED_ON / (1 - PASSED_ON) <= accuracy * (1 - PASSED_ON) / n:
            break
    return ranked
