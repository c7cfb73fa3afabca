"""The order lines as a star schema: one fact table, and customer, product, place and date dimensions.

A place is a combination of market, region, country, state and city as stored.
Its key is the smallest line id found there, so keys are unique without
numbering places in one task, and a re-run on the same lines gives the same ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.operators.dedup import distinct_lines
from cargolens.plans._sql import LINES_CTE
from cargolens.plans.customers import customer_dimension

PLACE = ["market", "order_region", "order_country", "order_state", "order_city"]
LINE_VALUES = ["shipping_mode", "order_status", "delivery_status", "late_delivery_risk", "days_for_shipping_real"]
LINE_VALUES += ["days_for_shipment_scheduled", "order_item_quantity", "sales", "order_profit_per_order"]

# Each key of the fact table, with the dimension and the key there.
KEYS = [
    ("customer_id", "dim_customer", "customer_id"),
    ("product_card_id", "dim_product", "product_card_id"),
    ("place_id", "dim_place", "place_id"),
    ("order_day", "dim_date", "day"),
    ("shipping_day", "dim_date", "day"),
]


def places(lines: DataFrame) -> DataFrame:
    """One row per place: its key and its five texts."""
    return lines.groupBy(*PLACE).agg(F.min("order_item_id").alias("place_id")).select("place_id", *PLACE)


def line_facts(lines: DataFrame) -> DataFrame:
    """One row per order line: its dimension keys and its values."""
    ids = ["order_id", "customer_id", "product_card_id"]
    d = distinct_lines(lines, [*ids, *PLACE, "order_date", "shipping_date", *LINE_VALUES])
    at = places(lines).toDF("place_id", *[f"at_{c}" for c in PLACE])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in PLACE])
    return d.join(at, same).select(
        "order_item_id",
        *ids,
        "place_id",
        F.col("order_date").cast("date").alias("order_day"),
        F.col("shipping_date").cast("date").alias("shipping_day"),
        *LINE_VALUES,
    )


def dimensions(lines: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The four dimension tables; products that the catalog lacks have only their id."""
    sold = lines.select("product_card_id").distinct()
    days = [F.col(c).cast("date") for c in ("order_date", "shipping_date")]
    span = lines.agg(
        F.least(*[F.min(d) for d in days]).alias("first"), F.greatest(*[F.max(d) for d in days]).alias("last")
    ).where(F.col("first").isNotNull())
    return {
        "dim_customer": customer_dimension(lines),
        "dim_product": catalog.unionByName(
            sold.join(catalog, "product_card_id", "left_anti"), allowMissingColumns=True
        ),
        "dim_place": places(lines),
        "dim_date": span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
            "day", F.year("day").alias("year"), F.month("day").alias("month"), F.dayofweek("day").alias("weekday")
        ),
    }


def check_keys(facts: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Raise if a key of the fact table does not match exactly one row of its dimension."""
    for key, name, dimension_key in KEYS:
        rows = tables[name].groupBy(F.col(dimension_key).alias(key)).agg(F.count("*").alias("rows"))
        used = facts.where(F.col(key).isNotNull()).select(key).distinct()
        if not used.join(rows, key, "left").where("rows IS NULL OR rows > 1").isEmpty():
            raise ValueError(f"some values of {key} do not match exactly one row of {name}")


LINE_FACTS_SQL = f"""
WITH {LINES_CTE}
SELECT order_item_id, order_id, customer_id, product_card_id,
       MIN(order_item_id) OVER (PARTITION BY {", ".join(PLACE)}) AS place_id,
       order_date::DATE AS order_day, shipping_date::DATE AS shipping_day, {", ".join(LINE_VALUES)}
FROM lines
"""
