"""Approximate and sampled reports for very large histories.

These trade exactness for bounded memory: distinct counts use
HyperLogLog++ sketches and quantiles Greenwald-Khanna summaries, both merged
across partitions without shuffling the raw values.  The top-products
report stays exact because its group table is bounded by the catalogue.
The stratified sample draws a fixed number of lines per region by a hash key,
first within slices of a region, so no region is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_label
from cargolens.plans._common import is_late, prepare

# Parts in which a region's lines are ranked before the region as a whole.
REGION_SLICES = 64


def approx_monthly_distinct_customers(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per market and ``yyyy-MM``: estimated distinct customers (HyperLogLog++) and the exact line count.

    Repeated lines do not change a distinct estimate, so no copies are
    removed; ``lines`` counts every input row.
    """
    d = lines.select("market", "order_date", "customer_id").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return d.groupBy("market", month_label("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("double").alias("est_customers"),
        F.count("*").alias("lines"),
    )


def approx_delay_quantiles(lines: DataFrame, accuracy: int = 10_000, deduplicate: bool = True) -> DataFrame:
    """Per shipping mode: approximate median, 90th and 99th percentile of real shipping days, and 90th of delay.

    ``accuracy`` bounds the rank error to ``count / accuracy``.
    """
    d = prepare(lines, ["shipping_mode", "days_for_shipping_real", "days_for_shipment_scheduled"], deduplicate)
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    q = F.percentile_approx("days_for_shipping_real", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("shipping_mode").agg(
        q[0].cast("int").alias("p50_days"),
        q[1].cast("int").alias("p90_days"),
        q[2].cast("int").alias("p99_days"),
        F.percentile_approx(delay, 0.9, accuracy).cast("int").alias("p90_delay"),
    )


def approx_top_products(lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products by line count, every input row counted.

    Counted exactly: the per-product table is bounded by the catalogue and
    built with partial aggregation, so exact counts cost no more than a
    sketch here.
    """
    counts = lines.groupBy("product_card_id").agg(F.count("*").alias("est_lines"))
    best = counts.orderBy(F.desc("est_lines"), F.asc("product_card_id")).limit(top)
    w = Window.orderBy(F.desc("est_lines"), F.asc("product_card_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "product_card_id", "est_lines")


def sampled_late_rate_by_region(
    lines: DataFrame, per_region: int = 5000, seed: int = 17, deduplicate: bool = True
) -> DataFrame:
    """Late share per order region estimated from a uniform sample of ``per_region`` lines (all lines if fewer).

    Each line gets a pseudo-random key from a seeded hash of its line id;
    the ``per_region`` smallest keys of each region form the sample.  They are
    among the smallest keys of each of a region's slices, so one task ranks a
    slice, and a last one only what the slices keep.  The hash makes the sample
    identical when a task is recomputed.
    """
    d = prepare(lines, ["order_region", "late_delivery_risk"], deduplicate)
    keyed = d.withColumn("_key", F.xxhash64(F.lit(seed), F.col("order_item_id")))
    sample = keyed.withColumn("_slice", F.pmod("_key", F.lit(REGION_SLICES)))
    for group in (["order_region", "_slice"], ["order_region"]):
        w = Window.partitionBy(*group).orderBy("_key", "order_item_id")
        sample = sample.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_region)
    return sample.groupBy("order_region").agg(
        F.count("*").alias("sample_lines"),
        (F.count_if(is_late()).cast("double") / F.count("*").cast("double")).alias("est_late_rate"),
    )
