"""Cohort analyses: customers grouped by the month of their first purchase.

All of them first reduce lines to one row per customer and month with a
partial aggregation (so a customer's history shrinks to at most one row per
calendar month before any window), find the cohort month with a ``min``
window over that small table, and aggregate per cohort and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_gap, month_start
from cargolens.functions.rounding import hundredths, money_double, percent_label, r2_ratio
from cargolens.plans._common import is_late, prepare
from cargolens.plans._sql import LINES_CTE


def _customer_month_facts(lines: DataFrame, deduplicate: bool, since: dt.date | None = None) -> DataFrame:
    """Per customer and month start: lines, late lines and exact profit of dated lines with a customer."""
    d = prepare(
        lines, ["customer_id", "order_date", "order_profit_per_order", "late_delivery_risk"], deduplicate
    ).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    if since is not None:
        d = d.where(F.col("order_date") >= F.lit(dt.datetime.combine(since, dt.time())).cast("timestamp_ntz"))
    return d.groupBy("customer_id", month_start("order_date").alias("mon")).agg(
        F.count("*").alias("n"),
        F.count_if(is_late()).alias("late"),
        F.sum("order_profit_per_order").alias("profit"),
    )


def _cohort_core(lines: DataFrame, years: tuple[int, int], deduplicate: bool) -> DataFrame:
    """Per (cohort, month): customers, exact profit, late share and retention in hundredths.

    A customer's cohort is their first month among lines dated within
    ``years`` (inclusive); their lines before it are dropped, later lines
    (also after the range) kept.  Lines before the range can never be kept,
    so they are filtered at the Parquet scan.
    """
    y0, y1 = years
    cm = _customer_month_facts(lines, deduplicate, since=dt.date(y0, 1, 1))
    in_range = F.year("mon").between(y0, y1)
    cm = cm.withColumn("cohort_month", F.min(F.when(in_range, F.col("mon"))).over(Window.partitionBy("customer_id")))
    kept = cm.where(F.col("cohort_month").isNotNull() & (F.col("mon") >= F.col("cohort_month")))
    per = kept.groupBy("cohort_month", F.col("mon").alias("order_month")).agg(
        F.count("*").alias("customers"),
        F.sum("profit").alias("profit"),
        F.sum("late").alias("late"),
        F.sum("n").alias("n"),
    )
    per = per.withColumn("cohort_index", month_gap("cohort_month", "order_month"))
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per.select(
        "cohort_month",
        "order_month",
        "cohort_index",
        "customers",
        money_double("profit").alias("total_profit"),
        r2_ratio("late", "n").alias("late_delivery_rate"),
        hundredths(F.col("customers") * 100, size).alias("retention_h"),
    )


def cohort_profit_risk(lines: DataFrame, years: tuple[int, int] = (2016, 2019), deduplicate: bool = True) -> DataFrame:
    """Monthly cohorts by first purchase within ``years``: activity, profit, late share and retention.

    ``retention_rate`` is text such as ``'100 %'`` or ``'33.33 %'``.
    """
    core = _cohort_core(lines, years, deduplicate)
    return core.select(
        "cohort_month",
        "order_month",
        "cohort_index",
        F.col("customers").alias("active_customers"),
        "total_profit",
        "late_delivery_rate",
        percent_label("retention_h", " %").alias("retention_rate"),
    ).orderBy("cohort_month", "cohort_index")


def cohort_monthly_summary(
    lines: DataFrame, years: tuple[int, int] = (2016, 2019), deduplicate: bool = True
) -> DataFrame:
    """The cohort table of :func:`cohort_profit_risk` in a second layout, labels like ``'12.5%'``."""
    core = _cohort_core(lines, years, deduplicate)
    return core.select(
        "order_month",
        "cohort_month",
        "cohort_index",
        F.col("customers").alias("total_customers"),
        "total_profit",
        "late_delivery_rate",
        percent_label("retention_h", "%").alias("retention_rate"),
    ).orderBy("cohort_month")


def _all_history_cohorts(lines: DataFrame, deduplicate: bool) -> DataFrame:
    cm = _customer_month_facts(lines, deduplicate)
    cm = cm.withColumn("cohort_month", F.min("mon").over(Window.partitionBy("customer_id")))
    return cm.withColumn("cohort_index", month_gap("cohort_month", "mon"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Retention matrix: per first-purchase month and later month, active customers and their share of the cohort.

    Empty months are absent; customers may skip months, so retention can
    rise again.  Only whether a customer bought in a month matters, so
    copies of a line need no separate removal.
    """
    cm = (
        lines.select("customer_id", "order_date")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("mon"))
        .distinct()
    )
    cm = cm.withColumn("cohort_month", F.min("mon").over(Window.partitionBy("customer_id")))
    cm = cm.withColumn("cohort_index", month_gap("cohort_month", "mon"))
    per = cm.groupBy("cohort_month", F.col("mon").alias("order_month"), "cohort_index").agg(
        F.count("*").alias("active_customers")
    )
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        per.withColumn("cohort_size", size)
        .withColumn("retention_rate", r2_ratio(F.col("active_customers") * 100, "cohort_size"))
        .orderBy("cohort_month", "cohort_index")
    )


def cohort_lifetime_profit(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Cumulative profit of each first-purchase cohort by months since joining, also per cohort customer."""
    cm = _all_history_cohorts(lines, deduplicate)
    per = cm.groupBy("cohort_month", "cohort_index").agg(
        F.count("*").alias("_active"), F.sum("profit").alias("_profit")
    )
    by_cohort = Window.partitionBy("cohort_month")
    running = by_cohort.orderBy("cohort_index").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("cohort_size", F.max(F.when(F.col("cohort_index") == 0, F.col("_active"))).over(by_cohort))
    per = per.withColumn("_cum", F.sum("_profit").over(running))
    return per.select(
        "cohort_month",
        "cohort_index",
        "cohort_size",
        money_double("_profit").alias("month_profit"),
        money_double("_cum").alias("cum_profit"),
        (money_double("_cum") / F.col("cohort_size")).alias("cum_profit_per_customer"),
    )


def customer_lifetime_value(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Cumulative profit per customer, by first-order month and segment, for every month since.

    A customer belongs to the segment of their latest line.  Each curve runs to the
    last month of the whole feed, with zero profit in months without lines.
    Customers are reduced to one row per month before they are compared, and
    curves are filled from one row per cohort and segment.
    """
    d = prepare(
        lines, ["customer_id", "customer_segment", "order_id", "order_date", "order_profit_per_order"], deduplicate
    ).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = d.groupBy("customer_id", month_start("order_date").alias("mon")).agg(
        F.sum("order_profit_per_order").alias("profit"),
        F.max(F.struct("order_date", "order_id", "order_item_id", "customer_segment")).alias("latest"),
    )
    customer, curve = Window.partitionBy("customer_id"), ["cohort_month", "customer_segment"]
    months = months.select(
        "mon",
        "profit",
        F.min("mon").over(customer).alias("cohort_month"),
        F.max("latest").over(customer)["customer_segment"].alias("customer_segment"),
    )
    per = months.groupBy(*curve, "mon").agg(F.count("*").alias("active"), F.sum("profit").alias("profit"))
    groups = per.groupBy(*curve).agg(
        F.max(F.when(F.col("mon") == F.col("cohort_month"), F.col("active"))).alias("cohort_size"),
        F.max("mon").alias("last"),
        F.map_from_entries(F.collect_list(F.struct(month_gap("cohort_month", "mon"), "profit"))).alias("profits"),
    )
    until = month_gap("cohort_month", F.max("last").over(Window.partitionBy()))
    filled = groups.withColumn("until", until).select(
        *curve, "cohort_size", "profits", F.explode(F.sequence(F.lit(0), "until")).alias("cohort_index")
    )
    filled = filled.withColumn("profit", F.coalesce(F.try_element_at("profits", "cohort_index"), F.lit(0)))
    running = Window.partitionBy(*curve).orderBy("cohort_index").rowsBetween(Window.unboundedPreceding, 0)
    total = money_double(F.sum("profit").over(running))
    return filled.select(
        *curve,
        "cohort_index",
        "cohort_size",
        money_double("profit").alias("month_profit"),
        total.alias("cum_profit"),
        (total / F.col("cohort_size")).alias("cum_profit_per_customer"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {LINES_CTE},
d AS (SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, date_trunc('month', MIN(order_date))::DATE AS cohort,
             (array_agg(customer_segment ORDER BY order_date DESC, order_id DESC, order_item_id DESC))[1] AS segment
      FROM d GROUP BY 1),
g AS (SELECT cohort, segment, COUNT(*) AS size FROM c GROUP BY 1, 2),
i AS (SELECT g.*, UNNEST(range(datediff('month', cohort, (SELECT MAX(order_date) FROM d)) + 1)) AS i FROM g),
m AS (SELECT i.cohort, i.segment, i.size, i.i,
             COALESCE((SELECT SUM(order_profit_per_order) FROM d JOIN c USING (customer_id)
                       WHERE c.cohort = i.cohort AND c.segment IS NOT DISTINCT FROM i.segment
                         AND datediff('month', c.cohort, d.order_date) <= i.i), 0) AS upto
      FROM i)
SELECT cohort AS cohort_month, segment AS customer_segment, i::INTEGER AS cohort_index, size AS cohort_size,
       (upto - COALESCE(LAG(upto) OVER (PARTITION BY cohort, segment ORDER BY i), 0))::DOUBLE AS month_profit,
       upto::DOUBLE AS cum_profit, upto::DOUBLE / size AS cum_profit_per_customer
FROM m
"""
