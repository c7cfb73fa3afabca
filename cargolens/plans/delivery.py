"""Delivery-risk analyses: late shares, shipping delays and risk scores.

Each function takes the order-line export (copies of a line are removed
first unless ``deduplicate=False``) and returns a lazy DataFrame.  Spark reads
only the named columns.  Removing copies shuffles these once by line; the
aggregation after it is partial, so it shuffles one small row per group and
partition.  Group keys are compared exactly as stored; NULL is a group of
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_label
from cargolens.functions.rounding import cents, int_mean, money_double, r2_ratio
from cargolens.plans._common import is_late, late_count, prepare
from cargolens.plans._sql import LINES_CTE, int_mean as sql_int_mean, r2 as sql_r2, cents as sql_cents


def late_rate_by_country(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines, late lines and late percentage per order country, highest percentage first.

    ``late_deliveries_ratio`` is a percentage (0-100) rounded to 2 places.
    """
    d = prepare(lines, ["order_country", "late_delivery_risk"], deduplicate)
    return (
        d.groupBy("order_country")
        .agg(F.count("*").alias("total_orders"), late_count("late_deliveries"))
        .withColumn("late_deliveries_ratio", r2_ratio(F.col("late_deliveries") * 100, "total_orders"))
        .orderBy(F.desc("late_deliveries_ratio"))
    )


def shipping_delay_by_mode(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Whole-day mean delay (real minus scheduled), real days and scheduled days per shipping mode.

    Means of whole days are whole days, truncated toward zero, as the
    source database computes the average of an integer column.
    """
    d = prepare(lines, ["shipping_mode", "days_for_shipping_real", "days_for_shipment_scheduled"], deduplicate)
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    return d.groupBy("shipping_mode").agg(
        int_mean(F.sum(delay), F.count(delay)).alias("avg_shipping_delays"),
        int_mean(F.sum("days_for_shipping_real"), F.count("days_for_shipping_real")).alias("avg_actual_days"),
        int_mean(F.sum("days_for_shipment_scheduled"), F.count("days_for_shipment_scheduled")).alias(
            "avg_scheduled_days"
        ),
    )


def late_profit_impact(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines, total profit and mean profit for each stored late flag (NULL is its own row)."""
    d = prepare(lines, ["late_delivery_risk", "order_profit_per_order"], deduplicate)
    return (
        d.groupBy("late_delivery_risk")
        .agg(
            F.count("*").alias("num_orders"),
            F.sum("order_profit_per_order").alias("_profit"),
            F.count("order_profit_per_order").alias("_priced"),
        )
        .select(
            "late_delivery_risk",
            "num_orders",
            money_double("_profit").alias("total_profit"),
            r2_ratio(cents("_profit"), F.col("_priced") * 100).alias("avg_profit"),
        )
    )


def delivery_status_by_region(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines per order region and delivery status, in long form, by region."""
    d = prepare(lines, ["order_region", "delivery_status"], deduplicate)
    return (
        d.groupBy("order_region", "delivery_status")
        .agg(F.count("*").alias("order_count"))
        .orderBy(F.asc_nulls_first("order_region"))
    )


def late_by_calendar_month(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines and late lines per month number 1-12, all years pooled."""
    d = prepare(lines, ["order_date", "late_delivery_risk"], deduplicate)
    return (
        d.groupBy(F.month("order_date").cast("int").alias("ord_month"))
        .agg(F.count("*").alias("total_orders"), late_count("late_deliveries"))
        .orderBy(F.asc_nulls_first("ord_month"))
    )


def shipping_efficiency_by_segment(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines, whole-day mean real shipping time and total profit per segment and mode, most profitable first."""
    d = prepare(
        lines, ["customer_segment", "shipping_mode", "days_for_shipping_real", "order_profit_per_order"], deduplicate
    )
    return (
        d.groupBy("customer_segment", "shipping_mode")
        .agg(
            F.count("*").alias("num_orders"),
            int_mean(F.sum("days_for_shipping_real"), F.count("days_for_shipping_real")).alias("avg_shipping_time"),
            money_double(F.sum("order_profit_per_order")).alias("total_profit"),
        )
        .orderBy(F.desc_nulls_last("total_profit"))
    )


def risk_score(
    lines: DataFrame, late_weight: float = 0.6, loss_weight: float = 0.4, deduplicate: bool = True
) -> DataFrame:
    """Supply risk per order region and product category.

    ``supply_risk_score = late_weight * late share + loss_weight * share of
    loss-making lines``, from the unrounded shares, rounded once.  Weights
    are taken to two decimal places so the score stays an exact ratio of
    integers.
    """
    lw, nw = round(late_weight * 100), round(loss_weight * 100)
    d = prepare(lines, ["order_region", "category_name", "late_delivery_risk", "order_profit_per_order"], deduplicate)
    return (
        d.groupBy("order_region", "category_name")
        .agg(
            F.count("*").alias("_n"),
            late_count("late_orders"),
            F.count_if(F.col("order_profit_per_order") < 0).alias("_neg"),
        )
        .select(
            "order_region",
            "category_name",
            "late_orders",
            r2_ratio("late_orders", "_n").alias("late_delivery_rate"),
            r2_ratio("_neg", "_n").alias("negative_profit_ratio"),
            r2_ratio(F.col("late_orders") * lw + F.col("_neg") * nw, F.col("_n") * 100).alias("supply_risk_score"),
        )
        .orderBy(F.asc_nulls_first("order_region"), F.desc("supply_risk_score"))
    )


def monthly_late_trend(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines, late lines and late share (0-1) per ``yyyy-MM`` month of order date."""
    d = prepare(lines, ["order_date", "late_delivery_risk"], deduplicate)
    return (
        d.groupBy(month_label("order_date").alias("month"))
        .agg(F.count("*").alias("total_orders"), late_count("late_orders"))
        .withColumn("delivery_rate", r2_ratio("late_orders", "total_orders"))
        .orderBy(F.asc_nulls_first("month"))
    )


def rolling_late_rate_by_region(lines: DataFrame, periods: int = 3, deduplicate: bool = True) -> DataFrame:
    """Monthly late share per region and its mean over the region's last ``periods`` months with data.

    The frame counts rows, not calendar months: months without lines are
    skipped.  Neither value is rounded.  The window runs over the small
    monthly table (one row per region and month), never over lines.
    """
    d = prepare(lines, ["order_date", "order_region", "late_delivery_risk"], deduplicate)
    monthly = d.groupBy(month_label("order_date").alias("order_month"), "order_region").agg(
        F.avg(F.col("late_delivery_risk").cast("double")).alias("late_delivery_rate")
    )
    w = Window.partitionBy("order_region").orderBy(F.asc_nulls_first("order_month")).rowsBetween(-(periods - 1), 0)
    return monthly.withColumn("rolling_3_month_avg", F.avg("late_delivery_rate").over(w))


def shipping_delay_flags(lines: DataFrame) -> DataFrame:
    """Per input row: 1 if real shipping days exceed scheduled days, else 0 (also when either is NULL).

    Works on every row as given; the stored late flag is not used.
    """
    return lines.select(
        "order_id",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        F.when(F.col("days_for_shipping_real") > F.col("days_for_shipment_scheduled"), 1).otherwise(0).alias("is_late"),
    )


def late_rate_by_region_segment(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines, late lines and late percentage per order region and customer segment."""
    d = prepare(lines, ["order_region", "customer_segment", "late_delivery_risk"], deduplicate)
    return (
        d.groupBy("order_region", "customer_segment")
        .agg(F.count("*").alias("total_orders"), late_count("late_orders"))
        .withColumn("late_delivery_orders", r2_ratio(F.col("late_orders") * 100, "total_orders"))
        .orderBy(F.asc_nulls_first("order_region"), F.desc("late_delivery_orders"))
    )


def overall_late_rate(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row: the percentage of all lines flagged late, unrounded; NULL without lines."""
    d = prepare(lines, ["late_delivery_risk"], deduplicate)
    return d.agg(F.count("*").alias("_n"), F.count_if(is_late()).alias("_late")).select(
        F.when(F.col("_n") > 0, (F.col("_late") * 100).cast("double") / F.col("_n").cast("double")).alias(
            "late_rate_percent"
        )
    )


# Reference queries (DuckDB) over a view ``order_lines``.

LATE_RATE_BY_COUNTRY_SQL = f"""
WITH {LINES_CTE}
SELECT order_country, COUNT(*)::BIGINT AS total_orders,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1)::BIGINT AS late_deliveries,
       {sql_r2("100 * COUNT(*) FILTER (WHERE late_delivery_risk = 1)", "COUNT(*)")} AS late_deliveries_ratio
FROM lines GROUP BY order_country ORDER BY late_deliveries_ratio DESC
"""

SHIPPING_DELAY_BY_MODE_SQL = f"""
WITH {LINES_CTE}
SELECT shipping_mode,
       {sql_int_mean("SUM(days_for_shipping_real - days_for_shipment_scheduled)",
                     "COUNT(days_for_shipping_real - days_for_shipment_scheduled)")} AS avg_shipping_delays,
       {sql_int_mean("SUM(days_for_shipping_real)", "COUNT(days_for_shipping_real)")} AS avg_actual_days,
       {sql_int_mean("SUM(days_for_shipment_scheduled)", "COUNT(days_for_shipment_scheduled)")} AS avg_scheduled_days
FROM lines GROUP BY shipping_mode
"""

LATE_PROFIT_IMPACT_SQL = f"""
WITH {LINES_CTE}
SELECT late_delivery_risk, COUNT(*)::BIGINT AS num_orders,
       SUM(order_profit_per_order)::DOUBLE AS total_profit,
       {sql_r2(sql_cents("SUM(order_profit_per_order)"), "100 * COUNT(order_profit_per_order)")} AS avg_profit
FROM lines GROUP BY late_delivery_risk
"""

DELIVERY_STATUS_BY_REGION_SQL = f"""
WITH {LINES_CTE}
SELECT order_region, delivery_status, COUNT(*)::BIGINT AS order_count
FROM lines GROUP BY order_region, delivery_status ORDER BY order_region NULLS FIRST
"""

LATE_BY_CALENDAR_MONTH_SQL = f"""
WITH {LINES_CTE}
SELECT month(order_date)::INTEGER AS ord_month, COUNT(*)::BIGINT AS total_orders,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1)::BIGINT AS late_deliveries
FROM lines GROUP BY ord_month ORDER BY ord_month NULLS FIRST
"""

SHIPPING_EFFICIENCY_BY_SEGMENT_SQL = f"""
WITH {LINES_CTE}
SELECT customer_segment, shipping_mode, COUNT(*)::BIGINT AS num_orders,
       {sql_int_mean("SUM(days_for_shipping_real)", "COUNT(days_for_shipping_real)")} AS avg_shipping_time,
       SUM(order_profit_per_order)::DOUBLE AS total_profit
FROM lines GROUP BY customer_segment, shipping_mode ORDER BY total_profit DESC NULLS LAST
"""

RISK_SCORE_SQL = f"""
WITH {LINES_CTE},
g AS (
  SELECT order_region, category_name, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS late,
         COUNT(*) FILTER (WHERE order_profit_per_order < 0) AS neg
  FROM lines GROUP BY order_region, category_name)
SELECT order_region, category_name, late::BIGINT AS late_orders,
       {sql_r2("late", "n")} AS late_delivery_rate,
       {sql_r2("neg", "n")} AS negative_profit_ratio,
       {sql_r2("6 * late + 4 * neg", "10 * n")} AS supply_risk_score
FROM g ORDER BY order_region NULLS FIRST, supply_risk_score DESC
"""

MONTHLY_LATE_TREND_SQL = f"""
WITH {LINES_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*)::BIGINT AS total_orders,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1)::BIGINT AS late_orders,
       {sql_r2("COUNT(*) FILTER (WHERE late_delivery_risk = 1)", "COUNT(*)")} AS delivery_rate
FROM lines GROUP BY month ORDER BY month NULLS FIRST
"""

ROLLING_LATE_RATE_BY_REGION_SQL = f"""
WITH {LINES_CTE},
m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, order_region,
         AVG(late_delivery_risk::DOUBLE) AS late_delivery_rate
  FROM lines GROUP BY order_month, order_region),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_region ORDER BY order_month NULLS FIRST) AS k FROM m)
SELECT a.order_month, a.order_region, a.late_delivery_rate,
       (SELECT AVG(b.late_delivery_rate) FROM r b
        WHERE b.order_region IS NOT DISTINCT FROM a.order_region AND b.k BETWEEN a.k - 2 AND a.k) AS rolling_3_month_avg
FROM r a
"""

SHIPPING_DELAY_FLAGS_SQL = """
SELECT order_id, days_for_shipping_real, days_for_shipment_scheduled,
       (CASE WHEN days_for_shipping_real > days_for_shipment_scheduled THEN 1 ELSE 0 END)::INTEGER AS is_late
FROM order_lines
"""

LATE_RATE_BY_REGION_SEGMENT_SQL = f"""
WITH {LINES_CTE}
SELECT order_region, customer_segment, COUNT(*)::BIGINT AS total_orders,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1)::BIGINT AS late_orders,
       {sql_r2("100 * COUNT(*) FILTER (WHERE late_delivery_risk = 1)", "COUNT(*)")} AS late_delivery_orders
FROM lines GROUP BY order_region, customer_segment
ORDER BY order_region NULLS FIRST, late_delivery_orders DESC
"""

OVERALL_LATE_RATE_SQL = f"""
WITH {LINES_CTE}
SELECT CASE WHEN COUNT(*) > 0 THEN
         (100 * COUNT(*) FILTER (WHERE late_delivery_risk = 1))::DOUBLE / COUNT(*)::DOUBLE END AS late_rate_percent
FROM lines
"""
