"""Profit, sales and product analyses.

Money stays an exact decimal through every sum; it becomes ``double`` only
in the last projection, and rounded figures are computed from whole cents.
Rolling figures are computed over one row per month (or per segment and
month), never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import day_gap, hour_bucket, month_label, month_start
from cargolens.functions.rounding import cents, int_div, money_double, r2_ratio
from cargolens.operators.sequence import with_neighbor
from cargolens.plans._common import late_count, prepare
from cargolens.plans._sql import LINES_CTE, cents as sql_cents, r2 as sql_r2
from cargolens.sources.schema import ORDER_LINE_COLUMNS


def high_sales_losses(lines: DataFrame, sales_above: float = 300) -> DataFrame:
    """Every input row that lost money although its sale value was above ``sales_above`` (both tests strict).

    A plain filter; Spark pushes both comparisons into the Parquet scan.
    """
    present = [c for c in ORDER_LINE_COLUMNS if c in lines.columns]
    return lines.where((F.col("order_profit_per_order") < 0) & (F.col("sales") > F.lit(sales_above))).select(
        *present
    )


def segment_profit_risk(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per customer segment: distinct customers, lines, exact total profit and late percentage, most profitable first."""
    d = prepare(lines, ["customer_segment", "customer_id", "order_profit_per_order", "late_delivery_risk"], deduplicate)
    return (
        d.groupBy("customer_segment")
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count("*").alias("total_orders"),
            money_double(F.sum("order_profit_per_order")).alias("total_profit"),
            late_count("_late"),
        )
        .select(
            "customer_segment",
            "unique_customers",
            "total_orders",
            "total_profit",
            r2_ratio(F.col("_late") * 100, "total_orders").alias("late_percent"),
        )
        .orderBy(F.desc("total_profit"))
    )


def profit_change(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per line: the profit of the same customer's next line and the change from this one.

    Lines run by order time, order id, line id (NULL times first); lines
    without a customer form one sequence.  Both values are NULL on a
    customer's last line.
    """
    d = lines.select("customer_id", "order_id", "order_item_id", "order_date", "order_profit_per_order")
    seq = with_neighbor(
        d,
        by=["customer_id"],
        order=["order_date", "order_id", "order_item_id"],
        values=["order_profit_per_order"],
        piece=hour_bucket("order_date", "order_id"),
        direction="next",
        prefix="next_",
        deduplicate=deduplicate,
    )
    # The whole line order as sort key lets range partitions split one customer's lines.
    seq = seq.orderBy(*[F.asc_nulls_first(c) for c in ("customer_id", "order_date", "order_id", "order_item_id")])
    return seq.select(
        "customer_id",
        "order_id",
        "order_item_id",
        money_double("order_profit_per_order").alias("order_profit_per_order"),
        money_double("next_order_profit_per_order").alias("next_order_profit"),
        money_double(F.col("next_order_profit_per_order") - F.col("order_profit_per_order")).alias("profit_diff"),
    )


def product_lifecycle(lines: DataFrame) -> DataFrame:
    """First and last order time of each product within its category, and the calendar days between them.

    Only ``min`` and ``max`` are taken, which copies of a line cannot change.
    """
    d = lines.select("product_name", "category_name", "order_date")
    return (
        d.groupBy("product_name", "category_name")
        .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
        .withColumn("lifecycle_days", day_gap("first_order", "last_order"))
        .orderBy(F.asc_nulls_first("category_name"), F.asc_nulls_first("lifecycle_days"))
    )


def customer_profitability(lines: DataFrame, lines_above: int = 5, deduplicate: bool = True) -> DataFrame:
    """Customers with more than ``lines_above`` lines: profit per line, late share and a 'Profit'/'Loss' label.

    The label is 'Profit' only when the unrounded profit per line is above
    zero; zero and unknown profit are 'Loss'.
    """
    d = prepare(lines, ["customer_id", "order_profit_per_order", "late_delivery_risk"], deduplicate).where(
        F.col("customer_id").isNotNull()
    )
    per = (
        d.groupBy("customer_id")
        .agg(F.count("*").alias("total_orders"), F.sum("order_profit_per_order").alias("_profit"), late_count("late_orders"))
        .where(F.col("total_orders") > lines_above)
    )
    return per.select(
        "customer_id",
        "total_orders",
        money_double("_profit").alias("total_profit"),
        r2_ratio(cents("_profit"), F.col("total_orders") * 100).alias("profit_per_order"),
        "late_orders",
        r2_ratio(F.col("late_orders") * 100, "total_orders").alias("late_delivery_rate_percent"),
        F.when(F.col("_profit") > 0, "Profit").otherwise("Loss").alias("profit_loss_segmentation_per_order"),
    ).orderBy(F.desc("late_delivery_rate_percent"), F.desc("total_orders"), F.asc("profit_per_order"))


def rolling_monthly_sales(lines: DataFrame, periods: int = 3, deduplicate: bool = True) -> DataFrame:
    """Exact sales per ``yyyy-MM`` month, their moving mean over ``periods`` months with data, and running total."""
    d = prepare(lines, ["order_date", "sales"], deduplicate)
    monthly = d.groupBy(month_label("order_date").alias("order_month")).agg(F.sum("sales").alias("_sales"))
    order = Window.orderBy(F.asc_nulls_first("order_month"))
    frame = order.rowsBetween(-(periods - 1), 0)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "order_month",
        money_double("_sales").alias("total_sales"),
        r2_ratio(cents(F.sum("_sales").over(frame)), F.count("_sales").over(frame) * 100).alias(
            "rolling_3_month_sales_avg"
        ),
        money_double(F.sum("_sales").over(upto)).alias("running_total_sales"),
    ).orderBy(F.asc_nulls_first("order_month"))


def rolling_segment_profit(lines: DataFrame, periods: int = 3, deduplicate: bool = True) -> DataFrame:
    """Per segment, the moving mean over ``periods`` months with data of the monthly mean profit per line.

    Each monthly mean is held as whole millionths (truncated) so the moving
    mean can be rounded exactly.
    """
    d = prepare(lines, ["customer_segment", "order_date", "order_profit_per_order"], deduplicate)
    monthly = d.groupBy("customer_segment", month_start("order_date").alias("order_month")).agg(
        F.sum("order_profit_per_order").alias("_profit"), F.count("order_profit_per_order").alias("_priced")
    )
    monthly = monthly.withColumn("_mean_micro", int_div(cents("_profit") * 10000, "_priced"))
    frame = (
        Window.partitionBy("customer_segment")
        .orderBy(F.asc_nulls_first("order_month"))
        .rowsBetween(-(periods - 1), 0)
    )
    return monthly.select(
        "customer_segment",
        "order_month",
        r2_ratio(F.sum("_mean_micro").over(frame), F.count("_mean_micro").over(frame) * 1_000_000).alias(
            "rolling_avg_3_month"
        ),
    )


HIGH_SALES_LOSSES_SQL = """
SELECT * FROM order_lines WHERE order_profit_per_order < 0 AND sales > 300
"""

SEGMENT_PROFIT_RISK_SQL = f"""
WITH {LINES_CTE}
SELECT customer_segment, COUNT(DISTINCT customer_id)::BIGINT AS unique_customers, COUNT(*)::BIGINT AS total_orders,
       SUM(order_profit_per_order)::DOUBLE AS total_profit,
       {sql_r2("100 * COUNT(*) FILTER (WHERE late_delivery_risk = 1)", "COUNT(*)")} AS late_percent
FROM lines GROUP BY customer_segment ORDER BY total_profit DESC
"""

PROFIT_CHANGE_SQL = f"""
WITH {LINES_CTE},
s AS (SELECT customer_id, order_id, order_item_id, order_profit_per_order,
             LEAD(order_profit_per_order) OVER (PARTITION BY customer_id
               ORDER BY order_date NULLS FIRST, order_id, order_item_id) AS nxt
      FROM lines)
SELECT customer_id, order_id, order_item_id, order_profit_per_order::DOUBLE AS order_profit_per_order,
       nxt::DOUBLE AS next_order_profit, (nxt - order_profit_per_order)::DOUBLE AS profit_diff
FROM s ORDER BY customer_id NULLS FIRST
"""

PRODUCT_LIFECYCLE_SQL = f"""
WITH {LINES_CTE}
SELECT product_name, category_name, MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       date_diff('day', CAST(MIN(order_date) AS DATE), CAST(MAX(order_date) AS DATE))::INTEGER AS lifecycle_days
FROM lines GROUP BY product_name, category_name ORDER BY category_name NULLS FIRST, lifecycle_days NULLS FIRST
"""

CUSTOMER_PROFITABILITY_SQL = f"""
WITH {LINES_CTE}
SELECT customer_id, COUNT(*)::BIGINT AS total_orders, SUM(order_profit_per_order)::DOUBLE AS total_profit,
       {sql_r2(sql_cents("SUM(order_profit_per_order)"), "100 * COUNT(*)")} AS profit_per_order,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1)::BIGINT AS late_orders,
       {sql_r2("100 * COUNT(*) FILTER (WHERE late_delivery_risk = 1)", "COUNT(*)")} AS late_delivery_rate_percent,
       CASE WHEN SUM(order_profit_per_order) / COUNT(*) > 0 THEN 'Profit' ELSE 'Loss' END
         AS profit_loss_segmentation_per_order
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 5
ORDER BY late_delivery_rate_percent DESC, total_orders DESC, profit_per_order
"""

ROLLING_MONTHLY_SALES_SQL = f"""
WITH {LINES_CTE},
m AS (SELECT strftime(order_date, '%Y-%m') AS order_month, SUM(sales) AS s FROM lines GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY order_month NULLS FIRST) AS k FROM m)
SELECT a.order_month, a.s::DOUBLE AS total_sales,
       (SELECT {sql_r2(sql_cents("SUM(b.s)"), "100 * COUNT(b.s)")} FROM r b WHERE b.k BETWEEN a.k - 2 AND a.k)
         AS rolling_3_month_sales_avg,
       (SELECT SUM(b.s) FROM r b WHERE b.k <= a.k)::DOUBLE AS running_total_sales
FROM r a ORDER BY a.k
"""

ROLLING_SEGMENT_PROFIT_SQL = f"""
WITH {LINES_CTE},
m AS (SELECT customer_segment, date_trunc('month', order_date)::DATE AS order_month,
             CASE WHEN COUNT(order_profit_per_order) > 0 THEN
               (CASE WHEN SUM(order_profit_per_order) < 0 THEN -1 ELSE 1 END) *
               (abs({sql_cents("SUM(order_profit_per_order)")}) * 10000 // COUNT(order_profit_per_order)) END AS micro
      FROM lines GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_segment ORDER BY order_month NULLS FIRST) AS k FROM m)
SELECT a.customer_segment, a.order_month,
       (SELECT {sql_r2("SUM(b.micro)", "1000000 * COUNT(b.micro)")} FROM r b
        WHERE b.customer_segment IS NOT DISTINCT FROM a.customer_segment AND b.k BETWEEN a.k - 2 AND a.k)
         AS rolling_avg_3_month
FROM r a
"""
