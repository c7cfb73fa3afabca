"""Region, market and product scorecards.

One-pass aggregations over the order lines (copies removed first unless
``deduplicate=False``); the product report joins the fixed product
catalogue after aggregating, so the join sees one row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_start
from cargolens.functions.rounding import cents, int_mean, money_double, r2_ratio
from cargolens.plans._common import is_late, late_count, prepare
from cargolens.plans._sql import LINES_CTE, cents as sql_cents, int_mean as sql_int_mean, r2 as sql_r2


def fraud_cancel_share_by_region(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per order region: lines, suspected-fraud and canceled lines, their percentages, and the profit they carry."""
    d = prepare(lines, ["order_region", "order_status", "order_profit_per_order"], deduplicate)
    fraud = F.col("order_status") == "SUSPECTED_FRAUD"
    canceled = F.col("order_status") == "CANCELED"
    return (
        d.groupBy("order_region")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(fraud).alias("fraud_lines"),
            F.count_if(canceled).alias("canceled_lines"),
            F.sum(F.when(fraud | canceled, F.col("order_profit_per_order"))).alias("_at_risk"),
        )
        .select(
            "order_region",
            "lines",
            "fraud_lines",
            "canceled_lines",
            r2_ratio(F.col("fraud_lines") * 100, "lines").alias("fraud_percent"),
            r2_ratio(F.col("canceled_lines") * 100, "lines").alias("canceled_percent"),
            money_double("_at_risk").alias("at_risk_profit"),
        )
    )


def shipping_mode_mix_by_market(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per market and shipping mode: lines, their share of the market's lines, and the late percentage."""
    d = prepare(lines, ["market", "shipping_mode", "late_delivery_risk"], deduplicate)
    per = d.groupBy("market", "shipping_mode").agg(F.count("*").alias("lines"), late_count("_late"))
    market_lines = F.sum("lines").over(Window.partitionBy("market"))
    return per.select(
        "market",
        "shipping_mode",
        "lines",
        r2_ratio(F.col("lines") * 100, market_lines).alias("share_percent"),
        r2_ratio(F.col("_late") * 100, "lines").alias("late_percent"),
    )


def region_category_scorecard(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per region and category: risk score, late and loss lines, profit, cancellations and whole-day mean delay."""
    d = prepare(
        lines,
        [
            "order_region",
            "category_name",
            "late_delivery_risk",
            "order_profit_per_order",
            "delivery_status",
            "days_for_shipping_real",
            "days_for_shipment_scheduled",
        ],
        deduplicate,
    )
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    per = d.groupBy("order_region", "category_name").agg(
        F.count("*").alias("lines"),
        late_count("late"),
        F.count_if(F.col("order_profit_per_order") < 0).alias("neg"),
        F.sum("order_profit_per_order").alias("_profit"),
        F.count_if(F.col("delivery_status") == "Canceled").alias("canceled"),
        int_mean(F.sum(delay), F.count(delay)).alias("avg_delay"),
    )
    return per.select(
        "order_region",
        "category_name",
        "lines",
        "late",
        "neg",
        r2_ratio(F.col("late") * 6 + F.col("neg") * 4, F.col("lines") * 10).alias("supply_risk_score"),
        money_double("_profit").alias("total_profit"),
        "canceled",
        "avg_delay",
    )


def product_profitability(lines: DataFrame, catalog: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per catalogue product: lines, units, sales, profit, loss-making lines and late share.

    Lines are matched on ``order_item_cardprod_id = product_card_id``;
    products without lines appear with zero counts and NULL sums, lines of
    unknown products are left out.  Lines are aggregated per product before
    the join, so the join sees one row per product on each side.
    """
    d = prepare(
        lines,
        ["order_item_cardprod_id", "order_item_quantity", "sales", "order_profit_per_order", "late_delivery_risk"],
        deduplicate,
    )
    per = d.groupBy(F.col("order_item_cardprod_id").alias("product_card_id")).agg(
        F.count("*").alias("_lines"),
        F.sum("order_item_quantity").cast("long").alias("units"),
        F.sum("sales").alias("_sales"),
        F.sum("order_profit_per_order").alias("_profit"),
        F.count_if(F.col("order_profit_per_order") < 0).alias("_loss"),
        F.count_if(is_late()).alias("_late"),
    )
    products = catalog.select("product_card_id", "product_name", "category_name", "department_name")
    joined = products.join(per, "product_card_id", "left")
    lines_n = F.coalesce(F.col("_lines"), F.lit(0)).cast("long")
    return joined.select(
        "product_card_id",
        "product_name",
        "category_name",
        "department_name",
        lines_n.alias("lines"),
        "units",
        money_double("_sales").alias("total_sales"),
        money_double("_profit").alias("total_profit"),
        F.coalesce(F.col("_loss"), F.lit(0)).cast("long").alias("loss_lines"),
        r2_ratio("_late", lines_n).alias("late_rate"),
    )


def department_monthly_profit(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per department and month start: exact sales and profit, and the profit margin percentage."""
    d = prepare(lines, ["department_name", "order_date", "sales", "order_profit_per_order"], deduplicate).where(
        F.col("order_date").isNotNull()
    )
    per = d.groupBy("department_name", month_start("order_date").alias("order_month")).agg(
        F.sum("sales").alias("_sales"), F.sum("order_profit_per_order").alias("_profit")
    )
    return per.select(
        "department_name",
        "order_month",
        money_double("_sales").alias("total_sales"),
        money_double("_profit").alias("total_profit"),
        r2_ratio(cents("_profit") * 100, cents("_sales")).alias("margin_percent"),
    )


def top_loss_products_per_category(lines: DataFrame, top: int = 5, deduplicate: bool = True) -> DataFrame:
    """The ``top`` products with the largest total loss in each category (ties to the smaller product id).

    ``product_name`` is the name most often stored for the product id
    (ties to the smallest text).  Work runs on one row per category and
    product, a table bounded by the catalogue size.
    """
    d = prepare(lines, ["category_name", "product_card_id", "product_name", "order_profit_per_order"], deduplicate)
    per = d.groupBy("category_name", "product_card_id").agg(F.sum("order_profit_per_order").alias("_profit"))
    names = d.where(F.col("product_name").isNotNull()).groupBy("product_card_id", "product_name").agg(
        F.count("*").alias("_n")
    )
    by_use = Window.partitionBy("product_card_id").orderBy(F.desc("_n"), F.asc("product_name"))
    names = names.withColumn("_r", F.row_number().over(by_use)).where(F.col("_r") == 1).select(
        "product_card_id", "product_name"
    )
    losers = per.where(F.col("_profit") < 0)
    by_loss = Window.partitionBy("category_name").orderBy(F.asc("_profit"), F.asc("product_card_id"))
    ranked = losers.withColumn("rank", F.row_number().over(by_loss).cast("int")).where(F.col("rank") <= top)
    return ranked.join(names, "product_card_id", "left").select(
        "category_name", "rank", "product_card_id", "product_name", money_double("_profit").alias("total_profit")
    )


def market_month_kpis(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per market and month start: lines, orders, customers, sales, profit, late share and year-over-year sales growth.

    The two distinct counts are computed as two separate small
    aggregations and joined on (market, month), instead of one aggregate
    that would copy every line once per distinct count.
    """
    d = prepare(
        lines,
        ["market", "order_date", "order_id", "customer_id", "sales", "order_profit_per_order", "late_delivery_risk"],
        deduplicate,
    ).where(F.col("order_date").isNotNull())
    d = d.withColumn("order_month", month_start("order_date"))
    keys = ["market", "order_month"]
    base = d.groupBy(*keys).agg(
        F.count("*").alias("lines"),
        F.sum("sales").alias("_sales"),
        F.sum("order_profit_per_order").alias("_profit"),
        late_count("_late"),
    )
    orders = d.where(F.col("order_id").isNotNull()).select(*keys, "order_id").distinct().groupBy(*keys).agg(
        F.count("*").alias("orders")
    )
    customers = (
        d.where(F.col("customer_id").isNotNull())
        .select(*keys, "customer_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("customers"))
    )

    def attach(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
        r = right.withColumnRenamed("market", "_m").withColumnRenamed("order_month", "_mo")
        cond = left["market"].eqNullSafe(r["_m"]) & (left["order_month"] == r["_mo"])
        return left.join(r, cond, "left").drop("_m", "_mo").withColumn(name, F.coalesce(F.col(name), F.lit(0)))

    k = attach(attach(base, orders, "orders"), customers, "customers")
    month_number = F.year("order_month") * 12 + F.month("order_month")
    year_earlier = Window.partitionBy("market").orderBy(month_number).rangeBetween(-12, -12)
    k = k.withColumn("_prev", F.max("_sales").over(year_earlier))
    return k.select(
        "market",
        "order_month",
        "lines",
        F.col("orders").cast("long").alias("orders"),
        F.col("customers").cast("long").alias("customers"),
        money_double("_sales").alias("total_sales"),
        money_double("_profit").alias("total_profit"),
        r2_ratio("_late", "lines").alias("late_rate"),
        r2_ratio(cents(F.col("_sales") - F.col("_prev")) * 100, cents("_prev")).alias("sales_yoy_percent"),
    )


def delivery_status_pivot(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines per order region in wide form: one column per delivery status, other statuses, total and late percentage."""
    d = prepare(lines, ["order_region", "delivery_status"], deduplicate)
    status = F.col("delivery_status")
    per = d.groupBy("order_region").agg(
        F.count_if(status == "Late").alias("late"),
        F.count_if(status == "Early").alias("early"),
        F.count_if(status == "On time").alias("on_time"),
        F.count_if(status == "Canceled").alias("canceled"),
        F.count("*").alias("total"),
    )
    return per.select(
        "order_region",
        "late",
        "early",
        "on_time",
        "canceled",
        (F.col("total") - F.col("late") - F.col("early") - F.col("on_time") - F.col("canceled")).alias(
            "other_status"
        ),
        "total",
        r2_ratio(F.col("late") * 100, "total").alias("late_percent"),
    )


def shipping_delay_histogram(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per shipping mode and delay in days (real minus scheduled): lines and their share of the mode."""
    d = prepare(lines, ["shipping_mode", "days_for_shipping_real", "days_for_shipment_scheduled"], deduplicate)
    delay = (F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")).cast("int")
    per = d.where(delay.isNotNull()).groupBy("shipping_mode", delay.alias("delay")).agg(F.count("*").alias("lines"))
    mode_lines = F.sum("lines").over(Window.partitionBy("shipping_mode"))
    return per.withColumn("share", F.col("lines").cast("double") / mode_lines.cast("double"))


def _mark_first_in_groups(rows: DataFrame, value: list[str], keys: list[str]) -> DataFrame:
    """Adds, for each choice of keys to total over, whether a row is the first of its value in its group.

    The columns are named ``first_<grouping id>``.  A value's rows must differ in the ``keys``.  A row is
    the first if its group is not among those of the value's earlier rows, which are as many as the
    cube has groups at most.  The rows are sorted before the groups are formed, so the sort holds no copies of the keys.
    """
    earlier = Window.partitionBy(*value).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    marks = {"first_0": F.lit(True)}
    for grouping_id in range(1, 2 ** len(keys)):
        kept = [key for key, totalled in zip(keys, f"{grouping_id:0{len(keys)}b}") if totalled == "0"]
        group = F.struct(F.lit(True), *kept)
        marks[f"first_{grouping_id}"] = ~F.array_contains(F.collect_set(group).over(earlier), group)
    return rows.repartition(*value).sortWithinPartitions(*value, *keys).withColumns(marks)


def sales_cube(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Sales, profit, orders, customers and late share by market, department and month, with every subtotal.

    A key totalled over is NULL and flagged; a key that is NULL in the data keeps flag 0.
    An order or customer counts once in each group, at the first market, department and month
    it has there.  So different ones can be added up like sales, and the eight levels are
    formed from one row per market, department and month, however many lines there are.
    """
    keys = ["market", "department_name", "order_month"]
    measures = ["sales", "order_profit_per_order", "late_delivery_risk"]
    d = prepare(lines, ["market", "department_name", "order_date", "order_id", "customer_id", *measures], deduplicate)
    d = d.withColumn("order_month", month_start("order_date"))
    # Each line comes once with its order, which carries the sums, and once with its customer, if known.
    is_order, known = F.col("is_order"), F.col("id").isNotNull()
    named = d.unpivot([*keys, *measures], ["order_id", "customer_id"], "kind", "id").withColumn("is_order", F.col("kind") == "order_id")
    per_id = named.where(is_order | known).groupBy(*keys, "is_order", "id").agg(
        F.count_if(is_order).alias("lines"),
        F.sum(F.when(is_order, F.col("sales"))).alias("sales"),
        F.sum(F.when(is_order, F.col("order_profit_per_order"))).alias("profit"),
        F.count_if(is_order & is_late()).alias("late"),
    )
    levels = range(2 ** len(keys))
    cells = _mark_first_in_groups(per_id, ["is_order", "id"], keys).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("lines", "sales", "profit", "late")],
        *[F.count_if(is_order & known & F.col(f"first_{level}")).alias(f"orders_{level}") for level in levels],
        *[F.count_if(~is_order & F.col(f"first_{level}")).alias(f"customers_{level}") for level in levels],
    )

    def different(what: str) -> Column:
        of_level = F.get(F.array(*[F.sum(f"{what}_{level}") for level in levels]), F.grouping_id(*keys).cast("int"))
        return F.coalesce(of_level, F.lit(0))

    return (
        cells.cube(*keys)
        .agg(
            F.grouping("market").cast("int").alias("all_markets"),
            F.grouping("department_name").cast("int").alias("all_departments"),
            F.grouping("order_month").cast("int").alias("all_months"),
            F.sum("lines").alias("lines"),
            different("orders").alias("orders"),
            different("customers").alias("customers"),
            money_double(F.sum("sales")).alias("sales"),
            money_double(F.sum("profit")).alias("profit"),
            (F.sum("late") / F.sum("lines")).alias("late_rate"),
        )
        .select("all_markets", "all_departments", "all_months", *keys, "lines", "orders", "customers", "sales", "profit", "late_rate")
        .where("lines > 0")
    )


FRAUD_CANCEL_SHARE_BY_REGION_SQL = f"""
WITH {LINES_CTE}
SELECT order_region, COUNT(*)::BIGINT AS lines,
       COUNT(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD')::BIGINT AS fraud_lines,
       COUNT(*) FILTER (WHERE order_status = 'CANCELED')::BIGINT AS canceled_lines,
       {sql_r2("100 * COUNT(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD')", "COUNT(*)")} AS fraud_percent,
       {sql_r2("100 * COUNT(*) FILTER (WHERE order_status = 'CANCELED')", "COUNT(*)")} AS canceled_percent,
       SUM(order_profit_per_order) FILTER (WHERE order_status IN ('SUSPECTED_FRAUD', 'CANCELED'))::DOUBLE
         AS at_risk_profit
FROM lines GROUP BY order_region
"""

SHIPPING_MODE_MIX_BY_MARKET_SQL = f"""
WITH {LINES_CTE},
g AS (SELECT market, shipping_mode, COUNT(*) AS lines, COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS late
      FROM lines GROUP BY market, shipping_mode),
m AS (SELECT market, COUNT(*) AS market_lines FROM lines GROUP BY market)
SELECT g.market, g.shipping_mode, g.lines::BIGINT AS lines,
       {sql_r2("100 * g.lines", "m.market_lines")} AS share_percent,
       {sql_r2("100 * g.late", "g.lines")} AS late_percent
FROM g JOIN m ON g.market IS NOT DISTINCT FROM m.market
"""

REGION_CATEGORY_SCORECARD_SQL = f"""
WITH {LINES_CTE}
SELECT order_region, category_name, COUNT(*)::BIGINT AS lines,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1)::BIGINT AS late,
       COUNT(*) FILTER (WHERE order_profit_per_order < 0)::BIGINT AS neg,
       {sql_r2("6 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) + 4 * COUNT(*) FILTER (WHERE order_profit_per_order < 0)",
               "10 * COUNT(*)")} AS supply_risk_score,
       SUM(order_profit_per_order)::DOUBLE AS total_profit,
       COUNT(*) FILTER (WHERE delivery_status = 'Canceled')::BIGINT AS canceled,
       {sql_int_mean("SUM(days_for_shipping_real - days_for_shipment_scheduled)",
                     "COUNT(days_for_shipping_real - days_for_shipment_scheduled)")} AS avg_delay
FROM lines GROUP BY order_region, category_name
"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH {LINES_CTE}
SELECT p.product_card_id, p.product_name, p.category_name, p.department_name,
       COUNT(l.order_item_id)::BIGINT AS lines, SUM(l.order_item_quantity)::BIGINT AS units,
       SUM(l.sales)::DOUBLE AS total_sales, SUM(l.order_profit_per_order)::DOUBLE AS total_profit,
       COUNT(*) FILTER (WHERE l.order_profit_per_order < 0)::BIGINT AS loss_lines,
       {sql_r2("COUNT(*) FILTER (WHERE l.late_delivery_risk = 1)", "COUNT(l.order_item_id)")} AS late_rate
FROM product_catalog p LEFT JOIN lines l ON l.order_item_cardprod_id = p.product_card_id
GROUP BY p.product_card_id, p.product_name, p.category_name, p.department_name
"""

DEPARTMENT_MONTHLY_PROFIT_SQL = f"""
WITH {LINES_CTE}
SELECT department_name, date_trunc('month', order_date)::DATE AS order_month,
       SUM(sales)::DOUBLE AS total_sales, SUM(order_profit_per_order)::DOUBLE AS total_profit,
       {sql_r2("100 * " + sql_cents("SUM(order_profit_per_order)"), sql_cents("SUM(sales)"))} AS margin_percent
FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

TOP_LOSS_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {LINES_CTE},
p AS (SELECT category_name, product_card_id, SUM(order_profit_per_order) AS total_profit
      FROM lines GROUP BY 1, 2 HAVING SUM(order_profit_per_order) < 0),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_name ORDER BY total_profit, product_card_id) AS rank FROM p),
n AS (SELECT product_card_id, product_name, COUNT(*) AS k FROM lines WHERE product_name IS NOT NULL GROUP BY 1, 2),
nm AS (SELECT product_card_id, product_name FROM
        (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_card_id ORDER BY k DESC, product_name) AS q FROM n) WHERE q = 1)
SELECT r.category_name, r.rank::INTEGER AS rank, r.product_card_id, nm.product_name, r.total_profit::DOUBLE AS total_profit
FROM r LEFT JOIN nm ON r.product_card_id = nm.product_card_id WHERE r.rank <= 5
"""

MARKET_MONTH_KPIS_SQL = f"""
WITH {LINES_CTE},
k AS (SELECT market, date_trunc('month', order_date)::DATE AS order_month, COUNT(*)::BIGINT AS lines,
             COUNT(DISTINCT order_id)::BIGINT AS orders, COUNT(DISTINCT customer_id)::BIGINT AS customers,
             SUM(sales) AS s, SUM(order_profit_per_order) AS p,
             COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS late
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.market, a.order_month, a.lines, a.orders, a.customers, a.s::DOUBLE AS total_sales,
       a.p::DOUBLE AS total_profit, {sql_r2("a.late", "a.lines")} AS late_rate,
       {sql_r2("100 * " + sql_cents("a.s - b.s"), sql_cents("b.s"))} AS sales_yoy_percent
FROM k a LEFT JOIN k b ON a.market IS NOT DISTINCT FROM b.market AND b.order_month = a.order_month - INTERVAL 12 MONTH
"""

DELIVERY_STATUS_PIVOT_SQL = f"""
WITH {LINES_CTE}
SELECT order_region,
       COUNT(*) FILTER (WHERE delivery_status = 'Late')::BIGINT AS late,
       COUNT(*) FILTER (WHERE delivery_status = 'Early')::BIGINT AS early,
       COUNT(*) FILTER (WHERE delivery_status = 'On time')::BIGINT AS on_time,
       COUNT(*) FILTER (WHERE delivery_status = 'Canceled')::BIGINT AS canceled,
       COUNT(*) FILTER (WHERE delivery_status IS NULL
                        OR delivery_status NOT IN ('Late', 'Early', 'On time', 'Canceled'))::BIGINT AS other_status,
       COUNT(*)::BIGINT AS total,
       {sql_r2("100 * COUNT(*) FILTER (WHERE delivery_status = 'Late')", "COUNT(*)")} AS late_percent
FROM lines GROUP BY order_region
"""

SHIPPING_DELAY_HISTOGRAM_SQL = f"""
WITH {LINES_CTE},
g AS (SELECT shipping_mode, (days_for_shipping_real - days_for_shipment_scheduled)::INTEGER AS delay,
             COUNT(*)::BIGINT AS lines
      FROM lines WHERE days_for_shipping_real IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL
      GROUP BY 1, 2)
SELECT shipping_mode, delay, lines,
       lines::DOUBLE / (SUM(lines) OVER (PARTITION BY shipping_mode))::DOUBLE AS share
FROM g
"""

SALES_CUBE_SQL = f"""
WITH {LINES_CTE},
  dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM lines)
SELECT CAST(GROUPING(market) AS INTEGER) AS all_markets, CAST(GROUPING(department_name) AS INTEGER) AS all_departments,
  CAST(GROUPING(order_month) AS INTEGER) AS all_months, market, department_name, order_month,
  count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(sum(sales) AS DOUBLE) AS sales, CAST(sum(order_profit_per_order) AS DOUBLE) AS profit,
  count(*) FILTER (late_delivery_risk = 1) / count(*) AS late_rate
FROM dated GROUP BY CUBE (market, department_name, order_month) HAVING count(*) > 0
"""
