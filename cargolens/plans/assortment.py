"""Which products to stock together, and how closely to watch each one's stock.

Both reports first shrink the lines to a table bounded by orders or by products
and months; products are compared only after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_gap, month_start
from cargolens.functions.rounding import money_double
from cargolens.plans._common import prepare
from cargolens.plans._sql import LINES_CTE


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products found in one order: orders of each and of both, and how much more often than chance.

    Pairs are formed inside single orders only, from each order's distinct
    products, and counted with partial aggregation.  Copies of a line add
    nothing.
    """
    bought = lines.select("order_id", "product_card_id").distinct()
    n_orders = bought.agg(F.count_distinct("order_id")).first()[0]
    orders = bought.groupBy("product_card_id").agg(F.count("*").alias("orders"))
    a, b = (bought.select("order_id", F.col("product_card_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    found = pairs.agg(F.count("*").alias("orders_together"))
    for side in "ab":
        found = found.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    together, of_a, of_b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return found.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (together / of_a).alias("share_of_a"),
        (together / of_b).alias("share_of_b"),
        (together * F.lit(float(n_orders)) / (of_a * of_b)).alias("lift"),
    )


def product_stock_classes(
    lines: DataFrame,
    sales_percent: tuple[int, int] = (80, 95),
    variation: tuple[float, float] = (0.5, 1.0),
    deduplicate: bool = True,
) -> DataFrame:
    """Each product's class by weight in sales (A, B, C) and by steadiness of monthly demand (X, Y, Z).

    A product is A while those selling more hold less than the first share of
    all sales, B up to the second.  Demand counts every month between the first
    and the last of the whole feed, also those without a sale.  Its variation,
    standard deviation over mean, comes from exact whole-number sums.  Windows
    run over one row per product, a table bounded by the catalogue.
    """
    d = prepare(lines, ["product_card_id", "order_date", "sales", "order_item_quantity"], deduplicate)
    monthly = (
        d.where(F.col("order_date").isNotNull())
        .groupBy("product_card_id", month_start("order_date").alias("month"))
        .agg(F.sum("sales").alias("sales"), F.sum("order_item_quantity").alias("units"))
    )
    units = F.coalesce("units", F.lit(0)).cast("decimal(19,0)")
    products = monthly.groupBy("product_card_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
        F.sum(units).alias("units"),
        F.sum(units * units).alias("squares"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    everywhere = Window.partitionBy()
    above = everywhere.orderBy(F.desc("sales"), "product_card_id").rowsBetween(Window.unboundedPreceding, -1)
    months = month_gap(F.min("first").over(everywhere), F.max("last").over(everywhere)) + 1
    ranked = products.select(
        "*",
        months.alias("months"),
        (F.coalesce(F.sum("sales").over(above), F.lit(0)) * 100).alias("above"),
        F.sum("sales").over(everywhere).alias("all"),
    )
    spread = F.sqrt((F.col("months") * F.col("squares") - F.col("units") * F.col("units")).cast("double"))
    ranked = ranked.withColumn("demand_variation", F.when(F.col("units") != 0, spread / F.col("units").cast("double")))
    most, more = sales_percent
    steady, fair = variation
    return ranked.select(
        "product_card_id",
        money_double("sales").alias("total_sales"),
        F.when(F.col("above") < F.col("all") * most, "A").when(F.col("above") < F.col("all") * more, "B").otherwise("C").alias("sales_class"),
        "demand_variation",
        F.when(F.col("demand_variation") <= steady, "X").when(F.col("demand_variation") <= fair, "Y").otherwise("Z").alias("demand_class"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH n AS (SELECT COUNT(DISTINCT order_id) AS n FROM order_lines),
o AS (SELECT product_card_id AS p, COUNT(DISTINCT order_id) AS k FROM order_lines GROUP BY 1),
t AS (SELECT x.product_card_id AS a, y.product_card_id AS b, COUNT(DISTINCT x.order_id) AS k
      FROM order_lines x JOIN order_lines y ON x.order_id = y.order_id AND x.product_card_id < y.product_card_id
      GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.k AS orders_together, oa.k AS orders_a, ob.k AS orders_b,
       t.k / oa.k AS share_of_a, t.k / ob.k AS share_of_b, t.k * n.n / (oa.k * ob.k) AS lift
FROM t JOIN o oa ON oa.p = t.a JOIN o ob ON ob.p = t.b CROSS JOIN n
"""

PRODUCT_STOCK_CLASSES_SQL = f"""
WITH {LINES_CTE},
d AS (SELECT * FROM lines WHERE order_date IS NOT NULL),
months AS (SELECT UNNEST(generate_series(date_trunc('month', MIN(order_date)), MAX(order_date), INTERVAL 1 MONTH)) AS m FROM d),
p AS (SELECT product_card_id, COALESCE(SUM(sales), 0) AS s FROM d GROUP BY 1),
demand AS (SELECT p.product_card_id, m, COALESCE(SUM(order_item_quantity), 0) AS q
           FROM p CROSS JOIN months LEFT JOIN d
             ON d.product_card_id = p.product_card_id AND date_trunc('month', d.order_date) = m
           GROUP BY 1, 2),
v AS (SELECT product_card_id, stddev_pop(q) / NULLIF(AVG(q), 0) AS v FROM demand GROUP BY 1),
higher AS (SELECT x.product_card_id, COALESCE(SUM(y.s), 0) AS above
           FROM p x LEFT JOIN p y ON y.s > x.s OR (y.s = x.s AND y.product_card_id < x.product_card_id) GROUP BY 1)
SELECT p.product_card_id, p.s::DOUBLE AS total_sales,
       CASE WHEN above < 0.80 * (SELECT SUM(s) FROM p) THEN 'A'
            WHEN above < 0.95 * (SELECT SUM(s) FROM p) THEN 'B' ELSE 'C' END AS sales_class,
       v AS demand_variation, CASE WHEN v <= 0.5 THEN 'X' WHEN v <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM p JOIN v USING (product_card_id) JOIN higher USING (product_card_id)
"""
