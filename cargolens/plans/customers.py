"""Customer and order level tables: dimension, address history, order roll-up, RFM, risk profile, identity clusters.

A customer's lines are ordered by order time, then order id, then line id
(NULL times first).  None of these jobs sorts a customer's whole history
in one task: per-customer values come from partial aggregations (struct
``max`` picks the last line), first-two-lines from a rank filter that Spark
applies per partition before the shuffle, and per-line sequences from the
piece-wise operators in :mod:`cargolens.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import at_micros, day_gap, hour_bucket, micros_since_epoch, month_start
from cargolens.functions.rounding import int_div, money_double, r2_ratio
from cargolens.functions.text import folded
from cargolens.operators.components import components
from cargolens.operators.ranking import with_count_below
from cargolens.operators.sequence import with_neighbor, with_row_number
from cargolens.plans._common import is_late, late_count, prepare
from cargolens.plans._sql import LINES_CTE, r2 as sql_r2
from cargolens.sources.tables import shared_dir

LINE_ORDER = ["order_date", "order_id", "order_item_id"]

CUSTOMER_ATTRIBUTES = [
    "customer_segment",
    "customer_fname",
    "customer_lname",
    "customer_email",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_street",
    "customer_zipcode",
]

ADDRESS = ["customer_street", "customer_city", "customer_state", "customer_country", "customer_zipcode"]


def customer_dimension(lines: DataFrame) -> DataFrame:
    """One row per customer: attributes of their last line, first and last order time, and line count.

    The last line is the ``max`` of a struct led by the sort keys, a
    partial aggregation that copies of a line cannot change; the line count
    counts distinct line ids.
    """
    d = lines.select("customer_id", "order_item_id", "order_date", "order_id", *CUSTOMER_ATTRIBUTES).where(
        F.col("customer_id").isNotNull()
    )
    last = F.max(F.struct(*LINE_ORDER, *CUSTOMER_ATTRIBUTES)).alias("_last")
    per = d.groupBy("customer_id").agg(
        last,
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    counts = d.select("customer_id", "order_item_id").distinct().groupBy("customer_id").agg(
        F.count("*").alias("line_count")
    )
    return per.join(counts, "customer_id").select(
        "customer_id",
        *[F.col("_last").getField(c).alias(c) for c in CUSTOMER_ATTRIBUTES],
        "first_order",
        "last_order",
        "line_count",
    )


def customer_address_history(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Versioned address history: one row per run of consecutive lines that share one address.

    An address returning after another starts a new version.  ``valid_to``
    is the next version's ``valid_from``; the last version is current.
    Lines without customer or order time are ignored.
    """
    d = lines.select("customer_id", *LINE_ORDER, *ADDRESS).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    piece = hour_bucket("order_date", "order_id")
    seq = with_neighbor(
        d,
        by=["customer_id"],
        order=LINE_ORDER,
        values=["order_item_id", *ADDRESS],
        piece=piece,
        direction="previous",
        prefix="_prev_",
        deduplicate=deduplicate,
    )
    same = F.lit(True)
    for c in ADDRESS:
        same = same & F.col(c).eqNullSafe(F.col("_prev_" + c))
    starts = seq.where(F.col("_prev_order_item_id").isNull() | ~same).select("customer_id", *LINE_ORDER, *ADDRESS)
    # One row per address change, read four times below: stored once so the
    # line scan and the first neighbour pass are not run again for each read.
    shared_dir(starts.sparkSession)
    starts = starts.checkpoint()
    nxt = with_neighbor(
        starts,
        by=["customer_id"],
        order=LINE_ORDER,
        values=["order_item_id", "order_date"],
        piece=hour_bucket("order_date", "order_id"),
        direction="next",
        prefix="_next_",
    )
    numbered = with_row_number(nxt, ["customer_id"], LINE_ORDER, hour_bucket("order_date", "order_id"), "version")
    return numbered.select(
        "customer_id",
        F.col("version").cast("int").alias("version"),
        *ADDRESS,
        F.col("order_date").alias("valid_from"),
        F.col("_next_order_date").alias("valid_to"),
        F.when(F.col("_next_order_item_id").isNull(), 1).otherwise(0).alias("is_current"),
    )


def order_rollup(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Order lines rolled up to orders: customer, order time, lines, exact sales and profit, late lines."""
    d = prepare(
        lines, ["order_id", "customer_id", "order_date", "sales", "order_profit_per_order", "late_delivery_risk"], deduplicate
    ).where(F.col("order_id").isNotNull())
    per = d.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.count("*").alias("line_count"),
        money_double(F.sum("sales")).alias("total_sales"),
        money_double(F.sum("order_profit_per_order")).alias("total_profit"),
        late_count("late_lines"),
    )
    return per.withColumn("any_late", F.when(F.col("late_lines") > 0, 1).otherwise(0))


def customer_rfm_scores(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5 against all customers.

    ``recency_days`` counts calendar days from the customer's last order to
    the latest order in the data; ``frequency`` counts distinct orders;
    ``monetary`` sums sales.  A score is ``1 + floor(5 * k / N)`` with ``k``
    the customers that are strictly worse (smaller monetary or frequency,
    larger recency) and ``N`` all customers, so equal values score equally.
    Ranks are computed without a single-partition window
    (:func:`cargolens.operators.ranking.with_count_below`).
    """
    d = prepare(lines, ["customer_id", "order_date", "order_id", "sales"], deduplicate).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    # Fetched once: a scalar subquery would be evaluated again at every use.
    latest = at_micros(d.agg(F.max(micros_since_epoch("order_date"))).first()[0])
    per = d.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(money_double(F.sum("sales")), F.lit(0.0)).alias("monetary"),
    )
    per = per.select("customer_id", day_gap("_last", latest).alias("recency_days"), "frequency", "monetary")
    # Stored once: the three rank passes and the final joins all read it.
    shared_dir(per.sparkSession)
    per = per.checkpoint()
    n = per.count()
    per = with_count_below(per, "monetary", "_m_below")
    per = with_count_below(per, "frequency", "_f_below")
    per = with_count_below(per, "recency_days", "_r_below", descending=True)

    def score(below: str):
        return (int_div(F.col(below) * 5, F.lit(n)) + 1).cast("int")

    return per.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_below").alias("r_score"),
        score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"),
    )


def customer_risk_profile(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One wide row per customer: lines, profit, late percentage, buyer type, cohort month, days to second line."""
    d = prepare(
        lines,
        ["customer_id", "order_date", "order_id", "order_profit_per_order", "late_delivery_risk"],
        deduplicate,
    ).where(F.col("customer_id").isNotNull())
    n = F.count("order_id")
    per = d.groupBy("customer_id").agg(
        F.count("*").alias("lines"),
        F.sum("order_profit_per_order").alias("_profit"),
        F.count_if(is_late()).alias("_late"),
        n.alias("_with_order"),
        F.min("order_date").alias("_first_date"),
    )
    w = Window.partitionBy("customer_id").orderBy(*[F.col(c).asc_nulls_first() for c in LINE_ORDER])
    firsts = d.select("customer_id", *LINE_ORDER).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pair = firsts.groupBy("customer_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("order_date"))).alias("_d1"),
        F.max(F.when(F.col("_rn") == 2, F.col("order_date"))).alias("_d2"),
    )
    k = F.col("_with_order")
    return per.join(pair, "customer_id").select(
        "customer_id",
        "lines",
        money_double("_profit").alias("total_profit"),
        r2_ratio(F.col("_late") * 100, "lines").alias("late_percent"),
        F.when(k == 1, "One_Time Buyer").when(k.between(2, 4), "Occasional Buyer").otherwise("Frequent Buyer").alias(
            "buyer_type"
        ),
        month_start("_first_date").alias("cohort_month"),
        day_gap("_d1", "_d2").alias("days_to_second_purchase"),
    )


def customer_identity_clusters(lines: DataFrame) -> DataFrame:
    """Group customer ids that belong to one person.

    Two ids are linked when any of their lines share an e-mail (without white
    space around it, case folded) or share street and zipcode exactly (both present);
    clusters are the connected groups under these links.  ``cluster_id`` is
    the smallest id of the cluster.  Copies of a line add no new link, so
    they need no separate removal.

    Every customer is linked to the smallest id with the same e-mail or address, never to
    all others, so a value that very many customers share adds one link each.
    """
    d = lines.select("customer_id", "customer_email", "customer_street", "customer_zipcode").where("customer_id is not null")
    spelled = d.select("customer_id", F.col("customer_email").alias("spelling")).where("spelling is not null").distinct()
    by_email = spelled.select("customer_id", F.array(folded("spelling")).alias("shared"))
    by_address = d.where("customer_street is not null and customer_zipcode is not null").select(
        "customer_id", F.array("customer_street", "customer_zipcode").alias("shared")
    )
    shared = by_email.unionByName(by_address).distinct()
    smallest = shared.groupBy("shared").agg(F.min("customer_id").alias("b"))
    links = shared.join(smallest, "shared").select(F.col("customer_id").alias("a"), "b")
    roots = components(links).withColumnRenamed("node", "customer_id")
    ids = d.select("customer_id").distinct()
    clusters = ids.join(roots, "customer_id", "left").select("customer_id", F.coalesce("root", "customer_id").alias("cluster_id"))
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


_ORDER = "ORDER BY order_date NULLS FIRST, order_id, order_item_id"

CUSTOMER_DIMENSION_SQL = f"""
WITH {LINES_CTE},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC,
                                   order_item_id DESC) AS q,
             MIN(order_date) OVER (PARTITION BY customer_id) AS first_order,
             MAX(order_date) OVER (PARTITION BY customer_id) AS last_order,
             COUNT(*) OVER (PARTITION BY customer_id) AS line_count
      FROM lines WHERE customer_id IS NOT NULL)
SELECT customer_id, customer_segment, customer_fname, customer_lname, customer_email, customer_city, customer_state,
       customer_country, customer_street, customer_zipcode, first_order, last_order, line_count::BIGINT AS line_count
FROM r WHERE q = 1
"""

ORDER_ROLLUP_SQL = f"""
WITH {LINES_CTE}
SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_date) AS order_date, COUNT(*)::BIGINT AS line_count,
       SUM(sales)::DOUBLE AS total_sales, SUM(order_profit_per_order)::DOUBLE AS total_profit,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1)::BIGINT AS late_lines,
       (CASE WHEN COUNT(*) FILTER (WHERE late_delivery_risk = 1) > 0 THEN 1 ELSE 0 END)::INTEGER AS any_late
FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
ref AS (SELECT MAX(order_date)::DATE AS d FROM l),
c AS (SELECT customer_id, date_diff('day', MAX(order_date)::DATE, (SELECT d FROM ref))::INTEGER AS recency_days,
             COUNT(DISTINCT order_id)::BIGINT AS frequency, COALESCE(SUM(sales)::DOUBLE, 0.0) AS monetary
      FROM l GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM c)
SELECT a.customer_id, a.recency_days, a.frequency, a.monetary,
       (1 + floor(5 * (SELECT COUNT(*) FROM c b WHERE b.recency_days > a.recency_days) / (SELECT n FROM n)))::INTEGER
         AS r_score,
       (1 + floor(5 * (SELECT COUNT(*) FROM c b WHERE b.frequency < a.frequency) / (SELECT n FROM n)))::INTEGER
         AS f_score,
       (1 + floor(5 * (SELECT COUNT(*) FROM c b WHERE b.monetary < a.monetary) / (SELECT n FROM n)))::INTEGER
         AS m_score
FROM c a
"""

CUSTOMER_RISK_PROFILE_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT * FROM lines WHERE customer_id IS NOT NULL),
r AS (SELECT customer_id, order_date, ROW_NUMBER() OVER (PARTITION BY customer_id {_ORDER}) AS rn FROM l),
p AS (SELECT customer_id, MAX(CASE WHEN rn = 1 THEN order_date END) AS d1, MAX(CASE WHEN rn = 2 THEN order_date END) AS d2
      FROM r GROUP BY customer_id)
SELECT l.customer_id, COUNT(*)::BIGINT AS lines, SUM(order_profit_per_order)::DOUBLE AS total_profit,
       {sql_r2("100 * COUNT(*) FILTER (WHERE late_delivery_risk = 1)", "COUNT(*)")} AS late_percent,
       CASE WHEN COUNT(order_id) = 1 THEN 'One_Time Buyer' WHEN COUNT(order_id) BETWEEN 2 AND 4 THEN 'Occasional Buyer'
            ELSE 'Frequent Buyer' END AS buyer_type,
       date_trunc('month', MIN(order_date))::DATE AS cohort_month,
       date_diff('day', ANY_VALUE(p.d1)::DATE, ANY_VALUE(p.d2)::DATE)::INTEGER AS days_to_second_purchase
FROM l JOIN p ON l.customer_id = p.customer_id GROUP BY l.customer_id
"""

CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT *, LAG(order_item_id) OVER w AS p_id,
             LAG(customer_street) OVER w AS p1, LAG(customer_city) OVER w AS p2, LAG(customer_state) OVER w AS p3,
             LAG(customer_country) OVER w AS p4, LAG(customer_zipcode) OVER w AS p5
      FROM l WINDOW w AS (PARTITION BY customer_id {_ORDER})),
c AS (SELECT * FROM s WHERE p_id IS NULL OR customer_street IS DISTINCT FROM p1 OR customer_city IS DISTINCT FROM p2
        OR customer_state IS DISTINCT FROM p3 OR customer_country IS DISTINCT FROM p4
        OR customer_zipcode IS DISTINCT FROM p5)
SELECT customer_id, (ROW_NUMBER() OVER w)::INTEGER AS version, customer_street, customer_city, customer_state,
       customer_country, customer_zipcode, order_date AS valid_from, LEAD(order_date) OVER w AS valid_to,
       (CASE WHEN LEAD(order_item_id) OVER w IS NULL THEN 1 ELSE 0 END)::INTEGER AS is_current
FROM c WINDOW w AS (PARTITION BY customer_id {_ORDER})
"""
