"""How the late share shifts: lasting changes told apart from chance ups and downs, and what drives each year's change."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.plans._common import late_count, prepare
from cargolens.plans._sql import LINES_CTE

# Cost of one more cut, in multiples of the logarithm of the number of days.
CUT_COST = 3.0

# Ship this module's code to the Python workers with the function itself, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_cuts(orders: np.ndarray, late: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """First days of the stretches into which a series of daily counts is best cut.

    A stretch costs twice the negative log-likelihood of its late orders at a constant
    rate, and every cut ``cut_cost * ln(days)``.  The cheapest way up to each day is found from those up to all
    earlier days, so the result is exact.
    """
    days = len(orders)
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (orders, late))
    cheapest, start = np.zeros(days + 1), np.zeros(days + 1, int)
    penalty = cut_cost * np.log(days)
    cheapest[0] = -penalty
    for end in range(1, days + 1):
        total, hits = n[end] - n[:end], k[end] - k[:end]
        misses = total - hits
        with np.errstate(divide="ignore", invalid="ignore"):
            fit = np.where(hits > 0, hits * np.log(hits / total), 0) + np.where(misses > 0, misses * np.log(misses / total), 0)
        costs = cheapest[:end] + penalty - 2 * fit
        start[end] = costs.argmin()
        cheapest[end] = costs[start[end]]
    cuts, end = [], days
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def _stretches(daily: pd.DataFrame) -> pd.DataFrame:
    daily = daily.sort_values("day", ignore_index=True)
    cuts = best_cuts(daily["orders"].to_numpy(), daily["late"].to_numpy())
    stretch = np.searchsorted(cuts, np.arange(len(daily)), side="right")
    found = daily.groupby(stretch).agg(from_day=("day", "first"), to_day=("day", "last"), orders=("orders", "sum"), late=("late", "sum"))
    found["late_rate"] = found["late"] / found["orders"]
    found["rate_change"] = found["late_rate"].diff()
    found.insert(0, "order_region", daily["order_region"].iloc[0])
    return found.drop(columns="late")


def late_rate_change_points(lines: DataFrame) -> DataFrame:
    """Per region: the stretches of days with a constant late share, and the change from one to the next.

    An order counts once per region, on the day of its earliest line there, and is late if
    any of its lines there is.  Spark reduces the lines to daily counts; what one task cuts into
    stretches is a single region's series, one row per calendar day however many orders there are.
    """
    orders = lines.where(F.col("order_date").isNotNull()).groupBy("order_region", "order_id").agg(
        F.to_date(F.min("order_date")).alias("day"), F.max(F.coalesce(F.col("late_delivery_risk") == 1, F.lit(False)).cast("int")).alias("late")
    )
    daily = orders.groupBy("order_region", "day").agg(F.count("*").alias("orders"), F.sum("late").alias("late"))
    schema = "order_region string, from_day date, to_day date, orders long, late_rate double, rate_change double"
    return daily.groupBy("order_region").applyInPandas(_stretches, schema)


def late_rate_drivers(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per year and group of market and shipping mode: its part in the change of the late share since the year before.

    ``mix_effect`` is due to the group's changed share of all lines, ``rate_effect`` to its own lines being later or
    less late.  All effects of a year add up to the change of the whole late share.  A group without lines in one of the
    years is taken to have been as late then as in the other.  The lines are first counted per year and group; all the rest
    works on that small table.
    """
    d = prepare(lines, ["market", "shipping_mode", "order_date", "late_delivery_risk"], deduplicate)
    group = ["market", "shipping_mode"]
    counts = d.where("order_date is not null").groupBy(F.year("order_date").alias("year"), *group).agg(
        F.count("*").alias("n"), late_count("late")
    )
    none = F.lit(0)
    now = counts.select("year", *group, "n", "late", none.alias("prev_n"), none.alias("prev_late"))
    before = counts.select((F.col("year") + 1).alias("year"), *group, none, none, "n", "late")
    both = now.union(before)
    numbers = ["n", "late", "prev_n", "prev_late"]
    totals = both.groupBy("year").agg(*[F.sum(c).alias(f"all_{c}") for c in numbers])
    pairs = both.groupBy("year", *group).agg(*[F.sum(c).alias(c) for c in numbers]).join(totals.where("all_n > 0 and all_prev_n > 0"), "year")
    rate, past = F.expr("late / nullif(n, 0)"), F.expr("prev_late / nullif(prev_n, 0)")
    shares = pairs.select(
        "year",
        *group,
        (F.col("n") / F.col("all_n")).alias("line_share"),
        (F.col("prev_n") / F.col("all_prev_n")).alias("prev_line_share"),
        F.coalesce(rate, past).alias("late_rate"),
        F.coalesce(past, rate).alias("prev_late_rate"),
        (F.col("all_late") / F.col("all_n") + F.col("all_prev_late") / F.col("all_prev_n")).alias("overall"),
    )
    return shares.withColumns({
        "mix_effect": F.expr("(line_share - prev_line_share) * (late_rate + prev_late_rate - overall) / 2"),
        "rate_effect": F.expr("(late_rate - prev_late_rate) * (line_share + prev_line_share) / 2"),
    }).drop("overall")


LATE_RATE_DRIVERS_SQL = f"""
WITH {LINES_CTE},
d AS (SELECT year(order_date)::INTEGER AS y, market AS m, shipping_mode AS s, coalesce(late_delivery_risk = 1, false)::INTEGER AS late
      FROM lines WHERE order_date IS NOT NULL),
years AS (SELECT y, avg(late) AS r, count(*) AS n FROM d GROUP BY 1),
cells AS (SELECT y, m, s, avg(late) AS r, count(*) AS n FROM d GROUP BY ALL),
wanted AS (SELECT DISTINCT t.y, c.m, c.s, t.r AS t, p.r AS p, t.n AS tn, p.n AS pn
           FROM years t JOIN years p ON p.y = t.y - 1 JOIN cells c ON c.y IN (t.y, p.y)),
v AS (SELECT w.*, coalesce(a.n, 0) / tn AS sa, coalesce(b.n, 0) / pn AS sb, coalesce(a.r, b.r) AS ra, coalesce(b.r, a.r) AS rb
      FROM wanted w
      LEFT JOIN cells a ON a.y = w.y AND a.m IS NOT DISTINCT FROM w.m AND a.s IS NOT DISTINCT FROM w.s
      LEFT JOIN cells b ON b.y = w.y - 1 AND b.m IS NOT DISTINCT FROM w.m AND b.s IS NOT DISTINCT FROM w.s)
SELECT y AS year, m AS market, s AS shipping_mode, sa AS line_share, sb AS prev_line_share, ra AS late_rate, rb AS prev_late_rate,
  (sa - sb) * (ra + rb - t - p) / 2 AS mix_effect, (ra - rb) * (sa + sb) / 2 AS rate_effect
FROM v
"""
