"""Refreshing every table the delivery-risk report reads.

Copies of lines are removed once into a stored table, and the analyses run on it
with ``deduplicate=False`` (no copy removal of their own, and a short lineage).
Reports that list every exported row read the export itself.  So each table equals
what its analysis gives on the export.  Each is written as a new snapshot.

The report tables are small aggregates of the same lines, so their
jobs are submitted from a few driver threads at once: Spark runs them side
by side and the cluster is not left idle between one short job and the next.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cargolens.operators.dedup import distinct_lines
from cargolens.plans import cohorts, customers, delivery, markets, preview, profit, quality, repeat
from cargolens.sources.schema import ORDER_LINE_SCHEMA
from cargolens.sources.tables import publish, read_current

REPORT_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "late_rate_by_country": lambda c: delivery.late_rate_by_country(c, deduplicate=False),
    "shipping_delay_by_mode": lambda c: delivery.shipping_delay_by_mode(c, deduplicate=False),
    "late_profit_impact": lambda c: delivery.late_profit_impact(c, deduplicate=False),
    "delivery_status_by_region": lambda c: delivery.delivery_status_by_region(c, deduplicate=False),
    "late_by_calendar_month": lambda c: delivery.late_by_calendar_month(c, deduplicate=False),
    "shipping_efficiency_by_segment": lambda c: delivery.shipping_efficiency_by_segment(c, deduplicate=False),
    "risk_score": lambda c: delivery.risk_score(c, deduplicate=False),
    "monthly_late_trend": lambda c: delivery.monthly_late_trend(c, deduplicate=False),
    "rolling_late_rate_by_region": lambda c: delivery.rolling_late_rate_by_region(c, deduplicate=False),
    "late_rate_by_region_segment": lambda c: delivery.late_rate_by_region_segment(c, deduplicate=False),
    "overall_late_rate": lambda c: delivery.overall_late_rate(c, deduplicate=False),
    "cohort_profit_risk": lambda c: cohorts.cohort_profit_risk(c, deduplicate=False),
    "cohort_monthly_summary": lambda c: cohorts.cohort_monthly_summary(c, deduplicate=False),
    "cohort_retention": cohorts.cohort_retention,
    "cohort_lifetime_profit": lambda c: cohorts.cohort_lifetime_profit(c, deduplicate=False),
    "segment_profit_risk": lambda c: profit.segment_profit_risk(c, deduplicate=False),
    "profit_change": lambda c: profit.profit_change(c, deduplicate=False),
    "product_lifecycle": profit.product_lifecycle,
    "customer_profitability": lambda c: profit.customer_profitability(c, deduplicate=False),
    "rolling_monthly_sales": lambda c: profit.rolling_monthly_sales(c, deduplicate=False),
    "rolling_segment_profit": lambda c: profit.rolling_segment_profit(c, deduplicate=False),
    "purchase_gaps": lambda c: repeat.purchase_gaps(c, deduplicate=False),
    "purchase_gap_stats": lambda c: repeat.purchase_gap_stats(c, deduplicate=False),
    "buyer_types": lambda c: repeat.buyer_types(c, deduplicate=False),
    "monthly_repeat_rate": repeat.monthly_repeat_rate,
    "time_to_second_purchase": repeat.time_to_second_purchase,
    "repeat_within_days": repeat.repeat_within_days,
    "rolling_repeat_rate": repeat.rolling_repeat_rate,
    "monthly_repeat_rate_by_segment": repeat.monthly_repeat_rate_by_segment,
    "region_category_scorecard": lambda c: markets.region_category_scorecard(c, deduplicate=False),
    "market_month_kpis": lambda c: markets.market_month_kpis(c, deduplicate=False),
    "customer_dimension": customers.customer_dimension,
    "order_rollup": lambda c: customers.order_rollup(c, deduplicate=False),
    "late_flag_consistency": lambda c: quality.late_flag_consistency(c, deduplicate=False),
}

ROW_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "shipping_delay_flags": delivery.shipping_delay_flags,
    "high_sales_losses": profit.high_sales_losses,
    "preview_rows": preview.preview_rows,
}

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def refresh_dashboard(spark: SparkSession, raw_lines: DataFrame, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Remove the export's copies once, write every report table under ``out_dir``, and return (table_name, path, rows).

    Each table is written as a new snapshot (see
    :mod:`cargolens.sources.tables`), so a refresh that fails half-way
    leaves the previous tables readable.  Up to ``parallel_jobs`` tables are
    written at the same time.
    """
    publish(distinct_lines(raw_lines), f"{out_dir}/order_lines_once")
    once = read_current(spark, f"{out_dir}/order_lines_once", ORDER_LINE_SCHEMA)
    reports = [(name, build, once) for name, build in REPORT_TABLES.items()]
    reports += [(name, build, raw_lines) for name, build in ROW_TABLES.items()]

    def write(report: tuple[str, Callable[[DataFrame], DataFrame], DataFrame]) -> tuple[str, str, int]:
        name, build, lines = report
        path = publish(build(lines), f"{out_dir}/{name}")
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(write, reports))
    return spark.createDataFrame(written, _SUMMARY_SCHEMA)
