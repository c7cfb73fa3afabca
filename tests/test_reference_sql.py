"""Every analysis against its DuckDB reference query, on the small table sets.

The reference queries are written independently of the DataFrame code
(plain joins, correlated subqueries and distinct counts instead of windows
and pieces), so agreement checks the rewrites, not just the arithmetic.
"""

from __future__ import annotations

import pytest

from cargolens import jobs
from cargolens.plans import assortment, cohorts, curation, customers, delivery, markets, profit, quality, shifts, shipments, star, timeline, transit

from helpers import assert_same

CASES = [
    (jobs.late_rate_by_country, delivery.LATE_RATE_BY_COUNTRY_SQL),
    (jobs.shipping_delay_by_mode, delivery.SHIPPING_DELAY_BY_MODE_SQL),
    (jobs.late_profit_impact, delivery.LATE_PROFIT_IMPACT_SQL),
    (jobs.delivery_status_by_region, delivery.DELIVERY_STATUS_BY_REGION_SQL),
    (jobs.late_by_calendar_month, delivery.LATE_BY_CALENDAR_MONTH_SQL),
    (jobs.shipping_efficiency_by_segment, delivery.SHIPPING_EFFICIENCY_BY_SEGMENT_SQL),
    (jobs.risk_score, delivery.RISK_SCORE_SQL),
    (jobs.monthly_late_trend, delivery.MONTHLY_LATE_TREND_SQL),
    (jobs.rolling_late_rate_by_region, delivery.ROLLING_LATE_RATE_BY_REGION_SQL),
    (jobs.shipping_delay_flags, delivery.SHIPPING_DELAY_FLAGS_SQL),
    (jobs.late_rate_by_region_segment, delivery.LATE_RATE_BY_REGION_SEGMENT_SQL),
    (jobs.overall_late_rate, delivery.OVERALL_LATE_RATE_SQL),
    (jobs.high_sales_losses, profit.HIGH_SALES_LOSSES_SQL),
    (jobs.segment_profit_risk, profit.SEGMENT_PROFIT_RISK_SQL),
    (jobs.profit_change, profit.PROFIT_CHANGE_SQL),
    (jobs.product_lifecycle, profit.PRODUCT_LIFECYCLE_SQL),
    (jobs.customer_profitability, profit.CUSTOMER_PROFITABILITY_SQL),
    (jobs.rolling_monthly_sales, profit.ROLLING_MONTHLY_SALES_SQL),
    (jobs.rolling_segment_profit, profit.ROLLING_SEGMENT_PROFIT_SQL),
    (jobs.fraud_cancel_share_by_region, markets.FRAUD_CANCEL_SHARE_BY_REGION_SQL),
    (jobs.shipping_mode_mix_by_market, markets.SHIPPING_MODE_MIX_BY_MARKET_SQL),
    (jobs.region_category_scorecard, markets.REGION_CATEGORY_SCORECARD_SQL),
    (jobs.product_profitability, markets.PRODUCT_PROFITABILITY_SQL),
    (jobs.department_monthly_profit, markets.DEPARTMENT_MONTHLY_PROFIT_SQL),
    (jobs.top_loss_products_per_category, markets.TOP_LOSS_PRODUCTS_PER_CATEGORY_SQL),
    (jobs.market_month_kpis, markets.MARKET_MONTH_KPIS_SQL),
    (jobs.delivery_status_pivot, markets.DELIVERY_STATUS_PIVOT_SQL),
    (jobs.shipping_delay_histogram, markets.SHIPPING_DELAY_HISTOGRAM_SQL),
    (jobs.customer_dimension, customers.CUSTOMER_DIMENSION_SQL),
    (jobs.customer_address_history, customers.CUSTOMER_ADDRESS_HISTORY_SQL),
    (jobs.order_rollup, customers.ORDER_ROLLUP_SQL),
    (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (jobs.customer_risk_profile, customers.CUSTOMER_RISK_PROFILE_SQL),
    (jobs.late_flag_consistency, quality.LATE_FLAG_CONSISTENCY_SQL),
    (jobs.region_conformance, quality.REGION_CONFORMANCE_SQL),
    (jobs.shipment_latest_status, shipments.SHIPMENT_LATEST_STATUS_SQL),
    (jobs.carrier_transit_times, shipments.CARRIER_TRANSIT_TIMES_SQL),
    (jobs.delivery_event_check, shipments.DELIVERY_EVENT_CHECK_SQL),
    (jobs.carrier_event_gap_alerts, shipments.CARRIER_EVENT_GAP_ALERTS_SQL),
    (jobs.order_tracking_funnel, shipments.ORDER_TRACKING_FUNNEL_SQL),
    (jobs.ingest_order_lines, curation.INGEST_ORDER_LINES_SQL),
    (jobs.upsert_line_changes, curation.UPSERT_LINE_CHANGES_SQL),
    (jobs.lines_as_of, curation.LINES_AS_OF_SQL),
    (jobs.report_star_schema, star.LINE_FACTS_SQL),
    (jobs.restated_monthly_figures, curation.RESTATED_MONTHLY_FIGURES_SQL),
    (jobs.customer_lifetime_value_by_cohort_segment, cohorts.CUSTOMER_LIFETIME_VALUE_SQL),
    (jobs.products_bought_together, assortment.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.product_stock_classes, assortment.PRODUCT_STOCK_CLASSES_SQL),
    (jobs.delivery_time_survival, transit.DELIVERY_TIME_SURVIVAL_SQL),
    (jobs.peak_orders_in_transit, transit.PEAK_ORDERS_IN_TRANSIT_SQL),
    (jobs.sales_cube, markets.SALES_CUBE_SQL),
    (jobs.late_rate_drivers, shifts.LATE_RATE_DRIVERS_SQL),
    (jobs.order_timeline, timeline.ORDER_TIMELINE_SQL),
]

ORDERS = {
    jobs.late_rate_by_country: "-late_deliveries_ratio",
    jobs.delivery_status_by_region: "order_region",
    jobs.late_by_calendar_month: "ord_month",
    jobs.shipping_efficiency_by_segment: "-total_profit",
    jobs.risk_score: "order_region -supply_risk_score",
    jobs.monthly_late_trend: "month",
    jobs.late_rate_by_region_segment: "order_region -late_delivery_orders",
    jobs.segment_profit_risk: "-total_profit",
    jobs.profit_change: "customer_id",
    jobs.product_lifecycle: "category_name lifecycle_days",
    jobs.customer_profitability: "-late_delivery_rate_percent -total_orders profit_per_order",
    jobs.rolling_monthly_sales: "order_month",
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, job, sql, tables):
    from conftest import data_root

    source = f"{data_root()}/{tables}"
    assert_same(job(spark, source), sql, source, ORDERS.get(job, ""))
