"""Ready-to-run jobs: each takes a Spark session and a source folder and returns a DataFrame.

A *source folder* holds the shop's tables as ``<table>.parquet``
(``order_lines``, ``line_changes``, ``shipment_events``,
``product_catalog``, ``country_regions``).  Jobs that produce a stored
table (curated lines, merged lines, masked copy, profile, address history,
report refresh) write it under a fresh run folder inside the cluster's
shared folder (``spark.checkpoint.dir``) and return the table read back
from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.plans import (
    approx,
    assortment,
    cohorts,
    curation,
    customers,
    delivery,
    learning,
    markets,
    network,
    preview,
    profit,
    quality,
    reach,
    refresh,
    repeat,
    sequences,
    shifts,
    shipments,
    star,
    timeline,
    transit,
)
from cargolens.sources.readers import (
    read_country_regions,
    read_line_changes,
    read_order_lines,
    read_product_catalog,
    read_shipment_events,
)
from cargolens.sources.schema import ORDER_LINE_SCHEMA
from cargolens.sources.tables import exists, new_run_dir, publish, publish_by_key, read_current


def _written(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    table_dir = f"{new_run_dir(spark, job)}/{table}"
    publish(df, table_dir)
    return read_current(spark, table_dir)


# Previews

def preview_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview.preview_columns(read_order_lines(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview.preview_rows(read_order_lines(spark, source_dir))


# Delivery risk

def late_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.late_rate_by_country(read_order_lines(spark, source_dir))


def shipping_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.shipping_delay_by_mode(read_order_lines(spark, source_dir))


def late_profit_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.late_profit_impact(read_order_lines(spark, source_dir))


def delivery_status_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.delivery_status_by_region(read_order_lines(spark, source_dir))


def late_by_calendar_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.late_by_calendar_month(read_order_lines(spark, source_dir))


def shipping_efficiency_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.shipping_efficiency_by_segment(read_order_lines(spark, source_dir))


def risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.risk_score(read_order_lines(spark, source_dir))


def monthly_late_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.monthly_late_trend(read_order_lines(spark, source_dir))


def rolling_late_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.rolling_late_rate_by_region(read_order_lines(spark, source_dir))


def shipping_delay_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.shipping_delay_flags(read_order_lines(spark, source_dir))


def late_rate_by_region_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.late_rate_by_region_segment(read_order_lines(spark, source_dir))


def overall_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.overall_late_rate(read_order_lines(spark, source_dir))


# Cohorts

def cohort_profit_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_profit_risk(read_order_lines(spark, source_dir))


def cohort_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_monthly_summary(read_order_lines(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention(read_order_lines(spark, source_dir))


def cohort_lifetime_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_lifetime_profit(read_order_lines(spark, source_dir))


def customer_lifetime_value_by_cohort_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.customer_lifetime_value(read_order_lines(spark, source_dir))


# Profit, sales and products

def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.products_bought_together(read_order_lines(spark, source_dir))


def product_stock_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.product_stock_classes(read_order_lines(spark, source_dir))


def high_sales_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.high_sales_losses(read_order_lines(spark, source_dir))


def segment_profit_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.segment_profit_risk(read_order_lines(spark, source_dir))


def profit_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.profit_change(read_order_lines(spark, source_dir))


def product_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.product_lifecycle(read_order_lines(spark, source_dir))


def customer_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.customer_profitability(read_order_lines(spark, source_dir))


def rolling_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.rolling_monthly_sales(read_order_lines(spark, source_dir))


def rolling_segment_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.rolling_segment_profit(read_order_lines(spark, source_dir))


# Repeat buying

def purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.purchase_gaps(read_order_lines(spark, source_dir))


def purchase_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.purchase_gap_stats(read_order_lines(spark, source_dir))


def buyer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.buyer_types(read_order_lines(spark, source_dir))


def monthly_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.monthly_repeat_rate(read_order_lines(spark, source_dir))


def time_to_second_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.time_to_second_purchase(read_order_lines(spark, source_dir))


def repeat_within_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.repeat_within_days(read_order_lines(spark, source_dir))


def rolling_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.rolling_repeat_rate(read_order_lines(spark, source_dir))


def monthly_repeat_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat.monthly_repeat_rate_by_segment(read_order_lines(spark, source_dir))


# Regions, markets and products

def fraud_cancel_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.fraud_cancel_share_by_region(read_order_lines(spark, source_dir))


def shipping_mode_mix_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.shipping_mode_mix_by_market(read_order_lines(spark, source_dir))


def region_category_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.region_category_scorecard(read_order_lines(spark, source_dir))


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.product_profitability(read_order_lines(spark, source_dir), read_product_catalog(spark, source_dir))


def department_monthly_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.department_monthly_profit(read_order_lines(spark, source_dir))


def top_loss_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.top_loss_products_per_category(read_order_lines(spark, source_dir))


def market_month_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.market_month_kpis(read_order_lines(spark, source_dir))


def delivery_status_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.delivery_status_pivot(read_order_lines(spark, source_dir))


def shipping_delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.shipping_delay_histogram(read_order_lines(spark, source_dir))


# Customers and orders

def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_dimension(read_order_lines(spark, source_dir))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    history = customers.customer_address_history(read_order_lines(spark, source_dir))
    return _written(spark, history, "customer_address_history", "customer_address_history")


def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.order_rollup(read_order_lines(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(read_order_lines(spark, source_dir))


def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_risk_profile(read_order_lines(spark, source_dir))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_identity_clusters(read_order_lines(spark, source_dir))


# Data quality

def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    profile = quality.data_quality_profile(read_order_lines(spark, source_dir))
    return _written(spark, profile, "data_quality_profile", "order_line_profile")


def late_flag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_flag_consistency(read_order_lines(spark, source_dir))


def region_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.region_conformance(read_order_lines(spark, source_dir), read_country_regions(spark, source_dir))


def text_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.text_key_variants(read_order_lines(spark, source_dir))


def mask_personal_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    masked = quality.mask_personal_columns(read_order_lines(spark, source_dir))
    return _written(spark, masked, "mask_personal_columns", "shareable_order_lines")


# Carrier tracking

def shipment_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipments.shipment_latest_status(read_shipment_events(spark, source_dir))


def carrier_transit_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipments.carrier_transit_times(read_shipment_events(spark, source_dir))


def carrier_event_gap_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipments.carrier_event_gap_alerts(read_shipment_events(spark, source_dir))


def order_tracking_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipments.order_tracking_funnel(read_order_lines(spark, source_dir), read_shipment_events(spark, source_dir))


def delivery_event_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipments.delivery_event_check(read_order_lines(spark, source_dir), read_shipment_events(spark, source_dir))


# Curation and corrections

def ingest_order_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate the export; write the curated table and the quarantine; return the curated table.

    A run with the ``out_dir`` of an earlier one replaces its tables.
    """
    run = out_dir or new_run_dir(spark, "ingest_order_lines")
    curated, quarantine = curation.curate_order_lines(read_order_lines(spark, source_dir))
    publish(curated, f"{run}/curated_order_lines")
    publish(quarantine, f"{run}/quarantine_order_lines")
    return read_current(spark, f"{run}/curated_order_lines", ORDER_LINE_SCHEMA)


def upsert_line_changes(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate, merge the correction feed, write merged lines and the unmatched-change report; return merged lines.

    A run with the ``out_dir`` of an earlier one replaces its tables.
    """
    run = out_dir or new_run_dir(spark, "upsert_line_changes")
    curated, _ = curation.curate_order_lines(read_order_lines(spark, source_dir))
    curated = publish_by_key(curated, f"{run}/curated_order_lines", "order_item_id")
    merged, unmatched = curation.merge_line_changes(curated, read_line_changes(spark, source_dir))
    publish(merged, f"{run}/merged_order_lines")
    publish(unmatched, f"{run}/unmatched_line_changes")
    return read_current(spark, f"{run}/merged_order_lines", ORDER_LINE_SCHEMA)


def lines_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    curated, _ = curation.curate_order_lines(read_order_lines(spark, source_dir))
    return curation.lines_as_of(curated, read_line_changes(spark, source_dir), curation.AS_OF_DEFAULT)


def restated_monthly_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    curated, _ = curation.curate_order_lines(read_order_lines(spark, source_dir))
    return curation.restated_monthly_figures(curated, read_line_changes(spark, source_dir))


# Approximate and sampled

def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_distinct_customers(read_order_lines(spark, source_dir))


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_delay_quantiles(read_order_lines(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(read_order_lines(spark, source_dir))


def sampled_late_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sampled_late_rate_by_region(read_order_lines(spark, source_dir))


# Learned models

def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.late_delivery_classifier(read_order_lines(spark, source_dir))


def fraud_order_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.fraud_order_classifier(read_order_lines(spark, source_dir))


def shipping_days_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.shipping_days_regression(read_order_lines(spark, source_dir))


def customer_segments_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.customer_segments_clustering(read_order_lines(spark, source_dir))


def churn_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.churn_propensity(read_order_lines(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.product_recommendations(read_order_lines(spark, source_dir))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.monthly_sales_forecast(read_order_lines(spark, source_dir))


def buyer_type_steady_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.buyer_type_steady_state(spark, read_order_lines(spark, source_dir))


# Report tables

def report_star_schema(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table and its dimensions, check every key, and return the fact table.

    A run with the ``out_dir`` of an earlier one replaces its tables.
    """
    out = out_dir or new_run_dir(spark, "report_star_schema")
    lines = read_order_lines(spark, source_dir)
    tables = {"fact_lines": star.line_facts(lines), **star.dimensions(lines, read_product_catalog(spark, source_dir))}
    for name, table in tables.items():
        publish(table, f"{out}/{name}")
    stored = {name: read_current(spark, f"{out}/{name}", table.schema) for name, table in tables.items()}
    star.check_keys(stored["fact_lines"], stored)
    return stored["fact_lines"]


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerun the whole report suite and write every table; returns one row per written table."""
    out = new_run_dir(spark, "dashboard_refresh")
    return refresh.refresh_dashboard(spark, read_order_lines(spark, source_dir), out)


# Parcels under way

def delivery_time_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return transit.delivery_time_survival(read_shipment_events(spark, source_dir))


def peak_orders_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    return transit.peak_orders_in_transit(read_shipment_events(spark, source_dir))


def tracking_path_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    return transit.tracking_path_deviations(read_shipment_events(spark, source_dir))


# Shifts and totals

def late_rate_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return shifts.late_rate_change_points(read_order_lines(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.sales_cube(read_order_lines(spark, source_dir))


def late_rate_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return shifts.late_rate_drivers(read_order_lines(spark, source_dir))


# Customers over time

def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.purchase_sequences(read_order_lines(spark, source_dir))


def rolling_distinct_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the daily customer sketches in ``out_dir`` and answer the usual spans from them.

    A run with the ``out_dir`` of an earlier one reads only lines from its last day on.  Pass late
    lines of earlier days to :func:`reach.add_lines`.
    """
    table = f"{out_dir or new_run_dir(spark, 'rolling_distinct_customers')}/daily_customers"
    lines = read_order_lines(spark, source_dir)
    if out_dir and exists(spark, table):
        last = reach.read_sketches(spark, table).agg(F.max("order_day")).first()[0]
        lines = lines if last is None else lines.where(F.col("order_date") >= F.lit(last).cast("timestamp_ntz"))
    reach.add_lines(lines, table)
    return reach.distinct_customers(reach.read_sketches(spark, table))


# Facilities and whole orders

def facility_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.facility_importance(read_shipment_events(spark, source_dir))


def order_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeline.order_timeline(
        read_order_lines(spark, source_dir), read_shipment_events(spark, source_dir), read_line_changes(spark, source_dir)
    )
