"""Fourteen hand-made order lines with hand-computed results.

The lines are made up for this test.  They cover what generated data does
not: times of day around midnight, NULL flags and profits, one-time buyers,
ties at the half cent, and the reports' own thresholds.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cargolens.plans import cohorts, delivery, profit, shifts
from cargolens.sources.schema import ORDER_LINE_FIELDS, ORDER_LINE_SCHEMA

# Invented lines: order_item_id, order_id, customer_id, segment, order time, region, country, category,
# product, mode, real days, scheduled days, status, late flag, sales, profit (empty = NULL).
FIXTURE = """
1,100,1,Consumer,2015-12-15 10:00:00,West,Avalon,Tools,anvil,Standard Class,2,4,Early,0,100.00,10.00
2,101,1,Consumer,2016-01-31 23:00:00,West,Avalon,Tools,anvil,First Class,2,1,Late,1,300.00,-20.00
3,101,1,Consumer,2016-01-31 23:00:00,West,Avalon,Toys,kite,First Class,2,1,Late,1,300.01,-5.00
4,102,1,Consumer,2016-02-01 01:00:00,West,Avalon,Toys,kite,Standard Class,3,4,Early,0,400.00,0.00
5,103,1,Consumer,2016-03-02 09:00:00,West,Avalon,Tools,anvil,Standard Class,5,4,Canceled,0,50.00,7.00
6,104,1,Consumer,2016-04-02 09:00:00,West,Avalon,Tools,anvil,First Class,1,1,On time,0,80.00,8.00
7,200,2,Corporate,2016-01-10 08:00:00,East,Borea,Tools,anvil,Standard Class,2,4,Early,0,120.00,3.00
8,200,2,Corporate,2016-01-10 08:00:00,East,Borea,Toys,kite,Standard Class,2,4,Early,0,60.00,2.00
9,201,2,Corporate,2016-01-10 18:00:00,East,Borea,Toys,kite,First Class,2,1,Late,1,500.00,-30.00
10,202,2,Corporate,2016-04-20 12:00:00,East,Borea,Tools,anvil,First Class,2,1,Late,1,90.00,9.00
11,202,2,Corporate,2016-04-20 12:00:00,East,Borea,Toys,kite,First Class,2,1,Late,1,70.00,6.00
12,300,3,Consumer,2016-01-20 12:00:00,East,Borea,Toys,yoyo,Same Day,,0,,,20.00,
13,400,4,Home Office,2015-12-01 09:00:00,West,Avalon,Tools,anvil,Second Class,2,2,On time,0,10.00,1.00
14,400,4,Home Office,2015-12-01 09:00:00,West,Avalon,Toys,kite,Second Class,2,2,On time,0,10.00,1.01
"""

FIELDS = [
    "order_item_id", "order_id", "customer_id", "customer_segment", "order_date", "order_region", "order_country",
    "category_name", "product_name", "shipping_mode", "days_for_shipping_real", "days_for_shipment_scheduled",
    "delivery_status", "late_delivery_risk", "sales", "order_profit_per_order",
]


def _value(name: str, text: str):
    if text == "":
        return None
    kind = dict(ORDER_LINE_FIELDS)[name].typeName()
    if kind in ("long", "integer"):
        return int(text)
    if kind == "decimal":
        return decimal.Decimal(text)
    if kind == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    return text


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for line in FIXTURE.strip().splitlines():
        given = dict(zip(FIELDS, line.split(",")))
        rows.append(tuple(_value(c, given[c]) if c in given else None for c, _ in ORDER_LINE_FIELDS))
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)


def _by(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_late_rate_by_country(lines):
    out = delivery.late_rate_by_country(lines).collect()
    assert [(r.order_country, r.total_orders, r.late_deliveries, r.late_deliveries_ratio) for r in out] == [
        ("Borea", 6, 3, 50.0),
        ("Avalon", 8, 2, 25.0),
    ]


def test_shipping_delay_by_mode_truncates(lines):
    got = _by(delivery.shipping_delay_by_mode(lines), ["shipping_mode"])
    assert tuple(got["Standard Class"][1:]) == (-1, 2, 4)
    assert tuple(got["First Class"][1:]) == (0, 1, 1)
    assert tuple(got["Same Day"][1:]) == (None, None, 0)


def test_late_profit_impact_keeps_null_group(lines):
    got = _by(delivery.late_profit_impact(lines), ["late_delivery_risk"])
    assert tuple(got[0][1:]) == (8, 32.01, 4.0)
    assert tuple(got[1][1:]) == (5, -40.0, -8.0)
    assert tuple(got[None][1:]) == (1, None, None)


def test_risk_score_weights(lines):
    got = _by(delivery.risk_score(lines), ["order_region", "category_name"])
    assert tuple(got[("East", "Toys")][2:]) == (2, 0.5, 0.25, 0.4)


def test_rolling_late_rate_counts_rows_not_months(lines):
    got = _by(delivery.rolling_late_rate_by_region(lines), ["order_month", "order_region"])
    assert got[("2016-01", "East")].late_delivery_rate == pytest.approx(1 / 3)
    assert got[("2016-01", "East")].rolling_3_month_avg == pytest.approx(1 / 3)
    assert got[("2016-04", "East")].late_delivery_rate == 1.0
    assert got[("2016-04", "East")].rolling_3_month_avg == pytest.approx(2 / 3)


def test_shipping_delay_flags_ignore_stored_flag(lines):
    got = delivery.shipping_delay_flags(lines)
    assert got.where("is_late = 1").count() == 6
    assert got.where("order_id = 103").first().is_late == 1
    assert got.where("order_id = 300").first().is_late == 0


def test_cohort_profit_risk_labels_and_range(lines):
    out = cohorts.cohort_profit_risk(lines).collect()
    assert {r.cohort_month for r in out} == {dt.date(2016, 1, 1)}
    assert [r.retention_rate for r in out] == ["100 %", "33.33 %", "33.33 %", "66.67 %"]


def test_cohort_retention_does_not_fill_months(lines):
    got = _by(cohorts.cohort_retention(lines), ["cohort_month", "cohort_index"])
    dec = [k[1] for k in got if k[0] == dt.date(2015, 12, 1)]
    jan = [k[1] for k in got if k[0] == dt.date(2016, 1, 1)]
    assert sorted(dec) == [0, 1, 2, 3, 4] and sorted(jan) == [0, 3]
    assert all(r.cohort_size == 2 for r in got.values())
    assert all(r.retention_rate == 50.0 for k, r in got.items() if k[1] > 0)


def test_high_sales_losses_strict(lines):
    assert sorted(r.order_item_id for r in profit.high_sales_losses(lines).collect()) == [3, 9]


def test_profit_change_sequence(lines):
    got = profit.profit_change(lines).where("customer_id = 1").orderBy("order_item_id").collect()
    assert [r.profit_diff for r in got] == [-30.0, 15.0, 5.0, 7.0, 1.0, None]


def test_customer_profitability_threshold_and_label(lines):
    out = profit.customer_profitability(lines).collect()
    assert [tuple(r) for r in out] == [(1, 6, 0.0, 0.0, 2, 33.33, "Loss")]


def test_rolling_monthly_sales_tie(lines):
    got = _by(profit.rolling_monthly_sales(lines), ["order_month"])
    assert tuple(got["2015-12"][1:]) == (120.0, 120.0, 120.0)
    assert tuple(got["2016-01"][1:]) == (1300.01, 710.01, 1420.01)


def test_rolling_segment_profit_tie(lines):
    got = _by(profit.rolling_segment_profit(lines), ["customer_segment", "order_month"])
    assert got[("Home Office", dt.date(2015, 12, 1))].rolling_avg_3_month == 1.01


def test_cohort_keeps_lines_after_range(spark, lines):
    later = lines.where("order_item_id = 6").withColumn("order_item_id", F.lit(99).cast("long")).withColumn(
        "order_date", F.lit(dt.datetime(2020, 5, 1, 12)).cast("timestamp_ntz")
    )
    out = cohorts.cohort_profit_risk(lines.unionByName(later)).collect()
    assert any(r.order_month == dt.date(2020, 5, 1) for r in out)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_cohort_monthly_summary(lines):
    assert _rows(cohorts.cohort_monthly_summary(lines)) == [
        ("2016-01-01", "2016-01-01", "0", "3", "-50.0", "0.5", "100%"),
        ("2016-02-01", "2016-01-01", "1", "1", "0.0", "0.0", "33.33%"),
        ("2016-03-01", "2016-01-01", "2", "1", "7.0", "0.0", "33.33%"),
        ("2016-04-01", "2016-01-01", "3", "2", "23.0", "0.67", "66.67%"),
    ]


def test_cohort_lifetime_profit_adds_up(lines):
    out = cohorts.cohort_lifetime_profit(lines).collect()
    found = {(str(r.cohort_month), r.cohort_index): (r.cohort_size, r.month_profit, round(r.cum_profit, 2)) for r in out}
    assert found == {
        ("2015-12-01", 0): (2, 12.01, 12.01),
        ("2015-12-01", 1): (2, -25.0, -12.99),
        ("2015-12-01", 2): (2, 0.0, -12.99),
        ("2015-12-01", 3): (2, 7.0, -5.99),
        ("2015-12-01", 4): (2, 8.0, 2.01),
        ("2016-01-01", 0): (2, -25.0, -25.0),
        ("2016-01-01", 3): (2, 15.0, -10.0),
    }


def _in_order(df):
    return [tuple(r) for r in df.collect()]


def test_delivery_status_by_region_counts_unknown_status(lines):
    assert set(_in_order(delivery.delivery_status_by_region(lines))) == {
        ("East", None, 1), ("East", "Early", 2), ("East", "Late", 3),
        ("West", "Early", 2), ("West", "Late", 2), ("West", "Canceled", 1), ("West", "On time", 3),
    }


def test_late_lines_by_calendar_month_and_by_month(lines):
    assert _in_order(delivery.late_by_calendar_month(lines)) == [(1, 6, 3), (2, 1, 0), (3, 1, 0), (4, 3, 2), (12, 3, 0)]
    assert _in_order(delivery.monthly_late_trend(lines)) == [
        ("2015-12", 3, 0, 0.0), ("2016-01", 6, 3, 0.5), ("2016-02", 1, 0, 0.0), ("2016-03", 1, 0, 0.0), ("2016-04", 3, 2, 0.67),
    ]


def test_shipping_efficiency_by_segment(lines):
    assert _in_order(delivery.shipping_efficiency_by_segment(lines)) == [
        ("Consumer", "Standard Class", 3, 3, 17.0),
        ("Corporate", "Standard Class", 2, 2, 5.0),
        ("Home Office", "Second Class", 2, 2, 2.01),
        ("Corporate", "First Class", 3, 2, -15.0),
        ("Consumer", "First Class", 3, 1, -17.0),
        ("Consumer", "Same Day", 1, None, None),
    ]


def test_late_share_by_region_and_segment_and_overall(lines):
    assert _in_order(delivery.late_rate_by_region_segment(lines)) == [
        ("East", "Corporate", 5, 3, 60.0), ("East", "Consumer", 1, 0, 0.0),
        ("West", "Consumer", 6, 2, 33.33), ("West", "Home Office", 2, 0, 0.0),
    ]
    assert delivery.overall_late_rate(lines).first()[0] == pytest.approx(500 / 14)


def test_segment_profit_risk(lines):
    assert _in_order(profit.segment_profit_risk(lines)) == [
        ("Home Office", 1, 2, 2.01, 0.0), ("Consumer", 2, 7, 0.0, 28.57), ("Corporate", 1, 5, -10.0, 60.0),
    ]


def test_product_lifecycle(lines):
    assert [(r.product_name, r.category_name, r.lifecycle_days) for r in profit.product_lifecycle(lines).collect()] == [
        ("anvil", "Tools", 141), ("yoyo", "Toys", 0), ("kite", "Toys", 141),
    ]


def test_effects_add_up_to_the_change_of_the_late_share(lines):
    got = shifts.late_rate_drivers(lines).collect()
    assert {r.year for r in got} == {2016}
    assert sum(r.mix_effect + r.rate_effect for r in got) == pytest.approx(5 / 11 - 0 / 3)
