"""Exact rounding, integer means and percentage labels."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from cargolens.functions.dates import day_gap, month_gap
from cargolens.functions.rounding import int_mean, percent_label, r2_ratio


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_ties_round_away_from_zero(spark):
    assert _one(spark, r2_ratio(F.lit(57), F.lit(200))) == 0.29
    assert _one(spark, r2_ratio(F.lit(-57), F.lit(200))) == -0.29
    assert _one(spark, r2_ratio(F.lit(1), F.lit(3))) == 0.33
    assert _one(spark, r2_ratio(F.lit(2), F.lit(3))) == 0.67
    assert _one(spark, r2_ratio(F.lit(5), F.lit(-200))) == -0.03


def test_zero_is_never_negative_and_zero_divisor_is_null(spark):
    v = _one(spark, r2_ratio(F.lit(-1), F.lit(1000)))
    assert v == 0.0 and str(v) == "0.0"
    assert _one(spark, r2_ratio(F.lit(1), F.lit(0))) is None


def test_money_ratio_from_cents(spark):
    # 7100.05 / 10 lines = 710.005 -> 710.01
    assert _one(spark, r2_ratio(F.lit(710005), F.lit(1000))) == 710.01


def test_integer_mean_truncates_toward_zero(spark):
    assert _one(spark, int_mean(F.lit(-3), F.lit(2))) == -1
    assert _one(spark, int_mean(F.lit(7), F.lit(2))) == 3
    assert _one(spark, int_mean(F.lit(7), F.lit(0))) is None


def test_percent_labels_drop_trailing_zeros(spark):
    assert _one(spark, percent_label(F.lit(10000), " %")) == "100 %"
    assert _one(spark, percent_label(F.lit(1250), "%")) == "12.5%"
    assert _one(spark, percent_label(F.lit(3333), " %")) == "33.33 %"
    assert _one(spark, percent_label(F.lit(5), "%")) == "0.05%"
    assert _one(spark, percent_label(F.lit(0), "%")) == "0%"


def test_calendar_distances_count_boundaries(spark):
    row = (
        spark.createDataFrame([("2016-01-31 23:00:00", "2016-02-01 01:00:00")], "a string, b string")
        .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        .select(day_gap("a", "b").alias("d"), month_gap("a", "b").alias("m"))
        .first()
    )
    assert (row.d, row.m) == (1, 1)


def test_decimal_inputs(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.005"),)], "x decimal(18,3)")
    assert df.select(r2_ratio(F.col("x") * 1000, F.lit(1000)).alias("v")).first().v == 1.01
