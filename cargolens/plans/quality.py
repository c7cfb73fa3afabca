"""Data quality checks on the order-line export, and a shareable masked copy.

* :func:`data_quality_profile` profiles every one of the 53 columns.
* :func:`late_flag_consistency` lists lines whose late flag contradicts
  their delivery status or shipping days.
* :func:`region_conformance` checks ship-to geography against the country
  reference table.
* :func:`text_key_variants` finds spellings of a grouping key that differ
  only in case, surrounding spaces or Unicode form.
* :func:`mask_personal_columns` blanks every personal customer field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.text import canonical
from cargolens.operators.dedup import distinct_lines
from cargolens.plans._common import is_late, prepare
from cargolens.plans._sql import LINES_CTE
from cargolens.sources.schema import ORDER_LINE_COLUMNS, PERSONAL_COLUMNS


def _as_text(df: DataFrame, c: str) -> Column:
    """Column ``c`` as text; ``-0.0`` is written as ``0.0`` so text equality matches value equality."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)
    return col.cast("string")


def data_quality_profile(lines: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, repeated line rows, minimum and maximum as text.

    Counts and extremes come from one aggregation (partial per input
    partition).  Distinct counts need every (column, value) pair: each row
    is unpivoted to (column, text) pairs with ``stack``, and the pairs are
    deduplicated with a partial aggregation before the shuffle.  Text of a
    value is unique per value, so text distinct counts equal value distinct
    counts.  ``repeated_rows`` is rows minus distinct ``order_item_id``, taken
    from the same counts by a window over the profile's few rows.
    """
    columns = [c for c in ORDER_LINE_COLUMNS if c in lines.columns]
    stats = lines.agg(
        F.count("*").alias("_rows"),
        *[F.count(c).alias(f"_n_{i}") for i, c in enumerate(columns)],
        *[F.min(c).cast("string").alias(f"_min_{i}") for i, c in enumerate(columns)],
        *[F.max(c).cast("string").alias(f"_max_{i}") for i, c in enumerate(columns)],
    )
    stacked_stats = stats.select(
        "_rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_n_{i}").alias("non_null"),
                        F.col(f"_min_{i}").alias("min_text"),
                        F.col(f"_max_{i}").alias("max_text"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ),
    )
    pairs = lines.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(lines, c).alias("v")) for c in columns])
        )
    ).where(F.col("v").isNotNull())
    distinct_counts = pairs.distinct().groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    is_line_id = F.col("column_name") == "order_item_id"
    id_count = F.max(F.when(is_line_id, F.col("distinct_count"))).over(Window.partitionBy())
    profile = stacked_stats.join(distinct_counts, "column_name", "left")
    return profile.select(
        "column_name",
        F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col("non_null")).alias("null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        (F.col("_rows") - F.coalesce(id_count, F.lit(0))).cast("long").alias("repeated_rows"),
        "min_text",
        "max_text",
    )


def late_flag_consistency(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines whose stored late flag disagrees with their delivery status, or with real versus scheduled days.

    A NULL flag counts as not late, a NULL status as not 'Late', NULL days
    as not over schedule; canceled lines are exempt from the days check.
    """
    d = prepare(
        lines,
        ["delivery_status", "late_delivery_risk", "days_for_shipping_real", "days_for_shipment_scheduled"],
        deduplicate,
    )
    flag = F.coalesce(is_late(), F.lit(False))
    status_late = F.coalesce(F.col("delivery_status") == "Late", F.lit(False))
    over = F.coalesce(F.col("days_for_shipping_real") > F.col("days_for_shipment_scheduled"), F.lit(False))
    canceled = F.coalesce(F.col("delivery_status") == "Canceled", F.lit(False))
    checked = d.select(
        "order_item_id",
        "delivery_status",
        "late_delivery_risk",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        F.when(flag != status_late, 1).otherwise(0).alias("status_mismatch"),
        F.when(~canceled & (over != flag), 1).otherwise(0).alias("days_mismatch"),
    )
    return checked.where((F.col("status_mismatch") == 1) | (F.col("days_mismatch") == 1))


def region_conformance(lines: DataFrame, countries: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Lines whose country, region or market do not match the country reference table.

    ``problem`` is 'unknown_country', else 'region_mismatch', else
    'market_mismatch'.  Spark broadcasts the reference table as long as its
    measured size allows it.
    """
    d = prepare(lines, ["order_country", "order_region", "market"], deduplicate)
    ref = countries.select(
        F.col("country_name"), F.col("order_region").alias("expected_region"), F.col("market").alias("expected_market")
    )
    joined = d.join(ref, d["order_country"] == ref["country_name"], "left")
    problem = (
        F.when(F.col("country_name").isNull(), "unknown_country")
        .when(~F.col("order_region").eqNullSafe(F.col("expected_region")), "region_mismatch")
        .when(~F.col("market").eqNullSafe(F.col("expected_market")), "market_mismatch")
    )
    return (
        joined.select(
            "order_item_id",
            "order_country",
            "order_region",
            "market",
            problem.alias("problem"),
            "expected_region",
            "expected_market",
        )
        .where(F.col("problem").isNotNull())
    )


def text_key_variants(
    lines: DataFrame, columns: tuple[str, ...] = ("order_country", "category_name"), deduplicate: bool = True
) -> DataFrame:
    """Grouping-key spellings that differ only in case, surrounding spaces or Unicode form.

    Lines are first counted per stored spelling (a partial aggregation);
    the canonical form is computed on those few distinct spellings only.
    One row per (column, canonical form) with more than one spelling:
    spellings, lines, and the spelling on most lines (ties to the smallest).
    """
    d = prepare(lines, list(columns), deduplicate)
    spellings = None
    for c in columns:
        part = d.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("spelling")).agg(F.count("*").alias("lines"))
        part = part.select(F.lit(c).alias("column_name"), "spelling", "lines")
        spellings = part if spellings is None else spellings.unionByName(part)
    spellings = spellings.withColumn("canonical", canonical("spelling"))
    by_key = Window.partitionBy("column_name", "canonical")
    ranked = spellings.withColumn(
        "_r", F.row_number().over(by_key.orderBy(F.desc("lines"), F.asc("spelling")))
    ).withColumn("spellings", F.count("*").over(by_key)).withColumn("_all", F.sum("lines").over(by_key))
    return ranked.where((F.col("_r") == 1) & (F.col("spellings") > 1)).select(
        "column_name",
        "canonical",
        F.col("spellings").cast("long").alias("spellings"),
        F.col("_all").cast("long").alias("lines"),
        F.col("spelling").alias("most_common"),
    )


def mask_personal_columns(lines: DataFrame) -> DataFrame:
    """One row per line with every personal customer field set to NULL; all other columns unchanged.

    The fields are blanked before copies are removed, so they never enter a shuffle.
    """
    masked = [
        F.lit(None).cast(lines.schema[c].dataType).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
        for c in ORDER_LINE_COLUMNS
        if c in lines.columns
    ]
    return distinct_lines(lines.select(*masked))


LATE_FLAG_CONSISTENCY_SQL = f"""
WITH {LINES_CTE},
c AS (SELECT order_item_id, delivery_status, late_delivery_risk, days_for_shipping_real, days_for_shipment_scheduled,
             (CASE WHEN COALESCE(late_delivery_risk = 1, false) <> COALESCE(delivery_status = 'Late', false)
                   THEN 1 ELSE 0 END)::INTEGER AS status_mismatch,
             (CASE WHEN NOT COALESCE(delivery_status = 'Canceled', false)
                    AND COALESCE(days_for_shipping_real > days_for_shipment_scheduled, false)
                        <> COALESCE(late_delivery_risk = 1, false) THEN 1 ELSE 0 END)::INTEGER AS days_mismatch
      FROM lines)
SELECT * FROM c WHERE status_mismatch = 1 OR days_mismatch = 1
"""

REGION_CONFORMANCE_SQL = f"""
WITH {LINES_CTE},
c AS (SELECT l.order_item_id, l.order_country, l.order_region, l.market,
             CASE WHEN r.country_name IS NULL THEN 'unknown_country'
                  WHEN l.order_region IS DISTINCT FROM r.order_region THEN 'region_mismatch'
                  WHEN l.market IS DISTINCT FROM r.market THEN 'market_mismatch' END AS problem,
             r.order_region AS expected_region, r.market AS expected_market
      FROM lines l LEFT JOIN country_regions r ON l.order_country = r.country_name)
SELECT * FROM c WHERE problem IS NOT NULL
"""
