"""How many different customers bought in any span of days, from stored daily sketches.

A customer who buys on several days must count once, so daily numbers cannot be added.  Each
day is kept as a HyperLogLog sketch of its customers instead; sketches can be merged in any order and
any number of times.  A new day adds one small row, and no earlier line is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.sources.tables import shared_dir

SPANS = (7, 30, 90, 365)
# Logarithm of a sketch's registers: a standard error of 0.8 %, at most 16 KB a day.
PRECISION = 14
SKETCH_SCHEMA = "order_day date, customers binary"


def daily_sketches(lines: DataFrame) -> DataFrame:
    """``order_day`` and the sketch of its ``customers``; lines without customer or time are left out."""
    known = lines.where("customer_id is not null and order_date is not null")
    return known.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers")
    )


def add_lines(lines: DataFrame, table_dir: str) -> None:
    """Add the customers of ``lines`` to the daily sketches at ``table_dir``.

    Lines may be added again, and late lines of earlier days at any time: merging a
    customer twice changes nothing.
    """
    daily_sketches(lines).write.mode("append").parquet(table_dir)


def read_sketches(spark: SparkSession, table_dir: str) -> DataFrame:
    """One merged sketch per stored day."""
    stored = spark.read.schema(SKETCH_SCHEMA).parquet(table_dir)
    return stored.groupBy("order_day").agg(F.hll_union_agg("customers").alias("customers"))


def _with_earlier(days: DataFrame, by: int) -> DataFrame:
    """Each day's sketch merged with the one ``by`` days before, where there is one."""
    earlier = days.select(F.date_add("order_day", by).alias("order_day"), F.col("customers").alias("earlier"))
    merged = F.coalesce(F.hll_union("customers", "earlier"), "customers", "earlier")
    return days.join(earlier, "order_day", "left").select("order_day", merged.alias("customers"))


def distinct_customers(sketches: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Estimated distinct customers of the ``span_days`` days that end with each stored day.

    Sketches of 1, 2, 4, 8 ... days are built by doubling.  Two of those, which may overlap, cover any
    span, so a year takes nine merges a day instead of 365.
    """
    spark = sketches.sparkSession
    shared_dir(spark)
    stored = sketches.checkpoint()
    reach = stored.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last")).where("first is not null")
    calendar = reach.select(F.explode(F.sequence("first", "last")).alias("order_day"))
    days = calendar.join(stored, "order_day", "left")
    found = spark.createDataFrame([], "order_day date, span_days int, est_customers double")
    width = 1
    for span in sorted(set(spans)):
        if span < 1:
            raise ValueError("a span has at least one day")
        while 2 * width <= span:
            days = _with_earlier(days, width).checkpoint()
            width *= 2
        whole = _with_earlier(days, span - width) if span > width else days
        estimate = F.hll_sketch_estimate("customers").cast("double").alias("est_customers")
        found = found.unionByName(whole.select("order_day", F.lit(span).alias("span_days"), estimate))
    return found.join(stored.select("order_day"), "order_day", "left_semi")
