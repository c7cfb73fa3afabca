"""Exact rank statistics over a whole table without a single-partition window.

``rank().over(Window.orderBy(x))`` has no partition key, so Spark sorts the
whole table in one task.  :func:`with_count_below` computes the same
"how many rows have a strictly smaller value" in a distributed way:

1. Count rows per distinct value (partial aggregation; a value held by many
   rows collapses to one row per input partition).
2. Range-partition the distinct values, record each value's partition and
   checkpoint that table (so both later uses see the same partitioning),
   then take a running sum inside each range partition.
3. Add the total of all earlier range partitions.  That table has one row
   per partition, a bound we choose, so it is broadcast.
4. Join the counts back on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.sources.tables import shared_dir


def with_count_below(
    df: DataFrame, value: str, out: str, descending: bool = False, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller (larger when ``descending``).

    ``value`` must not be NULL.  Equal values get equal counts.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    counts = df.groupBy(value).agg(F.count("*").alias("_rk_n"))
    shared_dir(spark)
    ranged = counts.repartitionByRange(n, key).withColumn("_rk_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_rk_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_rk_local", F.coalesce(F.sum("_rk_n").over(within), F.lit(0)))
    totals = ranged.groupBy("_rk_part").agg(F.sum("_rk_n").alias("_rk_total"))
    earlier = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rk_part", F.coalesce(F.sum("_rk_total").over(earlier), F.lit(0)).alias("_rk_offset"))
    below = local.join(F.broadcast(offsets), "_rk_part").select(
        value, (F.col("_rk_offset") + F.col("_rk_local")).cast("long").alias(out)
    )
    return df.join(below, value)
