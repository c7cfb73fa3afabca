"""Orderings of product categories that many customers follow over time.

Sequences grow by one category at a time.  For every customer who follows a sequence only the
earliest time at which it can be complete is kept: whatever can follow any later
completion can follow that one too.  So support is exact, and a customer with very
many purchases weighs no more than any other.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import hour_bucket
from cargolens.sources.tables import store


def _next_times(asked: DataFrame, bought: DataFrame) -> DataFrame:
    """``asked`` (``customer_id, category, at``) with ``then``: when the category is next bought after ``at``.

    The next purchase lies in the same hour or is the first one of a later hour.  The
    second search runs over one row per customer, category and hour, so its windows are bounded by
    the calendar and not by the number of purchases.
    """
    key = ["customer_id", "category", "hour"]
    asked = asked.distinct().withColumn("hour", hour_bucket("at"))
    same_hour = asked.join(bought, key).where("order_date > at").groupBy(*key, "at").agg(F.min("order_date").alias("soon"))
    firsts = bought.groupBy(*key).agg(F.min("order_date").alias("first"))
    hours = firsts.unionByName(asked.select(*key), allowMissingColumns=True).groupBy(*key).agg(F.min("first").alias("first"))
    backward = Window.partitionBy("customer_id", "category").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = hours.select(*key, F.min("first").over(backward).alias("later"))
    found = asked.join(later, key).join(same_hour, [*key, "at"], "left")
    return found.select("customer_id", "category", "at", F.coalesce("soon", "later").alias("then")).where("then is not null")


def _frequent(followers: DataFrame, least: int) -> DataFrame:
    """The sequences with at least so many followers, and their number."""
    counts = followers.groupBy("categories").agg(F.count("*").alias("customers"))
    return store(counts.where(F.col("customers") >= least), "frequent-sequences")


def purchase_sequences(lines: DataFrame, min_share: float = 0.05, min_customers: int = 10) -> DataFrame:
    """Sequences of two or more categories, the customers who follow each, and their share of all customers.

    A customer follows a sequence if they bought its categories in that order, each strictly later
    than the one before.  Listed are all sequences, however long, that at least ``min_share`` of the
    customers and ``min_customers`` of them follow.  A longer sequence is tried only if both
    its beginning and its end are frequent, since leaving out a category never loses a customer.
    """
    known = lines.select("customer_id", F.col("category_name").alias("category"), "order_date").dropna().distinct()
    bought = store(known.withColumn("hour", hour_bucket("order_date")), "purchases")
    everyone = bought.agg(F.count_distinct("customer_id")).first()[0]
    least = max(min_customers, math.ceil(Fraction(str(min_share)) * everyone))

    ever = store(bought.groupBy("customer_id", "category").agg(F.min("order_date").alias("at"), F.max("order_date").alias("last")), "categories-bought")
    followers = ever.select("customer_id", F.array("category").alias("categories"), "at")
    frequent = _frequent(followers, least)
    levels = []
    while not frequent.isEmpty():
        length = F.size("categories")
        endings = frequent.select(F.slice("categories", F.lit(1), length - 1).alias("shared"), F.element_at("categories", -1).alias("category"))
        longer = frequent.select("categories", F.slice("categories", F.lit(2), length - 1).alias("shared")).join(endings, "shared")
        longer = store(longer.select("categories", "category"), "longer-sequences")
        # Whoever buys the category once more after completing the sequence follows the longer one.
        # Customers meet only categories that they bought, not every way to go on.
        follow = followers.join(ever.select("customer_id", "category", "last"), "customer_id").where("last > at")
        follow = follow.join(longer, ["categories", "category"])
        grown = F.concat("categories", F.array("category")).alias("categories")
        reached = store(follow.select("customer_id", "category", "at", grown), "sequence-followers")
        frequent = _frequent(reached, least)
        levels.append(frequent)
        on = ["customer_id", "category", "at"]
        going_on = reached.join(frequent.select("categories"), "categories")
        followers = store(going_on.join(_next_times(going_on.select(*on), bought), on).select("customer_id", "categories", F.col("then").alias("at")), "sequence-times")
    found = reduce(DataFrame.unionByName, levels or [frequent])
    return found.select("categories", "customers", (F.col("customers") / F.lit(float(everyone or 1))).alias("customer_share"))
