"""Small saved summaries that answer questions about large tables.

A summary is a sketch of bounded size, whatever it stands for, and sketches
can be combined. Distinct buyers of any period come from one theta sketch per
day, spend quantiles of any group of cities from one KLL sketch per city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.plans.segmentation import spend_profile
from tierline.session import new_run_folder
from tierline.sources import read_input, read_inputs, write_parquet

#: 2^14 hashes to a sketch: distinct counts are off by 0.8 percent as a rule.
BUYER_SKETCH_LOG_SIZE = 14
#: Size of the spend sketches: ranks are off by 0.4 percent as a rule.
SPEND_SKETCH_SIZE = 800
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def save_daily_buyers(purchases: DataFrame, path: str) -> DataFrame:
    """Save one sketch of the buyers per order date at ``path``; read them back.

    Orders without a date or a customer don't count, and repeats change nothing.
    """
    days = (
        purchases.filter("order_date is not null and customer_id is not null")
        .groupBy("order_date")
        .agg(F.theta_sketch_agg("customer_id", BUYER_SKETCH_LOG_SIZE).alias("buyers"))
    )
    write_parquet(days, path)
    return days.sparkSession.read.schema(days.schema).parquet(path)


def _united(sketches: str) -> Column:
    return F.theta_union_agg(sketches, BUYER_SKETCH_LOG_SIZE)


def buyers_between(daily_buyers: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``buyers``: a sketch of those who bought from ``first_day`` to ``last_day``.

    For counts use ``theta_sketch_estimate``, for the buyers of two periods
    ``theta_intersection``.
    """
    return daily_buyers.filter(F.col("order_date").between(first_day, last_day)).agg(_united("buyers").alias("buyers"))


def buyer_overlap(daily_buyers: DataFrame) -> DataFrame:
    """Distinct buyers of each two calendar quarters: of each, of both and of either."""
    quarters = daily_buyers.groupBy(F.trunc("order_date", "quarter").alias("quarter")).agg(
        _united("buyers").alias("buyers")
    )
    # The sketches of all later quarters meet each quarter by key.
    last = daily_buyers.select(F.trunc(F.max("order_date"), "quarter")).scalar()
    next_quarter = F.add_months("quarter", 3).cast("date")
    first = quarters.filter(next_quarter <= last).select(
        F.col("quarter").alias("first_quarter"),
        F.col("buyers").alias("first"),
        F.explode(F.sequence(next_quarter, last, F.expr("interval 3 months"))).alias("second_quarter"),
    )
    second = quarters.select(F.col("quarter").alias("second_quarter"), F.col("buyers").alias("second"))
    return first.join(second, "second_quarter").select(
        "first_quarter",
        "second_quarter",
        F.theta_sketch_estimate("first").alias("first_buyers"),
        F.theta_sketch_estimate("second").alias("second_buyers"),
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).alias("shared_buyers"),
        F.theta_sketch_estimate(F.theta_union("first", "second", BUYER_SKETCH_LOG_SIZE)).alias("all_buyers"),
    )


def save_city_spend(profile: DataFrame, path: str) -> DataFrame:
    """Save one sketch of the customers' ``total_spend`` per city at ``path``; read them back."""
    cents = (F.col("total_spend") * 100).cast("bigint")
    cities = profile.groupBy("city").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.kll_sketch_agg_bigint(cents, SPEND_SKETCH_SIZE).alias("spend"),
    )
    write_parquet(cities, path)
    return cities.sparkSession.read.schema(cities.schema).parquet(path)


def spend_quantiles(city_spend: DataFrame) -> DataFrame:
    """Customers and spend quantiles per city, and over all cities of ``city_spend``."""
    united = city_spend.agg(
        F.lit(None).cast("string").alias("city"),
        F.sum("customer_count").alias("customer_count"),
        F.kll_merge_agg_bigint("spend", SPEND_SKETCH_SIZE).alias("spend"),
    ).filter("customer_count is not null")
    every = city_spend.withColumn("all_cities", F.lit(False)).unionByName(united.withColumn("all_cities", F.lit(True)))
    return every.select(
        "city",
        "all_cities",
        "customer_count",
        *[
            tf.money_total(F.kll_sketch_get_quantile_bigint("spend", F.lit(q)).cast("decimal(20,0)") / 100).alias(name)
            for name, q in QUANTILES.items()
        ],
    )


# ------------------------------------------------- entry points over tables


def run_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_input(spark, data_dir, "purchases")
    return buyer_overlap(save_daily_buyers(purchases, new_run_folder(spark, "daily-buyers")))


def run_spend_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = spend_profile(*read_inputs(spark, data_dir, "shoppers", "purchases"))
    return spend_quantiles(save_city_spend(profile, new_run_folder(spark, "city-spend")))
