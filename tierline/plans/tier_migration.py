"""How warehouse buyers move between spend tiers from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.plans.warehouse import (
    HIGH,
    LOW,
    WAREHOUSE_CLEAN_CTES_SQL,
    clean_orders,
    customer_records,
    unique_customers,
)
from tierline.sources import read_inputs, written

NO_ORDERS = "None"


def tier_migration(customers: DataFrame, orders: DataFrame, low=LOW, high=HIGH) -> DataFrame:
    """Customers per tier of one year and tier of the next, and what they spend more.

    ``orders`` are clean orders; ambiguous and unknown customers are left
    out. Someone without an order in one of the two years has the tier
    ``None`` there. Each yearly total is one row for the year before it and
    one for its own, so no year is joined to another.
    """
    yearly = orders.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        tf.money_total(F.sum("total_price")).alias("spend")
    )
    yearly = written(yearly.join(unique_customers(customers).select("customer_id"), "customer_id"), "yearly-spend")
    none = F.lit(None).cast(yearly.schema["spend"].dataType)
    before = F.struct(F.col("year").alias("from_year"), F.col("spend").alias("old"), none.alias("new"))
    after = F.struct((F.col("year") - 1).alias("from_year"), none.alias("old"), F.col("spend").alias("new"))
    first, last = yearly.select(F.min("year")).scalar(), yearly.select(F.max("year")).scalar()
    steps = (
        yearly.select("customer_id", F.inline(F.array(before, after)))
        .filter((F.col("from_year") >= first) & (F.col("from_year") < last))
        .groupBy("customer_id", "from_year")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )

    def label(spend: str):
        return F.when(F.col(spend).isNull(), NO_ORDERS).otherwise(tf.tier(spend, low, high))

    change = F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))
    return (
        steps.groupBy("from_year", label("old").alias("from_tier"), label("new").alias("to_tier"))
        .agg(F.count(F.lit(1)).alias("customer_count"), tf.money_total(F.sum(change)).alias("spend_change"))
        .select(
            "from_year",
            (F.col("from_year") + 1).alias("to_year"),
            "from_tier",
            "to_tier",
            "customer_count",
            "spend_change",
        )
    )


def run_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, orders = read_inputs(spark, data_dir, "accounts", "account_orders")
    return tier_migration(customer_records(accounts), clean_orders(orders))


# ------------------------------------------------ reference SQL (DuckDB)

TIER_MIGRATION_SQL = WAREHOUSE_CLEAN_CTES_SQL + """,
known AS (SELECT customer_id FROM clean_customers GROUP BY customer_id HAVING count(*) = 1),
bought AS (SELECT customer_id, total_price, year(order_date) AS y FROM clean_orders JOIN known USING (customer_id)),
years AS (SELECT unnest(range(min(y), max(y))) AS from_year FROM bought),
spends AS (
  SELECT from_year, customer_id, sum(total_price) FILTER (y = from_year) AS old,
         sum(total_price) FILTER (y = from_year + 1) AS new
  FROM bought JOIN years ON y IN (from_year, from_year + 1) GROUP BY ALL
),
labelled AS (
  SELECT *, CASE WHEN old IS NULL THEN 'None' WHEN old > 10000 THEN 'Gold' WHEN old >= 5000 THEN 'Silver' ELSE 'Bronze' END AS from_tier,
            CASE WHEN new IS NULL THEN 'None' WHEN new > 10000 THEN 'Gold' WHEN new >= 5000 THEN 'Silver' ELSE 'Bronze' END AS to_tier
  FROM spends
)
SELECT CAST(from_year AS INT) AS from_year, CAST(from_year + 1 AS INT) AS to_year, from_tier, to_tier,
       count(*) AS customer_count, CAST(sum(coalesce(new, 0) - coalesce(old, 0)) AS DECIMAL(38,2)) AS spend_change
FROM labelled GROUP BY ALL
"""
