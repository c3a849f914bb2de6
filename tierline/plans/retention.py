"""Customer retention per first-order month, in SQL over headered CSV files of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.schemas import PURCHASES
from tierline.sources import register_csv_view, save_query

ORDERS_VIEW = "retention_orders"
RETENTION_TABLE = "customer_retention"

# A customer's months are a small set, however many orders they placed.
RETENTION_QUERY = f"""
WITH customer_months AS (
  SELECT collect_set(CAST(trunc(order_date, 'MM') AS DATE)) AS months
  FROM {ORDERS_VIEW}
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id
),
active AS (
  SELECT array_min(months) AS cohort_month, explode(months) AS order_month FROM customer_months
),
counted AS (
  SELECT cohort_month, order_month, count(*) AS customer_count FROM active GROUP BY cohort_month, order_month
),
sized AS (
  SELECT *, max(CASE WHEN order_month = cohort_month THEN customer_count END)
              OVER (PARTITION BY cohort_month) AS cohort_size
  FROM counted
)
SELECT cohort_month, order_month, CAST(months_between(order_month, cohort_month) AS INT) AS months_since,
       customer_count, cohort_size, customer_count / cohort_size AS retention_rate
FROM sized
"""


def customer_retention_job(spark: SparkSession, orders_csv: str, out_path: str) -> DataFrame:
    """Save how many customers of each first-order month order again later; read the table back.

    ``orders_csv`` is a headered CSV file or a folder of them. The earlier
    table stays readable if the run fails.
    """
    register_csv_view(spark, ORDERS_VIEW, orders_csv, PURCHASES)
    return save_query(spark, RETENTION_QUERY, RETENTION_TABLE, out_path)
