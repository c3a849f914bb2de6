"""Spend and revenue analysis over retail files exposed to SQL.

This area is written in Spark SQL, as an analyst team would: the job
registers the inputs as views and each result is a statement. Statements
take their inputs as DataFrame arguments to ``spark.sql``, so no
session-wide name is needed. Purchases with a null customer id are dropped
and identical repeated rows of either table count once.

Only one statement reads the orders: it reduces them to one row per
customer id (reduced inside each task before the shuffle, so a customer
with a large share of all orders costs no more than any other). Every
result is a statement over those totals and the distinct customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.session import new_run_folder
from tierline.sources import read_input, write_parquet

# Number of top spenders and the order count a multi-order customer exceeds.
TOP_K, MORE_THAN = 3, 1

# Per-customer totals of the orders: the one statement that reads the orders.
ORDER_TOTALS = (
    "SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spend, "
    "count(total_amount) AS amounts, count(*) AS order_count "
    "FROM (SELECT DISTINCT order_id, customer_id, total_amount FROM {orders} WHERE customer_id IS NOT NULL) GROUP BY customer_id"
)
DISTINCT_CUSTOMERS = "SELECT DISTINCT * FROM {customers}"

# Statements over {totals} (ORDER_TOTALS) and {customers} (DISTINCT_CUSTOMERS).
# Rows sharing an order id are copies of one order, so after removing
# identical rows the row count per customer is its number of orders.
SPEND_PER_CUSTOMER = "SELECT customer_id, total_spend FROM {totals}"

TOP_SPENDERS = (
    "SELECT customer_id, total_spend FROM {totals} WHERE total_spend IS NOT NULL "
    "ORDER BY total_spend DESC, customer_id LIMIT :k"
)

# A customer with any order with a non-null customer id has a totals row.
CUSTOMERS_WITHOUT_ORDERS = (
    "SELECT c.* FROM {customers} c LEFT ANTI JOIN {totals} t ON c.customer_id = t.customer_id"
)

REVENUE_BY_CITY = (
    "SELECT c.city, CAST(sum(t.total_spend) AS DECIMAL(38,2)) AS total_revenue "
    "FROM {totals} t JOIN {customers} c ON t.customer_id = c.customer_id GROUP BY c.city"
)

AVERAGE_ORDER_VALUE = (
    "SELECT customer_id, try_divide(CAST(total_spend AS DOUBLE), CAST(amounts AS DOUBLE)) "
    "AS avg_total_amount FROM {totals}"
)

MULTI_ORDER_CUSTOMERS = "SELECT customer_id, order_count FROM {totals} WHERE order_count > :more_than"

CUSTOMER_SPEND_RANKING = (
    "SELECT c.*, coalesce(t.total_spend, CAST(0 AS DECIMAL(38,2))) AS total_spend "
    "FROM {customers} c LEFT JOIN {totals} t ON c.customer_id = t.customer_id "
    "ORDER BY total_spend DESC, c.customer_id"
)

CUSTOMERS_IN_CITY = (
    "SELECT customer_id, first_name, last_name, city FROM {customers} "
    "WHERE city = :city ORDER BY customer_id"
)


def order_totals(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Per customer id: spend, count of non-null amounts and order count."""
    return spark.sql(ORDER_TOTALS, orders=orders)


def distinct_customers(spark: SparkSession, customers: DataFrame) -> DataFrame:
    return spark.sql(DISTINCT_CUSTOMERS, customers=customers)


def spend_per_customer(spark: SparkSession, totals: DataFrame) -> DataFrame:
    return spark.sql(SPEND_PER_CUSTOMER, totals=totals)


def top_spenders(spark: SparkSession, totals: DataFrame, k: int = TOP_K) -> DataFrame:
    return spark.sql(TOP_SPENDERS, args={"k": int(k)}, totals=totals)


def customers_without_orders(spark: SparkSession, customers: DataFrame, totals: DataFrame) -> DataFrame:
    return spark.sql(CUSTOMERS_WITHOUT_ORDERS, customers=customers, totals=totals)


def revenue_by_city(spark: SparkSession, customers: DataFrame, totals: DataFrame) -> DataFrame:
    return spark.sql(REVENUE_BY_CITY, customers=customers, totals=totals)


def average_order_value(spark: SparkSession, totals: DataFrame) -> DataFrame:
    return spark.sql(AVERAGE_ORDER_VALUE, totals=totals)


def multi_order_customers(spark: SparkSession, totals: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    return spark.sql(MULTI_ORDER_CUSTOMERS, args={"more_than": int(more_than)}, totals=totals)


def customer_spend_ranking(spark: SparkSession, customers: DataFrame, totals: DataFrame) -> DataFrame:
    return spark.sql(CUSTOMER_SPEND_RANKING, customers=customers, totals=totals)


def customers_in_city(spark: SparkSession, customers: DataFrame, city: str) -> DataFrame:
    return spark.sql(CUSTOMERS_IN_CITY, args={"city": city}, customers=customers)


def spend_revenue_analysis_job(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    out_dir: str,
    customers_view: str = "customers",
    orders_view: str = "orders",
) -> DataFrame:
    """Expose the inputs as views, publish the seven results, return the ranking.

    The orders are read once: their per-customer totals and the distinct
    customers are written first, and the seven results are statements over
    those two tables, one row per customer at most. Each result is written
    under ``out_dir`` and replaced on rerun.
    """
    customers.createOrReplaceTempView(customers_view)
    orders.createOrReplaceTempView(orders_view)
    write_parquet(order_totals(spark, spark.table(orders_view)), f"{out_dir}/order_totals")
    write_parquet(distinct_customers(spark, spark.table(customers_view)), f"{out_dir}/customers")
    t = spark.read.parquet(f"{out_dir}/order_totals")
    c = spark.read.parquet(f"{out_dir}/customers")
    outputs = {
        "spend_per_customer": spend_per_customer(spark, t),
        "top_spenders": top_spenders(spark, t),
        "customers_without_orders": customers_without_orders(spark, c, t),
        "revenue_by_city": revenue_by_city(spark, c, t),
        "average_order_value": average_order_value(spark, t),
        "multi_order_customers": multi_order_customers(spark, t),
        "customer_spend_ranking": customer_spend_ranking(spark, c, t),
    }
    for name, df in outputs.items():
        write_parquet(df, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/customer_spend_ranking")


# ------------------------------------------------- entry points over tables

# The city whose customers are listed by the registered query.
CITY = "Martislo"


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(spark, read_input(spark, data_dir, "purchases"))


def _customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each customer once, with all or only the named columns (the id among them)."""
    shoppers = read_input(spark, data_dir, "shoppers")
    return distinct_customers(spark, shoppers.select(*columns) if columns else shoppers)


def run_customers_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_in_city(spark, _customers(spark, data_dir, "customer_id", "first_name", "last_name", "city"), CITY)


def run_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_per_customer(spark, _totals(spark, data_dir))


def run_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spenders(spark, _totals(spark, data_dir))


def run_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_without_orders(spark, _customers(spark, data_dir), _totals(spark, data_dir))


def run_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_city(spark, _customers(spark, data_dir, "customer_id", "city"), _totals(spark, data_dir))


def run_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_order_value(spark, _totals(spark, data_dir))


def run_multi_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_order_customers(spark, _totals(spark, data_dir))


def run_spend_revenue_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_input(spark, data_dir, "shoppers")
    orders = read_input(spark, data_dir, "purchases")
    return spend_revenue_analysis_job(spark, customers, orders, new_run_folder(spark, "spend-analysis"))


# ------------------------------------------------ reference SQL (DuckDB)

SPEND_TOTALS_CTES_SQL = """
WITH orders AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL),
customers AS (SELECT DISTINCT * FROM shoppers),
totals AS (
  SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spend,
         count(total_amount) AS amounts, count(DISTINCT order_id) AS order_count
  FROM orders GROUP BY customer_id
)
"""

SPEND_PER_CUSTOMER_SQL = SPEND_TOTALS_CTES_SQL + "SELECT customer_id, total_spend FROM totals"

TOP_SPENDERS_SQL = SPEND_TOTALS_CTES_SQL + """
SELECT customer_id, total_spend FROM totals WHERE total_spend IS NOT NULL
ORDER BY total_spend DESC, customer_id LIMIT 3
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = SPEND_TOTALS_CTES_SQL + """
SELECT * FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = c.customer_id)
"""

REVENUE_BY_CITY_SQL = SPEND_TOTALS_CTES_SQL + """
SELECT c.city, CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY c.city
"""

AVERAGE_ORDER_VALUE_SQL = SPEND_TOTALS_CTES_SQL + """
SELECT customer_id, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_total_amount
FROM orders GROUP BY customer_id
"""

MULTI_ORDER_CUSTOMERS_SQL = SPEND_TOTALS_CTES_SQL + """
SELECT customer_id, order_count FROM totals WHERE order_count > 1
"""

CUSTOMER_SPEND_RANKING_SQL = SPEND_TOTALS_CTES_SQL + """
SELECT c.*, coalesce(t.total_spend, 0)::DECIMAL(38,2) AS total_spend
FROM customers c LEFT JOIN totals t ON c.customer_id = t.customer_id
ORDER BY total_spend DESC, c.customer_id
"""

CUSTOMERS_IN_CITY_SQL = """
SELECT DISTINCT customer_id, first_name, last_name, city FROM shoppers
WHERE city = 'Martislo' ORDER BY customer_id
"""
