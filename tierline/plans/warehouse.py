"""Warehouse customers and orders: cleaning, quality, tiers and the customer report.

The flagship job profiles the raw ``accounts`` and ``account_orders``
tables, cleans both, totals every buyer's spend, assigns a tier and saves
the customer report as a table, then reads it back to verify the write.

Design notes for large inputs:

* Orders are aggregated per customer (sum, count, first and last date) in
  one aggregate before any join. Partial aggregation per task means an
  account holding a large share of all orders costs no more than any other,
  and the join that follows has at most one row per customer on each side.
* A customer key with conflicting clean records is ambiguous and left out;
  it is found with the same per-key aggregate, so the join can never
  multiply spend.
* Job steps write their outputs under one folder and read them back, which
  cuts lineage: a lost executor recomputes from written files, not from
  the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.operators import top_k
from tierline.session import new_run_folder
from tierline.sources import read_input, save_table, write_parquet
from tierline.sources.sinks import sql_text

REPORT_TABLE = "customer_report"
# Tier thresholds of the warehouse report: Gold above HIGH, Silver from LOW.
LOW, HIGH = 5000, 10000


# ---------------------------------------------------------------- cleaning


def customer_records(accounts: DataFrame) -> DataFrame:
    """Accounts rows that pass cleaning, projected to the clean columns; repeats kept."""
    return accounts.filter(
        F.col("c_custkey").isNotNull() & F.col("c_name").isNotNull() & (F.col("c_acctbal") >= 0)
    ).select(
        F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        tf.city_from_address("c_address").alias("city"),
        F.col("c_acctbal").alias("account_balance"),
    )


def clean_customers(accounts: DataFrame) -> DataFrame:
    """Customers with a key, a name and a non-negative balance, city from the address.

    One row per distinct ``customer_id, customer_name, city, account_balance``.
    """
    return customer_records(accounts).distinct()


def clean_orders(account_orders: DataFrame) -> DataFrame:
    """Orders with both keys, a date and a positive price; repeats once."""
    return (
        account_orders.filter(
            F.col("o_orderkey").isNotNull()
            & F.col("o_custkey").isNotNull()
            & F.col("o_orderdate").isNotNull()
            & (F.col("o_totalprice") > 0)
        )
        .select(
            F.col("o_orderkey").alias("order_id"),
            F.col("o_custkey").alias("customer_id"),
            F.col("o_orderdate").alias("order_date"),
            F.col("o_totalprice").alias("total_price"),
        )
        .distinct()
    )


def ambiguous_customer_keys(customers: DataFrame) -> DataFrame:
    """Clean customer keys with more than one distinct record."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("variant_count"))
        .filter(F.col("variant_count") > 1)
    )


def unique_customers(customers: DataFrame) -> DataFrame:
    """Customers whose key has exactly one distinct clean record: id, name, city.

    A key has one distinct record exactly when the smallest and the largest
    of its records are equal, so one aggregate over the records (repeats
    allowed, reduced inside each task) decides it without a prior distinct.
    """
    record = F.struct("customer_name", "city", "account_balance")
    return (
        customers.groupBy("customer_id")
        .agg(F.min(record).alias("_lo"), F.max(record).alias("_hi"))
        .filter(F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("customer_id", F.col("_lo.customer_name").alias("customer_name"), F.col("_lo.city").alias("city"))
    )


def customer_keys(customers: DataFrame) -> DataFrame:
    """Per key of the clean (distinct) customers: variant count and its one record.

    ``variant_count`` is the number of distinct records; ``customer_name``
    and ``city`` are filled only when there is exactly one. One aggregate
    serves both the ambiguous-key list and the report's customers.
    """
    record = F.struct("customer_name", "city", "account_balance")
    keys = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("variant_count"), F.min(record).alias("_lo"), F.max(record).alias("_hi")
    )
    single = F.col("_lo").eqNullSafe(F.col("_hi"))
    return keys.select(
        "customer_id",
        "variant_count",
        F.when(single, F.col("_lo.customer_name")).alias("customer_name"),
        F.when(single, F.col("_lo.city")).alias("city"),
        single.alias("unambiguous"),
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Per customer: spend, order count, first and last order date."""
    return orders.groupBy("customer_id").agg(
        tf.money_total(F.sum("total_price")).alias("total_spend"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def buyers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Unambiguous clean customers with at least one clean order, with totals.

    ``customers`` may be clean customers or the undeduplicated
    :func:`customer_records`; ``orders`` must be clean (distinct) orders.
    """
    return order_totals(orders).join(unique_customers(customers), "customer_id", "inner")


# ----------------------------------------------------------------- reports


def customer_tiers(customers: DataFrame, orders: DataFrame, low=LOW, high=HIGH) -> DataFrame:
    """Each buyer's spend and tier: Gold above ``high``, Silver from ``low``."""
    return buyers(customers, orders).select(
        "customer_id",
        "customer_name",
        "total_spend",
        tf.tier("total_spend", low, high).alias("segment"),
    )


def tier_summary(tiers: DataFrame, avg_name: str = "avg_spend_per_customer") -> DataFrame:
    """Per tier present: customers, revenue and mean spend (half up to cents)."""
    return tiers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        tf.money_total(F.sum("total_spend")).alias("total_revenue"),
        tf.mean_half_up(F.sum("total_spend"), F.count("total_spend")).alias(avg_name),
    )


def tier_rank(segment: str = "segment"):
    """Sort key placing Gold, Silver, Bronze first, in that order."""
    c = F.col(segment)
    return F.when(c == tf.GOLD, 0).when(c == tf.SILVER, 1).when(c == tf.BRONZE, 2).otherwise(3)


def tier_distribution(tiers: DataFrame) -> DataFrame:
    """Tier summary ordered Gold, Silver, Bronze."""
    return tier_summary(tiers).orderBy(tier_rank(), "segment")


def customer_report(customers: DataFrame, orders: DataFrame, low=LOW, high=HIGH) -> DataFrame:
    """One row per buyer: name, city, spend, orders, tier, first and last order date."""
    return report_from_buyers(buyers(customers, orders), low, high)


def report_from_buyers(buyer_rows: DataFrame, low=LOW, high=HIGH) -> DataFrame:
    """Report columns, with the tier, from buyers joined to their order totals."""
    return buyer_rows.select(
        "customer_name",
        "city",
        "total_spend",
        "order_count",
        tf.tier("total_spend", low, high).alias("segment"),
        "first_order_date",
        "last_order_date",
    )


def report_summary(report: DataFrame) -> DataFrame:
    """Headline figures of a customer report, in one aggregate."""
    return report.agg(
        F.count_distinct("customer_name").alias("total_customers"),
        F.count_distinct("city").alias("total_cities"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        tf.money_total(F.sum("total_spend")).alias("total_revenue"),
        tf.mean_half_up(F.sum("total_spend"), F.count("total_spend")).alias("avg_customer_value"),
        tf.mean_half_up(F.sum("order_count"), F.count("order_count")).alias(
            "avg_orders_per_customer"
        ),
    )


def quality_report(accounts: DataFrame, account_orders: DataFrame) -> DataFrame:
    """Size, distinct keys and three violation counts per raw table.

    ``table_name, metric, value``; one scan and one aggregate per table.
    """
    customers = accounts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("c_custkey").alias("unique_customers"),
        F.count_if(F.col("c_custkey").isNull()).alias("null_keys"),
        F.count_if(F.col("c_name").isNull()).alias("null_names"),
        F.count_if(F.col("c_acctbal") < 0).alias("negative_balances"),
    ).withColumn("table_name", F.lit("Customers"))
    orders = account_orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("o_orderkey").alias("unique_orders"),
        F.count_if(F.col("o_custkey").isNull()).alias("null_customer_keys"),
        F.count_if(F.col("o_orderdate").isNull()).alias("null_dates"),
        F.count_if(F.col("o_totalprice") < 0).alias("negative_prices"),
    ).withColumn("table_name", F.lit("Orders"))
    stacked = [
        t.unpivot(["table_name"], [c for c in t.columns if c != "table_name"], "metric", "value")
        for t in (customers, orders)
    ]
    return stacked[0].unionByName(stacked[1]).select(
        "table_name", "metric", F.col("value").cast("bigint").alias("value")
    )


def recent_daily_sales(orders: DataFrame, n: int = 30) -> DataFrame:
    """Sales and order count of the ``n`` latest dates with clean orders."""
    daily = orders.groupBy("order_date").agg(
        tf.money_total(F.sum("total_price")).alias("total_sales"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return top_k(daily, [F.col("order_date").desc()], n).select(
        F.col("order_date").alias("date"), "total_sales", "order_count"
    )


def top_cities(customers: DataFrame, orders: DataFrame, k: int = 20) -> DataFrame:
    """Cities by revenue of unambiguous buyers, with buyers and orders.

    Buyers are one row per customer after the per-customer aggregate, so the
    distinct buyer count is a plain count and needs no extra shuffle.
    """
    per_city = buyers(customers, orders).groupBy("city").agg(
        tf.money_total(F.sum("total_spend")).alias("total_revenue"),
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    )
    return top_k(
        per_city, [F.col("total_revenue").desc(), F.col("city").asc_nulls_first()], k
    )


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` buyers with the highest spend; ties to the smaller id."""
    return top_k(
        buyers(customers, orders).select("customer_id", "customer_name", "total_spend", "order_count"),
        [F.col("total_spend").desc(), F.col("customer_id").asc()],
        k,
    )


def top_repeat_customers(orders: DataFrame, more_than: int = 1, k: int = 20) -> DataFrame:
    """Customer ids with the most clean orders among those with more than ``more_than``."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        tf.money_total(F.sum("total_price")).alias("total_spend"),
    )
    return top_k(
        per_customer.filter(F.col("order_count") > more_than),
        [F.col("order_count").desc(), F.col("customer_id").asc()],
        k,
    )


def verify_report(spark: SparkSession, table_name: str = REPORT_TABLE) -> DataFrame:
    """Row, distinct-name and distinct-tier counts of the saved report table."""
    return spark.table(table_name).agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_name").alias("unique_customers"),
        F.count_distinct("segment").alias("segments"),
    )


def report_schema(spark: SparkSession, table_name: str = REPORT_TABLE) -> DataFrame:
    """Column names and SQL types of the saved report table, in table order."""
    return (
        spark.sql(f"DESCRIBE TABLE {table_name}")
        .filter(~F.col("col_name").startswith("#") & (F.col("col_name") != ""))
        .select("col_name", "data_type")
    )


# --------------------------------------------------------------------- job


def customer_report_job(
    spark: SparkSession,
    accounts: DataFrame,
    account_orders: DataFrame,
    out_dir: str,
    table_name: str = REPORT_TABLE,
    low=LOW,
    high=HIGH,
) -> DataFrame:
    """Profile, clean, total, tier, save and verify; return the saved report.

    Writes under ``out_dir``: ``quality_report``, ``clean_customers``,
    ``clean_orders``, ``customer_keys`` (one aggregate per key),
    ``ambiguous_customer_keys``, the report table's files
    (``customer_report``) and ``report_verification``. Every step replaces
    its output, so a rerun after a failure leaves the same tables.
    """
    write_parquet(quality_report(accounts, account_orders), f"{out_dir}/quality_report")
    write_parquet(clean_customers(accounts), f"{out_dir}/clean_customers")
    write_parquet(clean_orders(account_orders), f"{out_dir}/clean_orders")
    customers = spark.read.parquet(f"{out_dir}/clean_customers")
    orders = spark.read.parquet(f"{out_dir}/clean_orders")
    # One aggregate per customer key gives both the ambiguous keys and the
    # unambiguous customers the report joins.
    write_parquet(customer_keys(customers), f"{out_dir}/customer_keys")
    keys = spark.read.parquet(f"{out_dir}/customer_keys")
    write_parquet(
        keys.filter(F.col("variant_count") > 1).select("customer_id", "variant_count"),
        f"{out_dir}/ambiguous_customer_keys",
    )
    single = keys.filter("unambiguous").select("customer_id", "customer_name", "city")
    report = report_from_buyers(order_totals(orders).join(single, "customer_id", "inner"), low, high)
    saved = save_table(report, table_name, f"{out_dir}/{table_name}")
    write_parquet(verify_report(spark, table_name), f"{out_dir}/report_verification")
    return saved


# ------------------------------------------------- entry points over tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "accounts"), read_input(spark, data_dir, "account_orders")


def _clean_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    accounts, orders = _inputs(spark, data_dir)
    return customer_records(accounts), clean_orders(orders)


def run_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(read_input(spark, data_dir, "accounts"))


def run_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(read_input(spark, data_dir, "account_orders"))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(*_inputs(spark, data_dir))


def run_ambiguous_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ambiguous_customer_keys(run_clean_customers(spark, data_dir))


def run_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_tiers(*_clean_inputs(spark, data_dir))


def run_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_distribution(run_customer_tiers(spark, data_dir))


def run_recent_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_daily_sales(run_clean_orders(spark, data_dir))


def run_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities(*_clean_inputs(spark, data_dir))


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(*_clean_inputs(spark, data_dir))


def run_top_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_repeat_customers(run_clean_orders(spark, data_dir))


def build_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the report job on the tables of ``data_dir`` and note on the saved table what it was built from."""
    accounts, orders = _inputs(spark, data_dir)
    report = customer_report_job(spark, accounts, orders, out_dir)
    spark.sql(f"ALTER TABLE {REPORT_TABLE} SET TBLPROPERTIES ('built_from' = {sql_text(data_dir)})")
    return report


def run_customer_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job into a fresh folder under the shared root."""
    return build_report(spark, data_dir, new_run_folder(spark, "customer-report"))


def saved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table saved from these inputs; built first only if there is none."""
    if spark.catalog.tableExists(REPORT_TABLE):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {REPORT_TABLE}").collect())
        if properties.get("built_from") == data_dir:
            return spark.table(REPORT_TABLE)
    run_customer_report_job(spark, data_dir)
    return spark.table(REPORT_TABLE)


def run_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_summary(customer_report(*_clean_inputs(spark, data_dir)))


def run_verify_saved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run_customer_report_job(spark, data_dir)
    return verify_report(spark, REPORT_TABLE)


def run_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    run_customer_report_job(spark, data_dir)
    return report_schema(spark, REPORT_TABLE)


# ------------------------------------------------ reference SQL (DuckDB)

# Clean inputs and per-customer totals, shared by the statements below.
WAREHOUSE_CLEAN_CTES_SQL = """
WITH clean_customers AS (
  SELECT DISTINCT c_custkey AS customer_id, c_name AS customer_name,
         split_part(c_address, ',', 1) AS city, c_acctbal AS account_balance
  FROM accounts
  WHERE c_custkey IS NOT NULL AND c_name IS NOT NULL AND c_acctbal >= 0
),
clean_orders AS (
  SELECT DISTINCT o_orderkey AS order_id, o_custkey AS customer_id,
         o_orderdate AS order_date, o_totalprice AS total_price
  FROM account_orders
  WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL
    AND o_orderdate IS NOT NULL AND o_totalprice > 0
),
single_customers AS (
  SELECT customer_id, min(customer_name) AS customer_name, min(city) AS city
  FROM clean_customers GROUP BY customer_id HAVING count(*) = 1
),
totals AS (
  SELECT customer_id, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_spend,
         count(*) AS order_count, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date
  FROM clean_orders GROUP BY customer_id
),
buyers AS (
  SELECT * FROM totals JOIN single_customers USING (customer_id)
),
report AS (
  SELECT customer_name, city, total_spend, order_count,
         CASE WHEN total_spend > 10000 THEN 'Gold'
              WHEN total_spend >= 5000 THEN 'Silver' ELSE 'Bronze' END AS segment,
         first_order_date, last_order_date
  FROM buyers
)
"""

CLEAN_CUSTOMERS_SQL = WAREHOUSE_CLEAN_CTES_SQL + "SELECT * FROM clean_customers"
CLEAN_ORDERS_SQL = WAREHOUSE_CLEAN_CTES_SQL + "SELECT * FROM clean_orders"

AMBIGUOUS_CUSTOMER_KEYS_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT customer_id, count(*) AS variant_count FROM clean_customers
GROUP BY customer_id HAVING count(*) > 1
"""

CUSTOMER_TIERS_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT customer_id, customer_name, total_spend,
       CASE WHEN total_spend > 10000 THEN 'Gold'
            WHEN total_spend >= 5000 THEN 'Silver' ELSE 'Bronze' END AS segment
FROM buyers
"""

# Half-up mean in cents: floor((2*|cents| + n) / (2n)), sign restored.
TIER_DISTRIBUTION_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
, tiers AS (
  SELECT total_spend,
         CASE WHEN total_spend > 10000 THEN 'Gold'
              WHEN total_spend >= 5000 THEN 'Silver' ELSE 'Bronze' END AS segment
  FROM buyers
)
SELECT segment, count(*) AS customer_count,
       CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sign(sum(total_spend)) * ((2 * abs(CAST(sum(total_spend) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(38,2)) AS avg_spend_per_customer
FROM tiers GROUP BY segment
ORDER BY CASE segment WHEN 'Gold' THEN 0 WHEN 'Silver' THEN 1 ELSE 2 END
"""

CUSTOMER_REPORT_SQL = WAREHOUSE_CLEAN_CTES_SQL + "SELECT * FROM report"

REPORT_SUMMARY_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT count(DISTINCT customer_name) AS total_customers,
       count(DISTINCT city) AS total_cities,
       CAST(sum(order_count) AS BIGINT) AS total_orders,
       CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sign(sum(total_spend)) * ((2 * abs(CAST(sum(total_spend) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(38,2)) AS avg_customer_value,
       CAST(((2 * sum(order_count) * 100 + count(*)) // (2 * count(*))) / 100 AS DECIMAL(38,2)) AS avg_orders_per_customer
FROM report
"""

VERIFY_SAVED_REPORT_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT 'customer_report' AS table_name, count(*) AS total_rows,
       count(DISTINCT customer_name) AS unique_customers,
       count(DISTINCT segment) AS segments
FROM report
"""

QUALITY_REPORT_SQL = """
SELECT 'Customers' AS table_name, metric, value FROM (
  SELECT count(*) AS total_rows, count(DISTINCT c_custkey) AS unique_customers,
         count(*) FILTER (WHERE c_custkey IS NULL) AS null_keys,
         count(*) FILTER (WHERE c_name IS NULL) AS null_names,
         count(*) FILTER (WHERE c_acctbal < 0) AS negative_balances
  FROM accounts
) UNPIVOT (value FOR metric IN (total_rows, unique_customers, null_keys, null_names, negative_balances))
UNION ALL
SELECT 'Orders' AS table_name, metric, value FROM (
  SELECT count(*) AS total_rows, count(DISTINCT o_orderkey) AS unique_orders,
         count(*) FILTER (WHERE o_custkey IS NULL) AS null_customer_keys,
         count(*) FILTER (WHERE o_orderdate IS NULL) AS null_dates,
         count(*) FILTER (WHERE o_totalprice < 0) AS negative_prices
  FROM account_orders
) UNPIVOT (value FOR metric IN (total_rows, unique_orders, null_customer_keys, null_dates, negative_prices))
"""

RECENT_DAILY_SALES_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT order_date AS date, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_sales,
       count(*) AS order_count
FROM clean_orders GROUP BY order_date ORDER BY order_date DESC LIMIT 30
"""

TOP_CITIES_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT c.city, CAST(sum(o.total_price) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT c.customer_id) AS customer_count, count(*) AS order_count
FROM clean_orders o JOIN single_customers c USING (customer_id)
GROUP BY c.city
ORDER BY total_revenue DESC, c.city ASC NULLS FIRST LIMIT 20
"""

TOP_CUSTOMERS_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT customer_id, customer_name, total_spend, order_count FROM buyers
ORDER BY total_spend DESC, customer_id LIMIT 5
"""

TOP_REPEAT_CUSTOMERS_SQL = WAREHOUSE_CLEAN_CTES_SQL + """
SELECT customer_id, count(*) AS order_count,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_spend
FROM clean_orders GROUP BY customer_id HAVING count(*) > 1
ORDER BY order_count DESC, customer_id LIMIT 20
"""

REPORT_SCHEMA_SQL = """
SELECT * FROM (VALUES
  ('customer_name', 'string'), ('city', 'string'), ('total_spend', 'decimal(38,2)'),
  ('order_count', 'bigint'), ('segment', 'string'), ('first_order_date', 'date'),
  ('last_order_date', 'date')
) AS t(col_name, data_type)
"""
