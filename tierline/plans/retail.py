"""Retail customers and orders: profiling, cleaning and the customer order report.

The batch job reads ``shoppers`` and ``purchases`` with fixed schemas,
profiles nulls, drops incomplete rows (a null in any column) and publishes
daily sales, city and state revenue, repeat customers, the top customer of
each city and the per-customer order report.

Every per-customer figure is aggregated from the orders first and joined to
the customers afterwards: a customer who places a tenth of all orders is
reduced inside each task before the shuffle, and the join sees one row per
customer on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.operators import (
    cleaning_impact,
    cleaning_impact_from,
    drop_nulls,
    input_profile,
    null_profile,
    null_profile_from,
    row_counts,
    standardize_text,
    top_row_per_group,
)
from tierline.session import new_run_folder
from tierline.sources import read_input, read_inputs, save_table, write_parquet, written

ORDER_REPORT_TABLE = "customer_order_report"
# Repeat buyers have more than this many complete orders.
MORE_THAN = 2


#: What the reports need of customers and orders, each with its key.
CONTACT_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state"]
PLACE_COLUMNS = ["customer_id", "city", "state"]
ORDER_COLUMNS = ["order_id", "customer_id", "total_amount"]
DAY_COLUMNS = ["order_id", "order_date", "total_amount"]


def kept(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Complete rows only, identical repeats once.

    All columns are checked for nulls, but only ``columns`` are shuffled to
    find repeats. The table's key must be among them, and rows that share it
    must be copies.
    """
    complete = drop_nulls(df)
    return (complete.select(*columns) if columns else complete).distinct()


def spend_by_customer(purchases: DataFrame) -> DataFrame:
    """Per customer id: summed amount and number of orders.

    Inputs are distinct rows, and rows that share an ``order_id`` are copies
    of one order, so the row count is the number of distinct orders.
    """
    return purchases.groupBy("customer_id").agg(
        tf.money_total(F.sum("total_amount")).alias("total_spend"),
        F.count(F.lit(1)).alias("order_count"),
    )


def rolling_sales(daily: DataFrame) -> DataFrame:
    """Sales of each calendar day, and of the last 7 and 28 days up to it.

    ``daily`` has one row per order date (see :func:`daily_sales`). Every day
    adds its sales to the 28 days from itself on, so days are never gathered
    in one task, and days without orders appear too.
    """
    daily = written(daily, "daily-sales")
    first, last = daily.select(F.min("order_date")).scalar(), daily.select(F.max("order_date")).scalar()
    sales = daily.select(
        "total_sales", "order_date", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("days_ago")
    ).withColumn("order_date", F.date_add("order_date", F.col("days_ago")))
    calendar = daily.filter(F.col("order_date") == first).select(
        F.lit(0).alias("total_sales"), F.explode(F.sequence(first, last)).alias("order_date"), F.lit(0).alias("days_ago")
    )

    def within(days: int):
        recent = F.when(F.col("days_ago") < days, F.col("total_sales")).otherwise(0)
        return tf.money_total(F.sum(recent))

    return (
        sales.unionByName(calendar)
        .filter(F.col("order_date") <= last)
        .groupBy("order_date")
        .agg(within(1).alias("total_sales"), within(7).alias("sales_7d"), within(28).alias("sales_28d"))
    )


def revenue_subtotals(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders and revenue per city, per state and in all; ``level`` names which.

    A null city or state is a value of its own. Orders are reduced to their
    customer and then to the city before the subtotals are formed.
    """
    customers = shoppers.select("customer_id", "state", "city").distinct()
    orders = purchases.select("order_id", "customer_id", "total_amount").distinct()
    cities = (
        spend_by_customer(orders.filter("customer_id is not null"))
        .join(customers, "customer_id")
        .groupBy("state", "city")
        .agg(F.sum("order_count").alias("order_count"), F.sum("total_spend").alias("total_spend"))
    )
    level = F.element_at(F.array(F.lit("city"), F.lit("state"), F.lit("all"), F.lit("all")), F.grouping_id().cast("int") + 1)
    return (
        cities.rollup("state", "city")
        .agg(
            level.alias("level"),
            F.sum("order_count").alias("order_count"),
            tf.money_total(F.sum("total_spend")).alias("total_revenue"),
        )
        .select("level", "state", "city", "order_count", "total_revenue")
    )


def report_from_totals(shoppers: DataFrame, totals: DataFrame) -> DataFrame:
    """Per-customer totals joined to kept customers: the customer order report."""
    return totals.join(shoppers, "customer_id", "inner").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "state",
        "total_spend",
        "order_count",
    )


def customer_order_report(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Kept purchases per kept customer: contact columns, spend and order count."""
    return report_from_totals(shoppers, spend_by_customer(purchases))


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Total amount per order date, ascending."""
    return (
        purchases.groupBy("order_date")
        .agg(tf.money_total(F.sum("total_amount")).alias("total_sales"))
        .orderBy("order_date")
    )


def city_state_revenue_from_totals(shoppers: DataFrame, totals: DataFrame) -> DataFrame:
    return totals.join(shoppers, "customer_id", "inner").groupBy("city", "state").agg(
        tf.money_total(F.sum("total_spend")).alias("total_revenue")
    )


def revenue_by_city_state(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    return city_state_revenue_from_totals(shoppers, spend_by_customer(purchases))


def revenue_by_state(city_state: DataFrame) -> DataFrame:
    return city_state.groupBy("state").agg(
        tf.money_total(F.sum("total_revenue")).alias("state_total_revenue")
    )


def repeat_details_from_totals(shoppers: DataFrame, totals: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    return (
        totals.filter(F.col("order_count") > more_than)
        .join(shoppers, "customer_id", "inner")
        .select("customer_id", "first_name", "last_name", "email", "city", "order_count")
    )


def repeat_customer_details(shoppers: DataFrame, purchases: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    return repeat_details_from_totals(shoppers, spend_by_customer(purchases), more_than)


def repeat_customer_count(purchases: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    return (
        spend_by_customer(purchases)
        .filter(F.col("order_count") > more_than)
        .agg(F.count(F.lit(1)).alias("total_repeat_customers"))
    )


def top_customer_per_city(report: DataFrame) -> DataFrame:
    """Highest-spending customer of each city; equal spend goes to the smaller id."""
    return top_row_per_group(
        report,
        ["city"],
        [F.col("total_spend"), -F.col("customer_id")],
        ["state", "customer_id", "first_name", "last_name", "email", "total_spend"],
    ).select("city", "state", "customer_id", "first_name", "last_name", "email", "total_spend")


def order_report_totals(report: DataFrame) -> DataFrame:
    return report.agg(
        tf.money_total(F.sum("total_spend")).alias("grand_total_revenue"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.count(F.lit(1)).alias("total_customers"),
    )


def valid_orders(purchases: DataFrame) -> DataFrame:
    """Complete orders with a positive amount; repeats kept."""
    return drop_nulls(purchases).filter(F.col("total_amount") > 0)


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """Identical repeated rows once; rows differing in any column all stay."""
    return purchases.distinct()


def standardize_shoppers(shoppers: DataFrame) -> DataFrame:
    """Trim text; lower-case email, title-case city, upper-case state; pad zips.

    Idempotent, and the input's case does not matter for email, city and
    state. Identical repeated rows appear once.
    """
    text = [f.name for f in shoppers.schema.fields if f.dataType.simpleString() == "string"]
    out = standardize_text(shoppers, [c for c in text if c not in ("email", "city", "state")])
    out = standardize_text(out, ["email"], "lower")
    out = standardize_text(out, ["city"], "title")
    out = standardize_text(out, ["state"], "upper")
    return out.withColumn("zip_code", tf.pad_zip("zip_code")).distinct()


def retail_order_etl(
    spark: SparkSession,
    shoppers: DataFrame,
    purchases: DataFrame,
    out_dir: str,
    table_name: str = ORDER_REPORT_TABLE,
    more_than: int = MORE_THAN,
) -> DataFrame:
    """Profile, clean and publish the retail outputs; return the saved report.

    Writes under ``out_dir``: ``input_profile`` (one scan per raw input),
    ``null_profile`` and ``cleaning_impact`` derived from it,
    ``customer_totals`` (purchases aggregated per customer once), the kept
    inputs, ``daily_sales``, ``revenue_by_city_state``, ``revenue_by_state``,
    ``repeat_customers``, ``top_customer_per_city`` and the report table.
    Every output is replaced, so a rerun leaves the same files.
    """
    # One scan of each raw input gives both the null profile and the
    # cleaning impact; both are derived from the small written profile.
    write_parquet(
        input_profile({"shoppers": ("customers", shoppers), "purchases": ("orders", purchases)}),
        f"{out_dir}/input_profile",
    )
    profile = spark.read.parquet(f"{out_dir}/input_profile")
    write_parquet(null_profile_from(profile), f"{out_dir}/null_profile")
    write_parquet(cleaning_impact_from(profile), f"{out_dir}/cleaning_impact")
    write_parquet(kept(shoppers, CONTACT_COLUMNS), f"{out_dir}/kept_shoppers")
    write_parquet(kept(purchases, [*ORDER_COLUMNS, "order_date"]), f"{out_dir}/kept_purchases")
    k_shoppers = spark.read.parquet(f"{out_dir}/kept_shoppers")
    k_purchases = spark.read.parquet(f"{out_dir}/kept_purchases")
    # The purchases are aggregated per customer once; the city, repeat-buyer
    # and report outputs all start from these totals.
    write_parquet(spend_by_customer(k_purchases), f"{out_dir}/customer_totals")
    totals = spark.read.parquet(f"{out_dir}/customer_totals")
    write_parquet(daily_sales(k_purchases), f"{out_dir}/daily_sales")
    write_parquet(city_state_revenue_from_totals(k_shoppers, totals), f"{out_dir}/revenue_by_city_state")
    write_parquet(
        revenue_by_state(spark.read.parquet(f"{out_dir}/revenue_by_city_state")),
        f"{out_dir}/revenue_by_state",
    )
    write_parquet(
        repeat_details_from_totals(k_shoppers, totals, more_than), f"{out_dir}/repeat_customers"
    )
    saved = save_table(report_from_totals(k_shoppers, totals), table_name, f"{out_dir}/{table_name}")
    write_parquet(top_customer_per_city(saved), f"{out_dir}/top_customer_per_city")
    return saved


# ------------------------------------------------- entry points over tables


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "shoppers"), read_input(spark, data_dir, "purchases")


def _kept(
    spark: SparkSession, data_dir: str, of_customers: list[str] = CONTACT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    shoppers, purchases = _raw(spark, data_dir)
    return kept(shoppers, of_customers), kept(purchases, ORDER_COLUMNS)


def run_dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers, purchases = _raw(spark, data_dir)
    return row_counts({"customers": shoppers, "orders": purchases})


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers, purchases = _raw(spark, data_dir)
    return null_profile(shoppers, "shoppers").unionByName(null_profile(purchases, "purchases"))


def run_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers, purchases = _raw(spark, data_dir)
    return cleaning_impact({"customers": shoppers, "orders": purchases})


def run_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(read_input(spark, data_dir, "purchases"))


def run_distinct_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_purchases(read_input(spark, data_dir, "purchases"))


def run_standardize_shopper_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_shoppers(read_input(spark, data_dir, "shoppers"))


def run_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_sales(daily_sales(kept(read_input(spark, data_dir, "purchases"), DAY_COLUMNS)))


def run_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_subtotals(*read_inputs(spark, data_dir, "shoppers", "purchases"))


def run_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales(kept(read_input(spark, data_dir, "purchases"), DAY_COLUMNS))


def run_revenue_by_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_city_state(*_kept(spark, data_dir, PLACE_COLUMNS))


def run_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_state(revenue_by_city_state(*_kept(spark, data_dir, PLACE_COLUMNS)))


def run_repeat_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customer_details(*_kept(spark, data_dir))


def run_repeat_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customer_count(kept(read_input(spark, data_dir, "purchases"), ORDER_COLUMNS))


def run_top_customer_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customer_per_city(customer_order_report(*_kept(spark, data_dir)))


def run_retail_order_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers, purchases = _raw(spark, data_dir)
    return retail_order_etl(spark, shoppers, purchases, new_run_folder(spark, "retail-etl"))


def run_order_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_report_totals(customer_order_report(*_kept(spark, data_dir)))


# ------------------------------------------------ reference SQL (DuckDB)

# Complete, distinct rows of both retail inputs.
RETAIL_KEPT_CTES_SQL = """
WITH kept_shoppers AS (
  SELECT DISTINCT * FROM shoppers
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND email IS NOT NULL AND phone_number IS NOT NULL AND address IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL
),
kept_purchases AS (
  SELECT DISTINCT * FROM purchases
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND status IS NOT NULL AND total_amount IS NOT NULL
),
report AS (
  SELECT s.customer_id, s.first_name, s.last_name, s.email, s.city, s.state,
         CAST(sum(p.total_amount) AS DECIMAL(38,2)) AS total_spend,
         count(DISTINCT p.order_id) AS order_count
  FROM kept_purchases p JOIN kept_shoppers s ON p.customer_id = s.customer_id
  GROUP BY s.customer_id, s.first_name, s.last_name, s.email, s.city, s.state
)
"""

DATASET_ROW_COUNTS_SQL = """
SELECT 'customers' AS dataset, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'orders', count(*) FROM purchases
"""

NULL_PROFILE_SQL = """
SELECT 'shoppers' AS table_name, column_name, null_count FROM (
  SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE first_name IS NULL) AS first_name,
         count(*) FILTER (WHERE last_name IS NULL) AS last_name,
         count(*) FILTER (WHERE email IS NULL) AS email,
         count(*) FILTER (WHERE phone_number IS NULL) AS phone_number,
         count(*) FILTER (WHERE address IS NULL) AS address,
         count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE state IS NULL) AS state,
         count(*) FILTER (WHERE zip_code IS NULL) AS zip_code
  FROM shoppers
) UNPIVOT (null_count FOR column_name IN (customer_id, first_name, last_name, email,
           phone_number, address, city, state, zip_code))
UNION ALL
SELECT 'purchases', column_name, null_count FROM (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE order_date IS NULL) AS order_date,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE total_amount IS NULL) AS total_amount
  FROM purchases
) UNPIVOT (null_count FOR column_name IN (order_id, customer_id, order_date, status, total_amount))
"""

CLEANING_IMPACT_SQL = """
SELECT 'customers' AS dataset, count(*) AS before_cleaning,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND first_name IS NOT NULL
         AND last_name IS NOT NULL AND email IS NOT NULL AND phone_number IS NOT NULL
         AND address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
         AND zip_code IS NOT NULL) AS after_cleaning,
       count(*) - after_cleaning AS rows_removed
FROM shoppers
UNION ALL
SELECT 'orders', count(*),
       count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
         AND order_date IS NOT NULL AND status IS NOT NULL AND total_amount IS NOT NULL),
       count(*) - count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
         AND order_date IS NOT NULL AND status IS NOT NULL AND total_amount IS NOT NULL)
FROM purchases
"""

VALID_ORDERS_SQL = """
SELECT * FROM purchases
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND status IS NOT NULL AND total_amount IS NOT NULL AND total_amount > 0
"""

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

STANDARDIZE_SHOPPER_TEXT_SQL = """
SELECT DISTINCT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
       lower(trim(email)) AS email, trim(phone_number) AS phone_number,
       trim(address) AS address,
       array_to_string(list_transform(string_split(lower(trim(city)), ' '),
                       lambda w: upper(w[1:1]) || w[2:]), ' ') AS city,
       upper(trim(state)) AS state,
       CASE WHEN regexp_full_match(trim(zip_code), '[0-9]+') AND length(trim(zip_code)) < 5
            THEN lpad(trim(zip_code), 5, '0') ELSE trim(zip_code) END AS zip_code
FROM shoppers
"""

DAILY_SALES_SQL = RETAIL_KEPT_CTES_SQL + """
SELECT order_date, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM kept_purchases GROUP BY order_date ORDER BY order_date
"""

ROLLING_SALES_SQL = RETAIL_KEPT_CTES_SQL + """,
daily AS (SELECT order_date, sum(total_amount) AS sales FROM kept_purchases GROUP BY order_date),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT day AS order_date, coalesce(sales, 0) AS sales FROM days LEFT JOIN daily ON day = order_date)
SELECT order_date, CAST(sales AS DECIMAL(38,2)) AS total_sales,
  CAST(sum(sales) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS DECIMAL(38,2)) AS sales_7d,
  CAST(sum(sales) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS DECIMAL(38,2)) AS sales_28d
FROM filled
"""

REVENUE_SUBTOTALS_SQL = """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM purchases) JOIN (SELECT DISTINCT * FROM shoppers) USING (customer_id)
GROUP BY ROLLUP (state, city)
"""

REVENUE_BY_CITY_STATE_SQL = RETAIL_KEPT_CTES_SQL + """
SELECT s.city, s.state, CAST(sum(p.total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM kept_purchases p JOIN kept_shoppers s ON p.customer_id = s.customer_id
GROUP BY s.city, s.state
"""

REVENUE_BY_STATE_SQL = RETAIL_KEPT_CTES_SQL + """
SELECT s.state, CAST(sum(p.total_amount) AS DECIMAL(38,2)) AS state_total_revenue
FROM kept_purchases p JOIN kept_shoppers s ON p.customer_id = s.customer_id
GROUP BY s.state
"""

REPEAT_CUSTOMER_DETAILS_SQL = RETAIL_KEPT_CTES_SQL + """
SELECT s.customer_id, s.first_name, s.last_name, s.email, s.city, c.order_count
FROM (SELECT customer_id, count(DISTINCT order_id) AS order_count FROM kept_purchases
      GROUP BY customer_id HAVING count(DISTINCT order_id) > 2) c
JOIN kept_shoppers s ON s.customer_id = c.customer_id
"""

REPEAT_CUSTOMER_COUNT_SQL = RETAIL_KEPT_CTES_SQL + """
SELECT count(*) AS total_repeat_customers FROM (
  SELECT customer_id FROM kept_purchases GROUP BY customer_id
  HAVING count(DISTINCT order_id) > 2)
"""

TOP_CUSTOMER_PER_CITY_SQL = RETAIL_KEPT_CTES_SQL + """
SELECT city, state, customer_id, first_name, last_name, email, total_spend FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_spend DESC, customer_id) AS rn
  FROM report) WHERE rn = 1
"""

RETAIL_ORDER_REPORT_SQL = RETAIL_KEPT_CTES_SQL + "SELECT * FROM report"

ORDER_REPORT_TOTALS_SQL = RETAIL_KEPT_CTES_SQL + """
SELECT CAST(sum(total_spend) AS DECIMAL(38,2)) AS grand_total_revenue,
       CAST(sum(order_count) AS BIGINT) AS total_orders, count(*) AS total_customers
FROM report
"""
