"""Cohorts, exports and partitioned copies built from the saved customer report.

These jobs read the report table that the warehouse job saved; they never
recompute it. Cohort sizes come from one conditional aggregate, one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.operators import top_k
from tierline.plans import warehouse as wh
from tierline.session import new_run_folder
from tierline.sources import read_csv_as_text, write_by_month, write_csv, write_parquet

# Cohort parameters: the tier to select, the high-value spend bound and the
# order count that makes a customer active.
TIER, ABOVE, AT_LEAST = "Gold", 5000000, 30


def cohort_by_tier(report: DataFrame, tier: str = TIER) -> DataFrame:
    return report.filter(F.col("segment") == F.lit(tier))


def cohort_high_value(report: DataFrame, above=ABOVE, k: int = 15) -> DataFrame:
    """Top ``k`` report rows by spend among those above ``above``.

    Equal spends go to the name first in code-point order; the remaining
    columns only make the order total.
    """
    return top_k(
        report.filter(F.col("total_spend") > F.lit(above)),
        [
            F.col("total_spend").desc(),
            F.col("customer_name").asc(),
            F.col("city").asc_nulls_first(),
            F.col("order_count").asc(),
            F.col("first_order_date").asc(),
            F.col("last_order_date").asc(),
        ],
        k,
    )


def cohort_city_distribution(report: DataFrame, tier: str = TIER, above=ABOVE, k: int = 10) -> DataFrame:
    """Cities with the most customers of ``tier`` spending above ``above``."""
    counts = (
        report.filter((F.col("segment") == F.lit(tier)) & (F.col("total_spend") > F.lit(above)))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(counts, [F.col("count").desc(), F.col("city").asc_nulls_first()], k)


def cohort_active_breakdown(report: DataFrame, at_least: int = AT_LEAST) -> DataFrame:
    """Per tier, customers with at least ``at_least`` orders: count, revenue, mean."""
    return wh.tier_summary(report.filter(F.col("order_count") >= at_least), avg_name="avg_spend")


def cohort_sizes(report: DataFrame, tier: str = TIER, above=ABOVE, at_least: int = AT_LEAST) -> DataFrame:
    """``metric, value`` for the five cohorts, from one aggregate."""
    is_tier = F.col("segment") == F.lit(tier)
    is_high = F.col("total_spend") > F.lit(above)
    counts = report.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(is_tier).alias("gold_customers"),
        F.count_if(is_high).alias("high_value_customers"),
        F.count_if(is_tier & is_high).alias("gold_high_value"),
        F.count_if(F.col("order_count") >= at_least).alias("active_customers"),
    )
    return counts.unpivot([], counts.columns, "metric", "value").select(
        "metric", F.col("value").cast("bigint").alias("value")
    )


def report_cohort_job(
    spark: SparkSession,
    out_dir: str,
    table_name: str = wh.REPORT_TABLE,
    tier: str = TIER,
    above=ABOVE,
    at_least: int = AT_LEAST,
) -> DataFrame:
    """Publish the cohorts of the saved report; return the cohort sizes.

    Writes ``tier_cohort``, ``high_value``, ``high_value_cities``,
    ``active_breakdown`` and ``cohort_sizes`` under ``out_dir``, replacing
    earlier output.
    """
    report = spark.table(table_name)
    write_parquet(cohort_by_tier(report, tier), f"{out_dir}/tier_cohort")
    write_parquet(cohort_high_value(report, above), f"{out_dir}/high_value")
    write_parquet(cohort_city_distribution(report, tier, above), f"{out_dir}/high_value_cities")
    write_parquet(cohort_active_breakdown(report, at_least), f"{out_dir}/active_breakdown")
    write_parquet(cohort_sizes(report, tier, above, at_least), f"{out_dir}/cohort_sizes")
    return spark.read.parquet(f"{out_dir}/cohort_sizes")


def export_report_csv(report: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write the report as headered CSV into ``path``; read it back as text."""
    write_csv(report, path, single_file)
    return read_csv_as_text(report.sparkSession, path, report.columns)


def orders_by_month(orders: DataFrame, path: str) -> DataFrame:
    """Write clean orders partitioned by order year and month; read them back.

    A filter on ``order_year``/``order_month`` then lists only the matching
    folders.
    """
    write_by_month(orders, path, "order_date", ["order_id"])
    schema = T.StructType(
        [*orders.schema.fields, T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType())]
    )
    return orders.sparkSession.read.schema(schema).parquet(path)


# ------------------------------------------------- entry points over tables


def run_cohort_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_by_tier(wh.saved_report(spark, data_dir))


def run_cohort_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_high_value(wh.saved_report(spark, data_dir))


def run_cohort_city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_city_distribution(wh.saved_report(spark, data_dir))


def run_cohort_active_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_active_breakdown(wh.saved_report(spark, data_dir))


def run_report_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh.saved_report(spark, data_dir)
    return report_cohort_job(spark, new_run_folder(spark, "report-cohorts"))


def run_report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    report = wh.saved_report(spark, data_dir)
    return export_report_csv(report, new_run_folder(spark, "report-csv"))


def run_orders_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = wh.run_clean_orders(spark, data_dir)
    return orders_by_month(orders, new_run_folder(spark, "orders-by-month"))


# ------------------------------------------------ reference SQL (DuckDB)

COHORT_BY_TIER_SQL = wh.WAREHOUSE_CLEAN_CTES_SQL + "SELECT * FROM report WHERE segment = 'Gold'"

COHORT_HIGH_VALUE_SQL = wh.WAREHOUSE_CLEAN_CTES_SQL + """
SELECT * FROM report WHERE total_spend > 5000000
ORDER BY total_spend DESC, customer_name, city NULLS FIRST, order_count,
         first_order_date, last_order_date
LIMIT 15
"""

COHORT_CITY_DISTRIBUTION_SQL = wh.WAREHOUSE_CLEAN_CTES_SQL + """
SELECT city, count(*) AS count FROM report
WHERE segment = 'Gold' AND total_spend > 5000000
GROUP BY city ORDER BY count DESC, city NULLS FIRST LIMIT 10
"""

COHORT_ACTIVE_BREAKDOWN_SQL = wh.WAREHOUSE_CLEAN_CTES_SQL + """
SELECT segment, count(*) AS customer_count,
       CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sign(sum(total_spend)) * ((2 * abs(CAST(sum(total_spend) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(38,2)) AS avg_spend
FROM report WHERE order_count >= 30 GROUP BY segment
"""

REPORT_COHORT_SIZES_SQL = wh.WAREHOUSE_CLEAN_CTES_SQL + """
SELECT metric, value FROM (
  SELECT count(*) AS total_customers,
         count(*) FILTER (WHERE segment = 'Gold') AS gold_customers,
         count(*) FILTER (WHERE total_spend > 5000000) AS high_value_customers,
         count(*) FILTER (WHERE segment = 'Gold' AND total_spend > 5000000) AS gold_high_value,
         count(*) FILTER (WHERE order_count >= 30) AS active_customers
  FROM report
) UNPIVOT (value FOR metric IN (total_customers, gold_customers, high_value_customers,
                                gold_high_value, active_customers))
"""

REPORT_CSV_EXPORT_SQL = wh.WAREHOUSE_CLEAN_CTES_SQL + """
SELECT customer_name, city, CAST(total_spend AS VARCHAR) AS total_spend,
       CAST(order_count AS VARCHAR) AS order_count, segment,
       strftime(first_order_date, '%Y-%m-%d') AS first_order_date,
       strftime(last_order_date, '%Y-%m-%d') AS last_order_date
FROM report
"""

ORDERS_PARTITIONED_WRITE_SQL = wh.WAREHOUSE_CLEAN_CTES_SQL + """
SELECT order_id, customer_id, order_date, total_price,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month
FROM clean_orders
"""
