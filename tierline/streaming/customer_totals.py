"""A saved report of customer totals that follows the orders as they change.

The orders are kept as a version log (see ``version_log``), to which a refresh
adds the lines that landed. Totals are computed anew only for customers who
have or had one of these orders; the rows of all others are copied. A small
file written last completes a refresh, and the report alternates between two
folders. So a refresh that stops changes nothing that is read, and runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.plans.order_feed import ORDER_FEED_UPSERT_SQL
from tierline.plans.runs import complete_run, completed_runs
from tierline.schemas import ORDER_FEED
from tierline.sources import write_parquet, written
from tierline.streaming import version_log

REPORT = (
    "customer_id bigint, order_count bigint, total_spend decimal(38,2), first_order_date date, last_order_date date"
)


def customer_totals(orders: DataFrame) -> DataFrame:
    """Orders, spend and first and last order date per customer id; null ids are left out."""
    return orders.filter("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        tf.money_total(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("total_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def saved_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as the last complete refresh left it."""
    slot = (completed_runs(spark, out_dir) - 1) % 2
    return spark.read.schema(REPORT).parquet(f"{out_dir}/report/slot={slot}")


def build_totals(orders: DataFrame, out_dir: str) -> None:
    """Save the first report, of ``orders`` (repeats once), unless there is one."""
    spark = orders.sparkSession
    if completed_runs(spark, out_dir):
        return
    version_log.start_log(orders, f"{out_dir}/log")
    write_parquet(customer_totals(version_log.current_orders(spark, f"{out_dir}/log")), f"{out_dir}/report/slot=0")
    complete_run(spark, out_dir, 0)


def refresh_totals(lines: DataFrame, batch_id: int, out_dir: str) -> None:
    """Bring the report up to date with the landing lines of one batch."""
    spark, log, run = lines.sparkSession, f"{out_dir}/log", batch_id + 1
    if completed_runs(spark, out_dir) > run:
        return
    version_log.append_batch(lines, batch_id, log)
    versions = version_log.all_versions(spark, log)
    arrived = version_log.batch(spark, batch_id, log).select("order_id")
    # Whoever is named in any version: a customer may lose an order to another.
    customers = versions.join(arrived, "order_id", "left_semi").select("customer_id").distinct()
    customers = written(customers, "changed-customers")
    current = version_log.current_orders(spark, log)
    renewed = customer_totals(current.join(customers, "customer_id", "left_semi"))
    others = saved_totals(spark, out_dir).join(customers, "customer_id", "left_anti")
    write_parquet(others.unionByName(renewed), f"{out_dir}/report/slot={run % 2}")
    complete_run(spark, out_dir, run)


def refresh_from_landing(
    spark: SparkSession, landing_path: str, out_dir: str, files_per_batch: int = 100, batches_per_fold: int = 10
) -> None:
    """Refresh the report with every landing file that is there and not yet in it; then stop."""

    def refresh(lines: DataFrame, batch_id: int) -> None:
        refresh_totals(lines, batch_id, out_dir)
        if (batch_id + 1) % batches_per_fold == 0:
            version_log.fold(lines.sparkSession, f"{out_dir}/log")

    query = (
        spark.readStream.schema(ORDER_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------ reference SQL (DuckDB)

CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS order_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_spend,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({ORDER_FEED_UPSERT_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
