"""Change history of landed orders: every version with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.plans.order_feed import FEED_TYPED_CTES_SQL, ORDER_COLUMNS, accepted_lines, type_lines
from tierline.session import new_run_folder
from tierline.sources import read_input, write_parquet, written

VALUES = [c for c in ORDER_COLUMNS if c != "order_id"]


def change_history(accepted: DataFrame) -> DataFrame:
    """One row per change of an order, from accepted feed lines (repeats allowed).

    Of lines that arrived at the same moment the last one counts. A line that
    repeats the values before it is no change. Periods follow each other
    without gaps: ``valid_to`` is null for the current version only. To see the
    orders as of a time ``t``, keep ``valid_from <= t`` and ``valid_to`` null or
    after ``t``.
    """
    last = F.max(F.struct("file_name", "line_no", *VALUES)).alias("_v")
    lines = accepted.groupBy("order_id", "arrived_at").agg(last).select(
        "order_id", F.struct(*[F.col(f"_v.{c}").alias(c) for c in VALUES]).alias("version"), "arrived_at"
    )
    by_arrival = Window.partitionBy("order_id").orderBy("arrived_at")
    changes = lines.withColumn("before", F.lag("version").over(by_arrival)).filter(
        ~F.col("version").eqNullSafe(F.col("before"))
    )
    return (
        changes.withColumn("valid_to", F.lead("arrived_at").over(by_arrival))
        .select("order_id", "version.*", F.col("arrived_at").alias("valid_from"), "valid_to")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def order_history_job(spark: SparkSession, feed: DataFrame, out_path: str) -> DataFrame:
    """Write the change history of all landed orders to ``out_path`` (replacing it); read it back."""
    history = change_history(accepted_lines(type_lines(feed)))
    write_parquet(history, out_path)
    return spark.read.schema(history.schema).parquet(out_path)


def value_at_month_ends(history: DataFrame) -> DataFrame:
    """Orders and their value per status at the end of each month, as known then.

    A version enters the sums in the month it became valid and leaves them in
    the month it was replaced, so versions are reduced to one change per month
    and status. Only those changes, a few per month, are carried on to all
    later months.
    """
    def change(at: str, sign: int) -> Column:
        return F.struct(
            F.trunc(at, "month").alias("month"),
            "status",
            F.lit(sign).cast("bigint").alias("order_count"),
            tf.money_total(F.lit(sign) * F.col("total_amount")).alias("total_amount"),
        )

    sums = [F.sum("order_count").alias("order_count"), tf.money_total(F.sum("total_amount")).alias("total_amount")]
    moves = history.select(F.inline(F.array(change("valid_from", 1), change("valid_to", -1))))
    monthly = written(moves.filter("month is not null").groupBy("month", "status").agg(*sums), "month-changes")
    last = monthly.select(F.max("month")).scalar()
    later = F.sequence(F.col("month"), last, F.expr("interval 1 month"))
    return (
        monthly.withColumn("month", F.explode(later))
        .groupBy(F.last_day("month").alias("month_end"), "status")
        .agg(*sums)
        .filter("order_count > 0")
    )


def run_orders_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_at_month_ends(run_order_change_history(spark, data_dir))


def run_order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_input(spark, data_dir, "order_feed")
    return order_history_job(spark, feed, new_run_folder(spark, "order-history"))


# ------------------------------------------------ reference SQL (DuckDB)

ORDER_CHANGE_HISTORY_SQL = FEED_TYPED_CTES_SQL + """,
moments AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY order_id, arrived_at ORDER BY file_name DESC, line_no DESC) = 1
),
changes AS (
  SELECT * FROM moments
  QUALIFY (customer_id, order_date, status, total_amount) IS DISTINCT FROM
    lag((customer_id, order_date, status, total_amount)) OVER (PARTITION BY order_id ORDER BY arrived_at)
)
SELECT order_id, customer_id, order_date, status, total_amount, arrived_at AS valid_from,
       lead(arrived_at) OVER w AS valid_to, lead(arrived_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY arrived_at)
"""

ORDERS_AS_KNOWN_ON_SQL = f"""
WITH history AS ({ORDER_CHANGE_HISTORY_SQL}),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH)) AS month
  FROM history
)
SELECT last_day(month) AS month_end, status, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM months JOIN history ON valid_from < month + INTERVAL 1 MONTH
  AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
GROUP BY month, status
"""
