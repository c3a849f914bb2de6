"""What a merge of landing lines would change in the orders table, before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.plans.order_feed import FEED_TYPED_CTES_SQL, ORDER_COLUMNS, accepted_lines, latest_versions, type_lines
from tierline.sources import read_inputs


def merge_changes(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders that the latest valid lines of ``feed`` add to ``base`` or change.

    Only orders with a valid line can change, so the others are not looked at.
    ``changed_columns`` names the columns that differ as stored; a null or
    missing amount counts as 0 in ``amount_change``.

    ``base`` is shuffled once and read unsorted past the hashed orders of
    ``feed``. Its repeated rows are dropped after that, where the rows of an
    order are already together.
    """
    values = ORDER_COLUMNS[1:]
    before = base.select(*[F.col(c).alias(f"before_{c}") for c in ORDER_COLUMNS])
    after = latest_versions(accepted_lines(type_lines(feed)))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before_{c}")), F.lit(c)) for c in values])
    )
    added = F.col("before_order_id").isNull()
    change = F.coalesce("total_amount", F.lit(0)) - F.coalesce("before_total_amount", F.lit(0))
    return (
        after.hint("shuffle_hash")
        .join(before, F.col("order_id") == F.col("before_order_id"), "left")
        .distinct()
        .select(
            "order_id",
            F.when(added, "added").otherwise("changed").alias("change"),
            F.when(added, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
            tf.money_total(change).alias("amount_change"),
        )
        .filter((F.col("change") == "added") | (F.size("changed_columns") > 0))
    )


def run_merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_changes(*read_inputs(spark, data_dir, "purchases", "order_feed"))


# ------------------------------------------------ reference SQL (DuckDB)

MERGE_CHANGE_REPORT_SQL = FEED_TYPED_CTES_SQL + """,
before AS (SELECT DISTINCT * FROM purchases),
compared AS (
  SELECT l.order_id, b.order_id IS NULL AS added,
    CASE WHEN b.order_id IS NULL THEN [] ELSE list_filter([
      CASE WHEN l.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
      CASE WHEN l.order_date IS DISTINCT FROM b.order_date THEN 'order_date' END,
      CASE WHEN l.status IS DISTINCT FROM b.status THEN 'status' END,
      CASE WHEN l.total_amount IS DISTINCT FROM b.total_amount THEN 'total_amount' END], lambda x: x IS NOT NULL) END AS changed_columns,
    CAST(coalesce(l.total_amount, 0) - coalesce(b.total_amount, 0) AS DECIMAL(38,2)) AS amount_change
  FROM latest l LEFT JOIN before b ON l.order_id = b.order_id
)
SELECT order_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change, changed_columns, amount_change
FROM compared WHERE added OR len(changed_columns) > 0
"""
