"""Segment retail customers by total spend, five ways, and compare the methods.

All methods start from the spend profile: every distinct customer with the
sum of its order amounts and its number of orders, zero when it has none.

1. Conditional logic: Gold above ``high``, Silver from ``low`` to ``high``.
2. The same rule as a SQL ``CASE``; it must give identical labels.
3. Buckets with half-open bounds ``[a, b)``, as ``Bucketizer`` assigns them.
4. Data-driven cut points at the 33rd and 66th percentile.
5. Percent rank of the spend among all customers.

Methods 4 and 5 need order statistics over all customers. Neither uses a
single-partition window: both come from one table of per-value counts and
prefix sums (see :mod:`tierline.operators.ranking`), built once and shared.
The comparison labels every customer with all five methods in one pass and
aggregates once by method and tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.operators import approx_quantiles, exact_quantiles, percent_rank, value_prefix_counts
from tierline.operators.ranking import cuts_from_prefix_counts, percent_rank_from_prefix_counts
from tierline.session import materialize, new_run_folder
from tierline.sources import read_input, write_parquet

# Spend thresholds of the fixed rules: Silver from LOW, Gold above HIGH.
LOW, HIGH = 50, 100
# Bucket bounds and their labels: [-inf, 50) Bronze, [50, 100) Silver, [100, inf] Gold.
SPLITS = (float("-inf"), 50.0, 100.0, float("inf"))
LABELS = ("Bronze", "Silver", "Gold")
# Percentile probabilities and percent-rank cuts for Silver and Gold.
PROBS = (0.33, 0.66)
RANK_CUTS = (0.33, 0.66)
# Names of the five methods in the comparison.
METHODS = (
    "1. Conditional Logic",
    "2. SQL CASE",
    "3. Bucketizer",
    "4. Quantile-based",
    "5. Window Ranking",
)


def spend_profile(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every distinct customer with ``total_spend`` and ``order_count`` (0 if none).

    Orders are reduced to one row per customer before the join; null and
    unknown customer ids drop out in the left join from customers.
    """
    totals = (
        purchases.select("order_id", "customer_id", "total_amount")
        .distinct()
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            tf.money_total(F.sum("total_amount")).alias("total_spend"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )
    return (
        shoppers.distinct()
        .join(totals, "customer_id", "left")
        .withColumns(
            {
                "total_spend": F.coalesce("total_spend", tf.money_total(F.lit(0))),
                "order_count": F.coalesce("order_count", F.lit(0).cast("bigint")),
            }
        )
    )


def by_threshold(profile: DataFrame, low=LOW, high=HIGH) -> DataFrame:
    return profile.select("customer_id", "total_spend", tf.tier("total_spend", low, high).alias("segment"))


def by_sql_case(profile: DataFrame, low=LOW, high=HIGH) -> DataFrame:
    return profile.select(
        "customer_id", "total_spend", F.expr(tf.tier_sql("total_spend", low, high)).alias("segment")
    )


def by_bucket(profile: DataFrame, splits: Sequence[float] = SPLITS, labels: Sequence[str] = LABELS) -> DataFrame:
    idx = tf.bucket_index("total_spend", splits)
    return profile.select("customer_id", "total_spend", idx.alias("bucket_index")).withColumn(
        "segment", tf.bucket_label("bucket_index", labels)
    )


def quantile_cuts(profile: DataFrame, probs: Sequence[float] = PROBS, accuracy: int | None = None) -> DataFrame:
    """One row of cut points ``q0, q1``: exact, or from a sketch when ``accuracy`` is set."""
    if accuracy:
        return approx_quantiles(profile, "total_spend", probs, accuracy)
    return exact_quantiles(profile, "total_spend", probs)


def by_quantile(profile: DataFrame, probs: Sequence[float] = PROBS, accuracy: int | None = None) -> DataFrame:
    """Gold at or above the upper cut, Silver at or above the lower cut.

    The cuts are one scalar subquery (an array of both), evaluated once per
    query, so every row is labelled against the same cuts.
    """
    cuts = quantile_cuts(profile, probs, accuracy).select(F.array("q0", "q1")).scalar()
    return profile.select(
        "customer_id",
        "total_spend",
        tf.tier_by_cuts("total_spend", cuts[0], cuts[1]).alias("segment"),
    )


def by_rank(profile: DataFrame, cuts: Sequence[float] = RANK_CUTS) -> DataFrame:
    ranked = percent_rank(profile, "total_spend", "rank_pct")
    return ranked.select(
        "customer_id",
        "total_spend",
        "rank_pct",
        tf.tier_by_cuts("rank_pct", F.lit(cuts[0]), F.lit(cuts[1])).alias("segment"),
    )


def summarize(labelled: DataFrame) -> DataFrame:
    """Per tier: customers, revenue and mean spend; by revenue descending."""
    return (
        labelled.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            tf.money_total(F.sum("total_spend")).alias("total_revenue"),
            tf.mean_half_up(F.sum("total_spend"), F.count("total_spend")).alias(
                "avg_spend_per_customer"
            ),
        )
        .orderBy(F.col("total_revenue").desc(), "segment")
    )


def method_comparison(
    profile: DataFrame,
    low=LOW,
    high=HIGH,
    splits: Sequence[float] = SPLITS,
    labels: Sequence[str] = LABELS,
    probs: Sequence[float] = PROBS,
    rank_cuts: Sequence[float] = RANK_CUTS,
) -> DataFrame:
    """``method, segment, customer_count, total_revenue, avg_spend`` for all five methods.

    The per-value prefix counts are built once and give both the quantile
    cuts and the percent ranks. Each customer row carries five labels,
    which are unpivoted and aggregated in one group-by.
    """
    prefix = value_prefix_counts(profile, "total_spend")
    cuts = cuts_from_prefix_counts(prefix, "total_spend", probs).select(F.array("q0", "q1")).scalar()
    ranked = percent_rank_from_prefix_counts(profile, "total_spend", prefix, "rank_pct")
    labelled = ranked.select(
        "total_spend",
        tf.tier("total_spend", low, high).alias("m1"),
        F.expr(tf.tier_sql("total_spend", low, high)).alias("m2"),
        tf.bucket_label(tf.bucket_index("total_spend", splits), labels).alias("m3"),
        tf.tier_by_cuts("total_spend", cuts[0], cuts[1]).alias("m4"),
        tf.tier_by_cuts("rank_pct", F.lit(rank_cuts[0]), F.lit(rank_cuts[1])).alias("m5"),
    )
    stacked = labelled.unpivot(
        ["total_spend"], ["m1", "m2", "m3", "m4", "m5"], "method_key", "segment"
    )
    names = F.create_map(*[x for i, m in enumerate(METHODS) for x in (F.lit(f"m{i + 1}"), F.lit(m))])
    return stacked.groupBy(names[F.col("method_key")].alias("method"), "segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        tf.money_total(F.sum("total_spend")).alias("total_revenue"),
        tf.mean_half_up(F.sum("total_spend"), F.count("total_spend")).alias("avg_spend"),
    )


def method_pivot(comparison: DataFrame, labels: Sequence[str] = ("Gold", "Silver", "Bronze")) -> DataFrame:
    """One row per method with its customer count per tier, 0 when empty.

    The tier values are given, so Spark does not run a job to find them.
    """
    pivoted = comparison.groupBy("method").pivot("segment", list(labels)).agg(
        F.sum("customer_count")
    )
    return pivoted.select(
        "method", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in labels]
    )


def spend_segmentation_job(
    spark: SparkSession, shoppers: DataFrame, purchases: DataFrame, out_dir: str
) -> DataFrame:
    """Build the profile, label all customers five ways, publish comparison and pivot.

    Writes ``spend_profile``, ``method_comparison`` and ``method_pivot``
    under ``out_dir``; returns the comparison read back.
    """
    write_parquet(spend_profile(shoppers, purchases), f"{out_dir}/spend_profile")
    profile = spark.read.parquet(f"{out_dir}/spend_profile")
    write_parquet(method_comparison(profile), f"{out_dir}/method_comparison")
    comparison = spark.read.parquet(f"{out_dir}/method_comparison")
    write_parquet(method_pivot(comparison), f"{out_dir}/method_pivot")
    return comparison


# ------------------------------------------------- entry points over tables


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_profile(read_input(spark, data_dir, "shoppers"), read_input(spark, data_dir, "purchases"))


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile with no column of the customers but their id.

    Customer rows with the same id are copies, so nothing else is needed to
    count each customer once.
    """
    shoppers = read_input(spark, data_dir, "shoppers").select("customer_id")
    return spend_profile(shoppers, read_input(spark, data_dir, "purchases")).select("customer_id", "total_spend")


def run_customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir)


def run_segment_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_threshold(_spend(spark, data_dir))


def run_segment_by_sql_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_sql_case(_spend(spark, data_dir))


def run_segment_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-method comparison itself, computed without publishing anything."""
    return method_comparison(materialize(_spend(spark, data_dir)))


def run_segment_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_bucket(_spend(spark, data_dir))


def run_segment_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_quantile(materialize(_spend(spark, data_dir)))


def run_segment_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_rank(materialize(_spend(spark, data_dir)))


def run_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(by_threshold(_spend(spark, data_dir)))


def run_spend_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = read_input(spark, data_dir, "shoppers")
    purchases = read_input(spark, data_dir, "purchases")
    return spend_segmentation_job(spark, shoppers, purchases, new_run_folder(spark, "segmentation"))


def run_segment_method_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "segmentation")
    spend_segmentation_job(
        spark, read_input(spark, data_dir, "shoppers"), read_input(spark, data_dir, "purchases"), out
    )
    return spark.read.parquet(f"{out}/method_pivot")


# ------------------------------------------------ reference SQL (DuckDB)

SPEND_PROFILE_CTES_SQL = """
WITH totals AS (
  SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spend,
         count(DISTINCT order_id) AS order_count
  FROM (SELECT DISTINCT * FROM purchases) WHERE customer_id IS NOT NULL
  GROUP BY customer_id
),
profile AS (
  SELECT s.*, coalesce(t.total_spend, 0)::DECIMAL(38,2) AS total_spend,
         coalesce(t.order_count, 0)::BIGINT AS order_count
  FROM (SELECT DISTINCT * FROM shoppers) s LEFT JOIN totals t USING (customer_id)
),
ranked AS (
  SELECT *, percent_rank() OVER (ORDER BY total_spend) AS rank_pct,
         count(*) OVER () AS n,
         count(*) OVER (ORDER BY total_spend RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below
  FROM profile
),
cuts AS (
  SELECT min(total_spend) FILTER (WHERE at_or_below >= 0.33 * n) AS q0,
         min(total_spend) FILTER (WHERE at_or_below >= 0.66 * n) AS q1
  FROM ranked
),
labelled AS (
  SELECT r.customer_id, r.total_spend, r.rank_pct,
         CASE WHEN total_spend > 100 THEN 'Gold' WHEN total_spend >= 50 THEN 'Silver' ELSE 'Bronze' END AS m1,
         CASE WHEN total_spend > 100 THEN 'Gold' WHEN total_spend >= 50 AND total_spend <= 100 THEN 'Silver' ELSE 'Bronze' END AS m2,
         CASE WHEN total_spend IS NULL THEN NULL WHEN total_spend < 50 THEN 0 WHEN total_spend < 100 THEN 1 ELSE 2 END AS bucket_index,
         CASE WHEN total_spend IS NULL THEN 'Unknown' WHEN total_spend < 50 THEN 'Bronze' WHEN total_spend < 100 THEN 'Silver' ELSE 'Gold' END AS m3,
         CASE WHEN total_spend >= c.q1 THEN 'Gold' WHEN total_spend >= c.q0 THEN 'Silver' ELSE 'Bronze' END AS m4,
         CASE WHEN rank_pct >= 0.66 THEN 'Gold' WHEN rank_pct >= 0.33 THEN 'Silver' ELSE 'Bronze' END AS m5
  FROM ranked r CROSS JOIN cuts c
),
comparison AS (
  SELECT method, segment, count(*) AS customer_count,
         CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sign(sum(total_spend)) * ((2 * abs(CAST(sum(total_spend) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(38,2)) AS avg_spend
  FROM (
    SELECT '1. Conditional Logic' AS method, m1 AS segment, total_spend FROM labelled
    UNION ALL SELECT '2. SQL CASE', m2, total_spend FROM labelled
    UNION ALL SELECT '3. Bucketizer', m3, total_spend FROM labelled
    UNION ALL SELECT '4. Quantile-based', m4, total_spend FROM labelled
    UNION ALL SELECT '5. Window Ranking', m5, total_spend FROM labelled
  ) GROUP BY method, segment
)
"""

CUSTOMER_SPEND_PROFILE_SQL = SPEND_PROFILE_CTES_SQL + "SELECT * FROM profile"
SEGMENT_BY_THRESHOLD_SQL = SPEND_PROFILE_CTES_SQL + (
    "SELECT customer_id, total_spend, m1 AS segment FROM labelled"
)
SEGMENT_BY_SQL_CASE_SQL = SPEND_PROFILE_CTES_SQL + (
    "SELECT customer_id, total_spend, m2 AS segment FROM labelled"
)
SEGMENT_METHOD_COMPARISON_SQL = SPEND_PROFILE_CTES_SQL + "SELECT * FROM comparison"
SEGMENT_BY_BUCKET_SQL = SPEND_PROFILE_CTES_SQL + (
    "SELECT customer_id, total_spend, CAST(bucket_index AS INTEGER) AS bucket_index, m3 AS segment FROM labelled"
)
SEGMENT_BY_QUANTILE_SQL = SPEND_PROFILE_CTES_SQL + (
    "SELECT customer_id, total_spend, m4 AS segment FROM labelled"
)
SEGMENT_BY_RANK_SQL = SPEND_PROFILE_CTES_SQL + (
    "SELECT customer_id, total_spend, rank_pct, m5 AS segment FROM labelled"
)
SEGMENT_SUMMARY_SQL = SPEND_PROFILE_CTES_SQL + """
SELECT segment, customer_count, total_revenue, avg_spend AS avg_spend_per_customer
FROM comparison WHERE method = '1. Conditional Logic' ORDER BY total_revenue DESC
"""
SPEND_SEGMENTATION_JOB_SQL = SPEND_PROFILE_CTES_SQL + "SELECT * FROM comparison"
SEGMENT_METHOD_PIVOT_SQL = SPEND_PROFILE_CTES_SQL + """
SELECT method,
       coalesce(sum(customer_count) FILTER (WHERE segment = 'Gold'), 0)::BIGINT AS Gold,
       coalesce(sum(customer_count) FILTER (WHERE segment = 'Silver'), 0)::BIGINT AS Silver,
       coalesce(sum(customer_count) FILTER (WHERE segment = 'Bronze'), 0)::BIGINT AS Bronze
FROM comparison GROUP BY method
"""
