"""Distributed percent rank and exact quantiles.

``percent_rank()`` over an unpartitioned window moves every row into a
single task. Here rows are first collapsed to one row per distinct value
(so a value shared by a third of the rows is one row), the distinct values
are range-partitioned and prefix-summed within each partition, and the
partition offsets -- one row per partition, bounded by the partition count
-- are prefix-summed and broadcast. The range-partitioned table is
checkpointed once, so every later use sees the same partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import ensure_checkpoint_dir


def value_prefix_counts(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``value``: ``value, cnt, smaller``.

    ``cnt`` is the number of rows holding the value; ``smaller`` the number
    of non-null rows with a strictly smaller value.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranged = (
        counts.repartitionByRange(n_parts, F.col(value))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before_in_part = Window.partitionBy("_part").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn(
        "_before", F.coalesce(F.sum("cnt").over(before_in_part), F.lit(0))
    )
    # One row per range partition: small and bounded by the partition count.
    offsets = (
        ranged.groupBy("_part")
        .agg(F.sum("cnt").alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    prefix = local.join(F.broadcast(offsets), "_part").select(
        value, "cnt", (F.col("_offset") + F.col("_before")).cast("bigint").alias("smaller")
    )
    # One row per distinct value; written once because every later use (row
    # totals, quantile cuts, the hot-value table, the join back) reads it and
    # scalar subqueries are planned apart from the main query.
    return prefix.checkpoint(eager=True)


def attach_by_value(
    df: DataFrame, value: str, per_value: DataFrame, columns: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Left-join ``columns`` of a one-row-per-value table (with ``cnt``) to rows.

    A value can hold a large share of the rows (a spend of 0 shared by a
    third of all customers). Values holding more than ``1/P`` of the rows --
    at most ``P`` of them, so the table is bounded by the partition count --
    are joined from a broadcast table. The other values go through one
    shuffle join in which no value is hot. Rows that already have their
    columns (hot values) or can match nothing (null values) take part in
    that join with a null key and a salt derived from the row itself, so
    they spread over all partitions instead of meeting in one; the salt is
    a hash, not a random number, so a retried task routes rows the same way.
    The rows are read once.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = per_value.select(F.sum("cnt")).scalar()
    hot = per_value.filter(F.col("cnt") * F.lit(n_parts) > total).select(
        value, *[F.col(c).alias(f"_hot_{c}") for c in columns], F.lit(True).alias("_hot")
    )
    cold = per_value.select(
        F.col(value).alias("_key"), F.lit(0).alias("_salt"), *[F.col(c).alias(f"_cold_{c}") for c in columns]
    )
    tagged = df.join(F.broadcast(hot), value, "left")
    is_cold = F.col("_hot").isNull() & F.col(value).isNotNull()
    keyed = tagged.withColumns(
        {
            "_key": F.when(is_cold, F.col(value)),
            "_salt": F.when(is_cold, F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n_parts))
            ),
        }
    )
    joined = keyed.join(cold, ["_key", "_salt"], "left")
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in columns],
    )


def percent_rank_from_prefix_counts(
    df: DataFrame, value: str, prefix: DataFrame, out: str = "rank_pct"
) -> DataFrame:
    """Add the percent rank of ``value`` using prefix counts built from ``df``."""
    # Row and null counts as scalar subqueries, each evaluated once per query.
    n = df.select(F.count(F.lit(1))).scalar()
    nulls = df.select(F.count_if(F.col(value).isNull())).scalar()
    ranked = attach_by_value(df, value, prefix, ["smaller"])
    smaller = F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col("smaller") + nulls)
    pct = F.when(n > 1, smaller.cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0))
    return ranked.withColumn(out, pct).drop("smaller")


def percent_rank(
    df: DataFrame, value: str, out: str = "rank_pct", partitions: int | None = None
) -> DataFrame:
    """Add ``(r - 1) / (n - 1)`` where ``r - 1`` counts rows with a smaller value.

    Ties share the lowest rank; nulls sort first (rank 0); the result is 0
    when ``n`` is 1. Equals ``percent_rank() OVER (ORDER BY value)``.
    """
    return percent_rank_from_prefix_counts(df, value, value_prefix_counts(df, value, partitions), out)


def cuts_from_prefix_counts(prefix: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """One row ``q0, q1, ...``: per ``p`` the smallest value with at least
    ``p * n`` values at or below it, from prefix counts. Null when empty."""
    n = prefix.select(F.sum("cnt")).scalar()
    # Counts fit in 20 digits; a narrow decimal keeps p * n exact (a 38-digit
    # operand would make Spark drop the fractional digits of the product).
    at_or_below = F.col("smaller") + F.col("cnt")
    cuts = [
        F.min(
            F.when(
                at_or_below.cast("decimal(20,0)") >= n.cast("decimal(20,0)") * F.lit(Decimal(str(p))),
                F.col(value),
            )
        ).alias(f"q{i}")
        for i, p in enumerate(probs)
    ]
    return prefix.agg(*cuts)


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], partitions: int | None = None
) -> DataFrame:
    """One row with ``q0, q1, ...``: for each ``p``, the smallest value with at
    least ``p * n`` non-null values at or below it. Null on empty input."""
    return cuts_from_prefix_counts(value_prefix_counts(df, value, partitions), value, probs)


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """One row with ``q0, q1, ...`` from a single-pass quantile sketch.

    The rank of each returned value is within ``n / accuracy`` of the exact
    one; this is the cheap choice when that error is acceptable.
    """
    arr = F.percentile_approx(F.col(value), list(probs), accuracy)
    return df.agg(arr.alias("_q")).select(
        *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))]
    )
