"""Relational building blocks with deterministic, skew-safe behaviour."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.ranking import attach_by_value
from tierline.session import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; end ``order`` with a unique key.

    Spark plans a sort next to a limit as a per-task top-k followed by one
    small merge, so this never sorts the whole input.
    """
    return df.orderBy(*order).limit(k)


def top_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    best: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys`` group: the row whose ``best`` tuple is largest.

    Written as ``max(struct(best..., payload...))``, an ordinary aggregate,
    so each task reduces its rows per group before the shuffle. A group that
    holds a third of the input costs no more than a small one, unlike a
    window, which sorts every row of a group in one task. Make ``best``
    unique within a group (negate an id for an ascending tie-break).
    """
    best_names = [f"_best{i}" for i in range(len(best))]
    packed = F.struct(
        *[b.alias(n) for b, n in zip(best, best_names)],
        *[F.col(p).alias(p) for p in payload],
    )
    top = df.groupBy(*keys).agg(F.max(packed).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{p}").alias(p) for p in payload])


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column (or in any of ``subset``)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def complete_rows(df: DataFrame) -> Column:
    """True for rows with no null column."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def labelled_rows(
    labelled: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Stack DataFrames by column name under a label column.

    Columns missing from an input are filled with nulls.
    """
    parts = [df.select(F.lit(label).alias(label_col), *df.columns) for label, df in labelled.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def row_counts(labelled: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset, row_count`` for each labelled input, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("dataset"), "row_count"
        )
        for label, df in labelled.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, null_count`` for every column, in one pass."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    ).select(F.lit(table_name).alias("table_name"), *df.columns)
    return counts.unpivot(["table_name"], df.columns, "column_name", "null_count")


def input_profile(inputs: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Row count, complete rows and null count per column, one aggregate per input.

    ``inputs`` maps a table name to ``(dataset label, DataFrame)``. Returns
    ``table_name, dataset, metric, value`` with metrics ``rows``,
    ``complete`` and ``null:<column>``: everything :func:`null_profile` and
    :func:`cleaning_impact` report, from a single scan of each input.
    """
    parts = []
    for table_name, (label, df) in inputs.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(complete_rows(df)).alias("complete"),
            *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in df.columns],
        )
        parts.append(
            counts.select(F.lit(table_name).alias("table_name"), F.lit(label).alias("dataset"), "*")
            .unpivot(["table_name", "dataset"], counts.columns, "metric", "value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile_from(profile: DataFrame) -> DataFrame:
    """The null profile part of :func:`input_profile`."""
    return profile.filter(F.col("metric").startswith("null:")).select(
        "table_name",
        F.substring(F.col("metric"), 6, 1 << 20).alias("column_name"),
        F.col("value").cast("bigint").alias("null_count"),
    )


def cleaning_impact_from(profile: DataFrame) -> DataFrame:
    """The cleaning impact part of :func:`input_profile`."""
    return (
        profile.groupBy("dataset")
        .agg(
            F.max(F.when(F.col("metric") == "rows", F.col("value"))).cast("bigint").alias("before_cleaning"),
            F.max(F.when(F.col("metric") == "complete", F.col("value"))).cast("bigint").alias("after_cleaning"),
        )
        .withColumn("rows_removed", F.col("before_cleaning") - F.col("after_cleaning"))
    )


def cleaning_impact(labelled: Mapping[str, DataFrame]) -> DataFrame:
    """Rows before and after dropping incomplete rows, per labelled input.

    One aggregate per input counts both numbers in a single scan.
    """
    parts = []
    for label, df in labelled.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("before_cleaning"),
                F.count_if(complete_rows(df)).alias("after_cleaning"),
            ).select(
                F.lit(label).alias("dataset"),
                "before_cleaning",
                "after_cleaning",
                (F.col("before_cleaning") - F.col("after_cleaning")).alias("rows_removed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_group_value(
    df: DataFrame, key: str, value: Column, name: str
) -> DataFrame:
    """Attach a per-group aggregate to each row with a non-null ``key``.

    The groups are aggregated first (partial aggregation per task) and
    joined back on the key; rows with a null key have no group and drop
    out, as a correlated equality does. Groups holding a large share of the
    rows are joined from a bounded broadcast table (see
    :func:`attach_by_value`), so no join task
    receives a whole hot group.
    """
    # Written once: the join reads it for the total, the large and the other groups.
    groups = materialize(
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(value.alias(name), F.count(F.lit(1)).alias("cnt"))
    )
    return attach_by_value(df.filter(F.col(key).isNotNull()), key, groups, [name])
