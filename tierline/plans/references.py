"""Broken links between tables: rows that a join would lose, and keys nobody refers to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources import read_input

# Referring table and column, and the table and column that hold the key.
LINKS = [
    ("purchases", "customer_id", "shoppers", "customer_id"),
    ("account_orders", "o_custkey", "accounts", "c_custkey"),
    ("staff", "department_id", "departments", "department_id"),
    ("projects", "department_id", "departments", "department_id"),
    ("assignments", "emp_id", "staff", "emp_id"),
    ("assignments", "project_id", "projects", "project_id"),
]


def check_link(name: str, references: DataFrame, keys: DataFrame) -> DataFrame:
    """One row on the link from the only column of ``references`` to that of ``keys``.

    References are counted per key before the join, so a frequent key is one row in it.
    """
    used = references.toDF("key").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    known = keys.toDF("key").filter("key is not null").distinct().withColumn("known", F.lit(True))
    unknown = F.col("key").isNotNull() & F.col("known").isNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return used.join(known, "key", "full_outer").agg(
        F.lit(name).alias("link"),
        total(F.lit(True)).alias("row_count"),
        total(F.col("key").isNull()).alias("null_count"),
        total(unknown).alias("unknown_count"),
        F.count_if(unknown).alias("unknown_keys"),
        F.count_if(F.col("n").isNull()).alias("unused_keys"),
    )


def run_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """All links between the retail, warehouse and workforce tables."""
    checks = [
        check_link(
            f"{table}.{column}",
            read_input(spark, data_dir, table).select(column),
            read_input(spark, data_dir, target).select(key),
        )
        for table, column, target, key in LINKS
    ]
    return reduce(DataFrame.unionByName, checks)


# ------------------------------------------------ reference SQL (DuckDB)

REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS link, count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count,
  count(*) FILTER ({column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS unknown_count,
  count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS unknown_keys,
  (SELECT count(DISTINCT {key}) FROM {target}
   WHERE {key} NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL)) AS unused_keys
FROM {table}"""
    for table, column, target, key in LINKS
)
