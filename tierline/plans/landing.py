"""Landing folders of CSV files: keep the files whose header fits, report the rest.

A landing folder can hold files of several layouts. Reading it as one CSV
table would merge them by position, putting order fields under customer
headings. This job reads each file's first line, keeps only files whose
header names the expected columns in order, reads those with the explicit
schema and writes a report of the rejected files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierline.sources import csv_path_query, read_checked_csv_folder, write_parquet


def checked_landing_job(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    out_dir: str,
    glob: str | None = None,
) -> DataFrame:
    """Write ``accepted`` rows and ``rejected_files`` under ``out_dir``; return the rows."""
    rows, rejected = read_checked_csv_folder(spark, folder, schema, glob)
    write_parquet(rejected, f"{out_dir}/rejected_files")
    write_parquet(rows, f"{out_dir}/accepted")
    return spark.read.schema(schema).parquet(f"{out_dir}/accepted")


def complete_customers(spark: SparkSession, path: str) -> DataFrame:
    """Records in the customer files at ``path``, and those with an id, both names and an email."""
    needed = " AND ".join(f"{c} <> ''" for c in ("customer_id", "first_name", "last_name", "email"))
    counts = f"count(*) AS row_count, count_if({needed}) AS rows_after_cleaning"
    return csv_path_query(spark, path, counts, header=True)
