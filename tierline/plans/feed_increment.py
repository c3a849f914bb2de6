"""Incremental ingest of landing files: each file once, whatever stops or repeats.

A run takes the files that no completed run has taken and writes their accepted
lines (by order month), rejected lines and names into folders of its own
number. One small file written last completes the run. A run that stops earlier
is not read, and the next run takes the same number and replaces its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.order_feed import accepted_lines, quarantined_lines, typed_lines
from tierline.plans.runs import complete_run as _complete
from tierline.plans.runs import completed_runs
from tierline.session import materialize
from tierline.sources import write_by_month, write_parquet

_ORDERS = (
    "file_name string, line_no bigint, arrived_at timestamp, order_id bigint, customer_id bigint, "
    "order_date date, status string, total_amount decimal(18,2)"
)


def _read(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """What the completed runs wrote; folders of other runs are pruned."""
    runs = completed_runs(spark, out_dir)
    if not runs:
        return spark.createDataFrame([], schema)
    columns = spark.createDataFrame([], schema).columns
    rows = spark.read.schema(f"{schema}, run int").parquet(f"{out_dir}/{name}")
    return rows.filter(rows.run < runs).select(*columns)


def ingested_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines of all ingested files."""
    return _read(spark, out_dir, "orders", _ORDERS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of all ingested files, with the first rule that each breaks."""
    return _read(spark, out_dir, "quarantine", "file_name string, line_no bigint, reason string")


def ingest_new_files(spark: SparkSession, feed: DataFrame, out_dir: str) -> None:
    """Ingest the files of ``feed`` that no completed run has ingested.

    A file arrives whole. Without a new file nothing is written. Only one run
    may write to ``out_dir`` at a time.
    """
    new = feed.join(_read(spark, out_dir, "files", "file_name string"), "file_name", "left_anti")
    if new.isEmpty():
        return
    run = completed_runs(spark, out_dir)
    typed = materialize(typed_lines(new))
    write_by_month(accepted_lines(typed), f"{out_dir}/orders/run={run}", "order_date", ["order_id", "file_name", "line_no"])
    write_parquet(quarantined_lines(typed), f"{out_dir}/quarantine/run={run}")
    write_parquet(typed.select("file_name").distinct(), f"{out_dir}/files/run={run}")
    _complete(spark, out_dir, run)
