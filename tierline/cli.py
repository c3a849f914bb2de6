"""Run a tierline job from the command line.

    python -m tierline.cli warehouse-report --data /tables --out /shared/reports/2024-06-30
    spark-submit --py-files tierline.zip -m tierline.cli retail-etl --data ... --out ...

``--data`` is a folder holding the input tables as ``<name>.parquet``;
``--out`` is a folder every executor can reach. Each job replaces what it
wrote there before, so a failed run can simply be started again.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.plans import cohorts, order_feed, retail, segmentation, spend, staff, warehouse
from tierline.session import build_session
from tierline.sources import read_input
from tierline.streaming import order_feed as order_feed_stream


def _report_cohorts(spark: SparkSession, data: str, out: str) -> DataFrame:
    """Reads the report saved from ``--data``; builds it only if there is none."""
    warehouse.saved_report(spark, data)
    return cohorts.report_cohort_job(spark, f"{out}/cohorts")


def _retail_etl(spark: SparkSession, data: str, out: str) -> DataFrame:
    return retail.retail_order_etl(
        spark, read_input(spark, data, "shoppers"), read_input(spark, data, "purchases"), out
    )


def _spend_analysis(spark: SparkSession, data: str, out: str) -> DataFrame:
    return spend.spend_revenue_analysis_job(
        spark, read_input(spark, data, "shoppers"), read_input(spark, data, "purchases"), out
    )


def _segmentation(spark: SparkSession, data: str, out: str) -> DataFrame:
    return segmentation.spend_segmentation_job(
        spark, read_input(spark, data, "shoppers"), read_input(spark, data, "purchases"), out
    )


def _staff_enrichment(spark: SparkSession, data: str, out: str) -> DataFrame:
    return staff.staff_enrichment_job(spark, read_input(spark, data, "staff"), out)


def _feed_ingest(spark: SparkSession, data: str, out: str) -> DataFrame:
    return order_feed.ingest_job(spark, read_input(spark, data, "order_feed"), out)


def _feed_merge(spark: SparkSession, data: str, out: str) -> DataFrame:
    base = read_input(spark, data, "purchases")
    return order_feed.upsert_job(spark, base, read_input(spark, data, "order_feed"), f"{out}/orders")


def _feed_stream(spark: SparkSession, data: str, out: str) -> DataFrame:
    """``--data`` is the landing folder of order-line Parquet files here."""
    order_feed_stream.run_merge(spark, data, out)
    return order_feed_stream.daily_sales(spark, out)


JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "warehouse-report": warehouse.build_report,
    "report-cohorts": _report_cohorts,
    "retail-etl": _retail_etl,
    "spend-analysis": _spend_analysis,
    "segmentation": _segmentation,
    "staff-enrichment": _staff_enrichment,
    "feed-ingest": _feed_ingest,
    "feed-merge": _feed_merge,
    "feed-stream": _feed_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder of input tables (or landing files)")
    parser.add_argument("--out", required=True, help="output folder reachable by every executor")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--explain", action="store_true", help="print the result's physical plan")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tierline-{args.job}")
    result = JOBS[args.job](spark, args.data, args.out)
    if args.explain:
        result.explain("formatted")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
