"""Cohorts of the saved report, CSV export and the month-partitioned write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tierline.plans import cohorts as co
from tierline.plans import warehouse as wh
from tests.conftest import assert_same, data_dir

CASES = [
    (co.run_cohort_by_tier, co.COHORT_BY_TIER_SQL, False),
    (co.run_cohort_high_value, co.COHORT_HIGH_VALUE_SQL, True),
    (co.run_cohort_city_distribution, co.COHORT_CITY_DISTRIBUTION_SQL, True),
    (co.run_cohort_active_breakdown, co.COHORT_ACTIVE_BREAKDOWN_SQL, False),
    (co.run_report_cohort_job, co.REPORT_COHORT_SIZES_SQL, False),
    (co.run_report_csv_export, co.REPORT_CSV_EXPORT_SQL, False),
    (co.run_orders_partitioned_write, co.ORDERS_PARTITIONED_WRITE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, ordered):
    assert_same(run(spark, data_dir(folder)), data_dir(folder), sql, ordered)


def test_cohorts_at_larger_scale_have_rows(spark):
    # At sf0.1 the hot account crosses the high-value bound.
    folder = data_dir("sf0.1")
    assert_same(co.run_cohort_high_value(spark, folder), folder, co.COHORT_HIGH_VALUE_SQL, True)
    assert_same(co.run_report_cohort_job(spark, folder), folder, co.REPORT_COHORT_SIZES_SQL)


def test_partitioned_write_layout_and_pruning(spark, scratch_dir):
    orders = wh.run_clean_orders(spark, data_dir("sf0.01"))
    path = os.path.join(scratch_dir, "orders")
    back = co.orders_by_month(orders, path)
    years = sorted(d for d in os.listdir(path) if d.startswith("order_year="))
    assert years and all(
        all(m.startswith("order_month=") for m in os.listdir(os.path.join(path, y)) if not m.startswith("."))
        for y in years
    )
    one_month = back.filter((F.col("order_year") == 2024) & (F.col("order_month") == 2))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan
    assert one_month.count() == orders.filter(
        (F.year("order_date") == 2024) & (F.month("order_date") == 2)
    ).count()
    # A second write replaces, never appends.
    again = co.orders_by_month(orders, path)
    assert again.count() == orders.count()


def test_csv_export_replaces_and_keeps_commas(spark, scratch_dir):
    # Made-up report rows; one name holds a comma and one city is empty.
    rows = [
        ("Buyer, Jr", "", 1234.5, 3, "Gold", "2024-01-01", "2024-02-01"),
        ("Buyer-2", None, 0.01, 1, "Bronze", "2023-12-31", "2023-12-31"),
    ]
    report = spark.createDataFrame(rows, "customer_name string, city string, total_spend double, "
                                         "order_count long, segment string, a string, b string").select(
        "customer_name", "city", F.col("total_spend").cast("decimal(38,2)").alias("total_spend"),
        "order_count", "segment", F.to_date("a").alias("first_order_date"),
        F.to_date("b").alias("last_order_date"))
    path = os.path.join(scratch_dir, "csv")
    co.export_report_csv(report, path)
    back = co.export_report_csv(report, path)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [
        ("Buyer, Jr", "", "1234.50", "3", "Gold", "2024-01-01", "2024-02-01"),
        ("Buyer-2", None, "0.01", "1", "Bronze", "2023-12-31", "2023-12-31"),
    ]


def test_cohort_job_writes_every_cohort(spark, scratch_dir):
    accounts, orders = wh._inputs(spark, data_dir("sf0.01"))
    wh.customer_report_job(spark, accounts, orders, os.path.join(scratch_dir, "report"), "cohort_source")
    sizes = co.report_cohort_job(spark, os.path.join(scratch_dir, "cohorts"), "cohort_source")
    assert {r.metric for r in sizes.collect()} == {
        "total_customers", "gold_customers", "high_value_customers", "gold_high_value", "active_customers"
    }
    for name in ("tier_cohort", "high_value", "high_value_cities", "active_breakdown", "cohort_sizes"):
        assert os.path.isdir(os.path.join(scratch_dir, "cohorts", name))
    gold = spark.read.parquet(os.path.join(scratch_dir, "cohorts", "tier_cohort")).count()
    assert gold == {r.metric: r.value for r in sizes.collect()}["gold_customers"]
