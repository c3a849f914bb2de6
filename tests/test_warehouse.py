"""Warehouse cleaning, tiers and the saved customer report against DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierline.plans import warehouse as wh
from tests.conftest import assert_same, data_dir

CASES = [
    (wh.run_clean_customers, wh.CLEAN_CUSTOMERS_SQL, False),
    (wh.run_clean_orders, wh.CLEAN_ORDERS_SQL, False),
    (wh.run_ambiguous_customer_keys, wh.AMBIGUOUS_CUSTOMER_KEYS_SQL, False),
    (wh.run_customer_tiers, wh.CUSTOMER_TIERS_SQL, False),
    (wh.run_tier_distribution, wh.TIER_DISTRIBUTION_SQL, True),
    (wh.run_quality_report, wh.QUALITY_REPORT_SQL, False),
    (wh.run_recent_daily_sales, wh.RECENT_DAILY_SALES_SQL, True),
    (wh.run_top_cities, wh.TOP_CITIES_SQL, True),
    (wh.run_top_customers, wh.TOP_CUSTOMERS_SQL, True),
    (wh.run_top_repeat_customers, wh.TOP_REPEAT_CUSTOMERS_SQL, True),
    (wh.run_customer_report_job, wh.CUSTOMER_REPORT_SQL, False),
    (wh.run_report_summary, wh.REPORT_SUMMARY_SQL, False),
    (wh.run_verify_saved_report, wh.VERIFY_SAVED_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, ordered):
    assert_same(run(spark, data_dir(folder)), data_dir(folder), sql, ordered)


def test_report_schema(spark):
    df = wh.run_report_schema(spark, data_dir("sf0.001"))
    assert [tuple(r) for r in df.collect()] == [
        ("customer_name", "string"),
        ("city", "string"),
        ("total_spend", "decimal(38,2)"),
        ("order_count", "bigint"),
        ("segment", "string"),
        ("first_order_date", "date"),
        ("last_order_date", "date"),
    ]


def test_report_laws_and_rerun(spark, scratch_dir):
    accounts, orders = wh._inputs(spark, data_dir("sf0.01"))
    first = wh.customer_report_job(spark, accounts, orders, scratch_dir, "report_law")
    rows_first = sorted(map(tuple, first.collect()), key=str)
    again = wh.customer_report_job(spark, accounts, orders, scratch_dir, "report_law")
    assert sorted(map(tuple, again.collect()), key=str) == rows_first
    seg = {r.segment: r.n for r in again.groupBy("segment").agg(F.count("*").alias("n")).collect()}
    assert sum(seg.values()) == len(rows_first)
    assert all(r[5] <= r[6] for r in rows_first)


def test_tier_boundaries(spark):
    # Hand-made accounts and orders; totals land on and around both thresholds.
    accounts = spark.createDataFrame(
        [(i, f"Buyer-{i}", f"Town{i}, 1 Main St", 0, "", Decimal("1.00"), "X", "")
         for i in range(1, 6)],
        wh_schema("accounts"),
    )
    prices = {1: "4999.99", 2: "5000.00", 3: "10000.00", 4: "10000.01", 5: "0.01"}
    orders = spark.createDataFrame(
        [(100 + i, i, "F", Decimal(p), _date("2024-01-01"), 1, "c", "") for i, p in prices.items()],
        wh_schema("account_orders"),
    )
    tiers = {
        r.customer_id: r.segment
        for r in wh.customer_tiers(wh.clean_customers(accounts), wh.clean_orders(orders)).collect()
    }
    assert tiers == {1: "Bronze", 2: "Silver", 3: "Silver", 4: "Gold", 5: "Bronze"}


def test_conflicting_customer_is_left_out(spark):
    # Made-up accounts: key 7 registered twice with different balances.
    accounts = spark.createDataFrame(
        [
            (7, "Buyer-7", "Alpha, 1 St", 0, "", Decimal("5.00"), "X", ""),
            (7, "Buyer-7", "Alpha, 1 St", 0, "", Decimal("6.00"), "X", ""),
            (8, "Buyer-8", "Beta", 0, "", Decimal("0.00"), "X", ""),
            (8, "Buyer-8", "Beta", 0, "", Decimal("0.00"), "X", ""),
            (9, "Buyer-9", None, 0, "", Decimal("-0.01"), "X", ""),
        ],
        wh_schema("accounts"),
    )
    orders = spark.createDataFrame(
        [
            (1, 7, "F", Decimal("10.00"), _date("2024-01-01"), 1, "c", ""),
            (2, 8, "F", Decimal("0.00"), _date("2024-01-01"), 1, "c", ""),
            (3, 8, "F", Decimal("0.01"), _date("2024-01-02"), 1, "c", ""),
            (3, 8, "F", Decimal("0.01"), _date("2024-01-02"), 1, "c", ""),
        ],
        wh_schema("account_orders"),
    )
    customers = wh.clean_customers(accounts)
    amb = [tuple(r) for r in wh.ambiguous_customer_keys(customers).collect()]
    assert amb == [(7, 2)]
    report = [tuple(r) for r in wh.customer_report(customers, wh.clean_orders(orders)).collect()]
    assert report == [("Buyer-8", "Beta", Decimal("0.01"), 1, "Bronze", _date("2024-01-02"), _date("2024-01-02"))]


def wh_schema(name):
    from tierline import schemas

    return schemas.TABLES[name]


def _date(s):
    import datetime as dt

    return dt.date.fromisoformat(s)


def test_unique_customers_from_records_with_repeats_and_null_city(spark):
    # Made-up records: key 1 repeated identically, key 2 with a null and a
    # non-null city, key 3 with a null city only.
    records = spark.createDataFrame(
        [
            (1, "A", "X", Decimal("1.00")),
            (1, "A", "X", Decimal("1.00")),
            (2, "B", None, Decimal("1.00")),
            (2, "B", "Y", Decimal("1.00")),
            (3, "C", None, Decimal("2.00")),
        ],
        "customer_id long, customer_name string, city string, account_balance decimal(18,2)",
    )
    got = sorted(tuple(r) for r in wh.unique_customers(records).collect())
    assert got == [(1, "A", "X"), (3, "C", None)]
    amb = [tuple(r) for r in wh.ambiguous_customer_keys(records.distinct()).collect()]
    assert amb == [(2, 2)]


def test_summaries_of_empty_input(spark):
    from tierline import schemas
    from tierline.plans import retail

    empty_report = spark.createDataFrame([], schemas.CUSTOMER_REPORT)
    assert [tuple(r) for r in wh.report_summary(empty_report).collect()] == [(0, 0, None, None, None, None)]
    empty_retail = spark.createDataFrame(
        [], "customer_id long, first_name string, last_name string, email string, city string, "
        "state string, total_spend decimal(38,2), order_count long"
    )
    assert [tuple(r) for r in retail.order_report_totals(empty_retail).collect()] == [(None, None, 0)]


def test_customer_keys_agree_with_the_separate_steps(spark):
    customers = wh.run_clean_customers(spark, data_dir("odd"))
    keys = wh.customer_keys(customers)
    amb = keys.filter("variant_count > 1").select("customer_id", "variant_count")
    single = keys.filter("unambiguous").select("customer_id", "customer_name", "city")
    assert sorted(map(tuple, amb.collect())) == sorted(map(tuple, wh.ambiguous_customer_keys(customers).collect()))
    assert sorted(map(tuple, single.collect()), key=str) == sorted(
        map(tuple, wh.unique_customers(customers).collect()), key=str
    )
