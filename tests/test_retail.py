"""Retail profiling, cleaning and the customer order report against DuckDB."""

from __future__ import annotations

import pytest

from tierline.plans import retail as rt
from tests.conftest import assert_same, data_dir

CASES = [
    (rt.run_dataset_row_counts, rt.DATASET_ROW_COUNTS_SQL, False),
    (rt.run_null_profile, rt.NULL_PROFILE_SQL, False),
    (rt.run_cleaning_impact, rt.CLEANING_IMPACT_SQL, False),
    (rt.run_valid_orders, rt.VALID_ORDERS_SQL, False),
    (rt.run_distinct_purchases, rt.DISTINCT_PURCHASES_SQL, False),
    (rt.run_standardize_shopper_text, rt.STANDARDIZE_SHOPPER_TEXT_SQL, False),
    (rt.run_daily_sales, rt.DAILY_SALES_SQL, True),
    (rt.run_revenue_by_city_state, rt.REVENUE_BY_CITY_STATE_SQL, False),
    (rt.run_revenue_by_state, rt.REVENUE_BY_STATE_SQL, False),
    (rt.run_repeat_customer_details, rt.REPEAT_CUSTOMER_DETAILS_SQL, False),
    (rt.run_repeat_customer_count, rt.REPEAT_CUSTOMER_COUNT_SQL, False),
    (rt.run_top_customer_per_city, rt.TOP_CUSTOMER_PER_CITY_SQL, False),
    (rt.run_retail_order_etl, rt.RETAIL_ORDER_REPORT_SQL, False),
    (rt.run_order_report_totals, rt.ORDER_REPORT_TOTALS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, ordered):
    assert_same(run(spark, data_dir(folder)), data_dir(folder), sql, ordered)


def test_standardize_is_idempotent_and_case_blind(spark):
    shoppers = rt.read_input(spark, data_dir("odd"), "shoppers")
    once = rt.standardize_shoppers(shoppers)
    twice = rt.standardize_shoppers(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    from pyspark.sql import functions as F

    shouted = shoppers.withColumns({c: F.upper(c) for c in ("email", "city", "state")})
    a = rt.standardize_shoppers(shouted).select("customer_id", "email", "city", "state")
    b = once.select("customer_id", "email", "city", "state")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_title_case_of_accented_city(spark):
    from pyspark.sql import functions as F

    from tierline.functions import title_words

    df = spark.createDataFrame([("  RIBÉLYÉL  ",), ("new  york",), (None,)], "city string")
    got = [r[0] for r in df.select(title_words(F.trim("city"))).collect()]
    assert got == ["Ribélyél", "New  York", None]


def test_etl_laws(spark, scratch_dir):
    shoppers, purchases = rt._raw(spark, data_dir("sf0.01"))
    report = rt.retail_order_etl(spark, shoppers, purchases, scratch_dir)
    total_orders = report.agg({"order_count": "sum"}).collect()[0][0]
    matched = rt.kept(purchases).join(rt.kept(shoppers).select("customer_id"), "customer_id").count()
    assert total_orders == matched
    first_rows = report.count()
    again = rt.retail_order_etl(spark, shoppers, purchases, scratch_dir)
    assert again.count() == first_rows
    impact = spark.read.parquet(f"{scratch_dir}/cleaning_impact").collect()
    assert all(r.before_cleaning == r.after_cleaning + r.rows_removed for r in impact)


def test_etl_profile_outputs_equal_the_direct_queries(spark, scratch_dir):
    shoppers, purchases = rt._raw(spark, data_dir("odd"))
    rt.retail_order_etl(spark, shoppers, purchases, scratch_dir)
    written_nulls = spark.read.parquet(f"{scratch_dir}/null_profile")
    written_impact = spark.read.parquet(f"{scratch_dir}/cleaning_impact")
    direct_nulls = rt.run_null_profile(spark, data_dir("odd"))
    direct_impact = rt.run_cleaning_impact(spark, data_dir("odd"))
    assert written_nulls.columns == direct_nulls.columns
    assert sorted(map(tuple, written_nulls.collect())) == sorted(map(tuple, direct_nulls.collect()))
    assert written_impact.columns == direct_impact.columns
    assert sorted(map(tuple, written_impact.collect())) == sorted(map(tuple, direct_impact.collect()))
