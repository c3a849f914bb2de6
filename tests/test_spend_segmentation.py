"""Spend analysis SQL and the five segmentation methods."""

from __future__ import annotations

import re

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierline.operators import percent_rank, value_prefix_counts, exact_quantiles
from tierline.plans import segmentation as sg
from tierline.plans import spend as sp
from tests.conftest import assert_same, data_dir

CASES = [
    (sp.run_customers_in_city, sp.CUSTOMERS_IN_CITY_SQL, True),
    (sp.run_spend_per_customer, sp.SPEND_PER_CUSTOMER_SQL, False),
    (sp.run_top_spenders, sp.TOP_SPENDERS_SQL, True),
    (sp.run_customers_without_orders, sp.CUSTOMERS_WITHOUT_ORDERS_SQL, False),
    (sp.run_revenue_by_city, sp.REVENUE_BY_CITY_SQL, False),
    (sp.run_average_order_value, sp.AVERAGE_ORDER_VALUE_SQL, False),
    (sp.run_multi_order_customers, sp.MULTI_ORDER_CUSTOMERS_SQL, False),
    (sp.run_spend_revenue_analysis_job, sp.CUSTOMER_SPEND_RANKING_SQL, False),
    (sg.run_customer_spend_profile, sg.CUSTOMER_SPEND_PROFILE_SQL, False),
    (sg.run_segment_by_threshold, sg.SEGMENT_BY_THRESHOLD_SQL, False),
    (sg.run_segment_by_sql_case, sg.SEGMENT_BY_SQL_CASE_SQL, False),
    (sg.run_segment_method_comparison, sg.SEGMENT_METHOD_COMPARISON_SQL, False),
    (sg.run_segment_by_bucket, sg.SEGMENT_BY_BUCKET_SQL, False),
    (sg.run_segment_by_quantile, sg.SEGMENT_BY_QUANTILE_SQL, False),
    (sg.run_segment_by_rank, sg.SEGMENT_BY_RANK_SQL, False),
    (sg.run_segment_summary, sg.SEGMENT_SUMMARY_SQL, True),
    (sg.run_spend_segmentation_job, sg.SPEND_SEGMENTATION_JOB_SQL, False),
    (sg.run_segment_method_pivot, sg.SEGMENT_METHOD_PIVOT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, ordered):
    assert_same(run(spark, data_dir(folder)), data_dir(folder), sql, ordered)


def test_ranking_has_one_row_per_customer(spark):
    rows = sp.run_spend_revenue_analysis_job(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({r.customer_id for r in rows})


def test_ranking_statement_orders_by_spend(spark):
    shoppers = sp.read_input(spark, data_dir("odd"), "shoppers")
    purchases = sp.read_input(spark, data_dir("odd"), "purchases")
    ranking = sp.customer_spend_ranking(
        spark, sp.distinct_customers(spark, shoppers), sp.order_totals(spark, purchases)
    ).collect()
    keys = [(-r.total_spend, r.customer_id) for r in ranking]
    assert keys == sorted(keys)


def _profile_rows(spark, spends):
    data = [(i, s) for i, s in enumerate(spends)]
    return spark.createDataFrame(data, "customer_id long, total_spend decimal(38,2)")


@pytest.mark.parametrize(
    "spends",
    [
        [Decimal("0.00")],
        [Decimal("5.00")] * 7,
        [Decimal("0.00")] * 40 + [Decimal(x) for x in ("1.00", "2.50", "2.50", "99.99", "100.00")],
        [Decimal(x % 13) for x in range(300)] + [None, None],
    ],
    ids=["one", "all-equal", "heavy-tie", "with-nulls"],
)
def test_distributed_rank_equals_window_percent_rank(spark, spends):
    df = _profile_rows(spark, spends)
    ours = percent_rank(df, "total_spend", "pct", partitions=4).select("customer_id", "pct")
    window = df.select(
        "customer_id", F.percent_rank().over(Window.orderBy("total_spend")).alias("pct")
    )
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, window.collect()))


def test_hot_value_is_joined_from_the_broadcast_side(spark):
    # A third of the rows share one value, plus nulls and many cold values.
    spends = [Decimal("0.00")] * 400 + [Decimal(x) for x in range(1, 801)] + [None] * 10
    df = _profile_rows(spark, spends)
    ours = percent_rank(df, "total_spend", "pct", partitions=8)
    window = df.select(
        "customer_id", F.percent_rank().over(Window.orderBy("total_spend")).alias("pct")
    )
    assert sorted(map(tuple, ours.select("customer_id", "pct").collect())) == sorted(
        map(tuple, window.collect())
    )
    assert ours.count() == len(spends)


def test_prefix_counts_same_after_repartition(spark):
    df = _profile_rows(spark, [Decimal(x % 50) for x in range(1000)])
    a = sorted(map(tuple, value_prefix_counts(df, "total_spend", 3).collect()))
    b = sorted(map(tuple, value_prefix_counts(df.repartition(7), "total_spend", 5).collect()))
    assert a == b


def test_exact_quantile_definition(spark):
    spends = [Decimal(x) for x in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)]
    cuts = exact_quantiles(_profile_rows(spark, spends), "total_spend", [0.33, 0.66, 0.5, 1.0]).collect()[0]
    # Smallest value with at least p*n values at or below it.
    assert [cuts.q0, cuts.q1, cuts.q2, cuts.q3] == [Decimal(4), Decimal(7), Decimal(5), Decimal(10)]


def test_approximate_quantile_within_error(spark):
    profile = sg.run_customer_spend_profile(spark, data_dir("sf0.01"))
    approx = sg.by_quantile(profile, accuracy=100).groupBy("segment").count()
    exact = sg.by_quantile(profile).groupBy("segment").count()
    n = profile.count()
    a = {r.segment: r[1] for r in approx.collect()}
    e = {r.segment: r[1] for r in exact.collect()}
    assert sum(a.values()) == n
    for seg in ("Gold", "Bronze"):
        assert abs(a.get(seg, 0) - e.get(seg, 0)) <= 0.01 * n + 1 + n // 100


def test_bucket_index_matches_bucketizer(spark):
    from pyspark.ml.feature import Bucketizer

    values = [-5.0, 0.0, 49.99, 50.0, 99.99, 100.0, 100.01, 1e9]
    df = spark.createDataFrame([(v,) for v in values], "total_spend double")
    ml = Bucketizer(splits=list(sg.SPLITS), inputCol="total_spend", outputCol="b").transform(df)
    ours = df.select("total_spend", sg.tf.bucket_index("total_spend", sg.SPLITS).alias("i"))
    assert [int(r.b) for r in ml.orderBy("total_spend").collect()] == [
        r.i for r in ours.orderBy("total_spend").collect()
    ]


def test_tier_boundaries_and_sql_case_agree(spark):
    # Hand-made spends on and around the boundaries, plus null.
    spends = [None, Decimal("0"), Decimal("49.99"), Decimal("50"), Decimal("100"), Decimal("100.01")]
    df = _profile_rows(spark, spends)
    rule = {r.customer_id: r.segment for r in sg.by_threshold(df).collect()}
    case = {r.customer_id: r.segment for r in sg.by_sql_case(df).collect()}
    bucket = {r.customer_id: (r.bucket_index, r.segment) for r in sg.by_bucket(df).collect()}
    assert rule == case
    assert [rule[i] for i in range(6)] == ["Bronze", "Bronze", "Bronze", "Silver", "Silver", "Gold"]
    assert [bucket[i] for i in range(6)] == [
        (None, "Unknown"), (0, "Bronze"), (0, "Bronze"), (1, "Silver"), (2, "Gold"), (2, "Gold")
    ]


def test_pivot_has_zero_for_empty_tier(spark):
    comparison = spark.createDataFrame(
        [("m", "Gold", 2, Decimal("1.00"), Decimal("0.50"))],
        "method string, segment string, customer_count long, total_revenue decimal(38,2), avg_spend decimal(38,2)",
    )
    assert [tuple(r) for r in sg.method_pivot(comparison).collect()] == [("m", 2, 0, 0)]


def test_nan_spend_has_no_bucket(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 100.0), (3, None)], "customer_id long, total_spend double")
    got = {r.customer_id: (r.bucket_index, r.segment) for r in sg.by_bucket(df).collect()}
    assert got == {1: (None, "Unknown"), 2: (2, "Gold"), 3: (None, "Unknown")}


def test_rank_and_quantiles_of_empty_input(spark):
    empty = _profile_rows(spark, [])
    assert percent_rank(empty, "total_spend", "pct", partitions=4).count() == 0
    assert [tuple(r) for r in exact_quantiles(empty, "total_spend", [0.33, 0.66]).collect()] == [(None, None)]
    assert sg.by_quantile(empty).count() == 0
    assert sg.by_rank(empty).count() == 0


def test_only_needed_columns_are_read_and_shuffled(spark):
    from tierline.plans import segmentation as sg
    from tierline.plans import spend as sp

    def read_columns(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]

    folder = data_dir("sf0.001")
    orders = {"order_id", "customer_id", "total_amount"}
    assert read_columns(sp.run_spend_per_customer(spark, folder)) == [orders]
    got = read_columns(sg.run_segment_by_threshold(spark, folder))
    assert sorted(got, key=len) == [{"customer_id"}, orders]
