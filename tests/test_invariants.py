"""Invariants: exact rounding, and exact results that do not depend on partitioning."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.plans import retail, warehouse, workforce
from tests.conftest import data_dir, norm_rows

cents = st.integers(min_value=-10**12, max_value=10**12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(cents, min_size=1, max_size=12))
def test_mean_half_up_matches_decimal_rounding(spark, values):
    amounts = [Decimal(v).scaleb(-2) for v in values]
    df = spark.createDataFrame([(a,) for a in amounts], "x decimal(18,2)")
    got = df.agg(tf.mean_half_up(F.sum("x"), F.count("x")).alias("m")).collect()[0].m
    expected = (sum(amounts) / Decimal(len(amounts))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == expected


def test_mean_half_up_ties_round_away_from_zero(spark):
    rows = [(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("0.03"), 2), (Decimal("1.00"), 3)]
    df = spark.createDataFrame(rows, "total decimal(18,2), n long")
    got = [r.m for r in df.select(tf.mean_half_up("total", "n").alias("m")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.02"), Decimal("0.33")]


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    accounts, orders = warehouse._inputs(spark, folder)
    shoppers, purchases = retail._raw(spark, folder)
    staff = workforce.read_input(spark, folder, "staff")
    pairs = [
        (
            warehouse.customer_report(warehouse.customer_records(accounts), warehouse.clean_orders(orders)),
            warehouse.customer_report(
                warehouse.customer_records(accounts.repartition(7)), warehouse.clean_orders(orders.repartition(3))
            ),
        ),
        (
            retail.top_customer_per_city(retail.customer_order_report(retail.kept(shoppers), retail.kept(purchases))),
            retail.top_customer_per_city(
                retail.customer_order_report(retail.kept(shoppers.repartition(5)), retail.kept(purchases.repartition(11)))
            ),
        ),
        (workforce.above_department_average(staff), workforce.above_department_average(staff.repartition(9))),
    ]
    for a, b in pairs:
        assert norm_rows(a.collect()) == norm_rows(b.collect())
