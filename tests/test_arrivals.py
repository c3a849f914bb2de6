"""Jobs that follow arriving order lines: totals, lateness, merge check and partner orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import assert_same, data_dir, norm_rows
from tierline.plans import landing, merge_check
from tierline.schemas import ORDER_FEED
from tierline.sources import read_input, write_csv
from tierline.streaming import customer_totals

AT = dt.datetime(2024, 3, 1, 10, 30)


def line(n, order_id, customer_id, amount="5.00", date="2024-03-01", at=AT, file="f1"):
    """A made-up landing line."""
    return (file, n, at, str(order_id), str(customer_id), date, "Shipped", amount)


def test_order_that_moves_to_another_customer(spark, scratch_dir):
    day = dt.date(2024, 1, 1)
    base = [(1, 7, day, "Shipped", Decimal(10)), (2, 8, day, "Shipped", None), (2, 8, day, "Shipped", None), (3, None, day, "x", Decimal(1))]
    columns = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(18,2)"
    customer_totals.build_totals(spark.createDataFrame(base, columns), scratch_dir)
    assert norm_rows(customer_totals.saved_totals(spark, scratch_dir).collect()) == norm_rows(
        [(7, 1, 10, day, day), (8, 1, 0, day, day)]
    )
    lines = spark.createDataFrame([line(2, 1, 9)], ORDER_FEED)
    customer_totals.refresh_totals(lines, 0, scratch_dir)
    customer_totals.refresh_totals(lines, 0, scratch_dir)  # a repeated batch
    assert norm_rows(customer_totals.saved_totals(spark, scratch_dir).collect()) == norm_rows(
        [(8, 1, 0, day, day), (9, 1, 5, dt.date(2024, 3, 1), dt.date(2024, 3, 1))]
    )


def test_stopped_refresh_keeps_the_earlier_report(spark, scratch_dir, monkeypatch):
    folder = data_dir("odd")
    customer_totals.build_totals(read_input(spark, folder, "purchases"), scratch_dir)
    before = norm_rows(customer_totals.saved_totals(spark, scratch_dir).collect())
    parts = read_input(spark, folder, "order_feed").randomSplit([1.0, 1.0], 5)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(customer_totals, "complete_run", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            customer_totals.refresh_totals(parts[0], 0, scratch_dir)
    assert norm_rows(customer_totals.saved_totals(spark, scratch_dir).collect()) == before
    for batch_id, part in enumerate(parts):
        customer_totals.refresh_totals(part, batch_id, scratch_dir)
    assert_same(customer_totals.saved_totals(spark, scratch_dir), folder, customer_totals.CUSTOMER_TOTALS_SQL)


def test_merge_changes_by_hand(spark):
    day = dt.date(2024, 3, 1)
    columns = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(18,2)"
    base = [(1, 1, day, "Shipped", Decimal(5)), (2, None, day, " shipped", None), (4, 1, day, "Shipped", Decimal(5))]
    feed = spark.createDataFrame([line(2, 1, 1), line(3, 2, 1), line(4, 3, 1)], ORDER_FEED)
    got = merge_check.merge_changes(spark.createDataFrame(base, columns), feed).orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [
        (2, "changed", ["customer_id", "status", "total_amount"], Decimal(5)),
        (3, "added", [], Decimal(5)),
    ]


def test_merge_changes_with_repeated_orders(spark):
    day = dt.date(2024, 3, 1)
    columns = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(18,2)"
    same, other = (1, 1, day, "Shipped", Decimal(4)), (1, 1, day, "Shipped", Decimal(3))
    # Two more rows that differ before the merge, but give the same row of the report.
    named = [(2, 1, day, status, Decimal(5)) for status in ("a", "b", "b")]
    base = spark.createDataFrame([same, other, same, *named, (None, 1, day, "Shipped", None)], columns)
    feed = spark.createDataFrame([line(2, 1, 1), line(3, 2, 1), line(3, 2, 1), line(4, "", 1)], ORDER_FEED)
    got = merge_check.merge_changes(base, feed).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "changed", ["total_amount"], Decimal(1)),
        (1, "changed", ["total_amount"], Decimal(2)),
        (2, "changed", ["status"], Decimal(0)),
        (2, "changed", ["status"], Decimal(0)),
    ]


def test_merge_report_shuffles_each_table_once(spark):
    report = merge_check.run_merge_change_report(spark, data_dir("sf0.1"))
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


RECORDS = [
    ('{"order_id": 1, "customer_id": "2", "order_date": "2024-02-29", "total_amount": 12.5, "status": " x "}',
     (1, 2, dt.date(2024, 2, 29), " x ", Decimal("12.5"), [])),
    ('{"b": null, "é": 1, "a": {"c": [1]}, "total_amount": "12.50", "order_id": "1x", "status": 3}',
     (None, None, None, None, Decimal("12.5"), ["a", "b", "é"])),
    ('{"order_id": 1.0, "customer_id": 1.5, "order_date": 20240101, "total_amount": 1.005}', (1, None, None, None, None, [])),
    (' {"total_amount": 1e2, "order_id": 99999999999999999999} ', (None, None, None, None, Decimal(100), [])),
    ("{}", (None, None, None, None, None, [])),
    *[(text, None) for text in (
        None, "", "null", "[{}]", '"{}"', '{"a": 1', "{} x", "{}{}", "{}]", "{}}", '{}, {"a": 1}', '{}, "a": 1', "{}], [1", '{}}, {"b": 1',
    )],
]


def test_customer_files_by_path(spark, scratch_dir):
    rows = [(1, "a", "b", "c"), (1, "a", "b", "c"), (None, "a", "b", "c"), (2, "", "b", "c"), (3, " ", "b", "c"), (4, "a", "b", None)]
    customers = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, email string")
    write_csv(customers.repartition(3), scratch_dir)
    assert [tuple(r) for r in landing.complete_customers(spark, scratch_dir).collect()] == [(6, 3)]
