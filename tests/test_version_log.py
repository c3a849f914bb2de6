"""The version log: any batches and folds give the orders of the whole feed."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same, data_dir, norm_rows
from tierline.schemas import ORDER_FEED
from tierline.sources import read_input
from tierline.streaming import version_log


def test_batches_in_any_order_with_stopped_folds(spark, scratch_dir, monkeypatch):
    feed = read_input(spark, data_dir("odd"), "order_feed")
    parts = feed.randomSplit([1.0] * 5, 3)
    for n in (3, 1, 4):
        version_log.append_batch(parts[n], n, scratch_dir)
    expected = norm_rows(version_log.current_orders(spark, scratch_dir).collect())
    version_log.fold(spark, scratch_dir)
    assert norm_rows(version_log.snapshot(spark, scratch_dir).collect()) == expected
    version_log.append_batch(parts[4], 4, scratch_dir)  # a repeated delivery
    assert norm_rows(version_log.current_orders(spark, scratch_dir).collect()) == expected
    for n in (0, 2):
        version_log.append_batch(parts[n], n, scratch_dir)

    # The next fold stops just before it is announced.
    real, made = spark.createDataFrame, []

    def stopping(rows, schema):
        made.append(rows)
        if rows:
            raise RuntimeError("stopped")
        return real(rows, schema)

    monkeypatch.setattr(spark, "createDataFrame", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        version_log.fold(spark, scratch_dir)
    monkeypatch.undo()
    assert made and version_log.folds_done(spark, scratch_dir) == 1
    assert_same(version_log.current_orders(spark, scratch_dir), data_dir("odd"), version_log.CURRENT_VERSIONS_SQL)
    for _ in range(2):
        version_log.fold(spark, scratch_dir)
        assert_same(version_log.snapshot(spark, scratch_dir), data_dir("odd"), version_log.CURRENT_VERSIONS_SQL)


def test_streamed_files_are_folded_and_folded_batches_go(spark, scratch_dir):
    landing, log = f"{scratch_dir}/landing", f"{scratch_dir}/log"
    feed = read_input(spark, data_dir("odd"), "order_feed")
    feed.repartition(5, "file_name").write.parquet(landing)
    version_log.log_landing_files(spark, landing, log, batches_per_fold=2)
    assert version_log.folds_done(spark, log) == 2
    assert_same(version_log.current_orders(spark, log), data_dir("odd"), version_log.CURRENT_VERSIONS_SQL)
    feed.limit(20).write.mode("append").parquet(landing)  # lines that arrive again
    version_log.log_landing_files(spark, landing, log, batches_per_fold=2)
    assert version_log.folds_done(spark, log) == 3
    assert_same(version_log.snapshot(spark, log), data_dir("odd"), version_log.CURRENT_VERSIONS_SQL)
    # Of the batches of earlier folds, no row is left in the turn in use.
    assert version_log._stored(spark, f"{log}/batches/turn=1").count() == 0


def test_versions_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    spark.createDataFrame([], version_log.VERSION).write.parquet(f"{tmp_path}/log")
    versions = spark.read.schema(version_log.VERSION).parquet(f"{tmp_path}/log")
    plan = version_log.latest(versions)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan.rsplit("SortAggregate", 1)[1]


ORDER = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(18,2)"


def test_batches_are_merged_into_repeated_orders_and_null_ids(spark, scratch_dir):
    rows = [(1, 5, "a"), (1, 6, "a"), (1, 6, None), (2, None, None), (2, None, None), (3, 7, "a"), (None, 8, "b"), (None, 8, "a")]
    orders = spark.createDataFrame([(o, c, None, status, None) for o, c, status in rows], ORDER)
    version_log.start_log(orders, scratch_dir)

    def current():
        return norm_rows(version_log.current_orders(spark, scratch_dir).select("order_id", "customer_id", "status").collect())

    assert current() == norm_rows([(1, 6, "a"), (2, None, None), (3, 7, "a"), (None, 8, "b")])
    day = dt.datetime(2024, 3, 1)
    # Made-up landing lines; the earlier version of order 4 arrives in a later batch.
    lines = [[("f", 1, day, "2", "9"), ("f", 2, day, "4", "9")], [("e", 1, day - dt.timedelta(1), "4", "8"), ("e", 2, day, "", "8")]]
    for n, batch in enumerate(lines):
        table = spark.createDataFrame([(*line, "2024-03-01", "shipped", "5") for line in batch], ORDER_FEED)
        version_log.append_batch(table, n, scratch_dir)
        expected = [(1, 6, "a"), (2, 9, "Shipped"), (3, 7, "a"), (4, 9, "Shipped"), (None, 8, "b")]
        assert current() == norm_rows(expected)
        version_log.fold(spark, scratch_dir)
        assert current() == norm_rows(expected)


def test_orders_of_the_snapshot_are_not_sorted(spark, scratch_dir):
    def plan():
        return version_log.current_orders(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()

    version_log.start_log(spark.createDataFrame([(1, 1, None, None, None)], ORDER), scratch_dir)
    assert "Exchange" not in plan() and "Sort" not in plan()  # there are no batches yet
    version_log.append_batch(spark.createDataFrame([], ORDER_FEED), 0, scratch_dir)
    assert "ShuffledHashJoin" in plan() and "SortMergeJoin" not in plan()
