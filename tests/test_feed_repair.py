"""Cast report, line repair, incremental ingest, change history, retention and link checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tierline import schemas
from tierline.plans import order_history, references, retention
from tierline.sources import write_csv


def _lines(spark, rows, file_name="f.csv"):
    # Made-up landing lines, most of them deliberately malformed.
    at = dt.datetime(2024, 3, 1, 8, 0, 0, 123456)
    return spark.createDataFrame([(file_name, i, at, *r) for i, r in enumerate(rows)], schemas.ORDER_FEED)


def test_retention_counts_later_months(spark, scratch_dir):
    def day(month, d=1):
        return dt.date(2024, month, d)

    orders = spark.createDataFrame(
        [(1, 1, day(1, 5), "a", None), (2, 1, day(1, 9), "a", None), (3, 1, day(3), "a", None),
         (4, 2, day(1), None, None), (5, None, day(1), "a", None), (6, 3, None, "a", None)],
        schemas.PURCHASES,
    )
    write_csv(orders, f"{scratch_dir}/csv")
    rows = retention.customer_retention_job(spark, f"{scratch_dir}/csv", f"{scratch_dir}/table").collect()
    assert sorted(tuple(r) for r in rows) == [(day(1), day(1), 0, 2, 2, 1.0), (day(1), day(3), 2, 1, 2, 0.5)]


def test_link_check_counts_missing_unknown_and_unused(spark):
    refs = spark.createDataFrame([(1,), (1,), (9,), (9,), (8,), (None,)], "r int")
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert tuple(references.check_link("r", refs, keys).first()) == ("r", 6, 1, 3, 2, 1)
    assert tuple(references.check_link("r", refs.limit(0), keys.limit(0)).first()) == ("r", 0, 0, 0, 0, 0)


def test_history_skips_repeats_and_leaves_no_gap(spark):
    def at(hour):
        return dt.datetime(2024, 3, 1, hour)

    day = dt.date(2024, 2, 28)
    # Made-up versions of one order: pending, again pending, two at once, pending again.
    rows = [("f", 1, at(1), 1, 7, day, "Pending", None), ("f", 2, at(2), 1, 7, day, "Pending", None),
            ("f", 3, at(3), 1, 7, day, "Pending", None), ("f", 4, at(3), 1, 7, day, "Shipped", None),
            ("g", 1, at(4), 1, 7, day, "Pending", None)]
    lines = spark.createDataFrame(
        rows,
        "file_name string, line_no bigint, arrived_at timestamp, order_id bigint, customer_id bigint, "
        "order_date date, status string, total_amount decimal(18,2)",
    )
    history = order_history.change_history(lines.unionByName(lines)).orderBy("valid_from").collect()
    assert [(r.status, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current) for r in history] == [
        ("Pending", 1, 3, False), ("Shipped", 3, 4, False), ("Pending", 4, None, True)
    ]
