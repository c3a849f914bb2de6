"""Strict and lenient casts, reject counts and text standardization."""

from __future__ import annotations

import datetime as dt

import pytest

from tierline.operators import cast_columns, cast_rejects, standardize_text


@pytest.fixture
def text_rows(spark):
    # Made-up text fields, some malformed on purpose.
    return spark.createDataFrame(
        [("1", "2024-02-29", "12.50", " Ann "), ("abc", "2024-02-30", "12,50", None), (None, None, None, "BO")],
        "qty string, day string, amount string, name string",
    )


def test_lenient_cast_nulls_bad_values_and_counts_them(spark, text_rows):
    types = {"qty": "int", "day": "date", "amount": "decimal(18,2)"}
    rows = cast_columns(text_rows, types, strict=False).collect()
    assert [r.qty for r in rows] == [1, None, None]
    assert [r.day for r in rows] == [dt.date(2024, 2, 29), None, None]
    assert [str(r.amount) for r in rows] == ["12.50", "None", "None"]
    assert tuple(cast_rejects(text_rows, types).collect()[0]) == (1, 1, 1)


def test_strict_cast_fails_on_bad_values(spark, text_rows):
    with pytest.raises(Exception):
        cast_columns(text_rows, {"qty": "int"}).collect()
    good = cast_columns(text_rows.filter("qty = '1'"), {"qty": "bigint"}).collect()
    assert good[0].qty == 1


def test_standardize_text_is_idempotent(spark, text_rows):
    once = standardize_text(text_rows, ["name"], "title")
    twice = standardize_text(once, ["name"], "title")
    assert [r.name for r in once.collect()] == ["Ann", None, "Bo"]
    assert [r.name for r in twice.collect()] == ["Ann", None, "Bo"]
    assert [r.name for r in standardize_text(text_rows, ["name"]).collect()] == ["Ann", None, "BO"]
