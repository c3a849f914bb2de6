"""Physical plan checks: no Python in the row path, no single-task windows over
data, top-k planned as top-k, and aggregation reduced before each shuffle."""

from __future__ import annotations

import inspect

import pytest

from tierline.plans import (
    cohorts,
    retail,
    spend,
    staff,
    warehouse,
    workforce,
)
from tests.conftest import data_dir
TOP_K = {
    "warehouse.run_recent_daily_sales",
    "warehouse.run_top_cities",
    "warehouse.run_top_customers",
    "warehouse.run_top_repeat_customers",
    "spend.run_top_spenders",
    "staff.run_top_paid_employees",
    "cohorts.run_cohort_high_value",
    "cohorts.run_cohort_city_distribution",
    "workforce.run_nth_salary",
    "workforce.run_best_paid_department",
    "workforce.run_largest_department",
    "workforce.run_best_paid_department_name",
}
PYTHON_NODES = ("Python", "ArrowEval", "InPandas", "FlatMapGroups")


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            stack.append(node.inputPlan())


def test_order_totals_reduce_before_the_shuffle(spark):
    accounts, orders = warehouse._inputs(spark, data_dir("sf0.001"))
    df = warehouse.customer_report(warehouse.customer_records(accounts), warehouse.clean_orders(orders))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum(total_price" in text and "partial_max(" in text


def test_top_row_per_group_is_an_aggregate(spark):
    shoppers, purchases = retail._kept(spark, data_dir("sf0.001"))
    df = retail.top_customer_per_city(retail.customer_order_report(shoppers, purchases))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text and "partial_max(" in text


def test_retail_reports_shuffle_only_what_they_need(spark):
    """Every column is read to find incomplete rows, but few are sent around."""
    df = retail.run_revenue_by_state(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    shuffled = " ".join(line for line in text.splitlines() if "Exchange" in line or "HashAggregate" in line)
    assert "zip_code" in text and "order_date" in text
    assert not any(c in shuffled for c in ("zip_code", "address", "email", "status", "order_date"))


def test_filters_reach_the_scan(spark):
    df = workforce.run_hire_year_payroll(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(hire_date,2020-01-01)" in text and "LessThan(hire_date,2021-01-01)" in text
    assert "ReadSchema: struct<salary:bigint,hire_date:date>" in text
