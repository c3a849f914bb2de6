"""Workforce questions and per-employee columns against DuckDB, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tierline import schemas
from tierline.plans import staff as st
from tierline.plans import workforce as wf
from tests.conftest import assert_same, data_dir

CASES = [
    (wf.run_department_payroll, wf.DEPARTMENT_PAYROLL_SQL, True),
    (wf.run_department_stats, wf.DEPARTMENT_STATS_SQL, True),
    (wf.run_hires_per_year, wf.HIRES_PER_YEAR_SQL, True),
    (wf.run_busy_hiring_years, wf.BUSY_HIRING_YEARS_SQL, False),
    (wf.run_best_paid_department, wf.BEST_PAID_DEPARTMENT_SQL, False),
    (wf.run_best_paid_department_name, wf.BEST_PAID_DEPARTMENT_NAME_SQL, False),
    (wf.run_large_departments, wf.LARGE_DEPARTMENTS_SQL, False),
    (wf.run_high_average_departments, wf.HIGH_AVERAGE_DEPARTMENTS_SQL, False),
    (wf.run_low_payroll_departments, wf.LOW_PAYROLL_DEPARTMENTS_SQL, False),
    (wf.run_high_maximum_departments, wf.HIGH_MAXIMUM_DEPARTMENTS_SQL, False),
    (wf.run_large_well_paid_departments, wf.LARGE_WELL_PAID_DEPARTMENTS_SQL, False),
    (wf.run_largest_department, wf.LARGEST_DEPARTMENT_SQL, False),
    (wf.run_employee_departments, wf.EMPLOYEE_DEPARTMENTS_SQL, False),
    (wf.run_project_departments, wf.PROJECT_DEPARTMENTS_SQL, False),
    (wf.run_employee_project_names, wf.EMPLOYEE_PROJECT_NAMES_SQL, False),
    (wf.run_employee_roster, wf.EMPLOYEE_ROSTER_SQL, False),
    (wf.run_department_roster, wf.DEPARTMENT_ROSTER_SQL, False),
    (wf.run_unassigned_employees, wf.UNASSIGNED_EMPLOYEES_SQL, False),
    (wf.run_employee_department_projects, wf.EMPLOYEE_DEPARTMENT_PROJECTS_SQL, False),
    (wf.run_empty_departments, wf.EMPTY_DEPARTMENTS_SQL, False),
    (wf.run_multi_project_department_staff, wf.MULTI_PROJECT_DEPARTMENT_STAFF_SQL, False),
    (wf.run_department_project_counts, wf.DEPARTMENT_PROJECT_COUNTS_SQL, True),
    (wf.run_department_peers, wf.DEPARTMENT_PEERS_SQL, False),
    (wf.run_same_day_hires, wf.SAME_DAY_HIRES_SQL, False),
    (wf.run_top_earners, wf.TOP_EARNERS_SQL, False),
    (wf.run_above_average_earners, wf.ABOVE_AVERAGE_EARNERS_SQL, False),
    (wf.run_second_highest_salary, wf.SECOND_HIGHEST_SALARY_SQL, False),
    (wf.run_nth_salary, wf.NTH_SALARY_SQL, False),
    (wf.run_above_department_average, wf.ABOVE_DEPARTMENT_AVERAGE_SQL, False),
    (wf.run_department_top_earners, wf.DEPARTMENT_TOP_EARNERS_SQL, False),
    (wf.run_older_than_department_average, wf.OLDER_THAN_DEPARTMENT_AVERAGE_SQL, False),
    (wf.run_older_than_whole_department, wf.OLDER_THAN_WHOLE_DEPARTMENT_SQL, False),
    (wf.run_hire_year_payroll, wf.HIRE_YEAR_PAYROLL_SQL, False),
    (wf.run_recent_hires, wf.RECENT_HIRES_SQL, True),
    (wf.run_hired_with_oldest, wf.HIRED_WITH_OLDEST_SQL, False),
    (st.run_staff_enrichment_job, st.STAFF_ENRICHMENT_SQL, False),
    (st.run_staff_date_parse, st.STAFF_DATE_PARSE_SQL, False),
    (st.run_employee_name_search, st.EMPLOYEE_NAME_SEARCH_SQL, False),
    (st.run_top_paid_employees, st.TOP_PAID_EMPLOYEES_SQL, True),
    (st.run_salary_band_employees, st.SALARY_BAND_EMPLOYEES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, ordered):
    assert_same(run(spark, data_dir(folder)), data_dir(folder), sql, ordered)


def _staff(spark, rows):
    full = [
        (i, name, age, "City", "Engineer", salary, dt.date(2020, 1, 1), "2020-01-01", "Dept", dept)
        for i, name, age, salary, dept in rows
    ]
    return spark.createDataFrame(full, schemas.STAFF)


def test_salary_ranks_with_ties(spark):
    staff = _staff(spark, [(1, "a", 30, 90, 1), (2, "b", 30, 90, 1), (3, "c", 30, 80, 2), (4, "d", 30, 70, 2)])
    assert [r.salary for r in wf.second_highest_salary(staff).collect()] == [80]
    assert [r.salary for r in wf.nth_salary(staff, 3).collect()] == [80]
    assert sorted(r.emp_id for r in wf.top_earners(staff).collect()) == [1, 2]
    assert wf.nth_salary(staff, 5).count() == 0


def test_second_highest_is_null_with_one_distinct_value(spark):
    staff = _staff(spark, [(1, "a", 30, 90, 1), (2, "b", 30, 90, 1)])
    assert [tuple(r) for r in wf.second_highest_salary(staff).collect()] == [(None,)]


def test_null_department_is_a_group_but_never_a_peer(spark):
    staff = _staff(spark, [(1, "a", 30, 100, None), (2, "b", 40, 50, None), (3, "c", 50, 10, 7)])
    payroll = {r.department_id: r.total_salary for r in wf.department_payroll(staff).collect()}
    assert payroll == {None: 150, 7: 10}
    assert wf.above_department_average(staff).count() == 0
    assert wf.department_peers(staff, "a").count() == 0
    assert [r.department_id for r in wf.best_paid_department(staff).collect()] == [None]


def test_lookup_by_shared_name_fails(spark):
    staff = _staff(spark, [(1, "twin", 30, 100, 1), (2, "twin", 40, 50, 1)])
    with pytest.raises(Exception):
        wf.department_peers(staff, "twin").collect()
    assert wf.same_day_hires(staff, "nobody").count() == 0


def test_recent_hires_clamps_to_month_end(spark):
    staff = spark.createDataFrame(
        [(1, "a", 30, "c", "d", 1, dt.date(2022, 2, 27), None, None, 1),
         (2, "b", 30, "c", "d", 1, dt.date(2022, 2, 28), None, None, 1)],
        schemas.STAFF,
    )
    got = [r.emp_id for r in wf.recent_hires(staff, dt.date(2024, 2, 29), 2).collect()]
    assert got == [2]


def test_date_parse_keeps_bad_rows(spark):
    # Made-up joining dates in several layouts, one impossible.
    rows = [(1, "2024-02-29"), (2, "2024-02-30"), (3, "29/02/2024"), (4, None), (5, " 2024-01-01")]
    staff = spark.createDataFrame(
        [(i, "n", 30, "c", "d", 1, dt.date(2020, 1, 1), t, None, 1) for i, t in rows], schemas.STAFF
    )
    parsed = {r.emp_id: r.joining_date_parsed for r in st.parse_joining_dates(staff).collect()}
    assert parsed == {1: dt.date(2024, 2, 29), 2: None, 3: None, 4: None, 5: None}
    assert st.unparsed_count(st.parse_joining_dates(staff)).collect()[0][0] == 4


def test_enrichment_nulls_and_exact_factors(spark):
    staff = _staff(spark, [(1, "Zoë", 27, None, 1), (2, "Al", 28, 55000, 1)])
    rows = {r.emp_id: r for r in st.enrich_staff(staff).collect()}
    assert rows[1].salary_category == "Low" and rows[1].is_high_salary is False and rows[1].bonus is None
    assert rows[1].age_group == "Young" and rows[2].age_group == "Adult"
    assert rows[2].bonus == 5500.0 and rows[2].salary_after_tax == 49500.0
    assert rows[1].name_length == 3


def test_name_search_empty_text_matches_all(spark):
    staff = _staff(spark, [(1, "Ann", 30, 1, 1), (2, "ann", 30, 1, 1)])
    assert st.name_search(staff).count() == 2
    assert [r.emp_id for r in st.name_search(staff, "An", "nn", "n").collect()] == [1]


def test_project_pairs_dedupe_before_join(spark):
    staff = _staff(spark, [(1, "a", 30, 1, 1)])
    projects = spark.createDataFrame([(10, "p", 1)], schemas.PROJECTS)
    # One employee assigned to the same project many times, on different dates.
    assignments = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, d)) for d in range(1, 29)] + [(1, 99, None)], schemas.ASSIGNMENTS
    )
    assert wf.employee_project_names(staff, assignments, projects).count() == 1
    assert wf.unassigned_employees(staff, assignments).count() == 0
