"""Workforce questions over staff, departments, projects and assignments.

Groups are staff ``department_id`` values; a null department id forms one
group where a question groups, and matches nothing where it joins or
compares with a department's own figure.

Comparisons with a group's figure (above the department average, best
paid of each department) aggregate the groups first and join the figure
back on the key. A window would sort every employee of a department in one
task; the aggregate is reduced per task and the joined side has one row per
department. Company-wide figures (maximum, average, a named person's
department) are scalar subqueries, evaluated once per query; a lookup by a
name that several employees share fails, as a scalar subquery must.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.operators import top_k, with_group_value
from tierline.sources import read_input

# Defaults of the parameterized questions.
HEADCOUNT_MORE_THAN = 2
AVERAGE_ABOVE = 55000
PAYROLL_BELOW = 100000
MAXIMUM_ABOVE = 75000
HIRES_MORE_THAN = 1
PROJECTS_AT_LEAST = 2
NTH = 3
PAYROLL_YEAR = 2020
RECENT_YEARS = 2
AS_OF = dt.date(2024, 6, 30)
REFERENCE_DEPARTMENT = "HR"


def _mean(c: str) -> Column:
    return tf.exact_mean(F.sum(c), F.count(c))


def department_groups(staff: DataFrame) -> DataFrame:
    """Per department id (null is a group): headcount, salary figures and mean age."""
    return staff.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.sum("salary").cast("bigint").alias("total_salary"),
        F.count("salary").alias("salaried"),
        F.max("salary").alias("highest_salary"),
        _mean("salary").alias("avg_salary"),
        _mean("age").alias("avg_age"),
    )


def department_payroll(staff: DataFrame) -> DataFrame:
    return department_groups(staff).select("department_id", "total_salary").orderBy(
        F.col("total_salary").desc_nulls_last(), F.col("department_id").asc_nulls_first()
    )


def department_stats(staff: DataFrame) -> DataFrame:
    return department_groups(staff).select(
        "department_id", "avg_age", "highest_salary", "avg_salary"
    ).orderBy(F.col("avg_salary").desc_nulls_last(), F.col("department_id").asc_nulls_first())


def hires_per_year(staff: DataFrame) -> DataFrame:
    return (
        staff.groupBy(F.year("hire_date").alias("hire_year"))
        .agg(F.count(F.lit(1)).alias("total_employees"))
        .orderBy("hire_year")
    )


def busy_hiring_years(staff: DataFrame, more_than: int = HIRES_MORE_THAN) -> DataFrame:
    return hires_per_year(staff).filter(F.col("total_employees") > more_than).select("hire_year")


def best_paid_department(staff: DataFrame) -> DataFrame:
    """Department id with the highest mean salary; ties to the smaller id, null last."""
    groups = department_groups(staff).filter(F.col("salaried") > 0)
    return top_k(
        groups, [F.col("avg_salary").desc(), F.col("department_id").asc_nulls_last()], 1
    ).select("department_id")


def best_paid_department_name(staff: DataFrame, departments: DataFrame) -> DataFrame:
    per_name = (
        staff.join(departments, "department_id", "inner")
        .groupBy("department_name")
        .agg(F.count("salary").alias("salaried"), _mean("salary").alias("avg_salary"))
        .filter(F.col("salaried") > 0)
    )
    return top_k(per_name, [F.col("avg_salary").desc(), F.col("department_name").asc()], 1).select(
        "department_name"
    )


def large_departments(staff: DataFrame, more_than: int = HEADCOUNT_MORE_THAN) -> DataFrame:
    return department_groups(staff).filter(F.col("total_employees") > more_than).select(
        "department_id", "total_employees", "avg_salary"
    )


def high_average_departments(staff: DataFrame, above=AVERAGE_ABOVE) -> DataFrame:
    return department_groups(staff).filter(F.col("avg_salary") > above).select("department_id")


def low_payroll_departments(staff: DataFrame, below=PAYROLL_BELOW) -> DataFrame:
    return department_groups(staff).filter(F.col("total_salary") < below).select("department_id")


def high_maximum_departments(staff: DataFrame, above=MAXIMUM_ABOVE) -> DataFrame:
    return department_groups(staff).filter(F.col("highest_salary") > above).select("department_id")


def large_well_paid_departments(staff: DataFrame, more_than: int = 1, above=AVERAGE_ABOVE) -> DataFrame:
    return department_groups(staff).filter(
        (F.col("total_employees") > more_than) & (F.col("avg_salary") > above)
    ).select("department_id")


def largest_department(staff: DataFrame) -> DataFrame:
    return top_k(
        department_groups(staff),
        [F.col("total_employees").desc(), F.col("department_id").asc_nulls_last()],
        1,
    ).select("department_id")


def employee_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    return staff.join(departments, "department_id", "inner").select(
        "emp_id", "emp_name", "department_name"
    )


def project_departments(projects: DataFrame, departments: DataFrame) -> DataFrame:
    return projects.join(departments, "department_id", "inner").select(
        "project_id", "project_name", "department_name"
    )


def employee_project_names(staff: DataFrame, assignments: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct employee-project pairs by name.

    Pairs are de-duplicated before the joins, so an employee with a very
    large number of assignment rows contributes one row per project.
    """
    pairs = assignments.select("emp_id", "project_id").distinct()
    return (
        pairs.join(staff.select("emp_id", "emp_name"), "emp_id", "inner")
        .join(projects.select("project_id", "project_name"), "project_id", "inner")
        .select("emp_id", "emp_name", "project_id", "project_name")
    )


def employee_roster(staff: DataFrame, departments: DataFrame) -> DataFrame:
    return staff.join(departments, "department_id", "left").select(
        "emp_id", "emp_name", "department_name"
    )


def department_roster(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Employees with their department, and the departments that have none.

    Joined from the employees, so a department with a large share of them is
    never gathered in one task: the departments are broadcast or, beyond the
    limit for that, Spark can split the employees' side.
    """
    columns = ["department_id", "department_name", "emp_id", "emp_name"]
    members = staff.join(departments, "department_id", "inner").select(*columns)
    used = staff.select("department_id").distinct()
    empty = departments.join(used, "department_id", "left_anti")
    return members.unionByName(empty.select("department_id", "department_name"), allowMissingColumns=True)


def unassigned_employees(staff: DataFrame, assignments: DataFrame) -> DataFrame:
    """Employees with no assignment row.

    Assigned ids are de-duplicated first (reduced inside each task), so an
    employee with a very large number of assignment rows sends one row per
    task to the join instead of all of them.
    """
    assigned = assignments.select("emp_id").distinct()
    return staff.join(assigned, "emp_id", "left_anti").select("emp_id", "emp_name")


def project_counts(projects: DataFrame) -> DataFrame:
    return (
        projects.filter(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("total_projects"))
    )


def employee_department_projects(staff: DataFrame, projects: DataFrame) -> DataFrame:
    return staff.join(project_counts(projects), "department_id", "left").select(
        "emp_id", "emp_name", F.coalesce("total_projects", F.lit(0).cast("bigint")).alias("total_projects")
    )


def empty_departments(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Departments no employee belongs to; staff department ids are de-duplicated first."""
    staffed = staff.select("department_id").distinct()
    return departments.join(staffed, "department_id", "left_anti").select(
        "department_id", "department_name"
    )


def multi_project_department_staff(
    staff: DataFrame, projects: DataFrame, at_least: int = PROJECTS_AT_LEAST
) -> DataFrame:
    busy = project_counts(projects).filter(F.col("total_projects") >= at_least)
    return staff.join(busy, "department_id", "left_semi").select("emp_id", "emp_name", "department_id")


def department_project_counts(departments: DataFrame, projects: DataFrame) -> DataFrame:
    return (
        departments.join(project_counts(projects), "department_id", "left")
        .select(
            "department_id",
            "department_name",
            F.coalesce("total_projects", F.lit(0).cast("bigint")).alias("total_projects"),
        )
        .orderBy(F.col("total_projects").desc(), "department_id")
    )


def _named(staff: DataFrame, name: str, column: str) -> Column:
    """The ``column`` value of the one employee called ``name``, as a scalar subquery."""
    return staff.filter(F.col("emp_name") == F.lit(name)).select(column).scalar()


def department_peers(staff: DataFrame, name: str) -> DataFrame:
    return staff.filter(F.col("department_id") == _named(staff, name, "department_id")).select(
        "emp_id", "emp_name"
    )


def same_day_hires(staff: DataFrame, name: str) -> DataFrame:
    return staff.filter(F.col("hire_date") == _named(staff, name, "hire_date")).select(
        "emp_id", "emp_name", "hire_date"
    )


def top_earners(staff: DataFrame) -> DataFrame:
    top = staff.select(F.max("salary")).scalar()
    return staff.filter(F.col("salary") == top).select("emp_id", "emp_name", "salary")


def above_average_earners(staff: DataFrame) -> DataFrame:
    mean = staff.select(_mean("salary")).scalar()
    return staff.filter(F.col("salary") > mean).select("emp_id", "emp_name", "salary")


def second_highest_salary(staff: DataFrame) -> DataFrame:
    top = staff.select(F.max("salary")).scalar()
    return staff.filter(F.col("salary") < top).agg(F.max("salary").alias("salary"))


def nth_salary(staff: DataFrame, n: int = NTH) -> DataFrame:
    """The salary in position ``n`` from the top, repeats counted; no row if too few."""
    return (
        staff.filter(F.col("salary").isNotNull())
        .select("salary")
        .orderBy(F.col("salary").desc())
        .offset(n - 1)
        .limit(1)
    )


def above_department_average(staff: DataFrame) -> DataFrame:
    return (
        with_group_value(staff, "department_id", _mean("salary"), "_dept_avg")
        .filter(F.col("salary") > F.col("_dept_avg"))
        .select("emp_id", "emp_name", "department_id", "salary")
    )


def department_top_earners(staff: DataFrame) -> DataFrame:
    return (
        with_group_value(staff, "department_id", F.max("salary"), "_dept_max")
        .filter(F.col("salary") == F.col("_dept_max"))
        .select("department_id", "emp_id", "emp_name", "salary")
    )


def older_than_department_average(staff: DataFrame) -> DataFrame:
    return (
        with_group_value(staff, "department_id", _mean("age"), "_dept_age")
        .filter(F.col("age") > F.col("_dept_age"))
        .select("emp_id", "emp_name", "salary")
    )


def older_than_whole_department(
    staff: DataFrame, departments: DataFrame, name: str = REFERENCE_DEPARTMENT
) -> DataFrame:
    members = staff.join(
        departments.filter(F.col("department_name") == F.lit(name)).select("department_id"),
        "department_id",
        "left_semi",
    )
    limit = members.select(F.max("age")).scalar()
    return staff.filter(F.col("age") > limit).select("emp_id", "emp_name", "age")


def hire_year_payroll(staff: DataFrame, year: int = PAYROLL_YEAR) -> DataFrame:
    """Salary total of one hire year; a date range, so the filter reaches the scan."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return staff.filter((F.col("hire_date") >= F.lit(start)) & (F.col("hire_date") < F.lit(end))).agg(
        F.sum("salary").cast("bigint").alias("total_salary")
    )


def recent_hires(staff: DataFrame, as_of: dt.date = AS_OF, years: int = RECENT_YEARS) -> DataFrame:
    """Hired on or after ``as_of`` moved back ``12 * years`` months (clamped to month end)."""
    cutoff = F.add_months(F.lit(as_of), -12 * years)
    return (
        staff.filter(F.col("hire_date") >= cutoff)
        .select("emp_id", "emp_name", "hire_date")
        .orderBy("hire_date", "emp_id")
    )


def hired_with_oldest(staff: DataFrame) -> DataFrame:
    """Hired on the day the oldest employee (smallest id among equals) was hired."""
    oldest = staff.select(
        F.max(F.struct(F.col("age"), (-F.col("emp_id")).alias("neg_id"), F.col("hire_date")))
        .getField("hire_date")
    ).scalar()
    return staff.filter(F.col("hire_date") == oldest).select("emp_id", "emp_name")


# ------------------------------------------------- entry points over tables


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staff")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "departments")


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "projects")


def lookup_name(staff: DataFrame) -> str | None:
    """A name held by exactly one employee: the one with the smallest id.

    Used by the registered peer and same-day queries so that the named
    person exists at every scale. Only that one string reaches the driver.
    """
    row = (
        staff.groupBy("emp_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("emp_id").alias("first_id"))
        .filter(F.col("n") == 1)
        .orderBy("first_id")
        .select("emp_name")
        .first()
    )
    return row.emp_name if row else None


def run_department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_payroll(_staff(spark, data_dir))


def run_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_stats(_staff(spark, data_dir))


def run_hires_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return hires_per_year(_staff(spark, data_dir))


def run_busy_hiring_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return busy_hiring_years(_staff(spark, data_dir))


def run_best_paid_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_paid_department(_staff(spark, data_dir))


def run_best_paid_department_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_paid_department_name(_staff(spark, data_dir), _departments(spark, data_dir))


def run_large_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_departments(_staff(spark, data_dir))


def run_high_average_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_average_departments(_staff(spark, data_dir))


def run_low_payroll_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_payroll_departments(_staff(spark, data_dir))


def run_high_maximum_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_maximum_departments(_staff(spark, data_dir))


def run_large_well_paid_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_well_paid_departments(_staff(spark, data_dir))


def run_largest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_department(_staff(spark, data_dir))


def run_employee_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_departments(_staff(spark, data_dir), _departments(spark, data_dir))


def run_project_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_departments(_projects(spark, data_dir), _departments(spark, data_dir))


def run_employee_project_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_project_names(
        _staff(spark, data_dir), read_input(spark, data_dir, "assignments"), _projects(spark, data_dir)
    )


def run_employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_roster(_staff(spark, data_dir), _departments(spark, data_dir))


def run_department_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_roster(_departments(spark, data_dir), _staff(spark, data_dir))


def run_unassigned_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return unassigned_employees(_staff(spark, data_dir), read_input(spark, data_dir, "assignments"))


def run_employee_department_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_department_projects(_staff(spark, data_dir), _projects(spark, data_dir))


def run_empty_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_departments(_departments(spark, data_dir), _staff(spark, data_dir))


def run_multi_project_department_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_project_department_staff(_staff(spark, data_dir), _projects(spark, data_dir))


def run_department_project_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_project_counts(_departments(spark, data_dir), _projects(spark, data_dir))


def run_department_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = _staff(spark, data_dir)
    return department_peers(staff, lookup_name(staff))


def run_same_day_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = _staff(spark, data_dir)
    return same_day_hires(staff, lookup_name(staff))


def run_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners(_staff(spark, data_dir))


def run_above_average_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_average_earners(_staff(spark, data_dir))


def run_second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_highest_salary(_staff(spark, data_dir))


def run_nth_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return nth_salary(_staff(spark, data_dir))


def run_above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_department_average(_staff(spark, data_dir))


def run_department_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_top_earners(_staff(spark, data_dir))


def run_older_than_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return older_than_department_average(_staff(spark, data_dir))


def run_older_than_whole_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return older_than_whole_department(_staff(spark, data_dir), _departments(spark, data_dir))


def run_hire_year_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return hire_year_payroll(_staff(spark, data_dir))


def run_recent_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_hires(_staff(spark, data_dir))


def run_hired_with_oldest(spark: SparkSession, data_dir: str) -> DataFrame:
    return hired_with_oldest(_staff(spark, data_dir))


# ------------------------------------------------ reference SQL (DuckDB)

_GROUPS = """
WITH groups AS (
  SELECT department_id, count(*) AS total_employees,
         CAST(sum(salary) AS BIGINT) AS total_salary, count(salary) AS salaried,
         max(salary) AS highest_salary,
         CAST(sum(salary) AS DOUBLE) / nullif(count(salary), 0) AS avg_salary,
         CAST(sum(age) AS DOUBLE) / count(age) AS avg_age
  FROM staff GROUP BY department_id
)
"""

DEPARTMENT_PAYROLL_SQL = _GROUPS + """
SELECT department_id, total_salary FROM groups
ORDER BY total_salary DESC NULLS LAST, department_id ASC NULLS FIRST
"""
DEPARTMENT_STATS_SQL = _GROUPS + """
SELECT department_id, avg_age, highest_salary, avg_salary FROM groups
ORDER BY avg_salary DESC NULLS LAST, department_id ASC NULLS FIRST
"""
HIRES_PER_YEAR_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS total_employees
FROM staff GROUP BY 1 ORDER BY 1
"""
BUSY_HIRING_YEARS_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year FROM staff GROUP BY 1 HAVING count(*) > 1
"""
BEST_PAID_DEPARTMENT_SQL = _GROUPS + """
SELECT department_id FROM groups WHERE salaried > 0
ORDER BY avg_salary DESC, department_id ASC NULLS LAST LIMIT 1
"""
BEST_PAID_DEPARTMENT_NAME_SQL = """
SELECT department_name FROM staff JOIN departments USING (department_id)
GROUP BY department_name HAVING count(salary) > 0
ORDER BY CAST(sum(salary) AS DOUBLE) / count(salary) DESC, department_name LIMIT 1
"""
LARGE_DEPARTMENTS_SQL = _GROUPS + """
SELECT department_id, total_employees, avg_salary FROM groups WHERE total_employees > 2
"""
HIGH_AVERAGE_DEPARTMENTS_SQL = _GROUPS + "SELECT department_id FROM groups WHERE avg_salary > 55000"
LOW_PAYROLL_DEPARTMENTS_SQL = _GROUPS + "SELECT department_id FROM groups WHERE total_salary < 100000"
HIGH_MAXIMUM_DEPARTMENTS_SQL = _GROUPS + "SELECT department_id FROM groups WHERE highest_salary > 75000"
LARGE_WELL_PAID_DEPARTMENTS_SQL = _GROUPS + """
SELECT department_id FROM groups WHERE total_employees > 1 AND avg_salary > 55000
"""
LARGEST_DEPARTMENT_SQL = _GROUPS + """
SELECT department_id FROM groups ORDER BY total_employees DESC, department_id ASC NULLS LAST LIMIT 1
"""
EMPLOYEE_DEPARTMENTS_SQL = """
SELECT emp_id, emp_name, department_name FROM staff JOIN departments USING (department_id)
"""
PROJECT_DEPARTMENTS_SQL = """
SELECT project_id, project_name, department_name FROM projects JOIN departments USING (department_id)
"""
EMPLOYEE_PROJECT_NAMES_SQL = """
SELECT DISTINCT s.emp_id, s.emp_name, p.project_id, p.project_name
FROM assignments a JOIN staff s ON a.emp_id = s.emp_id JOIN projects p ON a.project_id = p.project_id
"""
EMPLOYEE_ROSTER_SQL = """
SELECT s.emp_id, s.emp_name, d.department_name
FROM staff s LEFT JOIN departments d ON s.department_id = d.department_id
"""
DEPARTMENT_ROSTER_SQL = """
SELECT d.department_id, d.department_name, s.emp_id, s.emp_name
FROM departments d LEFT JOIN staff s ON s.department_id = d.department_id
"""
UNASSIGNED_EMPLOYEES_SQL = """
SELECT emp_id, emp_name FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.emp_id = s.emp_id)
"""
EMPLOYEE_DEPARTMENT_PROJECTS_SQL = """
SELECT s.emp_id, s.emp_name,
       (SELECT count(*) FROM projects p WHERE p.department_id = s.department_id) AS total_projects
FROM staff s
"""
EMPTY_DEPARTMENTS_SQL = """
SELECT department_id, department_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.department_id = d.department_id)
"""
MULTI_PROJECT_DEPARTMENT_STAFF_SQL = """
SELECT emp_id, emp_name, department_id FROM staff
WHERE department_id IN (SELECT department_id FROM projects WHERE department_id IS NOT NULL
                        GROUP BY department_id HAVING count(*) >= 2)
"""
DEPARTMENT_PROJECT_COUNTS_SQL = """
SELECT d.department_id, d.department_name, count(p.project_id) AS total_projects
FROM departments d LEFT JOIN projects p ON p.department_id = d.department_id
GROUP BY d.department_id, d.department_name
ORDER BY total_projects DESC, d.department_id
"""
_LOOKUP = """
WITH named AS (
  SELECT emp_name FROM staff GROUP BY emp_name HAVING count(*) = 1
  ORDER BY min(emp_id) LIMIT 1
)
"""
DEPARTMENT_PEERS_SQL = _LOOKUP + """
SELECT emp_id, emp_name FROM staff
WHERE department_id = (SELECT s.department_id FROM staff s JOIN named USING (emp_name))
"""
SAME_DAY_HIRES_SQL = _LOOKUP + """
SELECT emp_id, emp_name, hire_date FROM staff
WHERE hire_date = (SELECT s.hire_date FROM staff s JOIN named USING (emp_name))
"""
TOP_EARNERS_SQL = """
SELECT emp_id, emp_name, salary FROM staff WHERE salary = (SELECT max(salary) FROM staff)
"""
ABOVE_AVERAGE_EARNERS_SQL = """
SELECT emp_id, emp_name, salary FROM staff
WHERE salary > (SELECT CAST(sum(salary) AS DOUBLE) / count(salary) FROM staff)
"""
SECOND_HIGHEST_SALARY_SQL = """
SELECT max(salary) AS salary FROM staff WHERE salary < (SELECT max(salary) FROM staff)
"""
NTH_SALARY_SQL = """
SELECT salary FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 1 OFFSET 2
"""
ABOVE_DEPARTMENT_AVERAGE_SQL = """
SELECT emp_id, emp_name, department_id, salary FROM staff s
WHERE salary > (SELECT CAST(sum(salary) AS DOUBLE) / count(salary) FROM staff t
                WHERE t.department_id = s.department_id)
"""
DEPARTMENT_TOP_EARNERS_SQL = """
SELECT department_id, emp_id, emp_name, salary FROM staff s
WHERE salary = (SELECT max(salary) FROM staff t WHERE t.department_id = s.department_id)
"""
OLDER_THAN_DEPARTMENT_AVERAGE_SQL = """
SELECT emp_id, emp_name, salary FROM staff s
WHERE age > (SELECT CAST(sum(age) AS DOUBLE) / count(age) FROM staff t
             WHERE t.department_id = s.department_id)
"""
OLDER_THAN_WHOLE_DEPARTMENT_SQL = """
SELECT emp_id, emp_name, age FROM staff
WHERE age > (SELECT max(s.age) FROM staff s JOIN departments d USING (department_id)
             WHERE d.department_name = 'HR')
"""
HIRE_YEAR_PAYROLL_SQL = """
SELECT CAST(sum(salary) AS BIGINT) AS total_salary FROM staff
WHERE hire_date >= DATE '2020-01-01' AND hire_date < DATE '2021-01-01'
"""
RECENT_HIRES_SQL = """
SELECT emp_id, emp_name, hire_date FROM staff
WHERE hire_date >= CAST(DATE '2024-06-30' - INTERVAL 24 MONTH AS DATE)
ORDER BY hire_date, emp_id
"""
HIRED_WITH_OLDEST_SQL = """
SELECT emp_id, emp_name FROM staff
WHERE hire_date = (SELECT hire_date FROM staff ORDER BY age DESC, emp_id LIMIT 1)
"""
