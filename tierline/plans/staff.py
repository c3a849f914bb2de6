"""Per-employee columns: pay figures, bands, tenure, labels and date parsing.

Everything here is a projection or a filter over ``staff``: no shuffle, no
Python, one pass. Money factors are multiplied as exact decimals and only
then turned into doubles, so ``0.10 * 55000`` is exactly 5500.0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import functions as tf
from tierline.operators import top_k
from tierline.session import new_run_folder
from tierline.sources import read_input, write_parquet

AS_OF = dt.date(2024, 6, 30)
# Pay factors applied to the yearly salary.
BONUS_RATE = Decimal("0.10")
TAX_RATE = Decimal("0.05")
RAISE = 5000
INCREMENT_RATE = Decimal("1.15")
AFTER_TAX_RATE = Decimal("0.90")
# Salary bands: High above HIGH_PAY, Medium above MEDIUM_PAY, else Low;
# is_high_salary above HIGH_FLAG; Young below YOUNG_BELOW years of age.
HIGH_PAY, MEDIUM_PAY, HIGH_FLAG, YOUNG_BELOW = 80000, 50000, 70000, 28
# More than this many calendar years since joining makes an employee Experienced.
EXPERIENCED_AFTER_YEARS = 4
# Salary band query defaults.
DESIGNATIONS = ("Developer", "Analyst")
BAND_LO, BAND_HI = 50000, 80000
TOP_PAID_K = 5


def _times(rate: Decimal):
    return (F.col("salary").cast("decimal(20,0)") * F.lit(rate)).cast("double")


def enrich_staff(staff: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Pay, band, tenure and label columns for every employee."""
    s = F.col("salary")
    joining_year = F.year("hire_date")
    return staff.select(
        "emp_id",
        _times(BONUS_RATE).alias("bonus"),
        (s * 12).alias("annual_salary"),
        _times(TAX_RATE).alias("tax"),
        (s + RAISE).alias("updated_salary"),
        _times(INCREMENT_RATE).alias("increment_salary"),
        _times(AFTER_TAX_RATE).alias("salary_after_tax"),
        (s * 2).alias("double_salary"),
        F.when(s > HIGH_PAY, "High").when(s > MEDIUM_PAY, "Medium").otherwise("Low").alias(
            "salary_category"
        ),
        F.when(F.col("age") < YOUNG_BELOW, "Young").otherwise("Adult").alias("age_group"),
        F.coalesce(s > HIGH_FLAG, F.lit(False)).alias("is_high_salary"),
        joining_year.alias("joining_year"),
        F.when(F.lit(as_of.year) - joining_year > EXPERIENCED_AFTER_YEARS, "Experienced")
        .otherwise("Fresher")
        .alias("experience_status"),
        F.concat(F.col("city"), F.lit("-"), F.col("department")).alias("location"),
        F.length("emp_name").alias("name_length"),
        F.substring("department", 1, 2).alias("department_code"),
    )


def staff_enrichment_job(spark: SparkSession, staff: DataFrame, out_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the enriched staff table under ``out_dir``; return it read back."""
    write_parquet(enrich_staff(staff, as_of), f"{out_dir}/staff_enriched")
    return spark.read.parquet(f"{out_dir}/staff_enriched")


def parse_joining_dates(staff: DataFrame) -> DataFrame:
    """The typed joining date text and the date it names (null unless ``YYYY-MM-DD``)."""
    return staff.select(
        "emp_id", "joining_date", tf.iso_date_or_null("joining_date").alias("joining_date_parsed")
    )


def unparsed_count(parsed: DataFrame) -> DataFrame:
    """One row: how many rows have no parsed date."""
    return parsed.agg(F.count_if(F.col("joining_date_parsed").isNull()).alias("unparsed_rows"))


def staff_date_parse_job(spark: SparkSession, staff: DataFrame, out_dir: str) -> DataFrame:
    """Write the parsed dates and the count of unparsed rows; return the dates."""
    write_parquet(parse_joining_dates(staff), f"{out_dir}/joining_dates")
    parsed = spark.read.parquet(f"{out_dir}/joining_dates")
    write_parquet(unparsed_count(parsed), f"{out_dir}/unparsed_count")
    return parsed


def name_search(staff: DataFrame, prefix: str = "", suffix: str = "", fragment: str = "") -> DataFrame:
    """Employees whose name starts with, ends with and contains the given text."""
    name = F.col("emp_name")
    return staff.filter(
        name.startswith(prefix) & name.endswith(suffix) & name.contains(fragment)
    ).select("emp_id", "emp_name", "designation")


def top_paid(staff: DataFrame, k: int = TOP_PAID_K) -> DataFrame:
    return top_k(
        staff.filter(F.col("salary").isNotNull()).select("emp_id", "emp_name", "salary"),
        [F.col("salary").desc(), F.col("emp_id").asc()],
        k,
    )


def salary_band(
    staff: DataFrame, designations: Sequence[str] = DESIGNATIONS, lo=BAND_LO, hi=BAND_HI
) -> DataFrame:
    return staff.filter(
        F.col("designation").isin(list(designations)) & F.col("salary").between(lo, hi)
    ).select("emp_id", "emp_name", "designation", "salary")


# ------------------------------------------------- entry points over tables

# Text searched for by the registered name query.
SEARCH = {"prefix": "A", "suffix": "n", "fragment": "or"}


def run_staff_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_enrichment_job(spark, read_input(spark, data_dir, "staff"), new_run_folder(spark, "staff"))


def run_staff_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_date_parse_job(spark, read_input(spark, data_dir, "staff"), new_run_folder(spark, "dates"))


def run_employee_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_search(read_input(spark, data_dir, "staff"), **SEARCH)


def run_top_paid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_paid(read_input(spark, data_dir, "staff"))


def run_salary_band_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_band(read_input(spark, data_dir, "staff"))


# ------------------------------------------------ reference SQL (DuckDB)

STAFF_ENRICHMENT_SQL = """
SELECT emp_id,
       CAST(salary * 0.10 AS DOUBLE) AS bonus,
       salary * 12 AS annual_salary,
       CAST(salary * 0.05 AS DOUBLE) AS tax,
       salary + 5000 AS updated_salary,
       CAST(salary * 1.15 AS DOUBLE) AS increment_salary,
       CAST(salary * 0.90 AS DOUBLE) AS salary_after_tax,
       salary * 2 AS double_salary,
       CASE WHEN salary > 80000 THEN 'High' WHEN salary > 50000 THEN 'Medium' ELSE 'Low' END AS salary_category,
       CASE WHEN age < 28 THEN 'Young' ELSE 'Adult' END AS age_group,
       coalesce(salary > 70000, false) AS is_high_salary,
       CAST(year(hire_date) AS INTEGER) AS joining_year,
       CASE WHEN 2024 - year(hire_date) > 4 THEN 'Experienced' ELSE 'Fresher' END AS experience_status,
       city || '-' || department AS location,
       CAST(length(emp_name) AS INTEGER) AS name_length,
       substr(department, 1, 2) AS department_code
FROM staff
"""

STAFF_DATE_PARSE_SQL = """
SELECT emp_id, joining_date,
       CASE WHEN regexp_full_match(joining_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(joining_date AS DATE) END AS joining_date_parsed
FROM staff
"""

EMPLOYEE_NAME_SEARCH_SQL = """
SELECT emp_id, emp_name, designation FROM staff
WHERE starts_with(emp_name, 'A') AND ends_with(emp_name, 'n') AND contains(emp_name, 'or')
"""

TOP_PAID_EMPLOYEES_SQL = """
SELECT emp_id, emp_name, salary FROM staff WHERE salary IS NOT NULL
ORDER BY salary DESC, emp_id LIMIT 5
"""

SALARY_BAND_EMPLOYEES_SQL = """
SELECT emp_id, emp_name, designation, salary FROM staff
WHERE designation IN ('Developer', 'Analyst') AND salary BETWEEN 50000 AND 80000
"""
