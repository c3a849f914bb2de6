"""Explicit schemas of the input tables.

Every reader in the library applies one of these instead of inferring types,
so that leading zeros, decimal money and dates survive ingest unchanged.
Money is ``decimal(18,2)`` throughout; sums are widened to ``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Retail customers.
SHOPPERS = _struct(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone_number", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
)

# Registrations typed in by hand.
SIGNUPS = T.StructType(
    [T.StructField("signup_id", T.LongType()), T.StructField("signed_up_on", T.DateType()), *SHOPPERS.fields[1:]]
)

# Order records of partner shops, one JSON object each.
PARTNER_ORDERS = _struct(("record_id", T.LongType()), ("landed_on", T.DateType()), ("record", T.StringType()))

# Retail orders.
PURCHASES = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("status", T.StringType()),
    ("total_amount", MONEY),
)

# Landing order lines: every business field is still text.
ORDER_FEED = _struct(
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("arrived_at", T.TimestampType()),
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_date", T.StringType()),
    ("status", T.StringType()),
    ("total_amount", T.StringType()),
)

# Warehouse customers.
ACCOUNTS = _struct(
    ("c_custkey", T.LongType()),
    ("c_name", T.StringType()),
    ("c_address", T.StringType()),
    ("c_nationkey", T.IntegerType()),
    ("c_phone", T.StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", T.StringType()),
    ("c_comment", T.StringType()),
)

# Warehouse orders.
ACCOUNT_ORDERS = _struct(
    ("o_orderkey", T.LongType()),
    ("o_custkey", T.LongType()),
    ("o_orderstatus", T.StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", T.DateType()),
    ("o_priority", T.IntegerType()),
    ("o_clerk", T.StringType()),
    ("o_comment", T.StringType()),
)

DEPARTMENTS = _struct(
    ("department_id", T.IntegerType()),
    ("department_name", T.StringType()),
)

STAFF = _struct(
    ("emp_id", T.LongType()),
    ("emp_name", T.StringType()),
    ("age", T.IntegerType()),
    ("city", T.StringType()),
    ("designation", T.StringType()),
    ("salary", T.LongType()),
    ("hire_date", T.DateType()),
    ("joining_date", T.StringType()),
    ("department", T.StringType()),
    ("department_id", T.IntegerType()),
)

PROJECTS = _struct(
    ("project_id", T.LongType()),
    ("project_name", T.StringType()),
    ("department_id", T.IntegerType()),
)

ASSIGNMENTS = _struct(
    ("emp_id", T.LongType()),
    ("project_id", T.LongType()),
    ("assigned_on", T.DateType()),
)

# Saved warehouse customer report.
CUSTOMER_REPORT = _struct(
    ("customer_name", T.StringType()),
    ("city", T.StringType()),
    ("total_spend", MONEY_TOTAL),
    ("order_count", T.LongType()),
    ("segment", T.StringType()),
    ("first_order_date", T.DateType()),
    ("last_order_date", T.DateType()),
)

TABLES: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "order_feed": ORDER_FEED,
    "signups": SIGNUPS,
    "partner_orders": PARTNER_ORDERS,
    "accounts": ACCOUNTS,
    "account_orders": ACCOUNT_ORDERS,
    "departments": DEPARTMENTS,
    "staff": STAFF,
    "projects": PROJECTS,
    "assignments": ASSIGNMENTS,
}


def all_text(schema: T.StructType) -> T.StructType:
    """The same column names with every type replaced by string."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
