"""Customers registered under several ids: groups that share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import components, with_group_value
from tierline.sources import read_input, written

CONTACTS = ("email", "phone_number")


def shared_contact_groups(shoppers: DataFrame) -> DataFrame:
    """``customer_id, group_id, group_size`` for every customer.

    Customers with the same email or phone number (ignoring case and outer
    spaces) are linked, and a group is everyone whom links connect. Its id is
    its smallest customer. Null and empty contacts link nobody. Everyone with
    one contact is linked to the smallest customer that has it, so a number
    shared by many costs one link each.
    """
    contacts = shoppers.select(
        "customer_id",
        F.posexplode(F.array(*[F.lower(F.trim(c)) for c in CONTACTS])).alias("kind", "value"),
    ).filter("value <> '' and customer_id is not null")
    lowest = contacts.groupBy("kind", "value").agg(
        F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
    )
    shared = lowest.filter("lowest < highest").select("kind", "value", "lowest")
    links = contacts.join(shared, ["kind", "value"]).select(
        F.col("customer_id").alias("a"), F.col("lowest").alias("b")
    )
    groups = components(links)
    members = written(
        shoppers.select("customer_id")
        .distinct()
        .join(groups, F.col("customer_id") == F.col("node"), "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("group_id")),
        "contact-groups",
    )
    return with_group_value(members, "group_id", F.count(F.lit(1)), "group_size")


def run_shared_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_contact_groups(read_input(spark, data_dir, "shoppers"))


# ------------------------------------------------ reference SQL (DuckDB)

SHARED_CONTACT_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
  SELECT DISTINCT customer_id, 'e' || lower(trim(email)) AS contact FROM shoppers WHERE trim(email) <> ''
  UNION ALL
  SELECT DISTINCT customer_id, 'p' || lower(trim(phone_number)) FROM shoppers WHERE trim(phone_number) <> ''
),
reached AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM shoppers
  UNION
  SELECT r.customer_id, b.customer_id
  FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
),
members AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
"""
