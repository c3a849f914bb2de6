"""Contact groups, signup matching, summaries, tier moves, rolling sales and subtotals."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.conftest import assert_same, data_dir, norm_rows
from tierline import schemas
from tierline.plans import contacts, order_history, retail, signup_matching, summaries, tier_migration
from tierline.sources import read_input, read_inputs

CASES = [
    (contacts.run_shared_contact_groups, contacts.SHARED_CONTACT_GROUPS_SQL),
    (order_history.run_orders_as_known_on, order_history.ORDERS_AS_KNOWN_ON_SQL),
    (tier_migration.run_tier_migration, tier_migration.TIER_MIGRATION_SQL),
    (retail.run_rolling_sales, retail.ROLLING_SALES_SQL),
    (retail.run_revenue_subtotals, retail.REVENUE_SUBTOTALS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, run, sql, folder):
    assert_same(run(spark, data_dir(folder)), data_dir(folder), sql)


def shoppers(spark, rows):
    """Made-up customers: id, first name, last name, email, phone, address, state."""
    full = [(i, a, b, e, p, x, "City", s, "00001") for i, a, b, e, p, x, s in rows]
    return spark.createDataFrame(full, schemas.SHOPPERS)


def test_contacts_link_through_others_and_kinds_stay_apart(spark):
    rows = [
        (5, "A", "A", " X@mail.example", None, None, "QA"),
        (3, "A", "A", "x@mail.example ", "555", None, "QA"),
        (9, "A", "A", "", "555 ", None, "QA"),
        (7, "A", "A", "", " ", None, "QA"),
        (8, "A", "A", "555", None, None, "QA"),
        (8, "A", "A", "555", None, None, "QA"),
    ]
    got = contacts.shared_contact_groups(shoppers(spark, rows))
    assert norm_rows(got.collect()) == norm_rows([(3, 3, 3), (5, 3, 3), (9, 3, 3), (7, 7, 1), (8, 8, 1)])
    assert contacts.shared_contact_groups(shoppers(spark, [])).collect() == []


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def mistyped(source: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        at = source.randrange(len(text) + 1)
        kind = source.randrange(3)
        text = text[:at] + (source.choice("abcé ") if kind else "") + text[at + (kind != 1):]
    return text


def test_signups_match_like_a_comparison_of_all_pairs(spark):
    source = random.Random(4)
    known = []
    for i in range(60):
        first = "".join(source.choices("abné", k=source.randint(1, 5)))
        last = "".join(source.choices("abn", k=source.randint(1, 5)))
        address = f"{source.randint(1, 40)} " + "".join(source.choices("abk", k=source.randint(1, 6))) + " St"
        known.append((i, first, last, None, None, address, source.choice(["QA", "qa "])))
    typed = [
        (j, dt.date(2024, 1, 1), mistyped(source, a, source.randrange(3)), mistyped(source, b, source.randrange(2)),
         None, None, mistyped(source, x, source.randrange(4)), "City", "QA", None)
        for j, (_, a, b, _, _, x, _) in enumerate(known * 4)
    ]
    typed += [(1000, dt.date(2024, 1, 1), "a", "b", None, None, None, None, "QA", None)]
    signups = spark.createDataFrame(typed + typed[:5], schemas.SIGNUPS)
    got = signup_matching.likely_same_customers(signups, shoppers(spark, known)).collect()

    def plain(first, last, address):
        first, last, address = (x.strip(" ").lower() for x in (first, last, address))
        return (f"{first} {last}", address) if first and last and address else None

    expected = set()
    for s in typed[:-1]:
        for c in known:
            a, b = plain(s[2], s[3], s[6]), plain(c[1], c[2], c[5])
            if a and b and (n := edits(a[0], b[0])) <= 2 and (m := edits(a[1], b[1])) <= 2:
                expected.add((s[0], c[0], n, m))
    assert sorted(map(tuple, got)) == sorted(expected)
    assert len(expected) > 150


def test_buyers_of_any_period_come_from_the_daily_summaries(spark, scratch_dir):
    purchases = read_input(spark, data_dir("sf0.01"), "purchases")
    days = summaries.save_daily_buyers(purchases, f"{scratch_dir}/buyers")
    rows = purchases.filter("order_date is not null and customer_id is not null").toPandas()
    quarter = rows.order_date.map(lambda d: dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1))
    buyers = rows.groupby(quarter).customer_id.agg(set)
    got = summaries.buyer_overlap(days).collect()
    assert {(r.first_quarter, r.second_quarter) for r in got} == {(a, b) for a in buyers.index for b in buyers.index if a < b}
    for r in got:
        a, b = buyers[r.first_quarter], buyers[r.second_quarter]
        off = 0.05 * len(a | b)
        assert abs(r.first_buyers - len(a)) <= 0.05 * len(a) and abs(r.second_buyers - len(b)) <= 0.05 * len(b)
        assert abs(r.shared_buyers - len(a & b)) <= off and abs(r.all_buyers - len(a | b)) <= off
    one = summaries.buyers_between(days, "2023-02-03", "2023-02-20").selectExpr("theta_sketch_estimate(buyers)").first()[0]
    within = rows[(rows.order_date >= dt.date(2023, 2, 3)) & (rows.order_date <= dt.date(2023, 2, 20))]
    assert abs(one - within.customer_id.nunique()) <= 0.05 * within.customer_id.nunique()


def test_spend_quantiles_lie_near_the_exact_ranks(spark, scratch_dir):
    profile = summaries.spend_profile(*read_inputs(spark, data_dir("sf0.01"), "shoppers", "purchases"))
    cities = summaries.save_city_spend(profile, f"{scratch_dir}/spend")
    rows = profile.select("city", "total_spend").toPandas()
    got = summaries.spend_quantiles(cities).collect()
    assert len(got) == rows.city.nunique(dropna=False) + 1
    for r in got:
        group = rows if r.all_cities else rows[rows.city.isna() if r.city is None else rows.city == r.city]
        assert r.customer_count == len(group)
        for name, q in summaries.QUANTILES.items():
            below, up_to = (group.total_spend < r[name]).mean(), (group.total_spend <= r[name]).mean()
            assert below <= q + 0.02 and up_to >= q - 0.02 and (group.total_spend == r[name]).any()
    assert summaries.spend_quantiles(cities.limit(0)).collect() == []


def test_sales_roll_over_days_without_orders(spark):
    day = lambda n: dt.date(2024, 2, n)
    daily = spark.createDataFrame([(day(1), Decimal(5)), (day(9), Decimal(2))], "order_date date, total_sales decimal(38,2)")
    got = {r.order_date.day: (r.total_sales, r.sales_7d, r.sales_28d) for r in retail.rolling_sales(daily).collect()}
    assert got == {1: (5, 5, 5)} | {n: (0, 5, 5) for n in range(2, 8)} | {8: (0, 0, 5), 9: (2, 2, 7)}
    assert retail.rolling_sales(daily.limit(0)).collect() == []


def test_combinations_of_pieces_are_not_broadcast(spark):
    given = read_inputs(spark, data_dir("sf0.001"), "signups", "shoppers")
    plan = signup_matching.likely_same_customers(*given)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "piece" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
