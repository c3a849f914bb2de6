"""Column expressions shared by the jobs.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.schemas import MONEY, MONEY_TOTAL

# Tier names, from the highest tier down.
GOLD, SILVER, BRONZE = "Gold", "Silver", "Bronze"
UNKNOWN = "Unknown"
TIER_ORDER = (GOLD, SILVER, BRONZE)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier(value: str | Column, low, high) -> Column:
    """Gold above ``high``, Silver from ``low`` up to ``high``, else Bronze.

    Both bounds are inclusive for Silver; a null value falls to Bronze.
    """
    v = col(value)
    return (
        F.when(v > F.lit(high), F.lit(GOLD))
        .when(v >= F.lit(low), F.lit(SILVER))
        .otherwise(F.lit(BRONZE))
    )


def tier_sql(column: str, low, high) -> str:
    """The same rule as :func:`tier`, written as a SQL ``CASE``."""
    return (
        f"CASE WHEN {column} > {high} THEN '{GOLD}' "
        f"WHEN {column} >= {low} AND {column} <= {high} THEN '{SILVER}' "
        f"ELSE '{BRONZE}' END"
    )


def tier_by_cuts(value: str | Column, lower_cut: Column, upper_cut: Column) -> Column:
    """Gold at or above ``upper_cut``, Silver at or above ``lower_cut``, else Bronze."""
    v = col(value)
    return (
        F.when(v >= upper_cut, F.lit(GOLD))
        .when(v >= lower_cut, F.lit(SILVER))
        .otherwise(F.lit(BRONZE))
    )


def bucket_index(value: str | Column, splits: Sequence[float]) -> Column:
    """Index ``i`` of the half-open bin ``[splits[i], splits[i+1])``.

    The last bin also holds its upper bound, as ``Bucketizer`` does. Null,
    NaN and values outside every bin give null. Infinite bounds add no
    comparison, so a decimal column is compared with exact decimal literals.
    """
    v = col(value)
    expr = None
    last = len(splits) - 2
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        conds = []
        if not (isinstance(lo, float) and math.isinf(lo)):
            conds.append(v >= F.lit(Decimal(str(lo))))
        if not (isinstance(hi, float) and math.isinf(hi)):
            conds.append(v <= F.lit(Decimal(str(hi))) if i == last else v < F.lit(Decimal(str(hi))))
        # Spark orders NaN above every number, so rule it out explicitly.
        cond = v.isNotNull() & ~F.isnan(v.cast("double"))
        for c in conds:
            cond = cond & c
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def bucket_label(index: str | Column, labels: Sequence[str], unknown: str = UNKNOWN) -> Column:
    """Label of a bucket index; a null or unlisted index gives ``unknown``."""
    idx = col(index)
    expr = F.when(idx == F.lit(0), F.lit(labels[0]))
    for i, label in enumerate(labels[1:], start=1):
        expr = expr.when(idx == F.lit(i), F.lit(label))
    return expr.otherwise(F.lit(unknown))


def city_from_address(address: str | Column) -> Column:
    """Text before the first comma; the whole address if it has no comma."""
    return F.substring_index(col(address), ",", 1)


def money_total(c: str | Column) -> Column:
    """Widen a money sum to ``decimal(38,2)``."""
    return col(c).cast(MONEY_TOTAL)


def mean_half_up(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals.

    Exact for any count: the quotient is formed with integer division on
    the value scaled to whole units, so there is no intermediate rounding
    (``round(avg(x), 2)`` rounds twice once ``avg`` has cut its scale).
    Null when ``count`` is 0 or the total is null. ``total`` must have at
    most ``scale`` decimals, as sums of money (or of counts) do.
    """
    factor = 10**scale
    units = (col(total).cast("decimal(38,6)") * F.lit(factor)).cast("decimal(38,0)")
    n = col(count).cast("decimal(38,0)")
    numerator = (F.abs(units) * F.lit(2) + n).cast("decimal(38,0)")
    denominator = (n * F.lit(2)).cast("decimal(38,0)")
    # Decimal division keeps only a few fractional digits, so the floor of it
    # can be off by one; one exact integer check on each side corrects it.
    guess = F.floor(numerator / denominator).cast("decimal(38,0)")
    guess = F.when((guess * denominator).cast("decimal(38,0)") > numerator, guess - 1).otherwise(guess)
    guess = F.when(((guess + 1) * denominator).cast("decimal(38,0)") <= numerator, guess + 1).otherwise(guess)
    quotient = F.when(n > 0, guess)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(38,{scale})")


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """Mean as a double: the exact total divided by the count; null when empty."""
    return F.try_divide(col(total).cast("double"), col(count).cast("double"))


def title_words(text: str | Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower."""
    return F.initcap(col(text))


def pad_zip(zip_code: str | Column, width: int = 5) -> Column:
    """Left-pad an all-digit code with zeros to ``width``; other values unchanged."""
    z = col(zip_code)
    return F.when(
        z.rlike(r"^[0-9]+\z") & (F.length(z) < width), F.lpad(z, width, "0")
    ).otherwise(z)


def iso_date_or_null(text: str | Column) -> Column:
    """The date named by text written exactly ``YYYY-MM-DD``, else null.

    Other layouts, impossible dates such as ``2024-02-30`` and null all give
    null; nothing raises.
    """
    t = col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd")
    )


def digits_to_long(text: str | Column) -> Column:
    """A non-empty digit string as a bigint; null when not digits or too large."""
    t = col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def money_or_null(text: str | Column) -> Column:
    """Digits with an optional point and at most two decimals, as money."""
    t = col(text)
    return F.when(t.rlike(r"^[0-9]+([.][0-9]{0,2})?\z"), t.try_cast(MONEY))
