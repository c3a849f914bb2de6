"""Column expressions: tier rules, buckets, parsers and exact means."""

from tierline.functions.columns import (
    BRONZE,
    GOLD,
    SILVER,
    TIER_ORDER,
    UNKNOWN,
    bucket_index,
    bucket_label,
    city_from_address,
    digits_to_long,
    exact_mean,
    iso_date_or_null,
    mean_half_up,
    money_or_null,
    money_total,
    pad_zip,
    tier,
    tier_by_cuts,
    tier_sql,
    title_words,
)

__all__ = [
    "BRONZE",
    "GOLD",
    "SILVER",
    "TIER_ORDER",
    "UNKNOWN",
    "bucket_index",
    "bucket_label",
    "city_from_address",
    "digits_to_long",
    "exact_mean",
    "iso_date_or_null",
    "mean_half_up",
    "money_or_null",
    "money_total",
    "pad_zip",
    "tier",
    "tier_by_cuts",
    "tier_sql",
    "title_words",
]
