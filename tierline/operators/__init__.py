"""Relational operators: top-k, top row per group, profiles and ranks."""

from tierline.operators.cleaning import cast_columns, cast_rejects, standardize_text
from tierline.operators.graph import components
from tierline.operators.ranking import (
    approx_quantiles,
    attach_by_value,
    exact_quantiles,
    percent_rank,
    value_prefix_counts,
)
from tierline.operators.relational import (
    cleaning_impact,
    cleaning_impact_from,
    complete_rows,
    drop_nulls,
    input_profile,
    labelled_rows,
    null_profile,
    null_profile_from,
    row_counts,
    top_k,
    top_row_per_group,
    with_group_value,
)

__all__ = [
    "approx_quantiles",
    "attach_by_value",
    "cast_columns",
    "cast_rejects",
    "cleaning_impact",
    "cleaning_impact_from",
    "complete_rows",
    "components",
    "drop_nulls",
    "exact_quantiles",
    "input_profile",
    "labelled_rows",
    "null_profile",
    "null_profile_from",
    "percent_rank",
    "row_counts",
    "standardize_text",
    "top_k",
    "top_row_per_group",
    "value_prefix_counts",
    "with_group_value",
]
