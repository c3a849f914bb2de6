"""Generic cleaning steps: typed casts with a strict or lenient policy, text
standardization, and counts of values a cast would reject."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Cast the named columns to the given SQL types, keeping the others.

    ``strict`` uses a plain cast, which fails the job on a malformed value
    (ANSI mode, Spark's default); otherwise a malformed value becomes null.
    """
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )


def cast_rejects(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """One row: per column, how many non-null values would not cast to its type."""
    return df.agg(
        *[
            F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c)
            for c, t in types.items()
        ]
    )


def standardize_text(df: DataFrame, columns: Sequence[str], case: str | None = None) -> DataFrame:
    """Trim surrounding spaces from ``columns`` and optionally set their case.

    ``case`` is ``"lower"``, ``"upper"``, ``"title"`` (first letter of each
    space-separated word upper case) or ``None`` to keep it. Null stays null.
    """
    change = {"lower": F.lower, "upper": F.upper, "title": F.initcap, None: lambda c: c}[case]
    return df.withColumns({c: change(F.trim(F.col(c))) for c in columns})
