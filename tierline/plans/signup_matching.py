"""Find the customers to whom hand-typed signups belong, despite typing errors.

Comparing every signup with every customer would not scale, so pairs are
found by pieces of text that typing errors left alone. Cut a customer's text
into its first characters, its last characters and the middle. Two edits
cannot touch all three, so one piece occurs unchanged in the typed text: the
beginning at its beginning, the end at its end, or the middle with at most one
character more or less on either side. Pairs that agree in the state, a piece
of the name and a piece of the address are then compared in full. No pair
within the limit is missed.

A typed text has over a hundred combinations of pieces. So each is only a number
beside the row's id, and the texts are fetched for the pairs that were found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources import read_input

#: Edits allowed in a name and in an address. The pieces below serve two.
MOST_EDITS = 2
#: Characters at the beginning and at the end of a text that are pieces of their own.
NAME_ENDS = (4, 4)
ADDRESS_ENDS = (4, 5)


def _plain(text: str | Column) -> Column:
    return F.lower(F.trim(text))


def people(rows: DataFrame, key: str) -> DataFrame:
    """``key, state, name, address`` as they are compared, without rows that lack one."""
    name = F.concat(_plain("first_name"), F.lit(" "), _plain("last_name"))
    filled = F.lit(True)
    for c in ("first_name", "last_name", "state", "address"):
        filled = filled & (F.trim(c) != "")
    return rows.filter(filled & F.col(key).isNotNull()).select(
        key, _plain("state").alias("state"), name.alias("name"), _plain("address").alias("address")
    ).distinct()


def _middle(text: Column, begin: int, end: int) -> Column:
    return F.concat(F.lit("m"), F.substring(text, F.lit(begin + 1), F.length(text) - begin - end))


def known_pieces(text: str, ends: tuple[int, int]) -> Column:
    """The pieces of a stored text; a text too short for three is one piece."""
    begin, end = ends
    text = F.col(text)
    cut = F.array(F.concat(F.lit("b"), F.left(text, F.lit(begin))), F.concat(F.lit("e"), F.right(text, F.lit(end))),
                  _middle(text, begin, end))
    return F.when(F.length(text) >= begin + end, cut).otherwise(F.array(F.lit("short")))


def typed_pieces(text: str, ends: tuple[int, int]) -> Column:
    """All that ``known_pieces`` of a text within two edits may give."""
    begin, end = ends
    text = F.col(text)
    middles = [
        F.when(F.length(text) >= b + e, _middle(text, b, e))
        for b in range(begin - 1, begin + 2)
        for e in range(end - 1, end + 2)
    ]
    short = F.when(F.length(text) < begin + end + MOST_EDITS, F.lit("short"))
    pieces = [F.concat(F.lit("b"), F.left(text, F.lit(begin))), F.concat(F.lit("e"), F.right(text, F.lit(end)))]
    return F.array_distinct(F.array_compact(F.array(*pieces, *middles, short)))


def _keyed(rows: DataFrame, key: str, pieces) -> DataFrame:
    """``key, pieces``: a hash of the state and a piece of both texts, for every combination."""
    names = rows.select(key, "state", "address", F.explode(pieces("name", NAME_ENDS)).alias("name_piece"))
    both = names.select(key, "state", "name_piece", F.explode(pieces("address", ADDRESS_ENDS)).alias("address_piece"))
    return both.select(key, F.xxhash64("state", "name_piece", "address_piece").alias("pieces"))


def likely_same_customers(signups: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Pairs of a signup and a customer of one state whose names and addresses
    are at most two edits apart: ``signup_id, customer_id, name_edits, address_edits``.

    Case and outer spaces don't count; a null or empty field matches nothing.
    """
    typed, known = people(signups, "signup_id"), people(shoppers, "customer_id")
    # Spark estimates both sides without their combinations and might broadcast them.
    pairs = (
        _keyed(typed, "signup_id", typed_pieces)
        .hint("merge")
        .join(_keyed(known, "customer_id", known_pieces).hint("merge"), "pieces")
        .select("signup_id", "customer_id")
        .distinct()
    )
    # Spark gives -1 where the distance exceeds the limit, without computing it.
    edits = {
        f"{c}_edits": F.levenshtein(F.col(f"typed.{c}"), F.col(f"known.{c}"), MOST_EDITS) for c in ("name", "address")
    }
    return (
        pairs.join(typed.alias("typed"), "signup_id")
        .join(known.alias("known"), "customer_id")
        .filter(F.col("typed.state") == F.col("known.state"))
        .select("signup_id", "customer_id", *[e.alias(c) for c, e in edits.items()])
        .filter("name_edits >= 0 and address_edits >= 0")
        .distinct()
    )


def run_likely_same_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return likely_same_customers(read_input(spark, data_dir, "signups"), read_input(spark, data_dir, "shoppers"))
