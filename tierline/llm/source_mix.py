"""Mixing sources to target shares by repeating or thinning their documents.

Only DataFrame functions are used. Words are counted once per document; all
further work is on one small row per document or per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.ranking import value_prefix_counts
from tierline.sources import read_input, written

WEIGHTS = (1, 2, 3)
#: A source's target is at most this many times its size.
MOST_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but space and tab to carriage return)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    The sources, in code point order with null last, get the weights in turn
    and share the total size by them. A target stops at ``most`` times its
    source's size; what is left over goes to the other sources by weight,
    until none is above its limit.
    """
    totals = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    order = value_prefix_counts(totals.select("source"), "source").select("source", "smaller")
    place = F.coalesce("smaller", totals.select(F.count("source")).scalar())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    shares = written(
        totals.join(order, "source", "left").select(
            "source", "source_size", weight.alias("weight"), (most * F.col("source_size")).cast("double").alias("limit")
        ),
        "shares",
    )
    # The level is what a weight of one gets. It only rises from pass to pass,
    # and with it the set of sources at their limit only grows.
    level, total = 0.0, shares.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("limit") < F.lit(level) * F.col("weight")
        at_limit, free = shares.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = max(level, (total - (at_limit or 0.0)) / free) if free else level
        if raised == level:
            break
        level = raised
    return shares.select("source", "source_size", F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


def copies_to_take(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``size`` (words; null and empty
    texts have 0), ``source_size``, ``target`` and ``copies``. The rate is the
    source's target over its size; a document is taken as often as the whole
    part of the rate says, and once more with a probability of the rest,
    decided by a hash of ``doc_id`` and ``seed``, so a repeated run takes the
    same. Rows with the same ``doc_id`` are decided alike. A source without
    words has a target of 0.
    """
    sizes = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = written(source_targets(sizes), "targets").withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The upper 53 bits of the hash as a fraction of one.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) * F.lit(2.0**-53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """The documents themselves, each as often as the mix takes it.

    All columns stay. ``doc_id`` must be unique; rows without one are decided
    alike and taken as often as any of them.
    """
    wanted = copies_to_take(documents).groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("times"))
    rows = documents.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    joined = rows.join(wanted, rows.key.eqNullSafe(wanted.key))
    return joined.select(F.explode(F.expr("array_repeat(row, int(times))")).alias("row")).select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    plan = copies_to_take(read_input(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
