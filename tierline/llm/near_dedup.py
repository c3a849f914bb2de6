"""Near-duplicate documents by min-max hashing.

Every text becomes its set of distinct five-word shingles. One hash function
yields two signature values, the smallest and the largest hash of the set,
so a signature of 288 values takes 144 passes over the shingles. Texts that
agree in all values of one band are compared on their full sets. With 36
bands of eight values, a pair at a threshold of 0.85 shares no band once in
94,000; with 48 bands of six, one at 0.8 once in 2 million.

Texts with equal sets are one node from the start. The others are compared
in two steps, neither of which writes out all pairs of a band:

1. Everyone in a band is compared with its pivot, the member that shares most
   bands with others. This links large families after one comparison a member.
2. If members of a pivot stay apart, each is described by its changes: the
   shingles it lacks of the pivot's and those it has besides. Two linked texts
   that are not both close to the pivot share many changes, so at least one of
   their rarest. Only texts that share such a change are compared. Copies that
   were edited independently share few, so they hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import components
from tierline.llm.words import grams, mix, slices, words
from tierline.sources import read_input, written

SHINGLE_WORDS = 5
VALUES = 288


#: Values in a band, by the lowest percentage that the bands are made for.
BAND_VALUES = {85: 8, 80: 6}
#: Bits in which sets are told apart without comparing them, 64 to a number.
PARITY_BITS = 1024

_SIGNATURE = (
    "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, parity array<bigint>"
)


def _distinct_shingles(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    for at, part in slices(texts):
        hashes, first = grams(words(part, lower=True), SHINGLE_WORDS, whole_if_short=True)
        yield at, [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _signatures(band_values: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        factors = random.integers(1, 1 << 31, VALUES // 2, np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = random.integers(0, 1 << 32, VALUES // 2, np.uint32)
        for batch in batches:
            ids = batch.column("doc_id")
            for at, sets in _distinct_shingles(batch.column("text")):
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                values = np.zeros((VALUES, len(sets)), np.uint32)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    joined = np.concatenate(sets)
                    first = (np.cumsum(size) - size)[full]
                    sums[0, full] = np.add.reduceat(joined, first)
                    sums[1, full] = np.add.reduceat(mix(joined), first)
                    short = (joined >> np.uint64(32)).astype(np.uint32)
                    for k in range(VALUES // 2):
                        hashed = short * factors[k] + shifts[k]
                        values[2 * k, full] = np.minimum.reduceat(hashed, first)
                        values[2 * k + 1, full] = np.maximum.reduceat(hashed, first)
                bands = np.zeros((len(sets), VALUES // band_values), np.uint64)
                for k in range(VALUES):
                    bands[:, k // band_values] = mix(bands[:, k // band_values] + values[k] + np.uint64(k))
                bits = np.repeat(np.arange(len(sets)) * PARITY_BITS, size)
                if len(full):
                    bits += (mix(joined) % np.uint64(PARITY_BITS)).astype(np.int64)
                odd = (np.bincount(bits, minlength=len(sets) * PARITY_BITS) & 1).astype(bool)
                parity = np.packbits(odd).view(np.uint64).reshape(len(sets), -1)
                yield pa.record_batch(
                    [
                        ids.slice(at, len(sets)),
                        pa.array(size, pa.int64()),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        *(
                            pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1).view(np.int64)), x.shape[1]).cast(
                                pa.list_(pa.int64())
                            )
                            for x in (bands, parity)
                        ),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "parity"],
                )

    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, sets in _distinct_shingles(batch.column("text")):
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.record_batch(
                [batch.column("doc_id").slice(at, len(sets)), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                names=["doc_id", "shingles"],
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` of their union."""
    pairs = written(pairs.select("a", "b").distinct(), "pairs")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .filter(100 * shared >= percent * (F.size("shingles_a") + F.size("shingles_b") - shared))
        .select("a", "b")
    )


def _around_pivots(members: DataFrame) -> DataFrame:
    """``pivot, doc_id`` of every document that shares a band with a pivot."""
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = written(members.join(shared, "band"), "members")
    central = members.groupBy("doc_id").agg(F.sum("n").alias("near"))
    pivots = members.join(central, "doc_id").groupBy("band").agg(
        F.max(F.struct("near", (-F.col("doc_id")).alias("id"))).alias("best")
    )
    pivots = pivots.select("band", (-F.col("best.id")).alias("pivot"))
    return written(members.join(pivots, "band").filter("doc_id != pivot").select("pivot", "doc_id").distinct(), "around")


def _likely_links(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``apart`` (``pivot, doc_id, component, parity``) that may be linked across components.

    Sets of ``m`` and ``n`` shingles are linked if they differ in no more than
    ``most * (m + n)``. Two members that differ from their pivot in ``x <= y``
    changes then share at least half of ``x + y`` less that number. So the
    rarest change they share is among the first of either, in order of rarity.
    """
    most = (100 - percent) / (100 + percent)
    of_pivot = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("of_pivot"))
    changes = apart.join(sets, "doc_id").join(of_pivot, "pivot").select(
        "pivot",
        "doc_id",
        "component",
        "parity",
        F.size("shingles").alias("n"),
        F.concat(F.array_except("shingles", "of_pivot"), F.array_except("of_pivot", "shingles")).alias("changes"),
    )
    changes = written(changes, "changes")
    each = changes.select("pivot", "doc_id", F.explode("changes").alias("change"))
    common = each.groupBy("pivot", "change").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    common = each.join(common, ["pivot", "change"]).groupBy("pivot", "doc_id")
    common = common.agg(F.sort_array(F.collect_list(F.struct("times", "change"))).alias("common"))
    # Changes of one document alone come first and can't be shared.
    rank = (F.size("changes") - F.size("common") + F.col("at") + 1).alias("rank")
    ranked = changes.join(common, ["pivot", "doc_id"]).select(
        "*", F.size("changes").alias("n_changes"), F.posexplode("common").alias("at", "shared")
    )
    ranked = ranked.select("pivot", "doc_id", "component", "parity", "n", "n_changes", "shared.change", rank)
    # A linked text is at most this much larger.
    ranked = written(ranked.filter(F.col("rank") <= most * F.col("n") * (1 + 100 / percent) + 1), "rare-changes")
    differ = most * (F.col("x.n") + F.col("y.n"))
    odd_bits = sum(
        (F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0)
    )
    return (
        ranked.alias("x")
        .join(
            ranked.alias("y"),
            (F.col("x.pivot") == F.col("y.pivot"))
            & (F.col("x.change") == F.col("y.change"))
            & (F.struct("x.n_changes", "x.doc_id") < F.struct("y.n_changes", "y.doc_id"))
            & (F.col("x.component") != F.col("y.component"))
            & (2 * F.col("x.rank") - 2 <= F.col("x.n_changes") - F.col("y.n_changes") + differ)
            & (2 * F.col("y.rank") - 2 <= F.col("y.n_changes") - F.col("x.n_changes") + differ)
            & (odd_bits <= differ),
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Words
    are lower-cased from A to Z. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (true for that document). A text of fewer than five words is one
    shingle; null, empty and blank texts have none and are linked with
    nothing. Rows that share a ``doc_id`` share its links; a row without a
    ``doc_id`` has no component and is kept. ``percent`` may not be below 80,
    which the bands are made for.
    """
    band_values = next((n for least, n in BAND_VALUES.items() if percent >= least), None)
    if not band_values:
        raise ValueError("the bands find pairs of 80 percent and more")
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signatures = written(docs.mapInArrow(_signatures(band_values), _SIGNATURE), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = signatures.filter("n_shingles > 0 and doc_id is not null")
    classes = written(filled.groupBy(*same_set).agg(F.min("doc_id").alias("head")), "classes")
    heads = filled.join(classes.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi")

    # The position of a band is part of its hash, so equal values are equal bands.
    around = _around_pivots(heads.select("doc_id", F.explode("bands").alias("band")))
    wanted = around.select(F.explode(F.array("pivot", "doc_id")).alias("doc_id")).distinct()
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id bigint, shingles array<bigint>")
    sets = written(sets, "shingles")
    links = written(_confirmed(around.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")), sets, percent), "links")

    groups = written(components(links), "groups")
    grouped = around.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "pivot", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = grouped.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = grouped.join(mixed.filter("low < high"), "pivot", "left_semi").join(heads.select("doc_id", "parity"), "doc_id")
    across = written(_confirmed(_likely_links(apart, sets, percent), sets, percent), "links")
    groups = components(links.unionByName(across))

    by_class = classes.join(groups, F.col("head") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "head").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signatures.select("doc_id", *same_set)
        .join(by_class, same_set, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(read_input(spark, data_dir, "documents"))
