"""Find benchmark items inside training documents, edited copies included.

Three-word sequences of the items that are rare in the corpus are the seeds.
A sequence is as frequent as the words around it are varied, so any number of
copies of one passage leaves its sequences rare.
A document that holds a seed gives up only the words around it; those are
aligned with the item by Smith-Waterman, word by word, so replaced, missing
and added words lower the score instead of hiding the copy.

A fixed-size bit map of the seeds, the same for any number of items, tells
each task which sequences are worth a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.words import Words, grams, mix, slices, words
from tierline.sources import read_input, written

SEED_WORDS = 3
#: Longer items are searched piece by piece.
PIECE_WORDS = 64
#: Words taken on each side of a seed: a piece and half as many added words.
REACH = 96
#: Words over which the seeds of one passage may spread.
SPREAD = 384
#: Bits of the seed map: 8 MB.
MAP_BITS = 1 << 26
MATCH, MISMATCH, GAP = 2, -1, -1
#: Sequences with at most this many different surroundings are always seeds.
FEW_SURROUNDINGS = 32
#: Share of the best possible score from which a passage counts as a copy.
LEAST_SCORE = 0.6


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in slices(batch.column("text")):
            found = words(part)
            rows = []
            for i, item in enumerate(batch.column("item_id").slice(at, len(part)).to_pylist()):
                own = found.hashes[found.first[i] : found.first[i + 1]].view(np.int64)
                for k, piece in enumerate(np.array_split(own, max(1, -(-len(own) // PIECE_WORDS)))):
                    rows.append({"item_id": item, "piece": k, "piece_words": piece})
            schema = [("item_id", pa.int64()), ("piece", pa.int32()), ("piece_words", pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(schema))


def _piece_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("piece_words")
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        found = _Row(lists.flatten().to_numpy().view(np.uint64), first)
        hashes, first = grams(found, SEED_WORDS)
        row, before, after = _surroundings(found, hashes, first, np.arange(len(hashes)))
        of = pa.array(row)
        yield pa.record_batch(
            [
                batch.column("item_id").take(of),
                batch.column("piece").take(of),
                *(pa.array(x.view(np.int64)) for x in (hashes, before, after)),
            ],
            names=["item_id", "piece", "seed", "before", "after"],
        )


class _Row:
    """The two fields of ``Words`` that ``grams`` reads."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray) -> None:
        self.hashes, self.first = hashes, first


def _surroundings(
    found: Words | _Row, hashes: np.ndarray, first: np.ndarray, at: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the sequences ``at``: their row, and their hash together with the
    word before and with the word after (0 at either end of a row)."""
    row = np.searchsorted(first, at, "right") - 1
    start = found.first[row] + at - first[row]
    end = start + SEED_WORDS
    padded = np.append(found.hashes, np.uint64(0))
    before = np.where(start > found.first[row], padded[start - 1], np.uint64(0))
    after = np.where(end < found.first[row + 1], padded[end], np.uint64(0))
    return row, mix(hashes[at] + before), mix(hashes[at] ^ mix(after))


def _seed_map(seeds: DataFrame) -> np.ndarray:
    """Bit ``seed mod MAP_BITS`` is set for every seed. Never over 8 MB."""
    place = F.pmod("seed", F.lit(MAP_BITS)) + 1
    parts = (
        seeds.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for part in parts:
        out[(part.bucket - 1) * 4096 :][:4096] = np.frombuffer(part.bits, np.uint8)
    return out


def _in_map(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(MAP_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def _sequence_counts(spark: SparkSession, bits: np.ndarray, neighbours: np.ndarray) -> Callable:
    """Count sequences by what surrounds them; 0 where the text goes on as in an item."""
    shared = spark.sparkContext.broadcast((bits, neighbours))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column("text")):
                found = words(part)
                hashes, first = grams(found, SEED_WORDS)
                hit = np.flatnonzero(_in_map(hashes, shared.value[0]))
                _, before, after = _surroundings(found, hashes, first, hit)
                goes_on = _in_map(before, shared.value[1]) | _in_map(after, shared.value[1])
                around = np.where(goes_on, np.uint64(0), mix(before + mix(after)))
                yield pa.record_batch(
                    [pa.array(hashes[hit].view(np.int64)), pa.array(around.view(np.int64))], names=["seed", "around"]
                )

    return count


def _passages(spark: SparkSession, bits: np.ndarray) -> Callable:
    shared = spark.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("doc_id", pa.int64()),
                ("first_word", pa.int64()),
                ("passage_words", pa.list_(pa.int64())),
                ("seeds", pa.list_(pa.int64())),
            ]
        )
        for batch in batches:
            for at, part in slices(batch.column("text")):
                found = words(part)
                hashes, first = grams(found, SEED_WORDS)
                hit = np.flatnonzero(_in_map(hashes, shared.value))
                row = np.searchsorted(first, hit, "right") - 1
                place = hit - first[row]
                # Seeds further apart than twice the reach are in passages of their own. So are those
                # of the next stretch, or a document with many items would be aligned whole with each.
                new = (np.diff(row) != 0) | (np.diff(place) > 2 * REACH) | (np.diff(place // SPREAD) != 0)
                apart = np.flatnonzero(new) + 1
                rows = []
                for group in np.split(np.arange(len(hit)), apart) if len(hit) else []:
                    i = row[group[0]]
                    own = found.hashes[found.first[i] : found.first[i + 1]]
                    start = max(0, place[group[0]] - REACH)
                    end = place[group[-1]] + SEED_WORDS + REACH
                    rows.append(
                        {
                            "doc_id": batch.column("doc_id")[at + int(i)].as_py(),
                            "first_word": int(start),
                            "passage_words": own[start:end].view(np.int64),
                            "seeds": np.unique(hashes[hit[group]]).view(np.int64),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    return cut


def align(pieces: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each piece with the passage at the same index.

    Returns the scores and the index of the passage word where each best
    alignment ends. All pairs advance together, one piece word at a time.
    """
    width = max(map(len, passages))
    text = np.zeros((len(passages), width), np.int64)
    real = np.zeros((len(passages), width), bool)
    for i, passage in enumerate(passages):
        text[i, : len(passage)], real[i, : len(passage)] = passage, True
    step = -GAP * np.arange(width + 1, dtype=np.int32)
    above = np.zeros((len(passages), width + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for k in range(max(map(len, pieces))):
        word = np.array([x[k] if k < len(x) else 0 for x in pieces])
        live = np.array([k < len(x) for x in pieces])
        same = (text == word[:, None]) & real & live[:, None]
        now = np.zeros_like(above)
        now[:, 1:] = np.maximum(above[:, :-1] + np.where(same, MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(now, 0, out=now)
        # A gap in the piece: the best earlier cell of the row less one per word.
        now = np.maximum.accumulate(now + step, axis=1) - step
        top = now.argmax(1)
        score = now[np.arange(len(now)), top]
        better = score > best
        best, end = np.where(better, score, best), np.where(better, top - 1, end)
        above = now
    return best, end


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces, passages = (
            [x.values.to_numpy() for x in batch.column(c)] for c in ("piece_words", "passage_words")
        )
        order = np.argsort([len(x) for x in passages], kind="stable")
        score, end = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
        for at in range(0, len(batch), 256):
            some = order[at : at + 256]
            best, last = align([pieces[i] for i in some], [passages[i] for i in some])
            score[some] = best / (MATCH * np.array([len(pieces[i]) for i in some]))
            end[some] = last
        end += batch.column("first_word").to_numpy()
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(score), pa.array(end)],
            names=["doc_id", "item_id", "score", "last_word"],
        )


def _whole_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that consist of an item too short for a seed."""
    gap = r"[\x20\x09-\x0D]"
    short = F.col("text").rlike(rf"^{gap}*[^\x20\x09-\x0D]+({gap}+[^\x20\x09-\x0D]+)?{gap}*$")
    same = F.array_compact(F.transform(F.split("text", f"{gap}+"), lambda w: F.when(w != "", w)))
    docs, items = (t.filter(short).select(t.columns[0], same.alias("all_words")) for t in (docs, items))
    last = (F.size("all_words") - 1).cast("bigint")
    return docs.join(items, "all_words").select("doc_id", "item_id", F.lit(1.0).alias("score"), last.alias("last_word"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text``
    of the benchmark; other columns are ignored. Returns one row per document
    and item found in it: ``doc_id``, ``item_id``, ``score`` (share of the
    best possible alignment score, ``least_score`` to 1) and ``last_word``
    (index of the document's word where the copy ends). Words are compared
    in lower case. Items of fewer than three words are found only where
    they are the whole text; rows without an id, null and empty texts match
    nothing. Of several copies or pieces the best one counts.
    """
    spark = documents.sparkSession
    docs, items = (
        table.select(F.col(key).cast("bigint").alias(key), F.lower("text").alias("text")).filter(F.col(key).isNotNull())
        for table, key in ((documents, "doc_id"), (benchmark, "item_id"))
    )
    pieces = written(items.mapInArrow(_pieces, "item_id bigint, piece int, piece_words array<bigint>"), "pieces")
    sequences = written(
        pieces.mapInArrow(_piece_seeds, "item_id bigint, piece int, seed bigint, before bigint, after bigint"), "sequences"
    )
    seeds = sequences.select("item_id", "piece", "seed").distinct()
    neighbours = sequences.select(F.explode(F.array("before", "after")).alias("seed"))

    counts = docs.mapInArrow(
        _sequence_counts(spark, _seed_map(seeds), _seed_map(neighbours)), "seed bigint, around bigint"
    )
    goes_on = F.col("around") == 0
    counts = written(
        counts.groupBy("seed", "around")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("seed")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.when(goes_on, F.col("n"))), F.lit(0)).alias("copies")),
        "seed-counts",
    )
    counted = written(
        seeds.join(counts, "seed", "left").select(
            "item_id", "piece", "seed", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "copies"))
        ),
        "counted-seeds",
    )
    # Rare is relative to the piece itself, whose words may all be common ones,
    # and to the copies: many differently edited ones vary the surroundings too.
    usual = counted.groupBy("item_id", "piece").agg(F.percentile_approx("n", 0.25).alias("low"))
    most = F.greatest(F.lit(FEW_SURROUNDINGS), 4 * (F.col("low") + 1), "copies")
    rare = written(
        counted.join(usual, ["item_id", "piece"]).filter((F.col("n") > 0) & (F.col("n") <= most)).select("item_id", "piece", "seed"),
        "rare-seeds",
    )

    passages = written(
        docs.mapInArrow(
            _passages(spark, _seed_map(rare)),
            "doc_id bigint, first_word bigint, passage_words array<bigint>, seeds array<bigint>",
        ),
        "passages",
    )
    candidates = (
        passages.select("doc_id", "first_word", F.explode("seeds").alias("seed"))
        .join(rare, "seed")
        .select("doc_id", "first_word", "item_id", "piece")
        .distinct()
    )
    pairs = candidates.join(passages.drop("seeds"), ["doc_id", "first_word"]).join(pieces, ["item_id", "piece"])
    scores = pairs.mapInArrow(_scores, "doc_id bigint, item_id bigint, score double, last_word bigint")
    best = F.max(F.struct("score", "last_word")).alias("best")
    return (
        scores.filter(F.col("score") >= least_score)
        .unionByName(_whole_texts(docs, items))
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.score", "best.last_word")
    )


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ``documents`` hold which items of ``benchmark``."""
    return find_leaks(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
