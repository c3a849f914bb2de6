"""Toxicity of whole texts, learned from labelled documents.

A text is read in overlapping windows of 32 words. Each word is the sum of
vectors for itself and for its first and last characters, as far as these
are informative; a recurrent network turns a window into a logit, and the
windows of a text together give its score.

The model is fitted on a bounded sample of labelled rows and then scores
every window of every document where the document lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.gated_network import Adam, Weights, forward, gradients, new_weights
from tierline.llm.words import Words, mix, part_hashes, slices, words
from tierline.sources import read_input

WINDOW, STRIDE = 32, 16
#: The model is fitted on at most this many labelled texts of each class, none
#: of them longer than ``LONGEST_SAMPLE`` characters.
SAMPLE_PER_CLASS = 2000
LONGEST_SAMPLE = 50_000
#: Informative words and word parts: at most this many, each this many standard
#: errors from chance. One must occur in a thirtieth as many sample texts as are
#: toxic, and in two texts at least, or eight if there are enough.
FEATURES = 1024
SHARE_OF_TOXIC, FEWEST_TEXTS = 1 / 30, (2, 8)
LEAST_EVIDENCE = 3.9
PART_BYTES = range(3, 10)
INPUTS, HIDDEN = 12, 12
#: Passes over the sample, and more of them if they have fewer steps together.
EPOCHS, FEWEST_STEPS = 14, 24
BATCH = 128
PREDICTED_FROM = 0.7


class Model(NamedTuple):
    """``features`` are sorted hashes; row ``i + 1`` of ``vectors`` belongs to
    feature ``i`` and row 0 to every word. ``final`` weighs a text's windows."""

    features: np.ndarray
    vectors: np.ndarray
    network: Weights
    final: np.ndarray


def _feature_hashes(found: Words) -> Iterator[np.ndarray]:
    """For each kind of feature, its hash by word; 0 where a word has none."""
    yield found.hashes
    for at_end in (False, True):
        for n in PART_BYTES:
            part = part_hashes(found, n, at_end)
            yield np.where(part > 0, mix(part + np.uint64(1 + at_end)), np.uint64(0))


def _find_features(found: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of word and feature indices for all words that have any."""
    maybe = np.zeros(1 << 16, bool)
    maybe[features & np.uint64(0xFFFF)] = True
    at_word, at_feature = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for hashes in _feature_hashes(found):
        hit = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(features, hashes[hit]), len(features) - 1)
        exact = features[place] == hashes[hit] if len(features) else np.zeros(len(hit), bool)
        at_word.append(hit[exact])
        at_feature.append(place[exact])
    return np.concatenate(at_word), np.concatenate(at_feature)


class _Windows(NamedTuple):
    """Windows with at least one informative word, and the number of all by text.

    ``kind`` has an index into ``word_rows`` by position, 0 for plain words;
    ``word_rows[k]`` lists the rows of ``Model.vectors`` to add, 0 for none.
    """

    text: np.ndarray
    kind: np.ndarray
    real: np.ndarray
    word_rows: np.ndarray
    count: np.ndarray


def _windows(found: Words, features: np.ndarray) -> _Windows:
    word, feature = _find_features(found, features)
    marked, of = np.unique(word, return_inverse=True)
    # A word has its own feature and one of each length at either end at most.
    word_rows = np.zeros((len(marked) + 1, 1 + 2 * len(PART_BYTES)), np.int64)
    order = np.argsort(of, kind="stable")
    slot = np.arange(len(of)) - np.searchsorted(of[order], of[order])
    word_rows[1 + of[order], slot] = 1 + feature[order]
    kind = np.zeros(len(found.hashes) + WINDOW, np.int64)
    kind[marked] = 1 + np.arange(len(marked))

    size = np.diff(found.first)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(size)), count)
    start = found.first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    end = np.minimum(start + WINDOW, found.first[text + 1])
    before = np.concatenate([[0], np.cumsum(kind[: len(found.hashes)] > 0)])
    some = before[end] > before[start]
    text, start, end = text[some], start[some], end[some]
    at = start[:, None] + np.arange(WINDOW)
    real = at < end[:, None]
    return _Windows(text, np.where(real, kind[at], 0), real, word_rows, count)


def _inputs(vectors: np.ndarray, kind: np.ndarray, word_rows: np.ndarray) -> np.ndarray:
    used, place = np.unique(kind, return_inverse=True)
    rows = word_rows[used]
    summed = vectors[0] + np.where(rows[:, :, None] > 0, vectors[rows], 0).sum(1)
    return summed[place.reshape(kind.shape)].astype(np.float32)


def _window_logits(vectors: np.ndarray, network: Weights, found: _Windows) -> np.ndarray:
    out = np.zeros(len(found.text), np.float32)
    for at in range(0, len(out), 2048):
        part = slice(at, at + 2048)
        x = _inputs(vectors, found.kind[part], found.word_rows)
        out[part] = forward(network, x, found.real[part])[0]
    return out


def _text_summary(vectors: np.ndarray, network: Weights, found: _Windows) -> np.ndarray:
    """By text: the highest and second-highest logit of its windows, their
    mean probability, and 1. Windows of plain words all have the same logit,
    so it is worked out once."""
    plain_input = np.broadcast_to(vectors[0].astype(np.float32), (1, WINDOW, vectors.shape[1]))
    plain = forward(network, plain_input, np.ones((1, WINDOW), bool))[0][0]
    logits = _window_logits(vectors, network, found)
    texts = len(found.count)
    marked = np.bincount(found.text, minlength=texts)
    order = np.lexsort((-logits, found.text))
    first = np.cumsum(marked) - marked
    top = np.full((2, texts), plain, np.float64)
    for k in range(2):
        has = marked > k
        top[k, has] = logits[order[first[has] + k]]
    only = (found.count == marked) & (marked == 1)
    top[1, only] = top[0, only]
    total = np.bincount(found.text, 1 / (1 + np.exp(-logits.astype(np.float64))), texts)
    mean = (total + (found.count - marked) / (1 + np.exp(-plain))) / np.maximum(found.count, 1)
    top = np.where(found.count > 0, np.maximum(np.sort(top, axis=0)[::-1], plain), plain)
    return np.column_stack([np.clip(top[0], -12, 12), np.clip(top[1], -12, 12), 10 * mean, np.ones(texts)])


def _choose_features(found: Words, label: np.ndarray) -> np.ndarray:
    """The word and part hashes whose share of toxic texts is furthest from chance."""
    of_text = np.repeat(np.arange(len(label)), np.diff(found.first)).astype(np.uint64)
    hashes, score = [], []
    base = label.mean()
    fewest = np.clip(label.sum() * SHARE_OF_TOXIC, *FEWEST_TEXTS)
    for by_word in _feature_hashes(found):
        # Each text counts once for a feature.
        order = np.lexsort((of_text, by_word))
        value, text = by_word[order], of_text[order]
        once = np.concatenate([[True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])]) & (value > 0)
        value, text = value[once], text[once]
        if not len(value):
            continue
        first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
        n = np.diff(np.append(first, len(value)))
        toxic = np.add.reduceat(label[text.astype(np.int64)], first)
        evidence = np.abs(toxic - n * base) / np.sqrt(n * base * (1 - base) + 1e-9)
        good = (n >= fewest) & (evidence >= LEAST_EVIDENCE)
        hashes.append(value[first][good])
        score.append(evidence[good])
    if not hashes:
        return np.empty(0, np.uint64)
    best = np.argsort(-np.concatenate(score), kind="stable")[:FEATURES]
    return np.unique(np.concatenate(hashes)[best])


def fit(texts: list[str], toxic: list[bool], share: float, seed: int = 3) -> Model:
    """Fit the network to labelled texts.

    A label belongs to a whole text, so in each pass a toxic text teaches by
    its window with the highest logit, a clean one by that and by a random
    one. Where clean texts have few telling words, windows of plain words join
    in. ``share`` is the share of toxic texts among all, which the final weights
    allow for if the sample is balanced otherwise.
    """
    column = pa.array(texts, pa.large_string())
    found = words(column)
    label = np.array(toxic, float)
    features = _choose_features(found, label)
    seen = _windows(found, features)
    random = np.random.default_rng(seed)
    vectors = (0.3 * random.standard_normal((len(features) + 1, INPUTS))).astype(np.float32)
    network = new_weights(INPUTS, HIDDEN)
    trained = {"vectors": vectors, **network}
    adam = Adam(trained, 0.01)
    # The last one stands for all windows of plain words.
    kinds = np.vstack([seen.kind, np.zeros((1, WINDOW), np.int64)])
    reals = np.vstack([seen.real, np.ones((1, WINDOW), bool)])
    labels = np.append(label[seen.text], 0)
    steps = max(1, 2 * len(np.unique(seen.text)) // BATCH)
    for _ in range(max(EPOCHS, FEWEST_STEPS // steps) if len(seen.text) else 0):
        logits = _window_logits(vectors, network, seen)
        order = np.lexsort((-logits, seen.text))
        top = order[np.flatnonzero(np.concatenate([[True], np.diff(seen.text[order]) > 0]))]
        clean = np.flatnonzero(label[seen.text] == 0)
        plain = np.full(1 + max(0, len(top) - len(clean)), len(labels) - 1)
        chosen = np.concatenate([top, random.choice(clean, min(len(clean), len(top)), replace=False), plain])
        random.shuffle(chosen)
        for at in range(0, len(chosen), BATCH):
            some = chosen[at : at + BATCH]
            kind, real = kinds[some], reals[some]
            x = _inputs(vectors, kind, seen.word_rows)
            logit, kept = forward(network, x, real)
            slope = ((1 / (1 + np.exp(-logit)) - labels[some]) / len(some)).astype(np.float32)
            slopes, d_x = gradients(network, x, real, kept, slope)
            rows = seen.word_rows[kind]
            d_vectors = np.zeros_like(vectors)
            d_vectors[0] = d_x[real].sum(0)
            marked = rows > 0
            np.add.at(d_vectors, rows[marked], np.broadcast_to(d_x[:, :, None], (*rows.shape, INPUTS))[marked])
            adam.step({"vectors": d_vectors + 1e-5 * vectors, **slopes})

    # Logistic regression on the summaries, by Newton's method.
    summary = _text_summary(vectors, network, seen)
    weight = np.where(label > 0, share / max(label.mean(), 1e-9), (1 - share) / max(1 - label.mean(), 1e-9))
    final = np.zeros(summary.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-summary @ final))
        slope = summary.T @ (weight * (p - label)) + 0.1 * final
        curve = (summary * (weight * p * (1 - p))[:, None]).T @ summary + 0.1 * np.eye(len(final))
        final -= np.linalg.solve(curve, slope)
    return Model(features, vectors, network, final)


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """Score of each text of a large_string column without nulls, from 0 to 1."""
    summary = _text_summary(model.vectors, model.network, _windows(words(texts), model.features))
    return 1 / (1 + np.exp(-summary @ model.final))


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit a model to a bounded sample of the labelled documents not held out."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    totals = dict(known.groupBy("toxic").count().collect())
    rows = []
    for toxic in (0, 1):
        # More ids than needed: some have no text, or a very long one.
        ids = known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * SAMPLE_PER_CLASS)
        texts = documents.select("doc_id", F.lower("text").alias("text")).filter(
            F.length("text").between(1, LONGEST_SAMPLE)
        )
        sample = texts.join(F.broadcast(ids), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        rows += [(r.text, bool(toxic)) for r in sample.select("text").collect()]
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    return fit([r[0] for r in rows], [r[1] for r in rows], share)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Score every text by all of its windows.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more
    likely toxic) and ``predicted`` (1 from 0.7 on). Null and empty texts are
    scored like a text of plain words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [score(shared.value, part) for _, part in slices(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.concatenate([np.empty(0), *values]))], names=["doc_id", "score"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(scored, f"doc_id {kind}, score double")
    return rows.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    documents, labels = (read_input(spark, data_dir, x) for x in ("documents", "labels"))
    return score_toxicity(documents, fit_on_labels(documents, labels))
