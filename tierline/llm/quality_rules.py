"""Document quality by plain counts and by distance from a language's profile.

The profile of a language is its distribution of character classes and of
common words, taken from the documents themselves: first from all of them,
then from the half that is closest to the first profile, so that unusual
documents don't shape what counts as usual. A document that is far from the
profile by Jensen-Shannon distance (tables, symbol runs, word lists) is
rejected. Documents too short for a stable distribution are judged by the
plain counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.words import grams, mix, slices, words
from tierline.sources import read_input, written

#: Frequent function words of each language that has a profile.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in is that for it with as was on are by this be from at a",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
}
LANGUAGES = tuple(COMMON_WORDS)
#: Shorter texts fail, and so do texts that repeat more than this percentage.
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Largest Jensen-Shannon distance (0 to 1) from the profile, by histogram.
MOST_CHARACTER_DISTANCE = 0.15
MOST_WORD_DISTANCE = 0.4
#: Below this number of words, the common-word histogram is too coarse to judge by.
FEWEST_WORDS_FOR_WORD_DISTANCE = 100

#: Letters and digits, capitals, spaces, sentence marks, symbols, control
#: characters, and everything beyond ASCII.
CLASSES = 7
_CLASS = np.full(256, 6, np.uint8)
_CLASS[:128] = 4
_CLASS[:0x20] = 5
_CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 3
_CLASS[[0x20, *range(0x09, 0x0E)]] = 2
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)] = 0

_MEASURES = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, language int, characters array<bigint>, common array<bigint>"
)


def _repeated_words(found, rows: np.ndarray) -> np.ndarray:
    """Per row, the words inside three-word sequences that its text has twice or more."""
    hashes, first = grams(found, 3)
    own = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, group, count = np.unique(mix(hashes + own.astype(np.uint64)), return_inverse=True, return_counts=True)
    at = (np.arange(len(own)) + (found.first[:-1] - first[:-1])[own])[count[group] > 1]
    covered = np.zeros(len(found.hashes), np.int64)
    for k in range(3):
        covered[at + k] = 1
    return np.bincount(rows, covered, len(found.first) - 1).astype(np.int64)


def _repeated_lines(text: str) -> int:
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += bool(line.strip(" \t\n\v\f\r"))
        else:
            seen.add(line)
    return repeated


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lists = [COMMON_WORDS[x].split() for x in LANGUAGES]
    table = words(pa.array([" ".join(x) for x in lists], pa.large_string()))
    known = [table.hashes[a:b] for a, b in zip(table.first[:-1], table.first[1:])]
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for at, part in slices(batch.column("text")):
            n = len(part)
            found = words(part, lower=True)
            rows = np.repeat(np.arange(n), np.diff(found.first))
            raw = words(part)
            kinds = _CLASS[raw.data]
            # Code points: every byte but the later ones of a UTF-8 sequence.
            begins = (raw.data & 0xC0) != 0x80
            byte_rows = np.repeat(np.arange(n), np.diff(raw.bounds))
            characters = np.bincount((byte_rows * CLASSES + kinds)[begins], minlength=n * CLASSES).reshape(n, CLASSES)
            symbols = np.isin(raw.data, np.frombuffer(b"#*$%&|<>", np.uint8))
            hits = []
            for own in known:
                order = np.argsort(own)
                place = np.minimum(np.searchsorted(own[order], found.hashes), len(own) - 1)
                place = np.where(own[order][place] == found.hashes, order[place], len(own))
                hits.append(np.bincount(rows * (len(own) + 1) + place, minlength=n * (len(own) + 1)).reshape(n, -1))
            # Without a stated language, the one whose common words are most frequent.
            common = np.array([x[:, :-1].sum(1) for x in hits])
            guess = np.where(common.max(0) > 0, common.argmax(0), -1)
            language = [
                int(g) if x is None else LANGUAGES.index(x) if x in COMMON_WORDS else -1
                for x, g in zip(languages[at : at + n], guess)
            ]
            yield pa.record_batch(
                [
                    batch.column("doc_id").slice(at, n),
                    pa.array(np.diff(found.first), pa.int64()),
                    pa.array(characters.sum(1) - characters[:, 2], pa.int64()),
                    pa.array(np.bincount(byte_rows[symbols], minlength=n), pa.int64()),
                    pa.array([_repeated_lines(x) for x in part.to_pylist()], pa.int64()),
                    pa.array(_repeated_words(raw, rows), pa.int64()),
                    pa.array(language, pa.int32()),
                    pa.array(list(characters), pa.list_(pa.int64())),
                    pa.array([hits[x][i] for i, x in enumerate(language)], pa.list_(pa.int64())),
                ],
                names=[x.split()[0] for x in _MEASURES.split(", ")],
            )


def _profiles(measures: DataFrame) -> DataFrame:
    """Summed histograms by language: one row for each of ``LANGUAGES`` at most."""
    sums = {"characters": CLASSES, "common": len(COMMON_WORDS["en"].split()) + 1}
    return measures.groupBy("language").agg(
        *[F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(f"usual_{c}") for c, n in sums.items()]
    )


def _distance(own: str, usual: str) -> Column:
    """Jensen-Shannon distance of two histograms with logarithms to base 2."""

    def shares(name: str) -> Column:
        total = F.aggregate(name, F.lit(0).cast("bigint"), lambda a, x: a + x)
        return F.transform(name, lambda x: F.try_divide(x, total))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares(own), shares(usual), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def _with_distances(measures: DataFrame, profiles: DataFrame) -> DataFrame:
    # At most one row per profiled language.
    return measures.join(F.broadcast(profiles), "language", "left").withColumns(
        {
            "character_distance": _distance("characters", "usual_characters"),
            "word_distance": _distance("common", "usual_common"),
        }
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measure every document and say whether to keep it.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. A
    word is a run of anything but space and tab to carriage return. Returns
    one row per input row: ``doc_id``, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word sequences found twice or more in
    the text), ``base_failed``, ``kept``, and the two distances from the
    profile. ``base_failed`` marks texts of fewer than 50 words (null and
    empty texts have none) or with more than half of them repeated. Without
    a stated language, the one whose common words are most frequent counts;
    a language without a profile is judged by the plain counts alone.
    """
    docs = documents.select("doc_id", "text", "lang")
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    measures = written(docs.mapInArrow(_measures, _MEASURES).withColumn("base_failed", base_failed), "measures")
    sound = measures.filter("not base_failed and language >= 0")
    first = _with_distances(sound, written(_profiles(sound), "profiles"))
    middle = first.groupBy("language").agg(F.percentile_approx("character_distance", 0.5).alias("middle"))
    closest = first.join(F.broadcast(middle), "language").filter("character_distance <= middle")
    judged = _with_distances(measures, written(_profiles(closest), "profiles"))
    unusual = (F.col("character_distance") > MOST_CHARACTER_DISTANCE) | (
        (F.col("n_words") >= FEWEST_WORDS_FOR_WORD_DISTANCE) & (F.col("word_distance") > MOST_WORD_DISTANCE)
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of all ``documents``."""
    return judge_quality(read_input(spark, data_dir, "documents"))
