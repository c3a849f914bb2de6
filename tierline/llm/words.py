"""Words and word n-grams of whole texts as 64-bit hashes, column-wise.

A word is a run of characters other than space and the control characters
tab to carriage return. All functions work on the UTF-8 bytes of an Arrow
string column, so no text is turned into Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; bounds a task's working memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = {}


class Words(NamedTuple):
    """``hashes``, ``start`` and ``end`` (byte offsets in ``data``) by word.

    Row ``i`` has the words ``first[i]`` to ``first[i + 1]`` and the bytes
    ``bounds[i]`` to ``bounds[i + 1]``. ``sums`` serves ``part_hashes``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def _range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(sums))[start])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``limit`` bytes, with
    the index of each run's first row. A longer text is a run of its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield at, texts.slice(at, to - at)
        at = to


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a large_string column without nulls (see ``slices``).

    ``lower`` lower-cases A to Z first; other letters stay as they are.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    bounds = offsets - offsets[0]
    if lower:
        data = data + ((data - np.uint8(ord("A"))) < 26).view(np.uint8) * np.uint8(32)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_and(data != 0x20, (data - np.uint8(0x09)) > 4, out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    start = np.flatnonzero(begins)
    # A word ends before white space and at its text's end.
    breaks = ~inside
    breaks[bounds] = True
    breaks[1:] &= inside[:-1]
    breaks[0] = False
    end = np.flatnonzero(breaks)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_power_table(_BASE, len(data))[: len(data)], data + np.uint8(1), out=total[1:], casting="unsafe")
    np.cumsum(total, out=total)
    hashes = _range_hashes(total, start, end)
    return Words(hashes, np.searchsorted(start, bounds), start, end, data, bounds, total)


def part_hashes(found: Words, length: int, at_end: bool = False) -> np.ndarray:
    """Hash of the first (or last) ``length`` bytes of each word, 0 if it has fewer.

    Equal to the word's own hash if it has exactly that length.
    """
    fits = found.end - found.start >= length
    start = np.where(fits, found.end - length if at_end else found.start, 0)
    end = np.where(fits, start + length, 0)
    return np.where(fits, _range_hashes(found.sums, start, end), np.uint64(0))


def grams(found: Words, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word sequences, repeats kept, and each row's first.

    Row ``i`` has the sequences ``first[i]`` to ``first[i + 1]``. With
    ``whole_if_short``, a text of fewer words gives its whole word sequence
    as one; without words, none.
    """
    count = np.diff(found.first)
    n = np.maximum(count - size + 1, 0)
    if whole_if_short:
        n = np.where((n == 0) & (count > 0), 1, n)
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], n)
    length = np.repeat(np.minimum(count, size), n)
    out = length.astype(np.uint64)
    for k in range(size):
        if whole_if_short:
            has = length > k
            word = np.where(has, found.hashes[np.where(has, at + k, 0)], np.uint64(0)) if len(at) else out
        else:
            word = found.hashes[at + k]
        out = out * _GRAM_BASE + word
    return mix(out), first
