"""URL rules and wildcard patterns, all matched at once by bit operations.

Every pattern is a row of bits in a few 64-bit words, one bit for each of its
characters. Reading one character of a URL shifts the bits of all patterns
and keeps those that the character fits (the Shift-And automaton), for a
whole batch of URLs in each numpy call.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources import read_input


class Rule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that start with ``path`` (``/`` and more)."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _with_word(word: str) -> list[str]:
    """Patterns of URLs whose host has ``word`` between dots, hyphens or its ends."""
    return [f"{before}{word}{after}*/**" for before in ("", "*.", "*-") for after in ".-"]


#: Hosts of advertising, gambling, adult content, drug sales and spam, blocked
#: where no rule fits. The first names are telling inside other words too.
BLOCKED_HOSTS = tuple(
    f"*{part}*/**"
    for part in (
        "adserver doubleclick popunder casino gambling sportsbook blackjack roulette jackpot "
        "porn hentai camgirl sexcam viagra tramadol xanax warez"
    ).split()
) + tuple(
    pattern
    for word in (
        "ad ads advert advertising adverts banners bet bets betting bingo lottery poker slots "
        "adult erotic escort escorts nude nudes sex xxx cialis levitra pills steroids malware phishing spam spammer"
    ).split()
    for pattern in _with_word(word)
)
#: Hosts that only talk about such things.
ALLOWED_HOSTS = (
    "*adult-education*/**",
    "*adult-learning*/**",
    "*adult-literacy*/**",
    "*anti-malware*/**",
    "*anti-phishing*/**",
    "*anti-spam*/**",
    "*no-spam*/**",
    "*sex-education*/**",
    "*stop-spam*/**",
)
#: Pages without an article, blocked where no rule fits.
#: ``*`` stands for any characters but a slash, ``**`` for any at all.
BLOCKED_PATTERNS = (
    "*/login",
    "*/login/**",
    "*/cart",
    "*/cart/**",
    "*/checkout/**",
    "*/wp-admin/**",
    "*/cgi-bin/**",
)


class Automaton(NamedTuple):
    """Bit masks of several patterns, a row of 64-bit words each.

    ``fits[b]``: positions that byte ``b`` fits. ``stays[b]``: wildcards that
    go on over it. ``start``: where patterns begin. ``skips``: positions
    before a wildcard, which may stand for nothing. ``last``: by pattern, the
    index of the bit that is set when all of it has been read.
    """

    fits: np.ndarray
    stays: np.ndarray
    start: np.ndarray
    skips: np.ndarray
    last: np.ndarray


def compile_patterns(patterns: Sequence[str]) -> Automaton:
    """Pack glob patterns into one automaton. Any number of patterns fits."""
    fits, stays, start, skips, last = [], [], [], [], []
    for pattern in patterns:
        data, at = pattern.encode(), 0
        # The first bit of a pattern stands for having read nothing yet.
        start.append(len(fits))
        fits.append(None)
        stays.append(None)
        while at < len(data):
            if data[at : at + 1] == b"*":
                deep = data[at : at + 2] == b"**"
                at += 2 if deep else 1
                skips.append(len(fits) - 1)
                fits.append("any" if deep else "segment")
                stays.append(fits[-1])
            else:
                fits.append(data[at])
                stays.append(None)
                at += 1
        last.append(len(fits) - 1)
    words = max(1, -(-len(fits) // 64))

    def mask(positions) -> np.ndarray:
        out = np.zeros(words, np.uint64)
        for p in positions:
            out[p // 64] |= np.uint64(1 << (p % 64))
        return out

    def table(kinds: list) -> np.ndarray:
        out = np.zeros((256, words), np.uint64)
        for p, kind in enumerate(kinds):
            bit = np.uint64(1 << (p % 64))
            if isinstance(kind, int):
                out[kind, p // 64] |= bit
            elif kind:
                out[:, p // 64] |= bit
                if kind == "segment":
                    out[ord("/"), p // 64] &= ~bit
        return out

    return Automaton(table(fits), table(stays), mask(start), mask(skips), np.array(last, np.int64))


def _advance(state: np.ndarray) -> np.ndarray:
    moved = state << np.uint64(1)
    moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
    return moved


def match_patterns(texts: Sequence[bytes], automaton: Automaton) -> np.ndarray:
    """For each text and pattern, whether the pattern fits the whole text."""
    length = np.array([len(x) for x in texts], np.int64)
    order = np.argsort(-length, kind="stable")
    data = np.frombuffer(b"".join(texts), np.uint8)
    first = (np.cumsum(length) - length)[order]
    state = np.tile(automaton.start, (len(texts), 1))
    # A wildcard may stand for nothing; two in a row are one, so this is one step.
    state |= _advance(state & automaton.skips)
    live = len(texts)
    for k in range(int(length.max(initial=0))):
        # Longest texts come first; the finished ones at the end keep their state.
        while length[order[live - 1]] <= k:
            live -= 1
        byte = data[first[:live] + k]
        now = state[:live]
        now = (_advance(now) & automaton.fits[byte]) | (now & automaton.stays[byte])
        state[:live] = now | _advance(now & automaton.skips)
    found = np.zeros((len(texts), len(automaton.last)), bool)
    bits = state[:, automaton.last // 64] >> (automaton.last % 64).astype(np.uint64)
    found[order] = (bits & np.uint64(1)).astype(bool)
    return found


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    blocked: Sequence[str] = BLOCKED_PATTERNS,
    blocked_hosts: Sequence[str] = BLOCKED_HOSTS,
    allowed_hosts: Sequence[str] = ALLOWED_HOSTS,
) -> DataFrame:
    """Allow or block every page by its URL.

    Takes ``page_id`` and ``url``; other columns are ignored. Returns one row
    per input row: ``page_id``, ``host`` (after the first ``://``, with A to Z
    lower-cased), ``path`` (without query and fragment), ``rule`` (host and
    path of the longest rule that fits, else null) and ``verdict``. That is the
    rule's, else ``block`` if host and path fit one of the ``blocked``
    patterns, or one of ``blocked_hosts`` and none of ``allowed_hosts``, else
    ``allow``. Of equally long rules the first counts. For the patterns, but
    not for the rules, a missing path is ``/``. A null URL and one without
    ``://`` have an empty host and path, which nothing fits.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    of_rules = [p for r in ranked for p in (f"{r.host}{r.path}**", f"*.{r.host}{r.path}**")]
    groups = [of_rules, blocked, blocked_hosts, allowed_hosts]
    ends = np.cumsum([len(g) for g in groups])[:-1]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compile_patterns([p for g in groups for p in g])
        names = pa.array([r.host + r.path for r in ranked] + [None], pa.string())
        verdicts = pa.array([r.verdict for r in ranked] + ["allow", "block"], pa.string())
        for batch in batches:
            hosts, paths = (batch.column(c).to_pylist() for c in ("host", "path"))
            fits = match_patterns([(h + (p or "/" if h else p)).encode() for h, p in zip(hosts, paths)], automaton)
            by_rule, page, bad_host, good_host = np.split(fits, ends, axis=1)
            by_rule = by_rule.reshape(len(hosts), -1, 2).any(2) & np.array([bool(p) for p in paths], bool)[:, None]
            by_rule = np.column_stack([by_rule, np.ones(len(hosts), bool)]).argmax(1)
            unwanted = page.any(1) | (bad_host.any(1) & ~good_host.any(1))
            verdict = by_rule + ((by_rule == len(ranked)) & unwanted)
            columns = [*batch.columns, names.take(pa.array(by_rule)), verdicts.take(pa.array(verdict))]
            yield pa.record_batch(columns, names=["page_id", "host", "path", "rule", "verdict"])

    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    named = pages.select("page_id", after.alias("rest")).select(
        "page_id",
        F.translate(
            F.regexp_extract("rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        ).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    kind = pages.schema["page_id"].dataType.simpleString()
    return named.mapInArrow(judged, f"page_id {kind}, host string, path string, rule string, verdict string")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every one of the ``pages``."""
    return judge_urls(read_input(spark, data_dir, "pages"))
