"""Token counts of whole texts under a unigram model of a public vocabulary.

A text is cut where no piece of the vocabulary can cross: before the spaces
in front of each word and around line breaks. The distinct parts go into a
trie. Each of its nodes holds the best segmentation of the characters that
lead to it, so a shared beginning is worked out once, and the count at a
part's last node is its number of tokens.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tierline.sources import read_input

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the vocabulary
#: A vocabulary without frequencies gets them from its order, most frequent
#: first: the piece at place r is as likely as 1 / (r + RANK_SHIFT).
RANK_SHIFT = 300
#: A task starts a new trie when this many nodes are in use.
MOST_NODES = 2_000_000

_PARTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def load_pieces(path: str | None = None) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with their log-likelihoods.

    ``path`` is the file, or by default ``piece_bpe_32k.model`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names. Only the caller
    reads it. Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return {
        model.id_to_piece(i): -math.log(i + RANK_SHIFT)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }


#: Longer parts, such as texts without spaces, are counted outside the trie.
LONGEST_SHARED = 256


class TokenTrie:
    """Best segmentation of every beginning of the parts seen so far."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        # A character without a piece of its own is written as its UTF-8 bytes.
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.child: dict[tuple[int, str], int] = {}
        self.score, self.tokens = [0.0], [0]
        self.counts: dict[str, int] = {}

    def count(self, part: str) -> int:
        """Number of tokens of one part."""
        known = self.counts.get(part)
        if known is None and len(part) > LONGEST_SHARED:
            return self._count_alone(part)
        if known is None:
            path = [0]
            for end, character in enumerate(part, 1):
                node = self.child.get((path[-1], character))
                if node is None:
                    node = self.child[path[-1], character] = len(self.score)
                    self._add_node(part, end, path)
                path.append(node)
            known = self.counts[part] = self.tokens[path[-1]]
        return known

    def _add_node(self, part: str, end: int, path: list[int]) -> None:
        best, tokens = -math.inf, 0
        for start in range(max(0, end - self.longest), end):
            likelihood = self.pieces.get(part[start:end])
            if likelihood is not None and self.score[path[start]] + likelihood > best:
                best, tokens = self.score[path[start]] + likelihood, self.tokens[path[start]] + 1
        if part[end - 1] not in self.pieces and self.score[path[-1]] + self.unknown > best:
            best = self.score[path[-1]] + self.unknown
            tokens = self.tokens[path[-1]] + len(part[end - 1].encode())
        self.score.append(best)
        self.tokens.append(tokens)

    def _count_alone(self, part: str) -> int:
        """Like ``count``, but nothing is kept except the positions that a piece can reach back to."""
        reached = [(0.0, 0)]
        for end, character in enumerate(part, 1):
            best, tokens = -math.inf, 0
            for start, (score, count) in enumerate(reached, end - len(reached)):
                likelihood = self.pieces.get(part[start:end])
                if likelihood is not None and score + likelihood > best:
                    best, tokens = score + likelihood, count + 1
            if character not in self.pieces and reached[-1][0] + self.unknown > best:
                best, tokens = reached[-1][0] + self.unknown, reached[-1][1] + len(character.encode())
            reached.append((best, tokens))
            if len(reached) > self.longest:
                del reached[0]
        return reached[-1][1]

    def count_text(self, text: str | None) -> int:
        """Number of tokens of a text. It starts as if after a space."""
        if not text:
            return 0
        if len(self.score) > MOST_NODES:
            self.clear()
        return sum(map(self.count, _PARTS.findall(SPACE + text.replace(" ", SPACE))))


def count_tokens(documents: DataFrame, pieces: dict[str, float] | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have 0 tokens. ``pieces`` defaults to ``load_pieces()``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_pieces() if pieces is None else pieces)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TokenTrie(shared.value)
        for frame in frames:
            yield frame[["doc_id"]].assign(n_tokens=[trie.count_text(x) for x in frame["text"]])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(counted, f"doc_id {kind}, n_tokens bigint")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(read_input(spark, data_dir, "documents"))
