"""Chat conversations as training text with a loss mask.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>``
and a line break. Control strings inside roles and texts are escaped: every
``<|`` gets an exclamation mark (``<!|``), and one that already has some gets
one more, so the original text can always be restored.

Turns are put together a batch at a time: numpy works out where each piece
of each turn belongs and copies all pieces of a kind at once into the buffer
of the resulting Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

_FORMATTED = (
    "conv_id bigint, n_turns bigint, formatted string, loss_starts array<bigint>, loss_ends array<bigint>"
)
_DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def unescape(text: str) -> str:
    """Undo the escaping of control strings."""
    return re.sub(r"<!(!*)\|", r"<\1|", text)


def _escaped(texts: pa.ChunkedArray, role: bool = False) -> pa.LargeStringArray:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if role:  # a role ends at the first line break
        texts = pc.replace_substring(pc.replace_substring(texts, "\\", "\\\\"), "\n", "\\n")
    texts = pc.replace_substring_regex(texts, r"<(!*)\|", r"<!\1|")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def _place(out: np.ndarray, at: np.ndarray, texts: pa.LargeStringArray) -> None:
    """Copy the bytes of text ``i`` to ``out[at[i]:]``, for all texts at once."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    if offsets[-1] > offsets[0]:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        starts = offsets[:-1] - offsets[0]
        out[np.arange(len(data)) + np.repeat(at - starts, np.diff(offsets))] = data


def _assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations whose turns follow each other in order."""
    ids = turns["conv_id"].combine_chunks()
    key, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    opens = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (missing[1:] != missing[:-1])]))
    roles, texts = _escaped(turns["role"], role=True), _escaped(turns["text"])
    role_size, text_size = (pc.binary_length(x).to_numpy().astype(np.int64) for x in (roles, texts))
    sizes = len(TURN_START) + role_size + 1 + text_size + len(TURN_END)
    end = np.cumsum(sizes)
    begin = end - sizes
    text_at = begin + len(TURN_START) + role_size + 1
    out = np.empty(end[-1], np.uint8)
    out[begin[:, None] + np.arange(len(TURN_START))] = np.frombuffer(TURN_START.encode(), np.uint8)
    _place(out, begin + len(TURN_START), roles)
    out[text_at - 1] = ord("\n")
    _place(out, text_at, texts)
    out[(text_at + text_size)[:, None] + np.arange(len(TURN_END))] = np.frombuffer(TURN_END.encode(), np.uint8)

    # Spans count code points: every byte but the later ones of a UTF-8 sequence.
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    conversation = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(ids))))
    base = points[begin[opens]][conversation]
    learned = pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    spans = np.concatenate([[0], np.cumsum(np.bincount(conversation[learned], minlength=len(opens)))]).astype(np.int32)
    bounds = np.append(begin[opens], end[-1])
    formatted = pa.LargeStringArray.from_buffers(len(opens), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
    return pa.record_batch(
        [
            ids.take(pa.array(opens)),
            pa.array(np.diff(np.append(opens, len(ids))), pa.int64()),
            formatted.cast(pa.string()),
            pa.ListArray.from_arrays(spans, pa.array((points[text_at] - base)[learned], pa.int64())),
            pa.ListArray.from_arrays(spans, pa.array((points[text_at + text_size] - base)[learned], pa.int64())),
        ],
        names=["conv_id", "n_turns", "formatted", "loss_starts", "loss_ends"],
    )


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("conv_id").to_pylist()
        # The last conversation of a batch may go on in the next one.
        if waiting and waiting[-1].column("conv_id")[-1].as_py() != ids[0]:
            yield _assemble(pa.Table.from_batches(waiting))
            waiting = []
        cut = len(ids) - 1
        while cut and ids[cut - 1] == ids[-1]:
            cut -= 1
        if cut:
            yield _assemble(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _assemble(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted training text per conversation.

    Takes ``conv_id`` (bigint), ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are put in order of ``turn``, equal ones by role and
    text; repeated rows stay. Null roles and texts are empty; rows without a
    ``conv_id`` form one conversation. Returns ``conv_id``, ``n_turns``,
    ``formatted`` and the loss mask: ``loss_starts`` and ``loss_ends`` are the
    code point positions of each assistant text, in order. A task holds one
    conversation at a time besides its current batch.
    """
    columns = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    return ordered.mapInArrow(_format, _FORMATTED)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, turns, loss, n_loss = row["formatted"], hashlib.sha256(), hashlib.sha256(), 0
            parts = text.split(TURN_END)[:-1]
            for part in parts:
                role, _, said = part.removeprefix(TURN_START).partition("\n")
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
                turns.update(f"{role}\n{unescape(said)}\n".encode())
            for start, end in zip(row["loss_starts"], row["loss_ends"]):
                said = unescape(text[start:end])
                n_loss += len(said)
                loss.update(said.encode())
            rows.append((row["conv_id"], len(parts), turns.hexdigest(), n_loss, loss.hexdigest(), len(text)))
        names = [x.split()[0] for x in _DIGESTS.split(", ")]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, r)) for r in rows],
            pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]),
        )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as sizes and digests.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn, ``loss_sha256`` all text under the loss mask, both unescaped.
    ``loss_chars`` and ``formatted_chars`` count code points.
    """
    return formatted.mapInArrow(_read_back, _DIGESTS)
