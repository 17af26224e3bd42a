"""Chat formatting: turns of conversations become one training text with a loss mask.

A turn is written as ``<|turn|>role<|text|>content<|end|>``. Control strings inside a
role or content get a backslash after their first character, which no formatted text
has there otherwise, so formatting can be undone exactly and no content can pose as a
turn. The loss mask covers the contents of the roles that the model shall learn.

The work is columnar: for a batch of turns the lengths of all segments give cumulative
offsets, and markers and contents are scattered into one preallocated buffer, which
becomes the Arrow column of formatted texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.groups import whole_groups

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"

#: Openers of control strings: of this template and of the common chat templates.
_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"
_PLAIN = r"([<\[])(\\*)" + _REST
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)
#: Contents are copied in steps of so many bytes, as the indices of a step take eight times its size.
STEP_BYTES = 1 << 20
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and contents that a formatted text was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column with its control strings escaped; null is empty."""
    column = pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), _PLAIN, r"\1\\\2\3")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, ends: np.ndarray) -> None:
    """Copies the pieces of ``data`` that ``ends`` separates to the places ``at``."""
    shifts = at - ends[:-1]
    for low in range(0, len(data), STEP_BYTES):
        high = min(low + STEP_BYTES, len(data))
        a, b = np.searchsorted(ends, low, side="right") - 1, np.searchsorted(ends, high)
        lengths = np.diff(np.clip(ends[a : b + 1], low, high))
        out[np.arange(low, high) + np.repeat(shifts[a:b], lengths)] = data[low:high]


def _characters_before(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each of the rising offsets the characters before it: all bytes but those that continue one."""
    found, total = np.zeros(len(offsets), dtype=np.int64), 0
    for low in range(0, len(data), STEP_BYTES):
        seen = np.append(0, np.cumsum(data[low : low + STEP_BYTES].view(np.int8) >= -64))
        a, b = np.searchsorted(offsets, low), np.searchsorted(offsets, low + STEP_BYTES)
        found[a:b] = total + seen[offsets[a:b] - low]
        total += seen[-1]
    found[np.searchsorted(offsets, len(data)) :] = total
    return found


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray, learned: tuple[str, ...]) -> dict[str, pa.Array]:
    """Formats whole conversations; conversation i has the turns first[i]:first[i + 1].

    Returns the formatted texts, and where their loss spans begin and end, in characters.
    """
    turns = int(first[-1])
    role_data, role_ends = _escaped(roles)
    text_data, text_ends = _escaped(texts)
    lengths = np.empty((turns, 5), dtype=np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(TURN), len(TEXT), len(END)
    lengths[:, 1], lengths[:, 3] = np.diff(role_ends), np.diff(text_ends)
    offsets = np.zeros(turns * 5 + 1, dtype=np.int64)
    np.cumsum(lengths.ravel(), out=offsets[1:])
    at = offsets[:-1].reshape(turns, 5)

    out = np.empty(offsets[-1], dtype=np.uint8)
    for k, marker in ((0, TURN), (2, TEXT), (4, END)):
        out[at[:, k, None] + np.arange(len(marker))] = np.frombuffer(marker, dtype=np.uint8)
    _scatter(out, at[:, 1], role_data, role_ends)
    _scatter(out, at[:, 3], text_data, text_ends)

    characters = _characters_before(out, offsets)
    borders = offsets[first * 5]
    begins = np.repeat(characters[first[:-1] * 5], np.diff(first))
    before = characters[:-1].reshape(turns, 5)
    masked = pc.is_in(roles.cast(pa.string()), pa.array(learned, pa.string())).to_numpy(zero_copy_only=False)
    spans = np.concatenate([[0], np.cumsum(masked)])[first].astype(np.int32)
    lists = lambda x: pa.ListArray.from_arrays(pa.array(spans), pa.array(x[masked]))
    return {
        "formatted": pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(borders), pa.py_buffer(out)).cast(pa.string()),
        "loss_starts": lists(before[:, 3] - begins),
        "loss_ends": lists(before[:, 4] - begins),
    }


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    learned: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """A row for each conversation: its id, n_turns, formatted, loss_starts, loss_ends.

    Turns stand by ``order``, null first; equal ones by role, then text, and repeated
    rows are repeated turns. A null role or text is empty. Turns without a conversation
    id form one conversation. Other columns are not read. A conversation is one training
    sample, so its text has to fit in one row; nothing else of a partition is held.
    """
    kind = turns.schema[conversation].dataType
    rows = turns.select(
        F.col(conversation).alias("_id"), F.col(order).alias("_turn"), F.col(role).cast("string").alias("_role"), F.col(text).cast("string").alias("_text")
    )
    rows = rows.repartition("_id").sortWithinPartitions("_id", "_turn", "_role", "_text").select("_id", "_role", "_text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, ["_id"]):
            ids = table["_id"].take(pa.array(first[:-1]))
            made = assemble(table["_role"], table["_text"], first, learned)
            yield pa.RecordBatch.from_pydict({"id": ids, "n_turns": pa.array(np.diff(first)), **made})

    schema = f"id {kind.simpleString()}, n_turns bigint, formatted string, loss_starts array<bigint>, loss_ends array<bigint>"
    return rows.mapInArrow(formatted, schema).withColumnRenamed("id", conversation)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and reads the result back, for comparing it with its source.

    For each conversation: n_turns, turns_sha256 (of role, line feed, text, line feed of
    each turn), loss_chars and loss_sha256 (of all text under the loss mask) and
    formatted_chars.
    """
    import hashlib

    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for text, starts, ends in zip(*columns, strict=True):
                found = read_turns(text)
                learned = "".join(unescape(text[a:b]) for a, b in zip(starts, ends, strict=True))
                rows.append((len(found), sha("".join(f"{r}\n{t}\n" for r, t in found)), len(learned), sha(learned), len(text)))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(turns).select("conv_id", read_back("formatted", "loss_starts", "loss_ends").alias("_back")).select("conv_id", "_back.*")
