"""Vectorised word work on UTF-8 bytes, shared by the text operators.

Inside a task the texts of an Arrow batch are one byte buffer. These helpers find
the words of all its texts at once and give each word a 64-bit hash, without a
Python loop over words. A-Z count as a-z; other letters are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1


def _lower() -> np.ndarray:
    t = np.arange(256, dtype=np.uint8)
    t[65:91] += 32
    return t


LOWER = _lower()

#: Words are runs without the six ASCII white-space bytes.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """All words of some texts: hashes, first bytes and sizes; text i has the words first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """``data``: the bytes of all texts; ``offsets``: where each begins, and the end."""
    n = len(data)
    if n == 0:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    inside = kind[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < n]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    ranks = np.cumsum(inside, dtype=np.int64)
    letters = LOWER[data[inside]].astype(np.uint64) + np.uint64(1)
    up, down = _POWERS.upto(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(letters * up[: len(letters)], out=sums[1:])
    at = ranks[starts] - 1
    after = np.append(at[1:], len(letters))
    hashes = mix((sums[after] - sums[at]) * down[at])
    return Words(hashes, np.searchsorted(starts, offsets).astype(np.int64), starts, after - at)


def sequence_hashes(hashes: np.ndarray, most: int) -> list[np.ndarray]:
    """Fingerprints of all runs of 1, 2, ... ``most`` consecutive words; entry i begins at word i.

    One prefix polynomial over the words serves all lengths.
    """
    up, down = _POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return [mix((sums[n:] - sums[: max(0, len(sums) - n)]) * down[: max(0, len(sums) - n)] + np.uint64(n)) for n in range(1, most + 1)]


def run_hashes(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs of ``lengths`` words from ``starts`` on."""
    up, down = _POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into slices of about ``most`` bytes; null counts as empty.

    Yields the first and last row (exclusive), the slice's bytes and its offsets.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + most, side="right")) - 1)
        yield low, high, data[ends[low] : ends[high]], ends[low : high + 1] - ends[low]
        low = high
