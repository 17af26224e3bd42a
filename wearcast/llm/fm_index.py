"""An FM-index over sequences of word numbers, for searching many phrases at once.

The index holds the Burrows-Wheeler transform of the sequences as a wavelet matrix, whose
bit ranks narrow the range of suffixes that begin with a phrase, last word first. Some
suffix positions are kept; from any other suffix, steps back through the text lead to one.
All phrases advance together in numpy.
"""

from __future__ import annotations

import numpy as np

#: Every so many words, and at each sequence's start, a suffix position is kept.
SAMPLE = 8


def suffix_order(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; each end counts as a different smallest word."""
    n = len(words)
    rank = words.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    width = 1
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[:-width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class WaveletMatrix:
    """Counts how often a value occurs before a position, with one bit rank for each bit of the value."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for k in reversed(range(bits)):
            bit = (values >> k) & 1
            packed = np.packbits(np.pad(bit.astype(np.uint8), (0, 64 + -len(bit) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(bit) - int(bit.sum())
            self.levels.append((k, packed, before, zeros))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        low, at = np.zeros_like(at), at.copy()
        for k, packed, before, zeros in self.levels:
            one = ((values >> k) & 1).astype(bool)
            for x in (low, at):
                ones = before[x >> 6] + np.bitwise_count(packed[x >> 6] & ((np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1)))
                x[:] = np.where(one, zeros + ones, x - ones)
        return at - low


class FmIndex:
    """``words``: numbers from 1; ``ends``: positions in it, with any content, that end a sequence."""

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        words = words.astype(np.int64)
        words[ends] = 0
        order = suffix_order(words, ends)
        self.last = words[order - 1]
        self.most = int(words.max(initial=0))
        counts = np.bincount(words, minlength=self.most + 1)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        self.tree = WaveletMatrix(self.last, max(1, self.most.bit_length()))
        kept = (order % SAMPLE == 0) | (self.last == 0)
        self.kept, self.positions = np.cumsum(kept) * kept - 1, order[kept]

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row, padded at its end) the suffixes that begin with it."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        alive = np.arange(len(phrases))
        for k in reversed(range(phrases.shape[1])):
            now = alive[lengths[alive] > k]
            word = phrases[now, k]
            known = word <= self.most
            high[now[~known]] = low[now[~known]]
            now, word = now[known], word[known]
            low[now] = self.smaller[word] + self.tree.rank(word, low[now])
            high[now] = self.smaller[word] + self.tree.rank(word, high[now])
            alive = alive[high[alive] > low[alive]]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where these suffixes begin."""
        found = np.empty(len(suffixes), dtype=np.int64)
        open_, at, steps = np.arange(len(suffixes)), suffixes.copy(), 0
        while len(open_):
            kept = self.kept[at]
            done = kept >= 0
            found[open_[done]] = self.positions[kept[done]] + steps
            open_, at = open_[~done], at[~done]
            word = self.last[at]
            at = self.smaller[word] + self.tree.rank(word, at)
            steps += 1
        return found

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the number of the phrase, and the position."""
        low, high = self.ranges(phrases, lengths)
        sizes = high - low
        phrase = np.repeat(np.arange(len(phrases)), sizes)
        suffixes = np.arange(len(phrase)) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(phrase) else np.empty(0, np.int64)
        return phrase, self.locate(suffixes)
