"""A compressed full-text index over words: the FM-index.

The index keeps the words that stand before the sorted suffixes of a text, as a
wavelet tree of bit vectors.  A backward search takes the suffixes that start with
some words and finds those that have one more word in front, in as many steps as
word numbers have bits.  All searches of a batch advance together."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts the zeros before any position."""

    def __init__(self, ones: np.ndarray):
        padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, dtype=bool)
        padded[: len(ones)] = ones
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.cumsum(np.bitwise_count(self._words), dtype=np.int64) - np.bitwise_count(self._words)

    def zeros(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return at - self._before[word] - np.bitwise_count(self._words[word] & below)


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` words, and for each of them
    whether its first ``depth - 1`` words differ from those of the one before."""
    size = len(text)
    rank, known = text.astype(np.int64), 1

    def beyond(step: int) -> np.ndarray:
        out = np.zeros(size, dtype=np.int64)
        out[: size - step] = rank[step:] + 1
        return out

    def ordered(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(key)
        return order, np.append(True, np.diff(key[order]) != 0)

    while 2 * known < depth:
        order, new = ordered(rank * (size + 1) + beyond(min(known, size)))
        rank[order] = np.cumsum(new) - 1
        known *= 2
    # Two overlapping spans of known order make up the rest.
    order = np.argsort(rank * (size + 1) + beyond(min(depth - known, size)))
    short = (rank * (size + 1) + beyond(min(depth - 1 - known, size)))[order]
    return order, np.append(True, np.diff(short) != 0)


class WordIndex:
    """An index over numbered words, from 1 on, with 0 behind each text.

    ``length`` is the number of words that matches are followed up to."""

    def __init__(self, text: np.ndarray, length: int):
        self.length = length
        order, new = sorted_suffixes(text, length + 1)
        self.order = order
        self.starts = np.flatnonzero(new)  # first suffix of each run that shares ``length`` words
        self.run = np.cumsum(new) - 1
        self._ends = np.append(self.starts[1:], len(text))

        before = text[order - 1]
        counts = np.bincount(text)
        codes = np.arange(len(counts))
        self._levels: list[tuple[int, _Bits, int]] = []
        first = np.zeros(len(counts), dtype=np.int64)  # where a word's occurrences begin behind the last level
        for bit in range(max(1, int(len(counts) - 1).bit_length()) - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            bits, n_zeros = _Bits(ones), int(len(ones) - ones.sum())
            self._levels.append((bit, bits, n_zeros))
            zeros = bits.zeros(first)
            first = np.where(codes >> bit & 1, n_zeros + first - zeros, zeros)
            before = np.concatenate([before[~ones], before[ones]])
        self._shift = np.cumsum(counts) - counts - first

    def extend(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bounds of the suffixes with a word in front of those up to ``at``."""
        for bit, bits, n_zeros in self._levels:
            zeros = bits.zeros(at)
            at = np.where(words >> bit & 1, n_zeros + at - zeros, zeros)
        return at + self._shift[words]

    def matches(self, text: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each position of ``text``, the run of suffixes that share the next
        ``length`` words, or -1 where a part has fewer left.

        Parts end at ``ends`` and have ``sizes`` words, all of which the index
        holds.  Each part is read backward.  What matches beyond ``length`` words
        is cut at the far end, which widens the match to its whole run."""
        found = np.full(len(text), -1, dtype=np.int64)
        largest = np.argsort(-sizes, kind="stable")
        ends, sizes = ends[largest], sizes[largest]
        low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self.order))
        for step in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            going = int(np.searchsorted(-sizes, -step, side="right"))
            at = ends[:going] - step
            words = text[at]
            low, high = np.split(self.extend(np.tile(words, 2), np.concatenate([low[:going], high[:going]])), 2)
            if step >= self.length:
                run = self.run[low]
                found[at] = run
                low, high = self.starts[run], self._ends[run]
        return found
