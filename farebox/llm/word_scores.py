"""Per-word scores for whole texts, with a cache for frequent words.

Models that score words on their own need each different word of a batch once.
A table of fixed size keeps the scores of earlier words; a newer word replaces
an older one in the same slot."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from farebox.llm import words as W

#: Words are scored in blocks of about this many bytes of text.
BLOCK_BYTES = 2_000_000


class WordScores:
    """``compute`` takes a list of words and returns a row of ``width`` numbers
    for each."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, bits: int = 19):
        self._compute, self._shift = compute, np.uint64(64 - bits)
        self._tags = np.zeros(1 << bits, dtype=np.uint64)
        self._rows = np.zeros((1 << bits, width), dtype=np.float32)

    def _scores(self, texts: list[np.ndarray], spans: list[tuple[np.ndarray, np.ndarray]], hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> self._shift
        out = self._rows[slots]
        missing = np.flatnonzero(self._tags[slots] != hashes)
        if len(missing):
            order = missing[np.argsort(hashes[missing], kind="stable")]
            new = np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])
            first = order[new]
            offsets = np.cumsum([0] + [len(s) for s, _ in spans])
            owner = np.searchsorted(offsets, first, side="right") - 1
            words = []
            for text, word in zip(owner.tolist(), (first - offsets[owner]).tolist(), strict=True):
                starts, ends = spans[text]
                words.append(texts[text][starts[word] : ends[word]].tobytes().decode("utf-8", "replace"))
            rows = self._compute(words).astype(np.float32)
            out[order] = rows[np.cumsum(new) - 1]
            self._tags[slots[first]] = hashes[first]
            self._rows[slots[first]] = rows
        return out

    def sums(self, column: pa.Array) -> np.ndarray:
        """The summed scores of the words of each text; zeros for null."""
        done: list[np.ndarray] = []
        for texts in _blocks(column):
            spans = [W.word_spans(t) for t in texts]
            hashes = [W.span_hashes(W.prefix_hashes(t), *s) for t, s in zip(texts, spans, strict=True)]
            totals = np.zeros((len(texts), self._rows.shape[1]))
            counts = np.array([len(h) for h in hashes])
            if counts.any():
                scores = self._scores(texts, spans, np.concatenate(hashes))
                full = np.flatnonzero(counts)
                totals[full] = np.add.reduceat(scores, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.float64)
            done.append(totals)
        return np.concatenate(done) if done else np.zeros((0, self._rows.shape[1]))


def _blocks(column: pa.Array) -> Iterator[list[np.ndarray]]:
    block: list[np.ndarray] = []
    size = 0
    for text in W.byte_arrays(column):
        block.append(text if text is not None else np.zeros(0, dtype=np.uint8))
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices and code points ``(words, letters)`` of the words of each length."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for part in np.split(order, cuts):
        if len(part) and lengths[part[0]]:
            yield part, points[starts[part][:, None] + np.arange(lengths[part[0]])]


def hash_points(points: np.ndarray) -> np.ndarray:
    """Hash of each row of code points."""
    return hash_runs(points, points.shape[1])[:, 0]


def hash_runs(points: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` successive code points in each row."""
    runs = points.shape[1] - size + 1
    out = np.full((len(points), runs), size, dtype=np.uint64)
    for k in range(size):
        out = (out ^ points[:, k : k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out
