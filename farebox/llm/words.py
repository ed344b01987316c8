"""Words and word windows of UTF-8 texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and U+0009 to U+000D, so words never
split a character.  Hashes depend on the bytes alone: every machine and every
run gives the same values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def lower(text: np.ndarray) -> np.ndarray:
    """The text with A-Z and the accented capitals of Latin-1 in lower case."""
    out = LOWER[text]
    # Those capitals have two bytes and differ from the small letters in one bit.
    out[1:][(text[:-1] == 0xC3) & (text[1:] >= 0x80) & (text[1:] <= 0x9E) & (text[1:] != 0x97)] += 0x20
    return out


_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64)] * 2


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse up to exponent ``n``."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def running_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit values, from which ``span_hashes``
    takes any span."""
    powers, _ = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """``running_hashes`` of the bytes of a text."""
    return running_hashes(_BYTE[text])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each ``[start, end)``; equal bytes, equal hash."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[text]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: np.ndarray) -> np.ndarray:
    starts, ends = word_spans(text)
    return span_hashes(prefix_hashes(text), starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` successive words; fewer words than
    that give one window of all of them, and no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(3) + words[k : len(words) - size + 1 + k])
    return out if size > 1 else mix(out)


def anchored(grams: np.ndarray, wide: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of successive windows of ``wide`` grams whose smallest hash is at
    the same place: first and last window of each, and that place."""
    windows = len(grams) - wide + 1
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    # Running minima of blocks that are as long as a window; two of them make up any window.
    blocks = np.full(-(-len(keys) // wide) * wide, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:windows], ahead[wide - 1 : wide - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.append(np.flatnonzero(place[1:] != place[:-1]), windows - 1)
    return np.append(0, last[:-1] + 1), last, place[last]


def byte_arrays(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The UTF-8 bytes of each value of a string column, without copying;
    None for null."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield raw[at[i] : at[i + 1]] if valid[i] else None


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that hold copies of all texts of
    a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
