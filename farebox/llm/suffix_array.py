"""Suffix arrays of byte strings by induced sorting, in numpy.

The classic method sorts a third of the suffixes at most, those that start a
leftmost smaller substring, and induces the order of all others from them in
linear passes.  A pass goes through the buckets of first letters; here each
bucket is one vectorised step."""

from __future__ import annotations

import numpy as np



def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it.  The last letter
    is the only 0 and counts as smaller."""
    up = np.ones(len(text), dtype=bool)
    differ = np.flatnonzero(text[:-1] != text[1:])  # equal letters have the kind of the next different pair
    kind = text[differ] < text[differ + 1]
    at = np.searchsorted(differ, np.arange(len(text) - 1))
    up[:-1] = kind[at]
    return up


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the ordered ``seeds``."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    out = np.full(len(text), -1, dtype=np.int32)

    def spread(found: np.ndarray, place: np.ndarray, step: int) -> None:
        """Put suffixes at the next free places of their buckets, in order."""
        letters = text[found]
        order = np.argsort(letters, kind="stable")
        n = np.bincount(letters, minlength=256)
        first = np.cumsum(n) - n
        letters = letters[order]
        out[place[letters] + step * (np.arange(len(found)) - first[letters])] = found[order]
        place += step * n

    def before(batch: np.ndarray, kind: bool) -> np.ndarray:
        previous = batch[batch > 0] - 1
        return previous[smaller[previous] == kind]

    seed_letters = text[seeds]  # ascending, as the seeds are in order
    seed_ends = np.searchsorted(seed_letters, np.arange(257))
    heads = ends - counts
    for c in np.flatnonzero(counts):
        done = ends[c] - counts[c]
        while done < heads[c]:  # larger suffixes of this bucket; a run of one letter adds to it
            batch, done = out[done : heads[c]], heads[c]
            spread(before(batch, False), heads, 1)
        spread(before(seeds[seed_ends[c] : seed_ends[c + 1]], False), heads, 1)

    tails = ends - 1
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            batch, done = out[tails[c] + 1 : done + 1][::-1], tails[c]
            spread(before(batch, True), tails, -1)
        larger = out[ends[c] - counts[c] : heads[c]][::-1]
        spread(before(larger, True), tails, -1)
    out[0] = len(text) - 1
    return out


def _rank_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, whose alphabet is as large
    as the string: ranks of pairs, of pairs of pairs and so on."""
    step, n = 1, len(names)
    ranks = names.astype(np.int64)
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:-step] = ranks[step:] + 1
        keys = ranks * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.zeros(n, dtype=np.int64)
        new[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
        step *= 2
        if step >= n or new[order[-1]] == n - 1:
            return order
        ranks = new


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order.  ``text`` holds
    letters 0 to 255 and its last letter is its only 0."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    smaller = _is_smaller(text)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(left) > 1:
        by_letter = left[np.argsort(text[left], kind="stable")]
        rough = _induce(text, smaller, by_letter)
        is_left = np.zeros(len(text), dtype=bool)
        is_left[left] = True
        rough = rough[is_left[rough]]
        # Substrings reach to the next start, included; equal ones are neighbours and share a name.
        index = np.zeros(len(text), dtype=np.int64)
        index[left] = np.arange(len(left))
        upto = np.append(left[1:], len(text) - 1).astype(np.int64) + 1
        length = (upto - left)[index[rough]]
        same = length[1:] == length[:-1]
        for at in _equal_spans(text, rough[:-1][same], rough[1:][same], length[1:][same], np.flatnonzero(same)):
            same[at] = False
        names = np.empty(len(left), dtype=np.int64)
        names[index[rough]] = np.cumsum(np.concatenate([[0], ~same]))
        left = left[_rank_names(names)]
    return _induce(text, smaller, left)


def _equal_spans(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray, at: np.ndarray):
    """Those of ``at`` whose spans at ``a`` and ``b`` differ, letter by letter."""
    k = 0
    while len(a):
        bad = text[a + k] != text[b + k]
        yield at[bad]
        k += 1
        go = ~bad & (length > k)
        a, b, length, at = a[go], b[go], length[go], at[go]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position, in text order, its predecessor in the suffix array
    and the length of their common prefix, at most ``most``.  The letter
    ``end`` equals nothing.

    Successive positions mostly have successive predecessors.  Their prefixes
    then end at the same place, so only the last of such a run is compared."""
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    match = (before >= 0) & (text != end)
    match[match] = text[at[match]] == text[before[match]]
    last = np.ones(n, dtype=bool)
    last[:-1] = before[1:] != before[:-1] + 1
    stop = np.where(~match, at, n + most)  # where the prefix of a position is known to end
    runs = np.flatnonzero(last & match)
    reach = np.ones(len(runs), dtype=np.int64)
    go = np.arange(len(runs))
    while len(go):
        x, y = runs[go] + reach[go], before[runs[go]] + reach[go]
        inside = (x < n) & (y < n)
        go, x, y = go[inside], x[inside], y[inside]
        go = go[(text[x] == text[y]) & (text[x] != end)]
        reach[go] += 1
        go = go[reach[go] < most]
    stop[runs] = runs + reach
    # Carry each end back to the start of its run.
    run = np.cumsum(last) - last
    known = np.flatnonzero(stop < n + most)
    nearest = known[np.minimum(np.searchsorted(known, at), len(known) - 1)]
    good = run[nearest] == run
    return before, np.where(good, np.minimum(np.maximum(stop[nearest] - at, 0), most), 0)


