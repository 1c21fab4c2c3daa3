"""Repeated strings of a text, from common prefixes found on its Burrows-Wheeler transform.

Suffixes that start with the same string stand next to each other in sorted order, as an
interval.  Putting a character before the string gives the interval of the longer string.  A
breadth-first expansion from the empty string therefore meets every boundary between suffixes in
the order of how long a prefix they share, and can stop at the length asked for.  Boundaries not
met by then lie between suffixes that share at least that much.
"""

from __future__ import annotations

import numpy as np

# Bytes that no UTF-8 text has: between texts, and once at the end.
APART, END = b"\xff", b"\xfe"


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions ordered by their first depth bytes at least, read in a circle."""
    n = len(data)
    wide = np.resize(data, n + 8).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | wide[i : i + n]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[0] = 0
        new[1:] = key[order[1:]] != key[order[:-1]]
        names = np.cumsum(new)
        if known >= depth or names[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = names
        key = (rank * (n + 1) + np.roll(rank, -known)).astype(np.uint64)
        known *= 2


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For every text, where strings of this length start that start anywhere else as well."""
    data = np.frombuffer(APART.join(texts) + END, np.uint8)
    order = suffix_order(data, length)
    n = len(data)
    before = data[order - 1]
    # Where the suffix that starts one byte earlier stands.
    earlier = np.empty(n, np.int64)
    earlier[np.argsort(before, kind="stable")] = np.arange(n)
    met = np.zeros(n + 1, bool)
    met[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = highs - lows
        at = np.repeat(lows - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        group = np.repeat(np.arange(len(sizes)), sizes) << 8 | before[at]
        if len(sizes) < len(at):
            by_group = np.argsort(group, kind="stable")
            group, at = group[by_group], at[by_group]
        first = np.ones(len(group), bool)
        first[1:] = group[1:] != group[:-1]
        starts = np.flatnonzero(first)
        low = earlier[at[starts]]
        high = low + np.diff(np.append(starts, len(group)))
        fresh = ~met[high]
        high, pick = np.unique(high[fresh], return_index=True)
        lows, highs = low[fresh][pick], high
        met[highs] = True
        if not len(highs):
            break
    shared = ~met
    starts = np.sort(order[shared[:-1] | shared[1:]])
    first = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    cuts = np.searchsorted(starts, [[f, max(f, f + len(t) - length + 1)] for f, t in zip(first, texts)])
    return [starts[a:b] - f for f, (a, b) in zip(first, cuts)]
