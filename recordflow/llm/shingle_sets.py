"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_random = np.random.default_rng(3)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0x2545F4914F6CDD1D)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, ASCII letters in lower case, and where each text's words start."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    places = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return mixed(hashes), np.searchsorted(starts, places)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in ascending order, and where each text's start.

    A text of fewer words than a shingle has its whole sequence as its one shingle, and a text
    without words has none.
    """
    words, places = _word_hashes(texts)
    n = np.diff(places)
    total = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        total = total * _STEP + words[i : i + len(total)]
    total = mixed(total)
    parts = []
    for start, size in zip(places.tolist(), n.tolist()):
        if size >= WORDS:
            parts.append(np.sort(total[start : start + size - WORDS + 1]))
        elif size:
            whole = np.full(1, size, np.uint64)
            for w in words[start : start + size]:
                whole = whole * _STEP + w
            parts.append(mixed(whole))
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    sizes = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    new = np.ones(len(flat), bool)
    new[1:] = flat[1:] != flat[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return flat[new], np.concatenate([[0], np.cumsum(new)])[bounds]
