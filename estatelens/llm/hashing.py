"""64-bit hashes of words and word windows, computed with numpy over the UTF-8 bytes of one text.

Words are the runs between ASCII white space. A word's hash is a polynomial
over its bytes modulo 2**64, taken for all words at once from one running
sum, then scrambled so that every bit counts. Two different words share a
hash with a chance of about 2**-64, which the callers accept as equality.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_IN_WORD = bytes(int(b not in b"\t\n\v\f\r ") for b in range(256))

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``length`` of each; grown by doubling and kept."""
    global _powers, _inverses
    while len(_powers) < length:
        n = len(_powers)
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(_BASE, n, 1 << 64))])
        _inverses = np.concatenate([_inverses, _inverses * np.uint64(pow(_INVERSE, n, 1 << 64))])
    return _powers, _inverses


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end."""
    inside = np.frombuffer(b"\0" + data.translate(_IN_WORD) + b"\0", dtype=np.uint8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in text order."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(np.frombuffer(data, dtype=np.uint8) * powers[:len(data)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return scramble((sums[ends] - sums[starts]) * inverses[starts] + lengths * _STEP)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; fewer words give one hash of all of them."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + count]
    return scramble(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered
