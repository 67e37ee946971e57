"""Fingerprints of words and of windows of words or bytes, on whole numpy arrays.

All sums run modulo 2**64. Equal input has equal fingerprints in every process.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: One random odd number per byte value; white space counts nothing in words.
BYTES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.where(SPACE, np.uint64(0), BYTES)
SEGMENT = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and fingerprint of each word of UTF-8 bytes, cut at ASCII white space."""
    gap = np.concatenate([[True], SPACE[data], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SEGMENT)))
        a, b = starts[first], ends[last - 1]
        own = starts[first:last] - a
        place = np.arange(b - a) - np.repeat(own, np.diff(own, append=b - a))
        powers = np.full(int(place.max()) + 1, BASE)
        powers = np.multiply.accumulate(powers)
        out[first:last] = np.add.reduceat(LETTERS[data[a:b]] * powers[place], own)
        first = last
    return starts, ends, mixed(out)


def windows(values: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every window of ``length`` values, built by doubling from pairs."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    n = len(values) - length + 1
    out, done, power, span, factor = None, 0, values, 1, BASE
    while True:
        if length & span:
            if out is None:
                out = power
            else:
                m = len(values) - done - span + 1
                out = out[:m] * factor + power[done : done + m]
            done += span
        if done == length:
            return mixed(out[:n])
        power = power[:-span] * factor + power[span:]
        span, factor = span * 2, np.uint64(int(factor) ** 2 % 2**64)
