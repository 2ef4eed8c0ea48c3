"""Words and word n-grams of whole texts as 64-bit hashes, in numpy.

All functions work on one text at a time; a text of any length needs a few
dozen bytes of memory per character.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """Powers 0, 1, ... of ``base`` modulo 2^64, kept between calls."""
    held = _powers.get(int(base))
    if held is None or len(held) < size:
        held = np.full(max(size, 1 << 16), base, np.uint64)
        held[0] = 1
        held = _powers[int(base)] = np.multiply.accumulate(held)
    return held


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of anything but ASCII white space."""
    raw = np.frombuffer(data, np.uint8)
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = (raw - np.uint8(9) <= 4) | (raw == 32)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


class ByteHashes:
    """Hashes of any stretches of a text, equal for equal bytes: polynomials
    over the bytes, taken from running sums over the text."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * _power_table(_STEP, len(raw))[: len(raw)], out=self.sums[1:])
        self.back = _power_table(_STEP_BACK, len(raw))

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.back[start])


def hash_words(data: bytes, bounds=word_bounds) -> np.ndarray:
    """A hash for each word, equal for equal words.  ``bounds`` gives the
    start and end offsets of the words."""
    start, end = bounds(data)
    if not len(start):
        return np.zeros(0, np.uint64)
    return ByteHashes(np.frombuffer(data, np.uint8)).of(start, end - start)


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; none if there are fewer words."""
    count = len(words) - n + 1
    if count < 1:
        return words[:0]
    out = words[:count].copy()
    for i in range(1, n):
        out *= _STEP
        out += words[i : i + count]
    return mix(out)
