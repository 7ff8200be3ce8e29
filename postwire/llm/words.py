"""Hashing the words of whole texts with numpy, for operators that compare word sequences.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
All hashes are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(FACTOR, -1, 2**64)
BLOCK = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


CODES = np.arange(256)
SPACED = ~((CODES == 32) | ((CODES >= 9) & (CODES <= 13)))
LETTERS = ((CODES >= 48) & (CODES <= 57)) | ((CODES | 32) >= 97) & ((CODES | 32) <= 122) | (CODES >= 128)


def runs(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal, non-zero values."""
    padded = np.zeros(len(kinds) + 2, np.uint8)
    padded[1:-1] = kinds
    cuts = np.flatnonzero(padded[1:] != padded[:-1])
    starts, ends = cuts[:-1], cuts[1:]
    inside = padded[starts + 1] != 0
    return starts[inside], ends[inside]


class WordHasher:
    """Hashes a text's words at once: each is a polynomial in its bytes, read off one running sum.

    ``kinds`` gives each byte value a kind, 0 between words; a word is a run of one kind.
    """

    def __init__(self, kinds: np.ndarray = SPACED):
        self.kinds = kinds.astype(np.uint8)
        lower = np.where((CODES >= 65) & (CODES <= 90), CODES + 32, CODES)
        self.values = mixed((lower + 1).astype(np.uint64))
        self.up, self.down = powers(FACTOR, BLOCK), powers(INVERSE, BLOCK)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the given pieces of ``data``."""
        if len(data) > len(self.up):
            self.up, self.down = powers(FACTOR, len(data)), powers(INVERSE, len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode(), np.uint8)
        return self.hashes(data, *runs(self.kinds[data]))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; of fewer words, one for the whole sequence; of none, none."""
    if not len(words):
        return words
    size = min(size, len(words))
    weights = powers(FACTOR, size)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * weights[i + 1]
    return mixed(total)
