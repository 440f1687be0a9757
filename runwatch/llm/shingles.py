"""Sets of word shingles as sorted 64-bit hashes, and locality-sensitive keys for them."""

from __future__ import annotations

import hashlib
import math

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_block = 1 << 16
_up, _down = _powers(_BASE, _block), _powers(_INVERSE, _block)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the difference of any two values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word: runs of characters other than ASCII white space, ASCII capitals in lower case."""
    global _up, _down
    symbols = np.frombuffer((text or "").encode().lower(), np.uint8)
    if len(symbols) > len(_up):
        _up, _down = _powers(_BASE, 2 * len(symbols)), _powers(_INVERSE, 2 * len(symbols))
    inside = np.zeros(len(symbols) + 2, np.int8)
    inside[1:-1] = (symbols != 32) & ((symbols < 9) | (symbols > 13))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # The polynomial of a word is a difference of running sums, moved back to the word's start.
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _up[: len(symbols)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _down[starts]) if len(starts) else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; of the whole text if it has fewer words, but some."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    shingles = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        shingles = _mixed(shingles * np.uint64(_BASE) + hashes[i : len(hashes) - length + 1 + i])
    return np.unique(shingles)


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


class BandKeys:
    """Keys of which two sets of at least the given Jaccard similarity share one, but for a chance of ``miss``.

    Each key combines the least values of ``rows`` random orders of the shingles;
    two sets agree on one order's least value with a probability equal to their similarity.
    """

    def __init__(self, similarity: float, miss: float = 1e-9):
        self.rows = 6 if similarity >= 0.85 else 5
        self.bands = math.ceil(math.log(miss) / math.log(1 - similarity**self.rows)) if similarity < 1 else 1
        random = np.random.default_rng(7)
        n = self.rows * self.bands
        self.flips = random.integers(0, 2**32, n, np.uint32)[:, None]
        self.factors = (random.integers(0, 2**31, n, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.flips), 2**32 - 1, np.uint32)
        for i in range(0, len(values), 4096):
            ordered = values[None, i : i + 4096] ^ self.flips
            ordered *= self.factors
            ordered ^= ordered >> np.uint32(15)
            ordered *= np.uint32(0x2C1B3C6D)
            np.minimum(least, ordered.min(axis=1), out=least)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in least.reshape(self.bands, self.rows).T:
            keys = _mixed(keys * np.uint64(_BASE) + row)
        return keys.view(np.int64)
