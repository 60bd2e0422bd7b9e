"""64-bit hashes of all words of a text at once, without a loop over words in Python."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(2024).integers(0, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    factors = np.full((2, length), _BASE, np.uint64)
    factors[1] = pow(_BASE, -1, 2**64)
    factors[:, 0] = 1
    up, down = np.cumprod(factors, axis=1, dtype=np.uint64)
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that sums of them don't cancel out."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in the bytes ``data``; ``gap`` is true for bytes between words.

    Each word's hash comes from one running polynomial over all bytes.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    edges = np.concatenate(([0], np.flatnonzero(gap[1:] != gap[:-1]) + 1, [len(data)]))
    start, end = edges[:-1][int(gap[0]) :: 2], edges[1:][int(gap[0]) :: 2]
    up, down = _powers(1 << len(data).bit_length())
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=running[1:])
    return start, end, mix((running[end] - running[start]) * down[start])
