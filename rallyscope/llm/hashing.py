"""Hashes of many spans of one byte buffer at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: For a second hash, independent of the first.
OTHER_BYTE_VALUES = mixed(np.arange(257, 513, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


class SpanHashes:
    """Polynomial hashes of a buffer's spans; equal bytes give equal hashes."""

    def __init__(self, raw: bytes, byte_values: np.ndarray = BYTE_VALUES):
        values = byte_values[np.frombuffer(raw, np.uint8)]
        up, self.down = _powers(1 << max(20, len(raw).bit_length()))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values * up[:len(raw)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])
