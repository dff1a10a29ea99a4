"""A wavelet matrix: a sequence of integers as succinct bit planes with rank and select.

Plane k holds one bit of every value; before the next plane the values are
partitioned stably by that bit. All queries take arrays and answer them
together.
"""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Bits packed in 64-bit words with running counts of ones."""

    def __init__(self, words: np.ndarray, n: int):
        self.words, self.n = words, n
        self.counts = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]
        self.zeros = n - int(self.counts[-1])

    @classmethod
    def pack(cls, bits: np.ndarray) -> "BitPlane":
        """From an array of booleans."""
        packed = np.packbits(bits, bitorder="little")
        padded = np.zeros(-(-len(bits) // 64) * 8 + 8, np.uint8)
        padded[:len(packed)] = packed
        return cls(padded.view(np.uint64), len(bits))

    def unpack(self) -> np.ndarray:
        """All bits as booleans."""
        return np.unpackbits(self.words.view(np.uint8), count=self.n, bitorder="little").view(bool)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        word = at >> 6
        below = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.counts[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Access, counting and occurrence lookup over a sequence of non-negative integers."""

    def __init__(self, planes: list[BitPlane], n: int):
        self.planes, self.n = planes, n

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> "WaveletMatrix":
        """Planes for values below 2 ** levels, highest bit first."""
        n, planes = len(values), []
        values = values.astype(np.min_scalar_type((1 << levels) - 1))
        for k in reversed(range(levels)):
            bits = (values >> k & 1).astype(bool)
            planes.append(BitPlane.pack(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes, n)

    def to_bytes(self) -> bytes:
        """The planes one after another."""
        return b"".join(p.words.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, raw: bytes, n: int, levels: int) -> "WaveletMatrix":
        """The inverse of to_bytes."""
        words = np.frombuffer(raw, np.uint64).reshape(levels, -1)
        return cls([BitPlane(row, n) for row in words], n)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            bits, above = plane.unpack(), np.empty(self.n, np.uint32)
            above[np.flatnonzero(~bits)] = out[:plane.zeros]
            above[np.flatnonzero(bits)] = out[plane.zeros:] | np.uint32(1 << k)
            out = above
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        at = np.asarray(at, np.int64)
        out = np.zeros(len(at), np.int64)
        for plane in self.planes:
            bit = plane.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1
            ones = plane.ones(at)
            at = np.where(bit, plane.zeros + ones, at - ones)
            out = out << 1 | bit
        return out

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its position."""
        low, at = np.zeros(len(value), np.int64), np.asarray(at, np.int64)
        for k, plane in zip(reversed(range(len(self.planes))), self.planes, strict=True):
            bit = (value >> k & 1).astype(bool)
            ones_low, ones = plane.ones(low), plane.ones(at)
            low = np.where(bit, plane.zeros + ones_low, low - ones_low)
            at = np.where(bit, plane.zeros + ones, at - ones)
        return at - low

    def locate(self, value: int) -> np.ndarray:
        """All positions of one value, in order."""
        low, high = np.zeros(1, np.int64), np.full(1, self.n, np.int64)
        for k, plane in zip(reversed(range(len(self.planes))), self.planes, strict=True):
            a, b = plane.ones(low), plane.ones(high)
            low, high = (plane.zeros + a, plane.zeros + b) if value >> k & 1 else (low - a, high - b)
        at = np.arange(low[0], high[0])
        for k, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            at = np.flatnonzero(bits)[at - plane.zeros] if value >> k & 1 else np.flatnonzero(~bits)[at]
        return at
