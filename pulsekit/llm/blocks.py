"""Array views of text columns: bytes, word boundaries and word fingerprints of a whole block.

Tasks receive documents as Arrow batches. Working on the batch's own byte
buffer keeps the cost per character at a few vectorised operations, with no
Python object per word. A word is a maximal run of characters outside
U+0020 and U+0009 to U+000D; those are single bytes in UTF-8, so words can be
found on bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    both = np.full((2, n), [[_BASE], [_BASE_INVERSE]], np.uint64)
    both[:, 0] = 1
    up, down = np.multiply.accumulate(both, axis=1, out=both)
    return up, down


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of codes[start:end] for every span; equal spans get equal values."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    value = (sums[ends] - sums[starts]) * down[starts]
    return mix(value ^ (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some documents of a batch: rows first..last of it, their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> "Block":
        """The same block with A-Z in lower case."""
        return Block(self.first, self.last, _LOWER[self.data], self.offsets)


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    Worker processes live on from task to task. Left to itself, each would keep the working arrays of its largest block.
    """
    if hasattr(ctypes.pythonapi, "malloc_trim"):
        ctypes.pythonapi.malloc_trim(ctypes.c_size_t(0))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most `limit` bytes (or one longer text); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    release_memory()


@dataclass
class Words:
    """Words of a block: byte spans, and for each document the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def words(block: Block) -> Words:
    """Find the words of every document in the block."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[block.data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = True
    stops[joined] = True
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops), np.searchsorted(starts, block.offsets))


def word_hashes(block: Block, found: Words) -> np.ndarray:
    """A 64-bit fingerprint per word."""
    return span_hashes(_BYTE_CODES[block.data], found.starts, found.ends)


def chained(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of `length` consecutive words (the last length-1 positions run short)."""
    out = hashes.copy()
    for k in range(1, length):
        out[:-k or None] = mix(out[:-k or None] * _BASE + hashes[k:]) if len(out) > k else out[:-k or None]
    return out


def shingle_sets(block: Block, length: int = 5) -> list[np.ndarray]:
    """Each document's distinct word shingles as sorted fingerprints.

    A document with fewer words than `length` has its whole word sequence as
    one shingle; one without words has an empty set.
    """
    found = words(block)
    hashes = word_hashes(block, found)
    runs = chained(hashes, length)
    out = []
    for a, b in zip(found.firsts[:-1].tolist(), found.firsts[1:].tolist(), strict=True):
        if b - a >= length:
            values = np.sort(runs[a:b - length + 1])
            out.append(values[np.r_[True, values[1:] != values[:-1]]])
        elif b > a:
            out.append(chained(hashes[a:b], b - a)[:1])
        else:
            out.append(hashes[:0])
    return out
