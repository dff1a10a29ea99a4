"""Split text into the pieces that byte-level BPE encodes separately.

The split follows the pattern published with the rank files: contractions
('s 't 're 've 'm 'll 'd), runs of letters, of numbers and of other signs, each
with one space before it, and white space. It is computed on whole blocks of
code points at once; a regular expression would build one string per piece.
"""

from __future__ import annotations

import unicodedata

import numpy as np

from pulsekit.llm.blocks import _BYTE_CODES, Block, span_hashes

OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
# Code points with the Unicode property White_Space.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_KIND = np.full(0x110000, UNKNOWN, np.uint8)
_KIND[WHITE] = SPACE


def kinds(points: np.ndarray) -> np.ndarray:
    """Letter, number, white space or other for each code point."""
    found = _KIND[points]
    if (found == UNKNOWN).any():
        for p in np.unique(points[found == UNKNOWN]).tolist():
            _KIND[p] = {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(p))[0], OTHER)
        found = _KIND[points]
    return found


def split(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte position where each piece starts, and for each document the index of its first piece."""
    if not len(block.data):
        return np.zeros(0, np.int64), np.zeros(len(block.offsets), np.int64)
    leads = np.flatnonzero((block.data & 0xC0) != 0x80)
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    kind = kinds(points)
    fresh = np.zeros(n + 1, bool)  # first code point of a document
    fresh[np.searchsorted(leads, block.offsets)] = True
    fresh = fresh[:-1]
    begins = np.r_[True, kind[1:] != kind[:-1]] | fresh
    # White space before a sign: its last character starts a piece, which goes on over the sign if it is a space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~fresh[1:])
    begins[last] = True
    begins[last[points[last] == 0x20] + 1] = False
    # Contractions, where an apostrophe starts a piece.
    mark = np.flatnonzero((points == 0x27) & begins)
    if len(mark):
        padded = np.r_[points, 0, 0]
        ends = np.r_[np.flatnonzero(fresh), n]
        room = ends[np.searchsorted(ends, mark, "right")] - mark
        one, two = padded[mark + 1], padded[mark + 2]
        short = (room > 1) & np.isin(one, [ord(c) for c in "stmd"])
        long = (room > 2) & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                             | (one == ord("l")) & (two == ord("l")))
        size = np.where(short, 2, np.where(long, 3, 0))
        mark, size = mark[size > 0], size[size > 0]
        begins[mark + 1] = False
        after = mark + size
        begins[after[after < n]] = True
    starts = leads[begins]
    return starts, np.searchsorted(starts, block.offsets)


def piece_hashes(block: Block, starts: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint per piece."""
    return span_hashes(_BYTE_CODES[block.data], starts, np.r_[starts[1:], len(block.data)].astype(np.int64))


class Lexicon:
    """Ids of the distinct pieces met so far; each piece is encoded once, when it first appears.

    `encode` takes a list of pieces (bytes) and returns their ids as one flat
    array with an array of lengths. The lexicon forgets everything once it
    holds `limit` pieces, which bounds its memory.
    """

    def __init__(self, encode, limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted fingerprints, places in starts
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def tokens(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and for each document the index of its first id (and the total)."""
        starts, firsts = split(block)
        ends = np.r_[starts[1:], len(block.data)]
        values, where, inverse = np.unique(piece_hashes(block, starts), return_index=True, return_inverse=True)
        if len(self.known) > self.limit:
            self.clear()
        at = np.searchsorted(self.known, values)
        met = np.r_[self.known, np.uint64(0)][at] == values
        met[at == len(self.known)] = False
        slots = np.r_[self.slots, -1][at]
        new = np.flatnonzero(~met)
        if len(new):
            raw = block.data.tobytes()
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)
            ids, sizes = self.encode([raw[a:b] for a, b in spans])
            slots[new] = np.arange(len(self.known), len(self.known) + len(new))
            # All at once: a task that fails here must not leave half of it to the next one.
            self.known, self.slots, self.starts, self.ids = (
                np.insert(self.known, at[new], values[new]), np.insert(self.slots, at[new], slots[new]),
                np.r_[self.starts, self.starts[-1] + np.cumsum(sizes)], np.r_[self.ids, ids])
        picked = slots[inverse]
        sizes = self.starts[picked + 1] - self.starts[picked]
        totals = np.r_[0, np.cumsum(sizes)]
        return gathered(self.ids, self.starts[picked], sizes), totals[firsts]


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate flat[start:start + size] of all items."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]
