"""Removal of passages that stand in an earlier document, found with compressed FM-indexes.

Every window of 13 consecutive words is routed by its rarest-looking word (the
smallest under a hash that prefers long words), so equal windows always reach
the same shard and most windows share a short segment with their neighbours.
A shard indexes the segments that could repeat: a suffix array ordered by the
first 16 words, its Burrows-Wheeler transform in a wavelet matrix, and
backward search for every distinct window, one word at a time, dropping
windows as soon as they match in one place only. Windows that also start in a
document with a smaller doc_id mark their words as repeated.

Words travel as 32-bit codes; a window is compared by all of its 13 codes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pulsekit.llm.blocks import blocks, chained, mix, span_hashes, word_hashes, words
from pulsekit.llm.packing import pack, unpack
from pulsekit.llm.pieces import gathered
from pulsekit.llm.wavelet import WaveletMatrix

WINDOW = 13
CONTEXT = 16
SHORT = 5  # words below this many bytes are common ones
SEGMENTS = "shard int, doc_ids binary, starts binary, sizes binary, anchors binary, codes binary"
SPANS = "doc_id long, start long, end long"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def segments(shards: int, window: int):
    """Cut documents into segments of windows with a common anchor word and pack them by shard.

    Of segments with equal words in one block only those of the smallest
    document travel; the others are known to repeat and leave as spans with
    shard -1 (start and end of their words in `starts` and `sizes`).
    """
    def run(batches):
        for batch in batches:
            names = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for block in blocks(batch.column("text")):
                found = words(block)
                hashes = word_hashes(block, found)
                if len(hashes) < window:
                    continue
                common = (found.ends - found.starts) < SHORT
                rare = mix(hashes) >> np.uint64(1) | common.astype(np.uint64) << np.uint64(63)
                anchor = sliding_min(rare, window)
                doc = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
                inside = np.flatnonzero(doc[:len(anchor)] == doc[window - 1:])
                if not len(inside):
                    continue
                cut = np.flatnonzero(np.r_[True, (np.diff(inside) > 1) | (np.diff(anchor[inside].view(np.int64)) != 0)
                                           | (np.diff(doc[inside]) > 0)])
                starts = inside[cut]
                sizes = np.diff(np.r_[cut, len(inside)]) + window - 1
                owner, anchor = names[block.first + doc[starts]], anchor[starts]
                first_word = starts - found.firsts[doc[starts]]
                words_of = span_hashes(hashes, starts, starts + sizes)
                order = np.lexsort((owner, words_of))
                group = np.flatnonzero(np.r_[True, np.diff(words_of[order].view(np.int64)) != 0])
                least = np.empty(len(order), np.int64)
                least[order] = np.repeat(owner[order][group], np.diff(np.r_[group, len(order)]))
                known = owner > least
                codes = (hashes >> np.uint64(32)).astype(np.uint32)
                if known.any():
                    yield packed(-1, owner[known], first_word[known], sizes[known], anchor[:0], codes[:0])
                shard = (anchor % np.uint64(shards)).astype(np.int64)
                order = np.flatnonzero(~known)
                order = order[np.argsort(shard[order], kind="stable")]
                bounds = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0, True]) if len(order) else np.zeros(1, int)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    part = order[a:b]
                    yield packed(int(shard[part[0]]), owner[part], first_word[part], sizes[part], anchor[part],
                                 gathered(codes, starts[part], sizes[part]))
    return run


def packed(shard, doc_ids, starts, sizes, anchors, codes) -> pa.RecordBatch:
    """One row of segments with compressed columns; 32 bits of an anchor tell it apart well enough."""
    columns = (doc_ids, starts.astype(np.int32), sizes.astype(np.int32), (anchors >> np.uint64(32)).astype(np.uint32), codes)
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), *(pa.array([pack(x)], pa.binary()) for x in columns)],
        ["shard", "doc_ids", "starts", "sizes", "anchors", "codes"])


def unpacked(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The arrays of a packed column, joined."""
    return np.concatenate(unpack(column, kind))


class FMIndex:
    """Backward search over a text of codes, exact for patterns of up to CONTEXT codes."""

    def __init__(self, text: np.ndarray):
        rank, step = text.astype(np.int64), 1
        while step < CONTEXT:
            key = rank * (int(rank.max()) + 2)
            key[:-step] += rank[step:] + 1
            _, rank = np.unique(key, return_inverse=True)
            step *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        top = int(text.max())
        self.matrix = WaveletMatrix.build(text[self.suffixes - 1], max(1, top.bit_length()))
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=top + 1))]

    def search(self, text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows text[at:at + length] that occur at least twice: their index in `at` and suffix interval."""
        alive = np.arange(len(at))
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(text), np.int64)
        for k in reversed(range(length)):
            code = text[at[alive] + k]
            low = self.before[code] + self.matrix.rank(code, low)
            high = self.before[code] + self.matrix.rank(code, high)
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
        return alive, low, high


def shard_spans(window: int):
    """Per shard: the word spans that also start in a document with a smaller id."""
    def run(table: pa.Table) -> pa.Table:
        doc_ids = unpacked(table.column("doc_ids"), np.int64)
        starts, sizes = (unpacked(table.column(c), np.int32).astype(np.int64) for c in ("starts", "sizes"))
        if table.column("shard")[0].as_py() < 0:
            return spans(doc_ids, starts, starts + sizes)
        codes, anchors = (unpacked(table.column(c), np.uint32) for c in ("codes", "anchors"))
        begins = np.cumsum(sizes) - sizes
        maybe = repeated(anchors, doc_ids)
        if maybe.any():  # the anchor's neighbourhood of 7 words on one side lies in every window around it
            maybe[maybe] = near_anchor(codes, begins[maybe], sizes[maybe], doc_ids[maybe], anchors[maybe], window)
        if not maybe.any():
            return spans(doc_ids[:0], starts[:0], starts[:0])
        doc_ids, starts, sizes, begins = doc_ids[maybe], starts[maybe], sizes[maybe], begins[maybe]
        # One text of all segments, each followed by a zero that no window holds.
        _, dense = np.unique(gathered(codes, begins, sizes), return_inverse=True)
        text = np.zeros(len(dense) + len(sizes), np.int64)
        places = np.arange(len(dense)) + np.repeat(np.arange(len(sizes)), sizes)
        text[places] = dense + 1
        begins = np.cumsum(sizes + 1) - sizes - 1
        counts = sizes - window + 1
        segment = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begins[segment] + offset
        _, where, inverse = np.unique(chained(mix(text.astype(np.uint64)), window)[at], return_index=True,
                                      return_inverse=True)
        index = FMIndex(text)
        hit, low, high = index.search(text, at[where], window)
        least = np.full(len(where), np.iinfo(np.int64).max)
        if len(hit):
            owner = np.r_[np.repeat(doc_ids, sizes + 1)[index.suffixes], np.iinfo(np.int64).max]
            least[hit] = np.minimum.reduceat(owner, np.c_[low, high].ravel())[::2]
        again = least[inverse] < doc_ids[segment]
        segment, offset = segment[again], offset[again]
        if not len(segment):
            return spans(doc_ids[:0], starts[:0], starts[:0])
        joined = np.r_[True, (np.diff(segment) > 0) | (np.diff(offset) > 1)]
        head, tail = np.flatnonzero(joined), np.r_[np.flatnonzero(joined)[1:], len(segment)] - 1
        begin = starts[segment[head]]
        return spans(doc_ids[segment[head]], begin + offset[head], begin + offset[tail] + window)
    return run


def repeated(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which rows have a key that more than one document has."""
    order = np.lexsort((doc_ids, keys))
    keys, ids = keys[order], doc_ids[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    tails = np.r_[heads[1:], len(keys)]
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(ids[heads] != ids[tails - 1], tails - heads)
    return out


def near_anchor(codes, begins, sizes, doc_ids, anchors, window) -> np.ndarray:
    """Segments sharing, with another document, half a window that every window of theirs could contain."""
    half = (window + 1) // 2
    runs = chained(mix(codes.astype(np.uint64)), half)
    counts = sizes - half + 1
    rows = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[rows]
    return np.bincount(rows, repeated(runs[at] ^ anchors[rows].astype(np.uint64), doc_ids[rows]), len(sizes)) > 0


def spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """A table of word spans."""
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                     "end": pa.array(ends, pa.int64())})


def repeated_spans(documents: DataFrame, window: int = WINDOW, shards: int | None = None) -> DataFrame:
    """Word spans (doc_id, start, end) covered by windows that also start in a document with a smaller id.

    `shards` sets how many indexes are built (default: eight per shuffle
    partition); more shards make smaller ones.
    """
    spark = documents.sparkSession
    shards = shards or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        segments(shards, window), SEGMENTS)
    key = F.when(F.col("shard") < 0, -1 - F.pmod(F.xxhash64("doc_ids"), F.lit(shards))).otherwise(F.col("shard"))
    return packs.groupBy(key.alias("part")).applyInArrow(shard_spans(window), SPANS)


def kept_text(batches):
    """Per document: its words, how many are removed, and the text that stays."""
    for batch in batches:
        removed = batch.column("spans")
        for block in blocks(batch.column("text")):
            found = words(block)
            some = removed.slice(block.first, block.last - block.first)
            edge = np.zeros(len(found.starts) + 1, np.int64)
            sizes = np.diff(found.firsts)
            if some.null_count < len(some):
                owner = np.repeat(np.arange(len(some)), some.value_lengths().fill_null(0).to_numpy())
                flat = some.flatten()
                begin = found.firsts[owner]
                np.add.at(edge, begin + flat.field("start").to_numpy(), 1)
                np.add.at(edge, begin + flat.field("end").to_numpy(), -1)
            keep = np.cumsum(edge)[:-1] == 0
            totals = np.r_[0, np.cumsum(keep)][found.firsts]
            starts, sizes_kept = found.starts[keep], (found.ends - found.starts)[keep] + 1
            text = gathered(np.append(block.data, np.uint8(0x20)), starts, sizes_kept)
            ends = np.r_[0, np.cumsum(sizes_kept)]
            text[ends[1:] - 1] = 0x20
            raw = text.tobytes()
            at = ends[totals].tolist()
            texts = [raw[a:max(a, b - 1)] for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first, block.last - block.first), pa.array(sizes, pa.int64()),
                pa.array(sizes - np.diff(totals), pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the passages that a document with a smaller doc_id has too.

    Takes documents(doc_id, text, ...) and returns doc_id, n_words, n_removed
    and text: the words that stay, joined by one space. A word goes if a window
    of `window` words over it also starts in a document with a smaller doc_id;
    windows are judged on the input. A null text has no words; texts shorter
    than a window lose none. Rows with a null doc_id stay whole; rows that
    repeat a doc_id lose the words found in either.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    found = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(found, "doc_id", "left").mapInArrow(
        kept_text, "doc_id long, n_words long, n_removed long, text string")


def digests(cleaned: DataFrame) -> DataFrame:
    """Counts with a SHA-256 of the text that stays."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
