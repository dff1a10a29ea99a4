"""Benchmark items inside documents, by size-partitioned MinHash containment search.

Short items hide in long documents, where ordinary MinHash signatures see
nothing of them. Documents are therefore partitioned by the size of their
shingle set, and each partition uses a signature in proportion to its largest
member: hash space is cut into twice as many bins as there may be shingles, and
each bin keeps its smallest one. An item's shingles meet the signature of the
same partition; whatever meets is verified by exact containment.

A shared shingle is absent from a signature with a probability of at most 0.22,
so an item with nine shingles in a document escapes with one below 2e-6. Items
with fewer than eight shingles are looked up in the whole set instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pulsekit.llm.blocks import blocks, shingle_sets

SMALL_ITEM = 8
ITEM_BYTES = 16 << 20  # text of the items held at once
BLOCK_BYTES = 1 << 20  # texts taken apart at once; a task's working arrays are many times as large
HITS = "doc_id long, item_id long, n_shared long, n_shingles long"


def signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The smallest shingle of each of 2 ** bits bins; shingles are sorted."""
    bins = shingles >> np.uint64(64 - bits)
    return shingles[np.r_[True, bins[1:] != bins[:-1]]] if len(shingles) else shingles


def partition_bits(size: int) -> int:
    """Bins of a document's size partition as a power of two: twice the partition's largest set."""
    return max(1, int(size - 1).bit_length() + 1) if size else 1


class Items:
    """Benchmark items with a lookup table for each size partition."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        self.tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def table(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted signature values of all items, whose they are, and a bitmap of their leading 20 bits."""
        if bits not in self.tables:
            parts = [signature(s, bits) if len(s) >= SMALL_ITEM else s for s in self.sets]
            values = np.concatenate([np.zeros(0, np.uint64), *parts])
            order = np.argsort(values, kind="stable")
            owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            maybe = np.zeros(1 << 20, bool)
            maybe[values >> np.uint64(44)] = True
            self.tables[bits] = values[order], owner[order], maybe
        return self.tables[bits]

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Items that may be contained in a document's set."""
        bits = partition_bits(len(shingles))
        values, owner, maybe = self.table(bits)
        near = maybe[shingles >> np.uint64(44)]
        if not near.any():
            return owner[:0]
        bins = shingles >> np.uint64(64 - bits)
        smallest = np.r_[True, bins[1:] != bins[:-1]]
        found = []
        for part, small in ((shingles[near & smallest], False), (shingles[near], True)):
            low, high = np.searchsorted(values, part), np.searchsorted(values, part, "right")
            for a, b in zip(low[high > low].tolist(), high[high > low].tolist(), strict=True):
                found += [i for i in owner[a:b].tolist() if not small or len(self.sets[i]) < SMALL_ITEM]
        return np.unique(np.array(found, np.int64))


def hits(items: Items, percent: int, texts: pa.Array):
    """Items whose containment in a text reaches the limit: (row, item, shared shingles, its shingles)."""
    for block in blocks(texts, BLOCK_BYTES):
        for k, shingles in enumerate(shingle_sets(block.lowered())):
            if len(shingles):
                for i in items.candidates(shingles).tolist():
                    own = items.sets[i]
                    place = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                    shared = int(np.count_nonzero(shingles[place] == own))
                    if 100 * shared >= percent * len(own):
                        yield block.first + k, items.ids[i], shared, len(own)


def search(items: Items, percent: int):
    """Pairs of document and item whose containment reaches the limit."""
    def run(batches):
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            rows = [(names[row], *found) for row, *found in hits(items, percent, batch.column("text"))]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "n_shared", "n_shingles"])
    return run


def keep_clean(items: Items, percent: int):
    """Keep the rows that hold no item."""
    def run(batches):
        for batch in batches:
            clean = np.ones(len(batch), bool)
            clean[[row for row, *_ in hits(items, percent, batch.column("text"))]] = False
            yield batch.filter(pa.array(clean))
    return run


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of at most about ITEM_BYTES of text."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        yield Items(rows.column("item_id").to_pylist(), [
            s for column in rows.column("text").chunks for block in blocks(column) for s in shingle_sets(block.lowered())])


def clean_documents(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that hold no benchmark item (see `contained_items`), with all columns; each row is judged alone."""
    for items in item_blocks(benchmark):
        documents = documents.mapInArrow(keep_clean(items, percent), documents.schema)
    return documents


def contained_items(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of documents(doc_id, text) and benchmark(item_id, text) where the document holds the item.

    Returns doc_id, item_id, n_shared and n_shingles (of the item) where at
    least `percent` of the item's distinct 5-word shingles stand in the document,
    letters A-Z in lower case. A text of fewer than five words is one shingle of
    its own; null and empty texts hold nothing and are held by nothing. Repeated
    rows give repeated pairs.

    The benchmark is the query set: it passes over the documents in blocks of at
    most 16 MB of text.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    return reduce(DataFrame.union, [docs.mapInArrow(search(items, percent), HITS) for items in item_blocks(benchmark)])
