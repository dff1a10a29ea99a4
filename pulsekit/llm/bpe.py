"""Byte-level BPE over whole blocks of text by replaying the merges in rank order.

The distinct pieces of a block form one small corpus. An inverted index holds,
for every mergeable token pair, the positions where it stands. Merges are
applied in rank order to all their positions at once, and only the neighbours
of a merged pair enter the index anew. A merge can only create pairs of a
higher rank, so one pass over the ranks encodes every piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekit.llm.blocks import blocks
from pulsekit.llm.pieces import Lexicon, gathered

# Texts are encoded in blocks of this size; work arrays take about 60 bytes for each byte of a block.
ENCODED_BYTES = 2 << 20


def load_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order from a rank file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def merge_pairs(tokens: list[bytes]) -> np.ndarray:
    """The two ranks each token was merged from; -1 for single bytes."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pairs = np.full((len(tokens), 2), -1, np.int64)
    for rank, token in enumerate(tokens):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            pairs[rank] = [ranks[parts[0]], ranks[parts[1]]]
    return pairs


class MergeReplay:
    """Encodes lists of pieces with one vocabulary."""

    def __init__(self, tokens: list[bytes], pairs: np.ndarray):
        self.pairs = pairs.tolist()
        self.single = np.zeros(256, np.int64)
        for rank, token in enumerate(tokens):
            if len(token) == 1:
                self.single[token[0]] = rank
        merged = np.flatnonzero(pairs[:, 0] >= 0)
        keys = pairs[merged, 0] << 32 | pairs[merged, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], merged[order]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, -1 where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        firsts = np.cumsum(lengths) - lengths
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        before[firsts] = -1
        after[firsts + lengths - 1] = n  # position n stands for the end of a piece
        token = np.r_[token, -1]
        place = np.flatnonzero(after[:n] < n)
        rank = self.rank_of(token[place], token[after[place]])
        place, rank = place[rank >= 0], rank[rank >= 0]
        order = np.argsort(rank, kind="stable")
        place = place[order]
        bounds = np.searchsorted(rank[order], np.arange(len(self.pairs) + 1)).tolist()
        later: dict[int, list[int]] = defaultdict(list)
        for r, (left, right) in enumerate(self.pairs):
            at = place[bounds[r]:bounds[r + 1]]
            if r in later:
                at = np.unique(np.r_[at, np.array(later.pop(r))])
            if not len(at):
                continue
            at = at[(token[at] == left) & (token[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of equal tokens, every other pair from the left
                joined = np.r_[False, after[at[:-1]] == at[1:]]
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(joined, 0, index))) % 2 == 0]
            gone = after[at]
            follow = after[gone]
            token[at], token[gone] = r, -1
            after[at] = follow
            inner = follow < n
            before[follow[inner]] = at[inner]
            lead = before[at]
            near = np.r_[lead[lead >= 0], at[inner]]
            if len(near):
                new = self.rank_of(token[near], token[after[near]])
                for k, p in zip(new.tolist(), near.tolist()):
                    if k >= 0:
                        later[k].append(p)
        kept = token[:n] >= 0
        return token[:n][kept].astype(np.int32), np.add.reduceat(kept, firsts) if n else lengths


class ByteTable:
    """Byte strings by id, joined without a Python object per id."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        """The strings of the ids, one after another."""
        return gathered(self.flat, self.starts[ids], self.sizes[ids]).tobytes()


def encoder(path: str):
    """A function from record batches of (doc_id, text) to (doc_id, ids), and the schema it returns."""
    tokens = load_ranks(path)
    pairs = merge_pairs(tokens)

    def run(batches):
        lexicon = Lexicon(MergeReplay(tokens, pairs))
        for batch in batches:
            for block in blocks(batch.column("text"), ENCODED_BYTES):
                ids, firsts = lexicon.tokens(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.last - block.first).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(ids))], ["doc_id", "ids"])

    return run, "doc_id long, ids array<int>"


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every document: (doc_id, ids).

    `path` names the rank file (default: byte_bpe_50k.tiktoken in the folder
    TOKENIZER_DIR). Whole texts are encoded without special tokens; a null text
    is empty and has no ids. Repeated rows are encoded each; columns other than
    doc_id and text are ignored.
    """
    run, schema = encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Texts of (doc_id, ids): (doc_id, text), the inverse of encode."""
    tokens = load_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def run(batches):
        table = ByteTable(tokens)
        for batch in batches:
            texts = [table.join(x.values.to_numpy()).decode("utf-8", "replace") if x.is_valid else ""
                     for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def digests(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids in decimal, and SHA-256 of the bytes they decode to."""
    tokens = load_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def run(batches):
        text, decimal = ByteTable(tokens), ByteTable([b"%d " % i for i in range(len(tokens))])
        for batch in batches:
            rows = [x.values.to_numpy() for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) for x in rows], pa.int64()),
                pa.array([hashlib.sha256(decimal.join(x)[:-1]).hexdigest() for x in rows], pa.string()),
                pa.array([hashlib.sha256(text.join(x)).hexdigest() for x in rows], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
