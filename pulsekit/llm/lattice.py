"""Likelihood of texts under a subword unigram model, summed over all segmentations.

The vocabulary is an existing one. Its pieces start with weights from its own
scores and adapt to the training words by expectation maximisation. A word's
probability is the sum over every way to cut it into pieces, computed by a
forward recursion in log space. Segmentations
never cross white space, so each distinct word is scored once for the whole
corpus, and a document's score is the sum over its words.

Texts are indexed in blocks: a block's distinct words are rows of a table, and
one further row notes which of its documents use them. Words are counted and
scored once over all blocks; their scores go back to the blocks, which add them
up per document. No row or group grows with the corpus.
"""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pulsekit.llm.blocks import _BYTE_CODES, blocks, mix, powers, span_hashes, word_hashes, words
from pulsekit.llm.packing import pack, unpack
from pulsekit.llm.pieces import gathered
from pulsekit.llm.storage import new_folder
from pulsekit.session import cut_lineage

HELD_OUT = 1  # remainder of crc32(doc_id) by FOLDS that marks held-out documents
FOLDS = 5
SMOOTHING = 0.5
ROUNDS = 3  # of expectation maximisation

LONG_WORD = 256  # bytes from which words are cut one at a time
BATCH_WORDS = 100_000
INDEX_BYTES = 6 << 20  # text of a block: longer ones repeat fewer words and take more memory

# A row with a word holds its uses in training texts; one without says which documents use the block's words.
INDEX = "block long, place int, word binary, train long, docs binary, held binary, words binary, owners binary, times binary"
SCORES = "doc_id long, held_out boolean, n_words long, known long, base double, score double"


def held_out(doc_id):
    """Whether a document is kept out of training, by its id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def indexed(batches):
    """Per block of texts: its distinct words, then one row with the documents that use them and how often."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        names = batch.column("doc_id").to_numpy().astype(np.int64)
        held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        for block in blocks(batch.column("text"), INDEX_BYTES):
            block = block.lowered()
            found = words(block)
            owner = np.repeat(np.arange(block.last - block.first), np.diff(found.firsts))
            _, where, word = np.unique(word_hashes(block, found), return_index=True, return_inverse=True)
            use, times = np.unique(word * np.int64(len(found.firsts)) + owner, return_counts=True)
            word, owner = use // len(found.firsts), use % len(found.firsts)
            train = np.bincount(word, times * ~held[block.first:block.last][owner], len(where)).astype(np.int64)
            starts, sizes = found.starts[where], (found.ends - found.starts)[where]
            letters = pa.Array.from_buffers(pa.binary(), len(where), [
                None, pa.py_buffer(np.cumsum([0, *sizes], dtype=np.int32)), pa.py_buffer(gathered(block.data, starts, sizes))])
            packs = [pack(x) for x in (names[block.first:block.last], held[block.first:block.last], word.astype(np.int32),
                                       owner.astype(np.int32), times.astype(np.int32))]
            n = len(where)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n + 1, number)), pa.array([*range(n), None], pa.int32()),
                pa.concat_arrays([letters, pa.nulls(1, pa.binary())]), pa.array([*train.tolist(), None], pa.int64()),
                *(pa.array([None] * n + [x], pa.binary()) for x in packs)],
                ["block", "place", "word", "train", "docs", "held", "words", "owners", "times"])
            number += 1


class PieceModel:
    """Log10 probabilities of subword pieces, and of words over all their segmentations."""

    def __init__(self, pieces: list[bytes], counts: np.ndarray, ends: int):
        """`pieces` are byte strings, a leading space marking a word's start; `ends` counts training texts."""
        weight: dict[bytes, float] = {bytes([b]): 0.0 for b in range(256)}
        for piece, count in zip(pieces, counts.tolist(), strict=True):
            if piece:
                weight[piece] = weight.get(piece, 0.0) + count
        total = sum(weight.values()) + ends + SMOOTHING * (len(weight) + 1)
        self.end = float(np.log10((ends + SMOOTHING) / total))
        self.longest = max(map(len, weight))
        sizes = np.fromiter(map(len, weight), np.int64, len(weight))
        flat = np.frombuffer(b"".join(weight), np.uint8)
        begins = np.cumsum(sizes) - sizes
        keys = span_hashes(_BYTE_CODES[flat], begins, begins + sizes)
        order = np.argsort(keys)
        self.keys = keys[order]
        names = list(weight)
        self.pieces = [names[i] for i in order.tolist()]
        self.logs = np.log10((np.fromiter(weight.values(), float) + SMOOTHING) / total)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def by_length(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        """Words text[start:start + size] in parts of one length: (their places, their letters as rows of bytes)."""
        order = np.argsort(sizes, kind="stable")
        edges = [0, *(np.flatnonzero(np.diff(sizes[order])) + 1).tolist(), len(order)] if len(order) else []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            size = int(sizes[order[a]])
            step = max(1, 2_000_000 // (size + 2))
            for at in range(a, b, step):
                rows = order[at:min(b, at + step)]
                yield rows, text[starts[rows][:, None] + np.arange(size)]

    def words(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log10 probability of each word text[start:start + size]."""
        out = np.empty(len(starts))
        short = np.flatnonzero(sizes < LONG_WORD)
        for rows, letters in self.by_length(text, starts[short], sizes[short]):
            out[short[rows]] = self.forward(letters)[-1]
        for row in np.flatnonzero(sizes >= LONG_WORD).tolist():
            out[row] = self.long_word(text[starts[row]:starts[row] + sizes[row]])[0][-1]
        return out

    def uses(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each of `pieces` is used, on average over all segmentations, if words occur `counts` times (> 0)."""
        out = np.zeros(len(self.keys))
        for row in np.flatnonzero(sizes >= LONG_WORD).tolist():
            alpha, cuts = self.long_word(text[starts[row]:starts[row] + sizes[row]])
            beta = [-math.inf] * len(alpha)
            beta[-1] = math.log10(counts[row]) - alpha[-1]
            for start, end, place, log in reversed(cuts):
                out[place] += 10 ** (alpha[start] + beta[end] + log)
                beta[start] = either(beta[start], beta[end] + log)
        short = np.flatnonzero(sizes < LONG_WORD)
        starts, sizes, counts = starts[short], sizes[short], counts[short]
        for rows, letters in self.by_length(text, starts, sizes):
            alpha = self.forward(letters)
            beta = np.full_like(alpha, -np.inf)
            beta[-1] = np.log10(counts[rows]) - alpha[-1]
            for start, end, hit, place in self.matches(letters, backward=True):
                logs = beta[end, hit] + self.logs[place]
                np.add.at(out, place, np.power(10.0, alpha[start, hit] + logs))
                beta[start, hit] = added(beta[start, hit], logs)
        return out

    def forward(self, letters: np.ndarray) -> np.ndarray:
        """Log10 probability of each beginning of some words of one length; the last row is that of the words."""
        alpha = np.full((letters.shape[1] + 2, letters.shape[0]), -np.inf)
        alpha[0] = 0
        for start, end, hit, place in self.matches(letters):
            alpha[end, hit] = added(alpha[end, hit], alpha[start, hit] + self.logs[place])
        return alpha

    def long_word(self, letters: np.ndarray) -> tuple[list[float], list[tuple[int, int, int, float]]]:
        """Log10 probability of each beginning of one word, and its pieces (start, end, place, log10) by their ends.

        All starts are looked up at once for each length of piece, so the time grows with the word's length only.
        """
        codes = _BYTE_CODES[np.r_[np.uint8(0x20), letters]]
        up, down = powers(len(codes) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(codes * up[:len(codes)])]
        found = []
        for size in range(1, min(self.longest, len(codes)) + 1):
            keys = mix((sums[size:] - sums[:-size]) * down[:len(sums) - size] ^ np.uint64(size))
            hit = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
            same = self.keys[place] == keys[hit]
            found.append(np.stack([hit[same], hit[same] + size, place[same]]))
        start, end, place = np.concatenate(found, axis=1)
        order = np.lexsort((start, end))
        cuts = list(zip(start[order].tolist(), end[order].tolist(), place[order].tolist(),
                        self.logs[place[order]].tolist(), strict=True))
        alpha = [0.0] + [-math.inf] * len(codes)
        for start, end, _, log in cuts:
            alpha[end] = either(alpha[end], alpha[start] + log)
        return alpha, cuts

    def matches(self, letters: np.ndarray, backward: bool = False):
        """Pieces in words of one length, in the order of their ends: (start, end, words, places of the pieces)."""
        rows, size = letters.shape[0], letters.shape[1] + 1
        codes = np.empty((size, rows), np.uint64)
        codes[0], codes[1:] = _BYTE_CODES[0x20], _BYTE_CODES[letters.T]
        up, down = powers(size + 1)
        sums = np.zeros((size + 1, rows), np.uint64)
        np.cumsum(codes * up[:size, None], axis=0, out=sums[1:])
        for end in range(size, 0, -1) if backward else range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                key = mix((sums[end] - sums[start]) * down[start] ^ np.uint64(end - start))
                hit = np.flatnonzero(self.maybe[key >> np.uint64(44)])
                if len(hit):
                    place = np.minimum(np.searchsorted(self.keys, key[hit]), len(self.keys) - 1)
                    same = self.keys[place] == key[hit]
                    yield start, end, hit[same], place[same]


def added(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """log10(10 ** x + 10 ** y); y is finite."""
    high, low = np.maximum(x, y), np.minimum(x, y)
    return high + np.log1p(np.power(10.0, low - high)) / np.log(10)


def either(x: float, y: float) -> float:
    """log10(10 ** x + 10 ** y) of two numbers; y is finite."""
    return max(x, y) + math.log10(1 + 10 ** (min(x, y) - max(x, y)))


def word_tables(batches):
    """Join small batches of words: (word column, text, starts, sizes, counts)."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= BATCH_WORDS:
            yield flat(held)
            held, n = [], 0
    if held:
        yield flat(held)


def piece_uses(model: PieceModel):
    """How often a task's training words use each of the model's pieces."""
    def run(batches):
        out = np.zeros(len(model.keys))
        for _, text, starts, sizes, counts in word_tables(batches):
            out += model.uses(text, starts, sizes, counts)
        some = np.flatnonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(out[some])], ["piece", "uses"])
    return run


def flat(batches: list[pa.RecordBatch]):
    """Words as one run of bytes: (word column, text, starts, sizes, counts)."""
    word = pa.concat_arrays([b.column("word").cast(pa.large_binary()) for b in batches])
    edges = np.frombuffer(word.buffers()[1], np.int64)[:len(word) + 1]
    text = np.frombuffer(word.buffers()[2] or b"", np.uint8)
    return word, text, edges[:-1], np.diff(edges), np.concatenate([b.column("count").to_numpy() for b in batches])


def word_scores(model: PieceModel):
    """Add to every word(word, count) its log10 probability."""
    def run(batches):
        for word, text, starts, sizes, counts in word_tables(batches):
            yield pa.RecordBatch.from_arrays(
                [word.cast(pa.binary()), pa.array(counts), pa.array(model.words(text, starts, sizes))], ["word", "count", "score"])
    return run


def document_sums(total: int, kinds: int):
    """Per document of a block: words, known words, and their sums of both scores."""
    def run(block: pa.Table, scored: pa.Table) -> pa.Table:
        docs, held, word, owner, times = (unpack(block.column(c), kind)[0] for c, kind in (
            ("docs", np.int64), ("held", bool), ("words", np.int32), ("owners", np.int32), ("times", np.int32)))
        counts, scores = np.zeros(len(scored), np.int64), np.zeros(len(scored))
        place = scored.column("place").to_numpy()
        counts[place], scores[place] = scored.column("count").to_numpy(), scored.column("score").to_numpy()
        base = np.log10((counts + SMOOTHING) / (total + SMOOTHING * (kinds + 1)))
        n, known, base, score = (np.bincount(owner, times * x, len(docs)) for x in (
            np.ones(len(word)), counts[word] > 0, base[word], scores[word]))
        return pa.table({"doc_id": docs, "held_out": held, "n_words": n.astype(np.int64), "known": known.astype(np.int64),
                         "base": base, "score": score})
    return run


def text_scores(documents: DataFrame, model_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Score documents(doc_id, text) with a word unigram baseline and the subword model.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score and score (log10
    probabilities). One document in five is held out of training by its id.
    A null text is empty: its only token is the end. Rows that repeat a doc_id
    are scored each; rows with a null doc_id are left out.

    `model_path` names a sentencepiece model (default: piece_bpe_32k.model in
    the folder TOKENIZER_DIR). The word index goes to a new folder below
    `folder` (default: the session's checkpoint folder).
    """
    from sentencepiece import SentencePieceProcessor

    spark = documents.sparkSession
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").withColumn(
        "held_out", held_out(F.col("doc_id")))
    where = f"{folder}/word-index-{uuid.uuid4().hex}" if folder else new_folder(spark, "word-index")
    docs.mapInArrow(indexed, INDEX).write.parquet(where)
    index = spark.read.parquet(where)
    words_used = index.where("place is not null")
    vocabulary = cut_lineage(words_used.groupBy("word").agg(F.sum("train").alias("count")))
    ends = docs.where("not held_out").count()
    tokens, kinds = vocabulary.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    tokens, kinds = (tokens or 0) + ends, (kinds or 0) + (ends > 0)

    scorer = PieceModel(*start_weights(SentencePieceProcessor(model_proto=model)), 0)
    for _ in range(ROUNDS):
        uses = np.zeros(len(scorer.pieces))
        # One row per vocabulary piece.
        for piece, count in vocabulary.where("count > 0").mapInArrow(
                piece_uses(scorer), "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect():
            uses[piece] = count
        scorer = PieceModel(scorer.pieces, uses, ends)
    scored = vocabulary.mapInArrow(word_scores(scorer), "word binary, count long, score double")
    returned = words_used.join(scored, "word").select("block", "place", "count", "score")
    users = spark.read.parquet(where).where("place is null").select("block", "docs", "held", "words", "owners", "times")
    sums = users.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(document_sums(tokens, kinds), SCORES)
    end_base = float(np.log10((ends + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1))))
    return sums.select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + end_base).alias("base_score"),
        (F.col("score") + scorer.end).alias("score"))


def start_weights(tool) -> tuple[list[bytes], np.ndarray]:
    """The vocabulary's pieces with a weight from their scores.

    Scores of merged pieces are negative ranks, not probabilities; a piece's
    weight falls with its rank as word frequencies do. Single bytes, which have
    no rank, are left to the smoothing.
    """
    size = tool.get_piece_size()
    weights = [0.0 if tool.is_byte(i) else size / (1 - tool.get_score(i)) for i in range(size)]
    return [piece_bytes(tool, i) for i in range(size)], np.array(weights)


def piece_bytes(tool, piece: int) -> bytes:
    """A vocabulary piece as bytes, with a space for its word-start mark; control pieces are empty."""
    if tool.is_byte(piece):
        return bytes([int(tool.id_to_piece(piece)[1:-1], 16)])
    if tool.is_control(piece) or tool.is_unknown(piece):
        return b""
    return tool.id_to_piece(piece).replace("▁", " ").encode()
