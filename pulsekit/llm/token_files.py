"""Token ids of a corpus in compressed, searchable shards.

Documents are written in ascending doc_id order. Each shard is one row of a
Parquet table (so any store Spark can write to will do) and holds its documents'
ids as a wavelet matrix: about two bytes a token, with access to single tokens,
counts and occurrence lookup without decoding the rest.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pulsekit.llm.blocks import blocks
from pulsekit.llm.pieces import Lexicon
from pulsekit.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 20
# A worker process remembers the ids of this many distinct pieces, about 40 bytes each.
KNOWN_PIECES = 1_200_000
SHARDS = "part long, shard long, n_tokens long, levels int, doc_ids array<long>, sizes array<long>, planes binary"


def piece_encoder(model: str):
    """Encode lists of pieces with a tokenizer given as JSON text."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    if isinstance(tokenizer.pre_tokenizer, ByteLevel):
        tokenizer.pre_tokenizer.use_regex = False  # pieces are split already

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode([p.decode() for p in pieces], is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.int32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    return encode


@lru_cache(maxsize=1)
def shared_lexicon(model: str) -> Lexicon:
    """The pieces this worker process has met, kept from task to task, so that each is encoded once."""
    return Lexicon(piece_encoder(model), KNOWN_PIECES)


def shard_writer(model: str, end_id: int, shard_tokens: int):
    """From batches of (doc_id, text) in order to shards of whole documents."""
    def run(batches):
        lexicon, part, shard = shared_lexicon(model), TaskContext.get().partitionId(), 0
        doc_ids, rows, held = [], [], 0

        def packed():
            ids = np.concatenate(rows)
            levels = max(1, int(ids.max()).bit_length())
            sizes = [len(r) for r in rows]
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "n_tokens": len(ids), "levels": levels, "doc_ids": doc_ids,
                "sizes": sizes, "planes": WaveletMatrix.build(ids, levels).to_bytes()}], pa.schema([
                    ("part", pa.int64()), ("shard", pa.int64()), ("n_tokens", pa.int64()), ("levels", pa.int32()),
                    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("planes", pa.binary())]))

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for block in blocks(batch.column("text")):
                ids, firsts = lexicon.tokens(block)
                for k, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
                    doc_ids.append(names[block.first + k])
                    rows.append(np.append(ids[a:b], np.int32(end_id)))
                    held += b - a + 1
                    if held >= shard_tokens:
                        yield packed()
                        doc_ids, rows, held, shard = [], [], 0, shard + 1
        if rows:
            yield packed()

    return run


def write(documents: DataFrame, folder: str, model_path: str | None = None, end_id: int = 2,
          shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents(doc_id, text) and write the shards to a new folder.

    Every document's ids are followed by `end_id`; a null text is empty. Rows
    with a null doc_id come first, repeated ids stand side by side. A shard
    ends with the document that fills it, so a long text is never cut.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shard_writer(model, end_id, shard_tokens), SHARDS).write.parquet(folder))


def matrix(row) -> WaveletMatrix:
    """The wavelet matrix of one shard row."""
    return WaveletMatrix.from_bytes(row["planes"], row["n_tokens"], row["levels"])


def shard_digests(batches):
    """Per document of each shard: position within the shard, number of ids and their CRC-32."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = matrix(row).values().astype("<u4")
            ends = np.cumsum(row["sizes"]).tolist()
            starts = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(ends), pa.int64()), pa.array([row["shard"]] * len(ends), pa.int64()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["sizes"], pa.int64()),
                pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)], pa.int64()),
            ], ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards back: (doc_id, start, n_tokens, ids_crc32), start counted over the whole corpus."""
    shards = spark.read.parquet(folder)
    # One row per shard of a million tokens: parts are summed first, then shards within each part.
    size = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = size.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before_part"))
    within = Window.partitionBy("part").orderBy("shard")
    offsets = (shards.select("part", "shard", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("before"))
               .join(before, "part").select("part", "shard", (F.col("before") + F.col("before_part")).alias("offset")))
    docs = shards.mapInArrow(
        shard_digests, "part long, shard long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
