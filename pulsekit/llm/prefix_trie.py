"""Trie of conversation openings: which conversations share their first turns, and what caching them saves.

A node stands for a distinct sequence of first turns. It is named by its depth
and two 64-bit fingerprints of the sequence, kept as running sums along each
conversation, so no row ever holds a whole conversation.

Totals over subtrees are passed up in time-forward order: nodes are sorted from
the deepest level to the root, and each one sends its totals to its parent
through a priority queue that spills to disk. A shard is the subtree of a node
with few conversations under a parent with many; shards are worked through side
by side, and what they send on is then passed up between the few nodes above
them.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Callable, Iterator
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pulsekit.session import cut_lineage

SPAN = 4096
SHARD_CONVS = 4096
QUEUE_ROOM = 200_000
NODE = ["depth", "a", "b"]
WORD = r"[^\x20\x09-\x0D]+"
TOTALS = "depth long, a long, b long, n_children long, n_leaves long, saved_tokens long, passed_on boolean"


def running(rows: DataFrame, order: list, found: dict[str, tuple[Callable, Callable, Column]]) -> DataFrame:
    """Add running totals along each conversation, by rows(conv_id, part, ...) in order of part, then `order`.

    `found` names each total's aggregate, the sum of two totals, and the column.
    Only one part of a conversation is ordered in one group; what its earlier
    parts add up to comes from a table with one row per part.
    """
    here = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*(total(c).alias(name) for name, (total, _, c) in found.items()))
    earlier = parts.select("conv_id", "part", *(total(name).over(before).alias(f"earlier_{name}")
                                                for name, (total, _, _) in found.items()))
    joined = rows.withColumns({name: total(c).over(here) for name, (total, _, c) in found.items()}).join(
        earlier.where(F.col(f"earlier_{next(iter(found))}").isNotNull()), ["conv_id", "part"], "left")
    return joined.withColumns({name: add(F.col(name), F.coalesce(f"earlier_{name}", F.lit(0)))
                               for name, (_, add, _) in found.items()}).drop(*(f"earlier_{name}" for name in found))


def numbered(conversations: DataFrame) -> DataFrame:
    """Number the turns of conversations(conv_id, turn, role, text) from 1: conv_id, depth, role, text.

    Turns stand in order of turn (null first), role and text. A null role or text is empty.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))).alias("part"))
    return running(turns, [F.asc_nulls_first("turn"), "role", "text"],
                   {"depth": (F.sum, Column.__add__, F.lit(1).cast("long"))}).select("conv_id", "depth", "role", "text")


def steps(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The nodes on every conversation's way from the root, with each node's parent and the words of its last turn."""
    xor = (F.bit_xor, Column.bitwiseXOR)
    hashed = turns.select(
        F.col("conv_id").cast("long"), F.col("depth").cast("long"), F.xxhash64("depth", "role", "text").alias("own_a"),
        F.xxhash64(F.lit(1), "depth", "role", "text").alias("own_b"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.floor(F.col("depth") / SPAN).alias("part"))
    found = running(hashed, ["depth"], {"a": (*xor, F.col("own_a")), "b": (*xor, F.col("own_b"))})
    nothing = F.lit(0).cast("long")
    no_parent = F.lit(None).cast("long")
    roots = conv_ids.select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", *(nothing.alias(c) for c in NODE), no_parent.alias("up_a"), no_parent.alias("up_b"), nothing.alias("words"))
    return found.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                        F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "words").union(roots)


class Queue:
    """Totals on their way to parents, handed out in order of address; beyond `room` entries they wait on disk."""

    def __init__(self, room: int = QUEUE_ROOM):
        self.room, self.held, self.heads, self.runs = room, [], [], []

    def push(self, item: tuple) -> None:
        """Add (address, totals...)."""
        heapq.heappush(self.held, item)
        if len(self.held) > self.room:
            file = TemporaryFile()
            for one in sorted(self.held):
                pickle.dump(one, file)
            pickle.dump(None, file)
            file.seek(0)
            self.held = []
            self.runs.append(file)
            self.advance(len(self.runs) - 1)

    def advance(self, run: int) -> None:
        """Read the next entry of a run on disk."""
        if (item := pickle.load(self.runs[run])) is None:
            self.runs[run].close()
        else:
            heapq.heappush(self.heads, (item, run))

    def until(self, address: tuple | None) -> Iterator[tuple]:
        """Take out all entries up to an address, or all."""
        while self.held or self.heads:
            stored = self.heads and (not self.held or self.heads[0][0] < self.held[0])
            first = self.heads[0][0] if stored else self.held[0]
            if address is not None and first[0] > address:
                return
            if stored:
                self.advance(heapq.heappop(self.heads)[1])
            else:
                heapq.heappop(self.held)
            yield first


def pass_up(batches):
    """Totals of all nodes of a task, read from the deepest level up, and what goes to parents elsewhere (passed_on)."""
    queue = Queue()
    for batch in batches:
        out = []
        for depth, a, b, up_a, up_b, saved, children, leaves in zip(*(batch.column(c).to_pylist() for c in (
                *NODE, "up_a", "up_b", "saved", "children", "leaves")), strict=True):
            address = (-depth, a, b)
            for to, *more in queue.until(address):
                if to == address:
                    children, leaves, saved = children + more[0], leaves + more[1], saved + more[2]
                else:
                    out.append((-to[0], *to[1:], *more, True))
            leaves = leaves or 1
            out.append((depth, a, b, children, leaves, saved, False))
            if up_a is not None:
                queue.push(((1 - depth, up_a, up_b), 1, leaves, saved))
        yield totals(out)
    while rest := [(-to[0], *to[1:], *more, True) for _, (to, *more) in zip(range(10_000), queue.until(None))]:
        yield totals(rest)


def totals(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of TOTALS."""
    names = [part.split()[0] for part in TOTALS.split(", ")]
    kinds = [pa.int64()] * (len(names) - 1) + [pa.bool_()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def digest(batches):
    """SHA-256 over the id texts of each node, which arrive in order."""
    node, state = None, None
    for batch in batches:
        out = []
        for *at, text in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
            if at != node:
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = at, hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
        yield digests(out)
    if node:
        yield digests([(*node, state.hexdigest())])


def digests(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of depth, a, b, ends_sha256."""
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])


def end_digests(way: DataFrame) -> DataFrame:
    """Per node where conversations end: digest of their ids, joined in rising order by commas."""
    last = F.max(F.struct(*NODE)).alias("end")
    block = F.shiftright("conv_id", 16)
    ids = way.groupBy("conv_id").agg(last).groupBy("end", block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ids.select("end.*", "block", "ids").repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(
        digest, "depth long, a long, b long, ends_sha256 string")


def subtree_totals(way: DataFrame, nodes: DataFrame, shard_convs: int) -> DataFrame:
    """Children, leaves and saved tokens of every node: first within shards, then between the nodes above them."""
    small = F.col("n_convs") <= shard_convs
    heads = nodes.where(small & F.coalesce(F.col("up_convs") > shard_convs, F.lit(True))).select(*NODE)
    shards = way.join(heads, NODE).select("conv_id", F.xxhash64(*NODE).alias("shard"))
    sent = nodes.select("conv_id", "n_convs", *NODE, "up_a", "up_b", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    nothing = F.lit(0).cast("long")
    ordered = [F.desc("depth"), "a", "b"]
    below = cut_lineage(sent.where(small).join(shards, "conv_id").withColumns({"children": nothing, "leaves": nothing}).repartition(
        "shard").sortWithinPartitions(*ordered).mapInArrow(pass_up, TOTALS))
    received = below.where("passed_on").groupBy(*NODE).agg(
        F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("more"))
    # Each node above the shards has over shard_convs turns to itself, so they are few.
    above = sent.where(~small).join(received, NODE, "left").withColumns({
        "children": F.coalesce("children", nothing), "leaves": F.coalesce("leaves", nothing),
        "saved": F.col("saved") + F.coalesce("more", nothing)}).repartition(1).sortWithinPartitions(*ordered)
    return below.where("not passed_on").union(above.mapInArrow(pass_up, TOTALS)).drop("passed_on")


def trie(turns: DataFrame, conv_ids: DataFrame, shard_convs: int = SHARD_CONVS) -> DataFrame:
    """All nodes of the trie over turns(conv_id, depth, role, text), as `numbered` returns them.

    conv_ids(conv_id) names all conversations; those without turns belong to
    the root only. Returns per node: conv_id (smallest member), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves, saved_tokens (over
    the subtree: words of a node's last turn times its members but one) and
    ends_sha256 (over the ids of the conversations that end here, joined by commas).
    """
    way = cut_lineage(steps(turns, conv_ids))
    found = way.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"), F.min("words").alias("words"))
    found = cut_lineage(found)
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("up_convs"))
    nodes = cut_lineage(found.join(parents, ["depth", "up_a", "up_b"], "left"))
    return nodes.join(subtree_totals(way, nodes, shard_convs), NODE).join(end_digests(way), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of conversations(conv_id, turn, role, text, ...); see `numbered` and `trie`.

    Rows without conv_id are left out, repeated rows are turns of their own,
    and other columns are ignored. An empty table has no nodes.
    """
    known = conversations.where("conv_id is not null")
    return trie(numbered(known), known.select("conv_id"))
