"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents are sets of distinct 5-word shingles. Several independent trees
branch the corpus: at each branching a document goes to the nodes named by its
minwise tokens under two hash functions, so similar sets tend to take the same
path. Nodes of a level branch by different functions: a pair that parts in one
node still meets below another. A node is compared exhaustively once few of its
members are strangers to its largest known group; a larger one branches again.
Two sets of similarity 0.85 part everywhere with a probability of about 1e-6.

Each document is first compared with one pivot, the most central member of its
nodes. The group then moves to the member that is closest to what most of them
share: the original, where the others are edited copies of it. Documents around
a pivot find each other through shingles that both have and the pivot lacks, and
only copies that lost more than they gained also through what they lost. So n
edited copies cost about n comparisons, not n squared; members far from their
pivot meet in pairs in the small nodes. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pulsekit.llm.blocks import blocks, mix, shingle_sets
from pulsekit.llm.graph import components
from pulsekit.llm.storage import id_list, release_shuffles
from pulsekit.session import cut_lineage

TREES = 8
BRANCHES = 2
LEVELS = 29
NODE_LIMIT = 500
AROUND = 25  # how far below the linking percentage a document still counts as near its pivot
CROWD = 20  # members in a pivot's nodes, on average, from which on it also takes documents it can't be linked with
BLOCK_BYTES = 1 << 20  # texts taken apart at once; a task's working arrays are many times as large
# A sketch keeps two bits of each of 256 minwise values, as two bit-planes of four words. It differs in a
# quarter fewer values than the sets do. Pairs are kept up to 5.4 standard deviations above that.
SKETCHED = 256
SKETCH_DEVIATIONS = 5.4
PLANES = 2
WORDS = SKETCHED // 64
# The first TREES minwise values name the roots. The others are dealt to the levels below, for each level
# BRANCHES values in each of TREES variants; only paths longer than FRESH levels meet a variant again.
FRESH = (SKETCHED - TREES) // (TREES * BRANCHES)

_SEEDS = mix(np.arange(1, SKETCHED + 1, dtype=np.uint64)) | np.uint64(1)
DIFFERENCES = "a long, b long, own array<long>, gone array<long>"
MARKS = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, roots array<int>, paths array<short>"


def signatures(batches):
    """Per document: set size, a 128-bit fingerprint of the set, minwise tokens and their sketch."""
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            sets = shingle_sets(block.lowered())
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            values = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[some]
            mins = np.zeros((len(sets), SKETCHED), np.uint32)
            print_a, print_b = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
            if len(some):
                for k, seed in enumerate(_SEEDS):
                    mins[some, k] = np.minimum.reduceat(values * seed, starts) >> np.uint64(32)
                print_a[some] = np.add.reduceat(values, starts)
                print_b[some] = np.add.reduceat(mix(values ^ _SEEDS[0]), starts)
            spread = (mins * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLANES)
            sketch = np.concatenate([
                np.packbits((spread >> np.uint32(k) & np.uint32(1)).astype(np.uint8), axis=1).view(np.int64)
                for k in range(PLANES)], axis=1).ravel()
            roots = np.ascontiguousarray(mins[:, :TREES]).view(np.int32).ravel()
            # Below a root, the lower half of a value tells the members of a node apart well enough.
            paths = mins[:, TREES:].astype(np.uint16).view(np.int16).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first, block.last - block.first).cast(pa.int64()),
                pa.array(sizes), pa.array(print_a.view(np.int64)), pa.array(print_b.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, len(sketch) + 1, PLANES * WORDS, dtype=np.int32), pa.array(sketch)),
                pa.ListArray.from_arrays(np.arange(0, len(roots) + 1, TREES, dtype=np.int32), pa.array(roots)),
                pa.ListArray.from_arrays(np.arange(0, len(paths) + 1, SKETCHED - TREES, dtype=np.int32), pa.array(paths)),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "roots", "paths"])


def full_sets(batches):
    """Per document: its distinct shingles as sorted 64-bit fingerprints."""
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            sets = [s.tobytes() for s in shingle_sets(block.lowered())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.last - block.first).cast(pa.int64()),
                 pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def confirm(percent: int):
    """Keep the pairs whose sets reach the similarity."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_x"), batch.column("set_y"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int(np.count_nonzero(y[place] == x))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def differences(batches):
    """The shingles that only the document a has (own), and those that only its pivot b has (gone), sorted."""
    for batch in batches:
        own, gone = [], []
        for x, y in zip(batch.column("set_x"), batch.column("set_y"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            own.append(np.setdiff1d(x, y, assume_unique=True).view(np.int64))
            gone.append(np.setdiff1d(y, x, assume_unique=True).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), listed(own), listed(gone)], ["a", "b", "own", "gone"])


def listed(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrays of long as a column."""
    sizes = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def similar(n_x: Column, n_y: Column, apart: Column, percent: int) -> Column:
    """The similarity test from two set sizes and the number of shingles that only one of them has."""
    return 100 * (n_x + n_y - apart) >= percent * (n_x + n_y + apart)


def plausible(x: str, y: str, percent: int) -> Column:
    """Whether two members could be similar enough, by set sizes and sketches."""
    low, high = F.least(f"{x}.n", f"{y}.n"), F.greatest(f"{x}.n", f"{y}.n")
    unlike = [F.col(f"{x}.sketch")[k].bitwiseXOR(F.col(f"{y}.sketch")[k]) for k in range(PLANES * WORDS)]
    apart = sum(F.bit_count(reduce(Column.bitwiseOR, unlike[word::WORDS])) for word in range(WORDS))
    share = (1 - percent / 100) * (1 - 0.5 ** PLANES)
    most = SKETCHED * share + SKETCH_DEVIATIONS * (SKETCHED * share * (1 - share)) ** 0.5
    return (low * 100 >= high * percent) & (apart <= int(most))


def branched(members: DataFrame, level: int) -> DataFrame:
    """Send members to their nodes of a level, below the node `parent` from level 1 on.

    The lowest digit of a node's number, to the base TREES, chooses the variant
    of hash functions it branches by. Each tree's roots have one of their own.
    """
    if level == 0:
        found = members.select("*", F.posexplode("roots")).withColumn(
            "node", F.shiftleft(F.xxhash64("pos", "col"), TREES.bit_length() - 1).bitwiseOR(F.col("pos").cast("long")))
    else:
        variant = F.pmod("parent", F.lit(TREES)).cast("int") + (level - 1) % FRESH * TREES
        found = members.select("*", F.posexplode(F.slice("paths", variant * BRANCHES + 1, F.lit(BRANCHES)))).withColumn(
            "node", F.xxhash64("parent", "pos", "col")).drop("parent")
    return found.drop("roots", "paths", "pos", "col")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the full sets of both."""
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_y")), "b"))


def linked_classes(docs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets among marks(doc_id, n, sketch, roots, paths), one row per set."""
    def full(pairs: DataFrame) -> DataFrame:
        ids = id_list(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        return cut_lineage(docs.join(ids, "doc_id", "left_semi").mapInArrow(full_sets, "doc_id long, shingles binary"))

    # Every document is compared with the most central pivot of its nodes that it may be linked with, or else that it
    # may be near to, then with the group's best one. One without a pivot would meet each member of the group below;
    # that costs little where the group is small.
    sketches = marks.select("doc_id", "n", "sketch")
    near = with_pivots(cut_lineage(branched(marks.drop("n", "sketch"), 0))).join(
        sketches.alias("m"), F.col("a") == F.col("m.doc_id")).join(
        sketches.alias("pivot"), F.col("b") == F.col("pivot.doc_id")).where(
        plausible("m", "pivot", percent) | (F.col("weight") > CROWD * TREES) & plausible("m", "pivot", percent - AROUND))
    stars = cut_lineage(near.groupBy("a").agg(F.max(F.struct(
        plausible("m", "pivot", percent).alias("close"), "weight", "b")).alias("best")).select("a", "best.b", "best.close"))
    # A pivot that is itself a copy of a more central one takes its followers along; they are one group.
    above = stars.where("close").select(F.col("a").alias("b"), F.col("b").alias("higher"))
    stars = cut_lineage(stars.join(above, "b", "left").select("a", F.coalesce("higher", "b").alias("b")))
    release_shuffles(docs.sparkSession)
    sets = full(stars)
    compared = cut_lineage(with_sets(stars, sets).mapInArrow(differences, DIFFERENCES))
    links, homes = around_pivots(cut_lineage(with_sets(centred(compared), sets).mapInArrow(
        differences, DIFFERENCES)), marks, percent)

    # Documents of one home know each other. What is left are pairs from different homes that share a node.
    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs.distinct())
        return with_sets(pairs, full(pairs)).mapInArrow(confirm(percent), "a long, b long")

    marks = cut_lineage(marks.join(homes, "doc_id", "left").withColumn("home", F.coalesce("home", "doc_id")))
    release_shuffles(docs.sparkSession)
    sketches, paths = marks.select("doc_id", "n", "sketch"), marks.drop("n", "sketch")
    nodes = branched(paths, 0)
    for level in range(LEVELS):
        groups = nodes.groupBy("node", "home").agg(F.count("*").alias("size"))
        mixed = groups.groupBy("node").agg(F.max(F.struct("size", "home")).alias("top"), F.sum("size").alias("all")).select(
            "node", F.col("top.home").alias("top"), (F.col("all") - F.col("top.size")).alias("strangers"))
        nodes = cut_lineage(nodes.join(mixed.where("strangers > 0"), "node").join(sketches, "doc_id"))
        last = level == LEVELS - 1
        small = nodes.where(F.lit(last) | (F.col("strangers") <= NODE_LIMIT))
        x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
        pairs = small.where("home <> top").alias("x").join(
            small.alias("y"), (x("node") == y("node")) & ((y("home") == y("top")) | (x("doc_id") < y("doc_id")))
            & (x("home") != y("home")) & (x("home") != y("doc_id")) & (y("home") != x("doc_id"))
            & plausible("x", "y", percent)).select(
            F.least(x("doc_id"), y("doc_id")).alias("a"), F.greatest(x("doc_id"), y("doc_id")).alias("b"))
        links = links.union(cut_lineage(confirmed(pairs)))
        release_shuffles(docs.sparkSession)
        rest = nodes.where(F.col("strangers") > NODE_LIMIT).select(F.col("node").alias("parent"), "doc_id")
        if last or rest.isEmpty():
            return links
        nodes = branched(rest.join(paths, "doc_id"), level + 1)
    return links


def centred(compared: DataFrame) -> DataFrame:
    """Move each group to the member closest to what most of its members share: pairs (a, b) with the new pivots.

    Two sets differ exactly where their differences from a third set differ, so
    the members' differences from the old pivot are enough to tell.
    """
    parts = compared.select("a", "b", F.explode(F.concat("own", "gone")).alias("e"))
    sizes = compared.groupBy("b").agg(F.count("*").alias("members"))
    common = parts.groupBy("b", "e").agg(F.count("*").alias("n")).join(sizes, "b").where("2 * n > members + 1").select("b", "e")
    shared = parts.join(common, ["b", "e"]).groupBy("a", "b").agg(F.count("*").alias("common"))
    distance = F.size("own") + F.size("gone") - 2 * F.coalesce("common", F.lit(0))
    best = compared.join(shared, ["a", "b"], "left").groupBy("b").agg(
        F.min(F.struct(distance.alias("distance"), "a")).alias("best")).select(
        "b", F.when(F.col("best.distance") < 0, F.col("best.a")).otherwise(F.col("b")).alias("pivot"))
    members = compared.select("a", "b").union(best.select("b", "b"))
    return members.join(best, "b").select("a", F.col("pivot").alias("b")).where("a <> b").distinct()


def around_pivots(compared: DataFrame, marks: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links that connect all similar documents compared with one pivot, and each one's pivot (doc_id, home).

    Documents linked with the pivot are connected by it. Let x be one that is
    not, and y similar to it. If they share no shingle that the pivot lacks, y
    must have lost more shingles than it gained, and x has lost over
    (1 - s) * lost + s * gained of those, where s = percent / (100 + percent).
    So x and y meet in an index of what members have of their own, or in one
    of enough of what y lost.
    """
    sized = compared.join(marks.select(F.col("doc_id").alias("a"), "n"), "a").join(
        marks.select(F.col("doc_id").alias("b"), F.col("n").alias("n_pivot")), "b").withColumn(
        "apart", (F.size("own") + F.size("gone")).cast("long"))
    # Further away from the pivot, differences say little; those documents stay strangers to it.
    sized = sized.where(similar(F.col("n"), F.col("n_pivot"), F.col("apart"), percent - AROUND))
    judged = cut_lineage(sized.withColumn("linked", similar(F.col("n"), F.col("n_pivot"), F.col("apart"), percent)))
    overlap = F.floor(((100 * F.size("gone") + percent * F.size("own")) / (100 + percent))).cast("int")
    gone = F.when(F.size("gone") > F.size("own"), F.slice("gone", F.lit(1), F.size("gone") - overlap)).otherwise(
        F.array().cast("array<long>"))
    pairs = None
    for left, right in (("own", F.col("own")), ("gone", gone)):
        x = judged.where("not linked").select("a", "b", "n", "apart", F.explode(left).alias("e")).alias("x")
        y = judged.select("a", "b", "n", "apart", F.explode(right).alias("e")).alias("y")
        # Two documents differ in at least as many shingles as their distances from the pivot do.
        least = F.abs(F.col("x.apart") - F.col("y.apart"))
        met = x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.e") == F.col("y.e")) & (F.col("x.a") != F.col("y.a"))
                     & similar(F.col("x.n"), F.col("y.n"), least, percent)).select(
            F.col("x.a").alias("a"), F.col("y.a").alias("b"), F.col("x.b").alias("home")).distinct()
        pairs = pairs.union(met) if pairs else met
    sides = [judged.select(F.col("a").alias(side), F.col("b").alias("home"), F.struct(
        "n", "apart", F.concat("own", "gone").alias("diff")).alias(f"of_{side}")) for side in ("a", "b")]
    apart = F.col("of_a.apart") + F.col("of_b.apart") - 2 * F.size(F.array_intersect("of_a.diff", "of_b.diff"))
    found = pairs.distinct().join(sides[0], ["a", "home"]).join(sides[1], ["b", "home"]).where(
        similar(F.col("of_a.n"), F.col("of_b.n"), apart, percent))
    links = cut_lineage(judged.where("linked").select("a", "b").union(found.select("a", "b")))
    return links, judged.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("home"))


def with_pivots(nodes: DataFrame) -> DataFrame:
    """Members a of nodes(node, doc_id) with the pivots b of their nodes and the pivots' weights.

    The pivot is the member whose nodes are largest in sum: the original of a
    group of edited copies shares more paths with the copies than they do with
    each other.
    """
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    shared = nodes.join(sizes, "node")
    weights = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    pivots = shared.join(weights, "doc_id").groupBy("node").agg(F.max(F.struct("weight", "doc_id")).alias("pivot"))
    return shared.join(pivots, "node").select(
        F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b"), "pivot.weight").where("a <> b").distinct()


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by 100 * shared shingles >= percent * all shingles of the two.

    Takes documents(doc_id, text, ...) and returns per row: doc_id,
    n_shingles, component_id (smallest doc_id reachable over links) and kept
    (doc_id = component_id). Letters A-Z count as lower case. A document
    without words, or with a null text, has no shingles and no links. Rows that
    repeat a doc_id stay rows of their own and share its links; a null doc_id
    is linked with nothing and kept. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    marks = cut_lineage(docs.mapInArrow(signatures, MARKS))
    same = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(marks.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(
        F.min("doc_id").alias("class_id")))
    heads = marks.join(classes.withColumnRenamed("class_id", "doc_id"), ["doc_id", *same]).dropDuplicates(["doc_id"])
    heads = cut_lineage(heads.select("doc_id", F.col("n_shingles").alias("n"), "sketch", "roots", "paths"))
    labels = components(linked_classes(docs, heads, percent).union(
        marks.where("n_shingles > 0").join(classes, same).where("doc_id <> class_id").select("doc_id", "class_id")))
    return marks.select("doc_id", "n_shingles").join(
        labels.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
             F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
