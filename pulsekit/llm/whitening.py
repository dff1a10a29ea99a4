"""Whitening of embeddings from exact integer sums.

Entries are counted in 64ths, rounded down, so that sums over any number of
rows are exact. For the sums of products, tasks cut each dimension into bit
planes and pack a plane's bits of 64 rows into one word: the AND of two planes
holds a one for every row that has both bits, so weighted bit counts add up to
the products of the two dimensions. Only those sums, whose number depends on
the dimensions alone, reach the driver; they are centred as whole numbers
before the eigenvectors are taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

UNITS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
# Larger entries count as this many units, so that their differences fit a long.
LARGEST = float(1 << 61)
LARGEST_DECIMAL = 10**38


def integers(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number vectors of the usable rows, one pair per vector length."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    firsts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        found = values[firsts[rows][:, None] + np.arange(size)]
        good = np.isfinite(found).all(axis=1)
        with np.errstate(over="ignore"):
            units = np.clip(np.floor(UNITS * found[good]), -LARGEST, LARGEST)
        yield rows[good], units.astype(np.int64) + ORIGIN


def integer_rows(batches):
    """The usable vectors as bytes of 64-bit integers."""
    for batch in batches:
        for _, found in integers(batch.column("embedding")):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary())], ["x"])


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and sums of products of the columns of x, as Python integers, from packed bit planes."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    planes = np.zeros((sum(bits), -(-len(x) // 64) * 8), np.uint8)
    weights = np.array([1 << k for n in bits for k in range(n)], object)
    firsts = np.cumsum([0, *bits[:-1]])
    for first, n, values in zip(firsts, bits, shifted.T, strict=True):
        for k in range(n):
            packed = np.packbits((values >> np.uint64(k) & np.uint64(1)).astype(np.uint8))
            planes[first + k, :len(packed)] = packed
    words = planes.view(np.uint64)
    both = np.zeros((len(words), len(words)), np.int64)
    for k, plane in enumerate(words):
        both[k, k:] = both[k:, k] = np.bitwise_count(plane & words[k:]).sum(axis=1, dtype=np.int64)
    sums = np.add.reduceat(both.diagonal().astype(object) * weights, firsts)
    crossed = np.add.reduceat(np.add.reduceat(both.astype(object) * weights * weights[:, None], firsts, 0), firsts, 1)
    low = low.astype(object)
    return sums + len(x) * low, crossed + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def scatter(batches):
    """Number, sums (j null) and sums of products of the vectors of each length in a task."""
    count, sums, crossed = defaultdict(int), defaultdict(int), defaultdict(int)
    for batch in batches:
        lengths = pc.binary_length(batch.column("x")).to_numpy(zero_copy_only=False) // 8
        for size in np.unique(lengths).tolist():
            raw = batch.column("x").filter(pa.array(lengths == size)).to_pylist()
            part_sums, part_crossed = products(np.frombuffer(b"".join(raw), np.int64).reshape(-1, size))
            count[size] += len(raw)
            sums[size] += part_sums
            crossed[size] += part_crossed
    for size, n in count.items():
        i, j = np.triu_indices(size)
        totals = [n, *sums[size], *crossed[size][i, j]]
        yield pa.RecordBatch.from_arrays([
            pa.array([size] * len(totals), pa.int32()), pa.array([None, *range(size), *i.tolist()], pa.int32()),
            pa.array([None] * (size + 1) + j.tolist(), pa.int32()),
            pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))], ["size", "i", "j", "total"])


@dataclass
class Whitening:
    """What is needed to whiten a row: number and sums of the fitted vectors, axes and their variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct vector of the commonest length once; None if there is none."""
    vectors = embeddings.select("embedding").mapInArrow(integer_rows, "x binary").distinct()
    totals = defaultdict(dict)
    for size, i, j, total in vectors.mapInArrow(scatter, "size int, i int, j int, total decimal(38,0)").groupBy(
            "size", "i", "j").agg(F.sum("total")).collect():
        totals[size][i, j] = int(total)
    if not totals:
        return None
    size = max(totals, key=lambda s: (totals[s][None, None], s))
    found = totals[size]
    n, sums = found[None, None], [found[i, None] for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * found[i, j] - sums[i] * sums[j]) / (n * n)
    values, vectors = np.linalg.eigh(covariance)
    # Directions in which the vectors do not differ cannot be scaled to variance 1.
    order = [k for k in np.argsort(-values, kind="stable") if values[k] > values[-1] * size * np.finfo(float).eps]
    axes = vectors[:, order[:components]] / np.sqrt(values[order[:components]])
    error = np.abs(axes.T @ covariance @ axes - np.eye(axes.shape[1])).max(initial=0)
    return Whitening(n, np.array(sums, object), axes, values[order[:components]] / np.trace(covariance), float(error))


def project(model: Whitening):
    """Whitened coordinates of every usable row, one output row per component."""
    base = np.array([s // model.n for s in model.sums], np.int64)
    rest = np.array([int(s) for s in model.sums - model.n * base.astype(object)], object)
    count = model.axes.shape[1]

    def run(batches):
        for batch in batches:
            for rows, found in integers(batch.column("embedding")):
                if found.shape[1] != len(base) or not len(rows):
                    continue
                near = found - base
                largest = model.n * (int(np.abs(near).max()) + 1)
                kind = np.int64 if largest * largest * len(base) < 1 << 63 else object
                apart = near.astype(kind) * model.n - rest.astype(kind)
                squares = [Decimal(int(s)) if s < LARGEST_DECIMAL else None for s in (apart * apart).sum(axis=1)]
                ids = batch.column("vec_id").take(pa.array(rows)).cast(pa.int64())
                each = pa.array(np.repeat(np.arange(len(rows)), count))
                whitened = (apart / model.n).astype(float) @ model.axes
                yield pa.RecordBatch.from_arrays([
                    ids.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(squares, pa.decimal128(38, 0)).take(each), pa.array(whitened.ravel()),
                    pa.array(np.tile(model.explained, len(rows)))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])
    return run


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten embeddings(vec_id, embedding, ...): one row per usable row and component.

    Returns vec_id, component (from 1, by falling variance), n (distinct
    vectors fitted), deviation (sum over the dimensions of (n * x - sum)^2,
    exact; null from 10^38 on), whitened, explained (the component's share of
    the variance) and identity_error (largest departure of the whitened
    vectors' covariance from the identity).

    Rows whose vector is null, empty or holds a null, NaN or infinite entry
    are left out, as are vectors of another length than the commonest one.
    Equal vectors count once in the fit and keep their rows in the result, as
    do repeated ids. Directions without variance have no component: a table of
    equal vectors, or an empty one, gives no rows. Other columns are ignored.
    """
    model = fit(embeddings, components)
    schema = "vec_id long, component int, deviation decimal(38,0), whitened double, explained double"
    rows = embeddings.select("vec_id", "embedding")
    found = rows.mapInArrow(project(model), schema) if model else rows.limit(0).mapInArrow(lambda b: iter(()), schema)
    return found.select("vec_id", "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                        "whitened", "explained", F.lit(model.identity_error if model else 0.0).alias("identity_error"))
