"""Exact membership of listed keys by a cascade of Bloom filters, and page verdicts built on it.

The first filter holds the listed keys. Of the other keys that occur in the
corpus some pass it by mistake; the second filter holds those, the third the
listed keys that pass the second by mistake, and so on until no mistake is
left. For every key that took part in building, the number of filters it passes
in a row tells exactly whether it is listed, at a few bits a key and without
joining the pages with the list.

Keys are dealt by hash into cells of bounded size, each with a cascade of its
own, so a list of any length is built in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pulsekit.llm.blocks import mix
from pulsekit.session import cut_lineage

CELL_KEYS = 1 << 16
PASS_BYTES = 64 << 20
MOST_FILTERS = 200
CELL = "cell long, sizes array<int>, tests array<int>, bits binary"


def places(a: np.ndarray, b: np.ndarray, level: int, test: int, size) -> np.ndarray:
    """Where a key's bit stands in a filter of `size` bits, for one of the filter's tests."""
    return mix(a + mix(b + np.uint64((level << 8) + test + 1))) % size


def cascade(a: np.ndarray, b: np.ndarray, listed: np.ndarray) -> tuple[list[int], list[int], bytes]:
    """The filters for keys with the hashes (a, b): their sizes in bits, tests per key, and bits."""
    sizes, tests, bits = [], [], b""
    inside, outside = np.flatnonzero(listed), np.flatnonzero(~listed)
    while len(inside):
        if len(sizes) == MOST_FILTERS:
            raise ValueError("two keys have the same hashes; build the filter with another salt")
        n_tests = max(1, round(math.log2(max(1, len(outside) / len(inside)))))
        size = -(-int(n_tests * len(inside) / math.log(2) + 1) // 8) * 8
        held = np.zeros(size, np.uint8)
        passed = np.ones(len(outside), bool)
        for test in range(n_tests):
            held[places(a[inside], b[inside], len(sizes), test, np.uint64(size))] = 1
        for test in range(n_tests):
            passed &= held[places(a[outside], b[outside], len(sizes), test, np.uint64(size))] == 1
        inside, outside = outside[passed], inside
        sizes.append(size)
        tests.append(n_tests)
        bits += np.packbits(held).tobytes()
    return sizes, tests, bits


def build_cell(keys: pa.Table) -> pa.Table:
    """The cascade of one cell's keys."""
    a, b = (keys.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("a", "b"))
    sizes, tests, bits = cascade(a, b, keys.column("listed").to_numpy(zero_copy_only=False).astype(bool))
    return pa.table({"cell": keys.column("cell")[:1], "sizes": pa.array([sizes], pa.list_(pa.int32())),
                     "tests": pa.array([tests], pa.list_(pa.int32())), "bits": pa.array([bits], pa.binary())})


def hashes(key: str, salt: int) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a key."""
    return F.xxhash64(F.lit(salt), key), F.xxhash64(F.lit(salt + 1), key)


@dataclass
class Cells:
    """Cascades of some cells, laid out for looking up many keys at once."""

    first: int
    sizes: np.ndarray
    tests: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Cells:
        """Lay out rows(cell, sizes, tests, bits) of cells that follow each other; cells without keys have no row."""
        first, last = rows[0].cell, rows[-1].cell
        depth = max(1, *(len(r.sizes) for r in rows))
        sizes, tests, starts = (np.zeros((last - first + 1, depth), np.int64) for _ in range(3))
        at = 0
        for row in rows:
            for level, (size, n) in enumerate(zip(row.sizes, row.tests, strict=True)):
                place = row.cell - first, level
                sizes[place], tests[place], starts[place] = size, n, at
                at += size
        return cls(first, sizes, tests, starts, np.frombuffer(b"".join(r.bits for r in rows), np.uint8))

    def listed(self, cell: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether keys are listed: those that pass an odd number of filters in a row."""
        passed = np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        for level in range(self.sizes.shape[1]):
            live = live[self.sizes[cell[live] - self.first, level] > 0]
            at = cell[live] - self.first
            holds = np.ones(len(live), bool)
            for test in range(int(self.tests[at, level].max(initial=0))):
                place = self.starts[at, level] + places(
                    a[live], b[live], level, test, self.sizes[at, level].astype(np.uint64)).astype(np.int64)
                holds &= (self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1) | (test >= self.tests[at, level])
            live = live[holds]
            passed[live] += 1
        return passed % 2 == 1


@dataclass
class KeyFilter:
    """A built filter: the number of cells, the salt of the hashes, and the cells in runs of at most PASS_BYTES."""

    cells: int
    salt: int
    runs: list[list]

    def mark(self, rows: DataFrame, key: str, into: str) -> DataFrame:
        """Add the boolean column `into`: whether the row's key is listed. Every key must have taken part in building.

        Tasks hold one run of cells at a time; a filter of several runs reads the rows once for each.
        """
        if not self.runs:
            return rows.withColumn(into, F.lit(False))
        a, b = hashes(key, self.salt)
        hashed = rows.withColumns({"_a": a, "_b": b, "_cell": F.pmod(b, F.lit(self.cells))})
        schema = rows.withColumn(into, F.lit(True)).schema
        bounds = [run[0].cell for run in self.runs[1:]]
        parts = []
        for run, low, high in zip(self.runs, [0, *bounds], [*bounds, self.cells], strict=True):
            part = hashed if len(self.runs) == 1 else hashed.where(F.col("_cell").between(low, high - 1))
            parts.append(part.mapInArrow(marker(Cells.of(run), rows.columns, into), schema))
        return reduce(DataFrame.union, parts)


def marker(cells: Cells, names: list[str], into: str):
    """Look up the keys of every batch."""
    def run(batches):
        for batch in batches:
            a, b, cell = (batch.column(c).to_numpy() for c in ("_a", "_b", "_cell"))
            listed = pa.array(cells.listed(cell, a.view(np.uint64), b.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), listed], [*names, into])
    return run


def build(keys: DataFrame, salt: int = 0) -> KeyFilter:
    """Build the filter for keys(key, listed): all keys of the corpus, each once, and whether it is listed.

    A null `listed` counts as false; a null key is a key like any other. The
    driver holds the finished filter: about three bits for each key of the corpus
    at worst, far less where few are listed.
    """
    a, b = hashes("key", salt)
    hashed = cut_lineage(keys.select(a.alias("a"), b.alias("b"), F.coalesce("listed", F.lit(False)).alias("listed")))
    cells = max(1, -(-hashed.count() // CELL_KEYS))
    built = hashed.withColumn("cell", F.pmod("b", F.lit(cells))).groupBy("cell").applyInArrow(build_cell, CELL)
    runs, held = [], 0
    for row in built.orderBy("cell").toLocalIterator():
        if not runs or held + len(row.bits) > PASS_BYTES:
            runs.append([])
            held = 0
        runs[-1].append(row)
        held += len(row.bits)
    return KeyFilter(cells, salt, runs)


def host(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.translate(F.regexp_extract(after_scheme(url), r"\A[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path(url: str) -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def after_scheme(url: str) -> Column:
    """The url without its scheme; empty for null and for urls without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def fitting_rule(rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest of rules(verdict, host, path) that fits a row's host and path, as struct(rule, verdict), or null.

    A rule fits its host and all subdomains of it, where the path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1])):
        fits = ((F.col("host") == rule_host) | F.endswith("host", F.lit("." + rule_host))) & F.startswith(
            "path", F.lit(rule_path))
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Allow or block pages(page_id, url, ...) by rules(verdict, host, path) and by the hosts that the rules condemn.

    Returns per row: page_id, host, path, rule (the fitting one, null if none),
    verdict and host_listed. Pages without a fitting rule are blocked where
    rules block at least half of the host's pages, otherwise allowed; the listed hosts are
    looked up in a filter cascade over all hosts of the table. A null url, or
    one without ://, has an empty host and path. Repeated rows stay rows of
    their own. Other columns are ignored.
    """
    urls = pages.select("page_id", host("url").alias("host"), path("url").alias("path")).withColumn(
        "found", fitting_rule(rules))
    blocked = F.count_if(F.coalesce(F.col("found.verdict") == "block", F.lit(False)))
    hosts = urls.groupBy(F.col("host").alias("key")).agg((2 * blocked >= F.count("*")).alias("listed"))
    judged = build(hosts).mark(
        urls.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled")),
        "host", "host_listed")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("host_listed"), "block").otherwise("allow")).alias("verdict"), "host_listed")
