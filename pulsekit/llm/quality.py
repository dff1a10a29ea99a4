"""Quality rules as a ledger of failure bits.

Every document is measured once; each rule that it fails sets one bit. Policies
are versioned masks over those bits, so a policy can be applied, changed or
compared without reading a text again. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

WHITE = r"[\x20\x09-\x0D]+"
SIGNS = r"[^#*$%&|<>]+"

# Each rule names a measured condition that marks a poor text; its place is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
# Published policies by version: the rules that reject a document.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "many_symbols", "odd_word_length", "repeated_lines"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def measured(documents: DataFrame) -> DataFrame:
    """Add the measurements of documents(doc_id, text).

    n_words; word_chars: characters in words; n_symbols: characters of
    # * $ % & | < >; n_lines: lines with a word; n_dup_lines: those equal to an
    earlier line; n_repeat_words: words inside windows of three words that occur
    at least twice in the text. Words, lines and windows are compared by 64-bit
    hashes. A null text has none of these.
    """
    text = F.coalesce("text", F.lit(""))
    # One step per select: no array is computed inside a function that runs per element.
    words = documents.select(
        "doc_id", F.length(F.regexp_replace(text, WHITE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SIGNS, "")).cast("long").alias("n_symbols"),
        F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                    lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(F.array_remove(F.split(text, WHITE), ""), lambda word: F.xxhash64(word)).alias("words"))
    pairs = words.select(
        "*", F.size("words").alias("n"),
        F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))").alias("pairs"))
    windows = pairs.withColumn("sorted", F.expr(
        "sort_array(transform(zip_with(slice(pairs, 1, greatest(n - 2, 0)), slice(words, 3, n),"
        " (a, b) -> xxhash64(a, b)), (h, i) -> struct(h, i)))"))
    again = windows.withColumn("again", F.expr(
        "flatten(filter(zip_with(sorted, slice(sorted, 2, n),"
        " (a, b) -> if(a.h = b.h, array(a.i, b.i), null)), x -> x is not null))"))
    return again.select(
        "doc_id", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("size(array_distinct(flatten(transform(again, i -> array(i, i + 1, i + 2)))))").cast("long")
        .alias("n_repeat_words"))


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements and `failures`, the bits of all rules that each document fails.

    One row per input row, repeated rows included; columns other than doc_id
    and text are ignored. An empty text fails few_words.
    """
    bits: list[Column] = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured(documents).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def verdicts(rows: DataFrame, version: int = 2) -> DataFrame:
    """Apply a policy to ledger rows: adds base_failed (policy 1) and kept."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[1]))) != 0
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0))


def passing(documents: DataFrame, version: int = 2) -> DataFrame:
    """The documents that a policy keeps, with all their columns; every row is judged alone, whatever its doc_id."""
    whole = documents.select(F.struct("*").alias("doc_id"), "text")
    # A filter on the row number stays above the measurements; pushed below them, it would repeat them all.
    judged = verdicts(ledger(whole), version).select("doc_id", "kept", F.monotonically_increasing_id().alias("row"))
    return judged.where("kept and row >= 0").select("doc_id.*")


def ablation(rows: DataFrame, version: int = 2) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only this rule rejects."""
    policy = mask(POLICIES[version])
    hit = F.col("failures").bitwiseAND(F.lit(policy))
    counts = rows.select(hit.alias("hit")).groupBy("hit").count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit"))
                                for r in POLICIES[version])))
    return counts.select("hit", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_this"))
