"""Personal data in texts: exact patterns first, then a semi-Markov CRF for what they miss.

The patterns find e-mail addresses, IPv4 addresses, card numbers and phone
numbers written in their usual form. Around the remaining digits and at signs a
semi-Markov conditional random field scores whole candidate spans (their shape,
lengths, check digits and the word before) and chooses boundaries and kinds
jointly, with spans of at most MAX_TOKENS tokens. It learns from the pattern
matches of a bounded sample, half of them rewritten without the marks that the
patterns insist on (a plus sign, plain dots), so it also knows looser spellings.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pulsekit.llm.blocks import blocks

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

MAX_TOKENS = 14
CONTEXT = 40
SAMPLE_TEXTS = 300
EPOCHS = 4
RATE = 0.3
# Tokens of a region: runs of digits, runs of letters, a single other sign, white space.
TOKENS = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual forms, by kind as listed and then by start; a match that fails its check is dropped."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            out.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    out += [("ip", m.start(), m.end()) for m in IP.finditer(text)
            if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", m.start(), m.end()))
    out += [("phone", m.start(), m.end()) for m in PHONE.finditer(text)
            if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return out


def joined(spans: list[Span]) -> str:
    """kind:start:end, comma-joined."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def regions(text: str) -> list[tuple[int, list[str]]]:
    """Stretches of tokens around digits and at signs: (start of the stretch, tokens).

    Each digit and at sign stands with CONTEXT characters on both sides in one stretch, so no stretch cuts a number.
    """
    edges: list[list[int]] = []
    for m in re.finditer(r"[0-9@]+", text):
        start, stop = max(m.start() - CONTEXT, 0), min(m.end() + CONTEXT, len(text))
        if edges and start <= edges[-1][1]:
            edges[-1][1] = stop
        else:
            edges.append([start, stop])
    return [(start, TOKENS.findall(text, start, stop)) for start, stop in edges]


def numeric(token: str) -> bool:
    """Whether a token is a run of digits 0 to 9; raised and foreign digits are letters or signs here."""
    return "0" <= token[:1] <= "9"


def shape(token: str) -> str:
    """What a span sees of a token."""
    if numeric(token):
        return f"9{min(len(token), 6)}"
    return "a" if token.isalpha() else " " if token.isspace() else token


def features(tokens: list[str], i: int, j: int) -> list[str]:
    """Features of the whole span tokens[i:j]."""
    span = tokens[i:j]
    digits = "".join(filter(numeric, span))
    marks = "".join(sorted({shape(t) for t in span if not numeric(t)}))
    n = len(digits)
    groups = sum(map(numeric, span))
    octets = groups == 4 and all(int(t[-4:]) < 256 and len(t) < 4 for t in span if numeric(t))
    out = ["bias", f"first={shape(span[0])[0]}", f"last={shape(span[-1])[0]}", f"marks={marks}", f"digits={min(n, 20)}",
           f"groups={min(groups, 6)}", f"octets={octets}", f"size={'few' if n < 9 else 'phone' if n < 13 else 'long'}"]
    if 13 <= n <= 19:
        out.append(f"luhn={luhn(digits)}")
    before, after = tokens[i - 1:i] if i else [""], tokens[j:j + 1] or [""]
    out += [f"before={shape(before[0])[:1]}", f"after={shape(after[0])[:1]}"]
    return out


class SpanField:
    """A semi-Markov CRF over regions: segments are spans of a kind or single outside tokens."""

    def __init__(self, longest: int = MAX_TOKENS):
        self.weights: dict[tuple[str, str], float] = defaultdict(float)
        self.longest = longest

    def segments(self, tokens: list[str]):
        """For each end: (start, kind, score) of the spans that end there and hold a digit or at sign."""
        out = []
        for j in range(1, len(tokens) + 1):
            row = []
            for i in range(max(0, j - self.longest), j):
                if (tokens[i].isspace() or tokens[j - 1].isspace()
                        or not any(numeric(t) or t == "@" for t in tokens[i:j])):
                    continue
                names = features(tokens, i, j)
                row += [(i, kind, sum(self.weights.get((kind, f), 0.0) for f in names)) for kind in KINDS]
            out.append(row)
        return out

    def best(self, tokens: list[str]) -> list[tuple[str, int, int]]:
        """The most likely segmentation; an outside token scores 0."""
        scores, back = [0.0], [None]
        for j, row in enumerate(self.segments(tokens), 1):
            top, step = scores[j - 1], None
            for i, kind, score in row:
                if scores[i] + score > top:
                    top, step = scores[i] + score, (kind, i)
            scores.append(top)
            back.append(step)
        spans, j = [], len(tokens)
        while j:
            if back[j]:
                spans.append((back[j][0], back[j][1], j))
                j = back[j][1]
            else:
                j -= 1
        return spans[::-1]

    def learn(self, tokens: list[str], truth: set[tuple[str, int, int]], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segmentation."""
        rows, n = self.segments(tokens), len(tokens)
        forward, backward = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        for j, row in enumerate(rows, 1):
            forward[j] = log_sum([forward[j - 1], *(forward[i] + s for i, _, s in row)])
        for j in range(n, 0, -1):
            backward[j - 1] = np.logaddexp(backward[j - 1], backward[j])
            for i, _, s in rows[j - 1]:
                backward[i] = np.logaddexp(backward[i], backward[j] + s)
        for j, row in enumerate(rows, 1):
            for i, kind, s in row:
                error = ((kind, i, j) in truth) - math.exp(forward[i] + s + backward[j] - forward[n])
                if abs(error) > 1e-3:
                    for name in features(tokens, i, j):
                        self.weights[kind, name] += rate * error


def log_sum(values: list[float]) -> float:
    """log of the summed exponentials."""
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def examples(text: str) -> list[tuple[list[str], set[tuple[str, int, int]]]]:
    """Training regions of a text with the token spans its patterns give, and phones also without a plus sign."""
    out = []
    found = pattern_spans(text)
    for start, tokens in regions(text):
        edges, at = {start: 0}, start
        for k, token in enumerate(tokens, 1):
            at += len(token)
            edges[at] = k
        inside = [(kind, edges.get(a, -1), edges.get(b, -1)) for kind, a, b in found if a < at and b > start]
        if any(a < 0 or b < 0 or b - a > MAX_TOKENS for _, a, b in inside):
            continue  # cut by the edge of the region
        out.append((tokens, set(inside)))
        plus = sorted(a for kind, a, _ in inside if kind == "phone")
        if plus:
            out.append(([t for a, b in zip([-1, *plus], [*plus, len(tokens)]) for t in tokens[a + 1:b]],
                        {(k, i - bisect_left(plus, i), j - bisect_left(plus, j)) for k, i, j in inside}))
    return out


def train(texts: list[str], epochs: int = EPOCHS, rate: float = RATE) -> SpanField:
    """Fit a field on the pattern matches of some texts."""
    field, rows = SpanField(), [e for t in texts for e in examples(t)]
    # Equal situations count once: the order and number of copies do not matter.
    rows = list({(tuple(map(shape, t)), frozenset(s)): (t, s) for t, s in rows}.values())
    for epoch in range(epochs):
        for tokens, truth in rows:
            field.learn(tokens, truth, rate / (1 + epoch))
    return field


def added_spans(field: SpanField, text: str, base: list[Span]) -> list[Span]:
    """Spans the field finds where no pattern matched."""
    out, taken = [], bytearray(len(text))
    for _, a, b in base:
        taken[a:b] = b"\1" * (b - a)
    for start, tokens in regions(text):
        edges = np.cumsum([start, *map(len, tokens)]).tolist()
        if all(taken[p] for p, t in zip(edges, tokens) if numeric(t) or t == "@"):
            continue
        for kind, i, j in field.best(tokens):
            a, b = edges[i], edges[j]
            if 1 not in taken[a:b]:
                out.append((kind, a, b))
    return out


def all_spans(field: SpanField, text: str) -> tuple[list[Span], list[Span]]:
    """Pattern spans and all spans of a text, each by kind and start."""
    base = pattern_spans(text)
    rank = {kind: k for k, kind in enumerate(KINDS)}
    return base, sorted(base + added_spans(field, text, base), key=lambda s: (rank[s[0]], s[1]))


def fitted(documents: DataFrame, sample: int = SAMPLE_TEXTS) -> SpanField:
    """Train on at most `sample` different texts with an at or plus sign, those whose hashes are smallest.

    The hashes are chosen first, so only the sample's texts reach the driver.
    """
    marked = documents.where(F.col("text").contains("@") | F.col("text").contains("+")).select(
        F.xxhash64("text").alias("hash"), "text")
    chosen = [row["hash"] for row in marked.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    if not chosen:
        return train([])
    rows = marked.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    return train([row["text"] for row in rows.collect()])


def texts_with_spans(field: SpanField, column: pa.Array):
    """(text, pattern spans, all spans) per row; texts without a digit or at sign are passed over."""
    for block in blocks(column):
        marks = (block.data >= 0x30) & (block.data <= 0x39) | (block.data == 0x40)
        some = np.diff(np.concatenate([[0], np.cumsum(marks)])[block.offsets]) > 0
        ends = block.offsets.tolist()
        for k, found in enumerate(some.tolist()):
            if found:
                text = block.data[ends[k]:ends[k + 1]].tobytes().decode()
                yield (text, *all_spans(field, text))
            else:
                yield None, [], []


def personal_data(documents: DataFrame, field: SpanField | None = None) -> DataFrame:
    """Personal data in documents(doc_id, text).

    Returns doc_id, the number of pattern matches of each kind (n_email, n_ip,
    n_card, n_phone), base_sha256 over the pattern spans, spans (pattern spans
    and those the field adds) and n_added. Spans read kind:start:end in code
    points, end exclusive, by kind and start. A null text is empty and has none;
    repeated rows are searched each; other columns are ignored.
    """
    field = field or fitted(documents)

    def run(batches):
        for batch in batches:
            rows = [(base, spans) for _, base, spans in texts_with_spans(field, batch.column("text"))]
            counts = [Counter(kind for kind, _, _ in base) for base, _ in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS),
                pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in rows], pa.string()),
                pa.array([joined(spans) for _, spans in rows], pa.string()),
                pa.array([len(spans) - len(base) for base, spans in rows], pa.int64()),
            ], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {counts}, base_sha256 string, spans string, n_added long")


def masked(documents: DataFrame, field: SpanField | None = None) -> DataFrame:
    """The documents with every span in `text` replaced by its kind in angle brackets; other columns stay."""
    field = field or fitted(documents)

    def run(batches):
        for batch in batches:
            texts = []
            for row, (text, _, spans) in zip(batch.column("text"), texts_with_spans(field, batch.column("text"))):
                if spans:
                    out, at = [], 0
                    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
                        if b > at:
                            out += [text[at:a], f"<{kind}>"] if a >= at else []
                            at = b
                    texts.append("".join(out) + text[at:])
                else:
                    texts.append(row.as_py())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(run, documents.schema)
