"""Corpus operators against brute-force versions, exact round trips and held-out likelihood, on small invented texts."""

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from pulsekit.llm import (article, bpe, decontaminate, lattice, near, personal, quality, repeats, revisits, token_files)
from pulsekit.llm.blocks import blocks
from pulsekit.llm.pieces import Lexicon
from pulsekit.llm.wavelet import WaveletMatrix

WORD = r"[^\x20\x09-\x0D]+"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words(text):
    return re.findall(WORD, text or "")


def shingles(text):
    w = words((text or "").translate(LOWER))
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: copies, edited copies, a shared passage, short, empty, null and very long ones."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 7))) for _ in range(900)]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    passage, base = text(40), text(300)
    rows = [text(pick.randint(1, 200)) for _ in range(60)] + [base] * 5
    for _ in range(40):
        w = base.split()
        for _ in range(pick.randint(1, 9)):
            w[pick.randrange(len(w))] = pick.choice(vocabulary)
        rows.append(" ".join(w))
    rows += [f"{text(80)}\n{passage}\t{text(50)}" for _ in range(12)]
    rows += [None, "", "  \n", "One", "one", "a b c d", "A b c\x0bd", text(30_000), "x " * 400, "x" * 20_000]
    return list(enumerate(rows))


@pytest.mark.parametrize("node_limit", [near.NODE_LIMIT, 8])
def test_near_duplicates(docs, corpus, monkeypatch, node_limit):
    monkeypatch.setattr(near, "NODE_LIMIT", node_limit)  # with small nodes, the edited copies branch
    sets = {i: shingles(t) for i, t in corpus}
    group = {i: i for i in sets}
    for i, x in sets.items():
        for j, y in sets.items():
            if i < j and x and y and 100 * len(x & y) >= 85 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: r for r in near.near_duplicates(docs(corpus)).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (r.component_id == i) for i, r in found.items())


def test_similar_sets_part_in_some_nodes_only(base_session):
    """Two sets that differ in both values by which one of their nodes branches still meet below others."""
    n = near.SKETCHED - near.TREES
    for apart in range(0, near.TREES * near.BRANCHES, near.BRANCHES):
        other = [int(apart <= k < apart + near.BRANCHES) for k in range(n)]
        rows = base_session.createDataFrame([(1, [7] * near.TREES, [0] * n), (2, [7] * near.TREES, other)],
                                            "doc_id long, roots array<int>, paths array<short>").coalesce(1)
        parents = near.branched(rows, 0).withColumnRenamed("node", "parent")
        nodes = Counter(r.node for r in near.branched(parents.join(rows, "doc_id"), 1).collect())
        assert sum(k == 2 for k in nodes.values()) == (near.TREES - 1) * near.BRANCHES


def test_edited_copies_are_compared_in_proportion_to_their_number(docs, monkeypatch):
    """Copies of one text, most of them too much edited to be linked with it or each other."""
    pick = random.Random(9)
    base = [f"w{k}" for k in range(150)]
    rows = [" ".join(base)]
    for i in range(600):
        w = base.copy()
        for place in pick.sample(range(len(w)), i % 12):
            w[place] = f"x{pick.randrange(10**6)}"
        rows.append(" ".join(w))
    compared = []
    with_sets = near.with_sets
    monkeypatch.setattr(near, "with_sets", lambda pairs, sets: compared.append(pairs.count()) or with_sets(pairs, sets))
    assert near.near_duplicates(docs(list(enumerate(rows)))).where("component_id = 0").count() > 100
    assert sum(compared) < 4 * len(rows)


def test_near_duplicates_of_nothing(docs):
    assert near.near_duplicates(docs([])).count() == 0


def test_repeated_passages(docs, corpus):
    first = {}
    for i, t in corpus:
        w = words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = {r.doc_id: r for r in repeats.without_repeats(docs(corpus)).collect()}
    for i, t in corpus:
        w, gone = words(t), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone |= set(range(k, k + 13))
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_token_ids_and_round_trip(docs, corpus):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks={
        t: i for i, t in enumerate(bpe.load_ranks(path))}, special_tokens={})
    pick = random.Random(2)
    parts = ["it's", "'ll", "'", "''re", "  ", "\n", "　", "12", "é", "==", "aaaa", "日本", "😀", "x", " the", "<|endoftext|>"]
    odd = [(1000 + k, "".join(pick.choice(parts) for _ in range(pick.randint(0, 40)))) for k in range(400)]
    frame = docs(corpus + odd)
    encoded = bpe.encode(frame)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in corpus + odd}
    assert {r.doc_id: r.text for r in bpe.decode(encoded).collect()} == {i: t or "" for i, t in corpus + odd}


def test_token_shards(base_session, docs, corpus, tmp_path):
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tool.encode_special_tokens = True
    token_files.write(docs(corpus[::-1]), str(tmp_path / "shards"), shard_tokens=5000)
    found = {r.doc_id: r for r in token_files.read_digests(base_session, str(tmp_path / "shards")).collect()}
    start = 0
    for i, t in corpus:
        ids = [*tool.encode(t or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_pieces_are_encoded_once_and_whole():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    ids, sizes = token_files.piece_encoder(model)([b" the", b"\n\na"])
    assert (ids.tolist(), sizes.tolist()) == ([262, 628, 64], [1, 2])  # not split anew into two line ends

    assert token_files.shared_lexicon(model) is token_files.shared_lexicon(model)
    asked = []

    def lengths(pieces):
        asked.extend(pieces)
        return np.array([len(p) for p in pieces], np.int32), np.ones(len(pieces), np.int64)

    pick = random.Random(3)
    texts = [" ".join("x" * pick.randint(1, 60) for _ in range(30)) for _ in range(20)]
    for limit in (1000, 50):
        asked.clear()
        lexicon = Lexicon(lengths, limit)
        for text in texts:
            ids, firsts = lexicon.tokens(next(blocks(pa.array([text]))))
            first, *rest = text.split(" ")
            assert ids.tolist() == [len(first), *(len(w) + 1 for w in rest)] and firsts.tolist() == [0, 30]
        assert (len(asked) == len(set(asked))) == (limit == 1000)


def test_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 300, 5000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 9).to_bytes(), len(values), 9)
    at = np.array([0, 63, 64, 4999])
    assert (matrix.values() == values).all() and (matrix.access(at) == values[at]).all()
    assert (matrix.locate(int(values[7])) == np.flatnonzero(values == values[7])).all()
    assert matrix.rank(values[at], at).tolist() == [np.count_nonzero(values[:p] == values[p]) for p in at]


def test_text_scores(docs, corpus, tmp_path, monkeypatch):
    models, scores = [], lattice.word_scores
    monkeypatch.setattr(lattice, "word_scores", lambda model: models.append(model) or scores(model))
    found = {r.doc_id: r for r in lattice.text_scores(docs(corpus), folder=str(tmp_path)).collect()}
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t in corpus}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base)
        letters = [w.encode() for w in ws[:-1]]  # known words, too, are scored by their pieces alone
        sizes = np.array([len(w) for w in letters], np.int64)
        score = models[0].words(np.frombuffer(b"".join(letters), np.uint8), np.cumsum(sizes) - sizes, sizes).sum()
        assert r.score == pytest.approx(score + models[0].end)


def test_lattice_sums_all_segmentations():
    model = lattice.PieceModel([b" a", b" ab", b"b", b"bc", b"c", b" "], np.array([5, 4, 3, 2, 1, 6]), 2)
    logs = dict(zip(model.keys.tolist(), model.logs.tolist(), strict=True))
    def p(piece):
        codes = lattice._BYTE_CODES[np.frombuffer(piece, np.uint8)]
        return 10 ** logs[int(lattice.span_hashes(codes, np.array([0]), np.array([len(piece)]))[0])]
    def total(word):
        return 1.0 if not word else sum(
            p(word[:k]) * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in
            {b" a", b" ab", b"b", b"bc", b"c", b" ", b"a"})
    score = model.words(np.frombuffer(b"abc", np.uint8), np.array([0]), np.array([3]))[0]
    assert 10 ** score == pytest.approx(total(b" abc"))
    def cuts(word):
        return [()] if not word else [(word[:k], *rest) for k in range(1, len(word) + 1) if word[:k] in model.pieces
                                      for rest in cuts(word[k:])]
    uses = Counter()
    for cut in cuts(b" abc"):
        for piece in cut:
            uses[piece] += 3 * np.prod([p(x) for x in cut]) / total(b" abc")
    found = model.uses(np.frombuffer(b"abc", np.uint8), np.array([0]), np.array([3]), np.array([3]))
    assert {x: n for x, n in zip(model.pieces, found.tolist(), strict=True) if n} == pytest.approx(dict(uses))


def test_quality_ledger(docs, corpus):
    rows = corpus + [(500, "one two\n\none two\n three # | &"), (501, "a b c a b c a b c")]
    found = {r.doc_id: r for r in quality.verdicts(quality.ledger(docs(rows))).collect()}
    for i, t in rows:
        w, lines = words(t), [x for x in (t or "").split("\n") if re.search(WORD, x)]
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {p for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for p in range(k, k + 3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and not (r.base_failed and r.kept)
    total = quality.ablation(quality.ledger(docs(rows)), 1).collect()
    assert all(r.only_this <= r.failing for r in total)


def test_benchmark_items(base_session, docs, corpus):
    items = [(1, " ".join(words(corpus[110][1])[70:110])), (2, "nothing of this stands in any text at all"), (3, None),
             (4, corpus[3][1].upper() if corpus[3][1].isascii() else corpus[3][1]), (5, "One")]
    found = decontaminate.contained_items(docs(corpus), base_session.createDataFrame(items, "item_id long, text string"))
    sets = {i: shingles(t) for i, t in corpus}
    want = {(i, k) for k, t in items for i, s in sets.items()
            if shingles(t) and 100 * len(shingles(t) & s) >= 80 * len(shingles(t))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_personal_data(docs):
    # Invented addresses and numbers.
    texts = ["mail a.b@c.example.org or x@y", "é 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111.", "4111111111111112",
             "call +1 (988) 555-2485 now", None, "", "1" * 30_000, "@" * 50]
    found = {r.doc_id: r for r in personal.personal_data(docs(list(enumerate(texts)))).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in (found[i] for i in range(9))] == [
        (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 1)] + [(0, 0, 0, 0)] * 4
    assert found[0].base_sha256 == hashlib.sha256(b"email:5:22").hexdigest()
    field = personal.SpanField()
    assert [r.text for r in personal.masked(docs([(1, texts[0]), (2, None)]), field).collect()] == ["mail <email> or x@y", None]


def test_numbers_near_others_are_seen_whole():
    # Invented numbers.
    for gap in range(100):
        text = f"Order 12 {'is closed; please ring our desk on ' * 3}"[:9 + gap].rstrip() + " 555 867 5309 or 555 867 5310"
        assert sum("555 867 5309" in "".join(tokens) for _, tokens in personal.regions(text)) == 1


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="side-bar sidebar">More</div>
    <article><h1>A &amp; B</h1><p>First,  one<br>two<p>Second <script>x("</p>")</script><div class="comments"><p>Nice!</p></div>
    </article><footer>&copy;</footer></body></html>"""
    assert article.main_text(page) == "A & B\n\nFirst, one two\n\nSecond"
    plain = "<body><ul><li><a href=1>Menu, one</a></ul><div id=main><p>Some words, here.</p><p>More, words.</p></div></body>"
    assert article.main_text(plain) == "Some words, here.\n\nMore, words."
    assert article.main_text(None) == article.main_text("") == article.main_text("<p>") == ""


@pytest.mark.parametrize("start, end", [
    ('<body class="home right-sidebar">', "</body>"), ('<div class="content no-sidebar">', "</div>"),
    ('<main class="banner">', "</main>"), ('<article class="share">', "</article>")])
def test_main_text_within_elements_named_for_their_layout(start, end):
    text = "The river rose in the night, and by noon, after more rain, the lower road was closed."
    page = (f'{start}<div class="main-menu"><p>Start, news, contact</p></div><p>{text}</p><p>{text}</p>'
            f'<div class="sidebar"><p>Most read, this week</p></div>{end}<div class="site-footer"><p>All rights kept</p></div>')
    assert article.main_text(page) == f"{text}\n\n{text}"


def test_revisits(base_session):
    at = lambda h: datetime(2026, 1, 1, h)
    rows = [(1, "http://www.A.org:80/x#f", at(1), 200, {"ETag": '"1"', "Date": "d1", "Content-Type": "t"}, "one"),
            (2, "https://a.org/x", at(3), 200, {"ETag": '"2"'}, "two"),
            (3, "a.org/x", at(2), 304, {"etag": 'W/"1"', "date": "d2", "Content-Type": "no"}, None),
            (4, "https://a.org/x", at(4), 304, {"ETag": '"1"'}, None), (5, "https://b.org", at(4), 304, None, None),
            (6, None, None, 304, {}, None), (7, "https://a.org/x", at(1), 304, {"ETag": '"1"'}, None)]
    frame = base_session.createDataFrame(
        rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(frame).collect()}
    assert {i: (r.source_id, r.match, r.body) for i, r in found.items()} == {
        3: (1, "validated", "one"), 4: (2, "mismatch", None), 5: (None, "missing", None), 6: (None, "missing", None),
        7: (None, "missing", None)}
    assert found[3].headers == {"etag": 'W/"1"', "date": "d2", "content-type": "t"}


def test_long_words_are_scored_alike(monkeypatch):
    model = lattice.PieceModel([b" a", b" ab", b"b", b"bc", b"c", b" "], np.array([5, 4, 3, 2, 1, 6]), 2)
    pick = random.Random(4)
    found = ["".join(pick.choice("abcé") for _ in range(n)).encode() for n in (1, 5, 40, 300)]
    sizes = np.array(list(map(len, found)))
    rest = np.frombuffer(b"".join(found), np.uint8), np.cumsum(sizes) - sizes, sizes
    monkeypatch.setattr(lattice, "LONG_WORD", 1 << 30)
    scores, uses = model.words(*rest), model.uses(*rest, np.array([3, 1, 2, 5]))
    monkeypatch.setattr(lattice, "LONG_WORD", 1)
    assert np.allclose(model.words(*rest), scores) and np.allclose(model.uses(*rest, np.array([3, 1, 2, 5])), uses)


def test_foreign_and_raised_digits(docs):
    # Invented texts with digits that int() does not read, or that no pattern counts as digits.
    texts = ["about 3 × 10⁵ to 4 people, a@b.example", "٣٣٣ ٤٤٤ ٥٥٥٥ and 5 ² ³ @", "+1 988 555 2485 ⁵"]
    found = personal.personal_data(docs(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_phone) for r in found] == [(1, 0), (0, 0), (0, 1)]


def test_articles_keep_short_sections_images_and_word_breaks():
    long = "Many words stand here, and more, so that this part scores well. " * 5
    page = f"<body><div><section><p>{long}</p></section><section><p>A short end.</p></section></div></body>"
    assert article.main_text(page) == f"{long.strip()}\n\nA short end."
    assert article.main_text("<p>super<wbr>cali <img src=x>fragilistic, words") == "supercali fragilistic, words"
    deep = "<div>" * 20_000 + f"<p>{long}</p>"
    assert article.main_text(deep) == long.strip()


def test_header_names_in_two_spellings(base_session):
    # Made-up archive records.
    rows = [(1, "http://a.example/", datetime(2026, 1, 1), 200, {"ETag": '"x"', "etag": '"y"', "Vary": "a", "vary": "b"}, "body"),
            (2, "http://a.example/", datetime(2026, 1, 2), 304, {"Age": "1", "age": "2"}, None)]
    frame = base_session.createDataFrame(
        rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string")
    found = revisits.resolve_revisits(frame).collect()
    assert len(found) == 1 and found[0].match == "mismatch" and found[0].headers == {"Age": "1", "age": "2"}
    merged = frame.where("status = 200").select(revisits.merged_headers(frame.headers, frame.headers).alias("h")).first().h
    assert merged["vary"] == "a, b" and len(merged) == 2


def test_workers_keep_little_memory():
    """A process that took large batches apart holds little more than before: its next task may need the room."""
    program = """
import re
import pyarrow as pa
from pulsekit.llm import decontaminate, near
from pulsekit.llm.blocks import blocks, shingle_sets

def held():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

def texts():
    lines = [" ".join(str((i * 7919 + k * k) % 99991) for k in range(400)) for i in range(3000)]
    yield pa.RecordBatch.from_pydict({"doc_id": range(len(lines)), "text": lines})

sum(map(len, texts()))
before = held()
items = decontaminate.Items([1], shingle_sets(next(blocks(pa.array(["a b c d e f g h i j k l m n"])))))
for step in (near.signatures, near.full_sets, decontaminate.keep_clean(items, 80)):
    sum(map(len, step(texts())))
print(held() - before)
"""
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert float(done.stdout) < 60
