"""URL filter, conversation trie and whitening against brute-force versions, on small invented rows."""

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from pulsekit.llm import prefix_trie, url_filter, whitening

RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/"), ("block", "net", "/es/")]


def test_filter_is_exact_for_every_key(base_session, monkeypatch):
    monkeypatch.setattr(url_filter, "CELL_KEYS", 500)
    monkeypatch.setattr(url_filter, "PASS_BYTES", 300)  # several runs of cells
    keys = base_session.range(5000).selectExpr("cast(id as string) key", "id % 7 = 3 as listed", "id as doc_id").cache()
    found = url_filter.build(keys.select("key", "listed"))
    assert len(found.runs) > 1
    marked = found.mark(keys.union(keys), "key", "is_listed")
    assert marked.count() == 10_000 and marked.where("is_listed <> listed").isEmpty()


@pytest.mark.parametrize("listed", ["false", "true", "cast(null as boolean)"])
def test_filter_of_uniform_lists(base_session, listed):
    keys = base_session.range(50).selectExpr("nullif(cast(id as string), '7') key", f"{listed} as listed")
    found = url_filter.build(keys).mark(keys.select("key"), "key", "listed")
    assert found.count() == 50 and found.where(f"listed <> coalesce({listed}, false)").isEmpty()


def test_url_verdicts(base_session):
    # Made-up urls.
    cases = {
        "http://a.COM/x": ("a.com", "/x", "com/", "allow"),
        "http://shop.com/en/1?q=/es/": ("shop.com", "/en/1", "shop.com/en/", "block"),
        "http://www.shop.com/en/1#top": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        "http://m.www.shop.com/en/": ("m.www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "http://workshop.com/en/": ("workshop.com", "/en/", "com/", "allow"),
        "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
        "http://b.net/en/1": ("b.net", "/en/1", None, "block"),  # half of the host's pages are blocked
        "http://c.net/en/1": ("c.net", "/en/1", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://é.org?x://y/z": ("é.org", "", None, "allow"),
        "no scheme/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = base_session.createDataFrame(
        [(i, u, "x", True) for i, u in enumerate(cases)], "page_id long, url string, host string, verdict boolean")
    found = url_filter.url_verdicts(pages.union(pages.where("url is null")), RULES).collect()
    assert len(found) == len(cases) + 1
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == list(cases.values())[row.page_id]
    assert url_filter.url_verdicts(pages.limit(0), RULES).isEmpty()


def brute_trie(convs):
    """Nodes from whole turn sequences: conv_id, depth, parent, members, children, leaves, saved, digest."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                    sum(n[:-1] == node for n in below if n), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def invented_conversations():
    """Made-up chat turns: shared openings, one very long and one very common conversation, ties and nulls."""
    pick = random.Random(3)
    rows = []
    for c in range(60):
        for t in range(pick.randint(1, 6)):
            rows.append((c * 70_000 - 100, t, pick.choice(["user", None]), pick.choice(["a b", "a", "", None, "c\td é"])))
    rows += [(c, t, "user", "same words") for c in range(1, 30) for t in range(3)]
    rows += [(7_000, t, "user", str(t % 3)) for t in range(120)] + [(7_000, None, "user", "first")]
    rows += [(7_001, 0, "user", "b"), (7_001, 0, "user", "a"), (7_001, 0, "user", "a")]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_convs, span, room", [(4096, 4096, 200_000), (5, 7, 3)])
def test_conversation_trie(base_session, monkeypatch, shard_convs, span, room):
    monkeypatch.setattr(prefix_trie, "SPAN", span)
    rows = invented_conversations()
    convs = defaultdict(list)
    for c, t, role, text in rows:
        convs[c].append((-1 if t is None else t, role or "", text or ""))
    convs = {c: [turn[1:] for turn in sorted(turns)] for c, turns in convs.items()}
    convs[-5] = []
    table = base_session.createDataFrame(
        [(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    ids = base_session.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefix_trie.trie(prefix_trie.numbered(table), ids, shard_convs).collect()
    assert sorted(map(tuple, found), key=str) == brute_trie(convs)


def test_conversation_trie_of_nothing(base_session):
    empty = base_session.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(empty).isEmpty()


def test_queue_hands_out_spilled_totals_in_order():
    pick = random.Random(1)
    queue, items = prefix_trie.Queue(room=10), [((pick.randint(0, 50), 0, 0), k) for k in range(300)]
    for item in items:
        queue.push(item)
    early = list(queue.until((20, 0, 0)))
    assert early == sorted(i for i in items if i[0] <= (20, 0, 0)) and early + list(queue.until(None)) == sorted(items)


def test_products_of_any_integers():
    x = np.array([[5, -3, 1 << 61, 0], [5, 8, -(1 << 61), 1], [5, 0, 7, 0]] * 30)
    sums, crossed = whitening.products(x)
    exact = x.astype(object)
    assert sums.tolist() == exact.sum(axis=0).tolist() and crossed.tolist() == (exact.T @ exact).tolist()


def test_whitened(base_session):
    make = np.random.default_rng(2)
    mixed = (make.normal(size=(400, 5)) @ make.normal(size=(5, 5))).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(mixed)] + [(i, mixed[0]) for i in range(300)] + [
        (900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [1.0, float("nan"), 0.0, 0.0, 0.0]), (903, []), (904, [1.0, 2.0]),
        (905, [float("inf"), 0.0, 0.0, 0.0, 0.0])]
    table = base_session.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, x string")
    found = whitening.whitened(table.repartition(3), 4).collect()
    x = np.floor(64 * np.array(mixed)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    assert len(found) == 700 * 4 and {r.n for r in found} == {n}
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    got = defaultdict(list)
    for r in found:
        got[r.vec_id, r.component].append(r)
    for k in range(1, 5):
        expected = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        column = np.array([got[i, k][0].whitened for i in range(300, 400)])
        assert np.allclose(column, expected[300:]) or np.allclose(column, -expected[300:])
        assert got[300, k][0].explained == pytest.approx(values[-k] / values.sum())
        assert len(got[5, k]) == 2 and got[300, k][0].identity_error < 1e-9
    for i in range(300, 400):
        assert got[i, 1][0].deviation == sum((int(n) * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))


def test_whitening_without_variance(base_session):
    same = base_session.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whitening.whitened(same).isEmpty() and whitening.whitened(same.limit(0)).isEmpty()


def test_huge_entries_are_whitened(base_session):
    rows = base_session.createDataFrame([(1, [1e300, 0.5]), (2, [-1e300, 1.5]), (3, [0.0, 9.0])], "vec_id long, embedding array<double>")
    found = whitening.whitened(rows).collect()
    assert len(found) == 3 and all(np.isfinite(r.whitened) for r in found) and Fraction(found[0].deviation) > 1 << 63
