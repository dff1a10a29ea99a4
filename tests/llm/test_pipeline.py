"""Every stage of the corpus pipeline on small invented documents, with null and repeated ids and texts."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(3, 8))) for _ in range(700)]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    good = text(120)
    return [(1, good), (2, good + " more"), (3, text(90)), (3, text(80)), (4, good), (4, good), (None, text(70)), (5, None), (6, ""),
            (7, "too short"), (8, text(60) + " write to a.b@c.example now")]


def frame(session, rows):
    return session.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], SCHEMA)


def found(out):
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_quality_rules(base_session, rows):
    out = corpus_pipeline.quality_rules(base_session, frame(base_session, rows), "")
    assert found(out) == sorted(((i, t) for i, t in rows if len((t or "").split()) >= 50), key=str) and out.columns[-1] == "n_chars"


def test_near_dedup(base_session, rows):
    rows = [r for r in rows if len((r[1] or "").split()) >= 50]
    out = corpus_pipeline.near_dedup(base_session, frame(base_session, [*rows, rows[2]]), "")
    assert found(out) == sorted([r for r in rows if r[0] not in (2, 4)], key=str)


def test_decontamination(base_session, rows, tmp_path):
    base_session.createDataFrame([(1, " ".join(rows[2][1].split()[20:40])), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.decontamination(base_session, frame(base_session, rows), str(tmp_path))
    assert found(out) == sorted([r for k, r in enumerate(rows) if k != 2], key=str)


def test_mask_and_encode(base_session, rows):
    docs = frame(base_session, rows)
    masked = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(base_session, docs, "").collect()}
    assert masked[8].text.endswith(" write to <email> now") and masked[8].n_chars == len(masked[8].text)
    assert corpus_pipeline.mask_personal_data(base_session, docs.drop("n_chars"), "").count() == len(rows)
    tokens = corpus_pipeline.encode_tokens(base_session, docs, "").collect()
    assert len(tokens) == len(rows) and all(r.n_tokens == len(r.ids) for r in tokens)
