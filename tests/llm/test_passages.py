"""Passages that an earlier document has, against a plain version, on made-up texts."""

import random

import numpy as np
import pytest

from covisit.llm import passages
from covisit.operators import skew

SCHEMA = "doc_id BIGINT, version INT, text STRING, anchors STRING, n_removed INT"


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdef") for _ in range(pick.randint(1, 4))) for _ in range(n)]


def plain(rows, window):
    """What is left of each text, by comparing all windows of all documents."""
    first = {}
    for doc_id, text in rows:
        own = (text or "").encode().split()
        for at in range(len(own) - window + 1):
            key = tuple(own[at:at + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        own = (text or "").encode().split()
        gone = set()
        for at in range(len(own) - window + 1):
            if doc_id is not None and first[tuple(own[at:at + window])] < doc_id:
                gone |= set(range(at, at + window))
        yield doc_id, len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone)


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_have_a_common_shift_for_all_places(period):
    cover = passages.COVERS[period]
    for i in range(period):
        for j in range(period):
            assert any((i + k) % period in cover and (j + k) % period in cover for k in range(period))


def test_run_hashes_follow_their_definition():
    values = np.random.default_rng(1).integers(0, 2**63, 90).astype(np.uint64)
    for length in (1, 2, 7, 20, 50, 90):
        want = [sum(int(v) * pow(5, i, 2**64) for i, v in enumerate(values[at:at + length])) % 2**64 for at in range(91 - length)]
        assert passages.run_hashes(values, length, 5).tolist() == want


@pytest.mark.parametrize("window", [8, 50])
@pytest.mark.parametrize("share", [1000, 20])
def test_removed_words_equal_the_plain_version(spark, monkeypatch, window, share):
    monkeypatch.setattr(skew, "SHARE", share)
    pick = random.Random(window)
    common = [words(100 + i, window + extra) for i, extra in enumerate((0, 1, 3, 40, -1))]
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, " ".join(common[0])), (40, "a " * 300), (41, "a b " + "a " * (window + 1))]
    for doc_id in range(50, 90):
        text = words(doc_id, pick.randint(0, 60))
        for part in pick.sample(common, 2):
            text += part + words(doc_id + 500, pick.randint(0, 9))
        rows.append((doc_id, pick.choice([" ", "\n", " \t "]).join(text)))
    rows += [(90 + i, rows[-1][1]) for i in range(5)] + [rows[-1], (7, "  ".join(common[3] + words(7, 3000) + common[3]))]
    docs = spark.createDataFrame([(i, 0, t, "x", 1) for i, t in rows], SCHEMA)
    found = {(r.doc_id, r.n_removed, bytes(r.kept)) for r in passages.remove_passages(docs, window).collect()}
    want = {r for r in plain(rows, window) if r[1]}
    assert len(want) > 30
    assert found == want


def test_texts_with_the_same_id_are_cut_apart(spark):
    long, other = " ".join(words(1, 70)), " ".join(words(2, 80))
    rows = [(1, 0, long), (2, 0, "so " + long), (2, 1, other + " " + long), (2, 2, other)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, version INT, text STRING")
    found = {(r.doc_id, r.version, r.n_removed, bytes(r.kept).decode()) for r in passages.remove_passages(docs).collect()}
    assert found == {(2, 0, 70, "so"), (2, 1, 70, other)}
    assert passages.remove_passages(docs.limit(0)).count() == 0


def test_report_covers_every_document(spark, tmp_path):
    import hashlib
    rows = [(1, " ".join(words(1, 60))), (2, "\n ".join(words(1, 60))), (3, None), (4, " x y \x0b z "), (4, " x y \x0b z ")]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = sorted(tuple(r) for r in passages.passage_report(spark, str(tmp_path)).collect())
    assert found == [(1, 60, 0, digest(rows[0][1])), (2, 60, 60, digest("")), (3, 0, 0, digest("")),
                     (4, 2, 0, digest("x y z")), (4, 2, 0, digest("x y z"))]
