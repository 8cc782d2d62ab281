"""Vector codes against a plain version on small made-up vectors."""

import numpy as np
import pytest

from covisit.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by computing every distance; ``vectors`` are sorted by id."""
    cut = [np.array_split(v, parts) for v in vectors]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]
    place = lambda book, x: min(range(len(book)), key=lambda e: (int(((x - book[e]) ** 2).sum()), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = {}
            for v in cut:
                owned.setdefault(place(book, v[p]), []).append(v[p])
            for e, members in owned.items():
                book[e] = np.array(members).sum(axis=0) // len(members)
    codes = [[place(books[p], v[p]) for p in range(parts)] for v in cut]
    errors = [sum(int(((v[p] - books[p][c]) ** 2).sum()) for p, c in enumerate(code)) for v, code in zip(cut, codes, strict=True)]
    return codes, errors, np.array(books)


@pytest.mark.parametrize("count", [3, 400])
def test_codes_equal_the_plain_version(spark, count):
    pick = np.random.default_rng(count)
    points = np.round(pick.normal(size=(count, 8)), 1)  # few different values, so many ties
    rows = [(3 * i, p.tolist(), i % 3 or None) for i, p in enumerate(points)]
    odd = [(1, None, 1), (2, [None] * 8, 1), (4, [float("nan")] + [0.0] * 7, 2), (5, [float("inf")] * 8, 2), (7, [], 1), (8, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows[::-1] + odd[:-2] + odd[-1:], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    whole = np.floor(4096 * points).astype(np.int64)
    codes, errors, books = plain(list(whole), 4, 16, 3)
    found = vector_codes.compress(vector_codes.whole_vectors(table).where("vec_id != 8"), parts=4, rounds=3)
    assert np.array_equal(found.codebooks, books)
    assert sorted((r.vec_id, list(r.codes), r.error) for r in found.rows.collect()) == [
        (3 * i, c, e) for i, (c, e) in enumerate(zip(codes, errors, strict=True))]


def test_report_adds_errors_by_label(spark, tmp_path):
    pick = np.random.default_rng(9)
    rows = [(i, pick.normal(size=16).tolist(), [None, 1, 2][i % 3], "x") for i in range(60)] + [(100, None, 1, "x")]
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, v STRING"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert len(found) == 60 and {len(r.code) for r in found} == {16} and len({r.codebooks_sha256 for r in found}) == 1
    for kind in range(3):
        own = [r for r in found if r.vec_id % 3 == kind]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    assert vector_codes.compress(vector_codes.whole_vectors(table)).rows.count() == 0
