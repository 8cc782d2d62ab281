"""Scoring, blending and ranking on small hand-made views, with repeat-view and null cases."""

import math

import pytest
from pyspark.sql import functions as F

from covisit.operators import history as H
from covisit.operators import ranking as R
from covisit.operators import similarity as S
from covisit.plans.history_jobs import process_views

from .conftest import as_set, views_df

# Made-up views for the tests.
SHARED_BY_ONE = [(30, "u1"), (40, "u1")]
ONE_OF_THREE = [(30, "u1"), (30, "u2"), (40, "u1"), (40, "u3")]


def scores(df):
    return {(r["doc_a"], r["doc_b"]): r["jaccard"] for r in df.collect()}


@pytest.mark.parametrize("distinct", [True, False])
def test_one_shared_reader_scores_one(spark, distinct):
    out = scores(S.similarity(views_df(spark, SHARED_BY_ONE), distinct=distinct))
    assert out == {(30, 40): 1.0}


@pytest.mark.parametrize("distinct", [True, False])
def test_one_of_three_readers_shared(spark, distinct):
    out = scores(S.similarity(views_df(spark, ONE_OF_THREE), distinct=distinct))
    assert out.keys() == {(30, 40)}
    assert out[(30, 40)] == pytest.approx(1 / 3, abs=1e-12)


def test_blend_with_history_given_in_relation_schema(spark):
    history = spark.createDataFrame([(30, 40, 0.8)],
                                    "documentA BIGINT, documentB BIGINT, jaccardIndex FLOAT")
    out = scores(process_views(views_df(spark, ONE_OF_THREE), history))
    # (0.8 as stored in single precision + 1/3) / 2
    assert out[(30, 40)] == pytest.approx((0.800000011920929 + 1 / 3) / 2, abs=1e-12)
    assert round(out[(30, 40)], 2) == 0.57


@pytest.mark.parametrize("views_30,views_40,coded", [(2, 1, 2.0), (2, 2, math.inf), (3, 3, -3.0)])
def test_repeat_views(spark, views_30, views_40, coded):
    rows = [(30, "u1")] * views_30 + [(40, "u1")] * views_40
    assert scores(S.similarity(views_df(spark, rows), distinct=False))[(30, 40)] == coded
    assert scores(S.similarity(views_df(spark, rows), distinct=True))[(30, 40)] == 1.0


def test_co_visit_across_two_batches(spark):
    rows = [(0, 30, "u1"), (1, 40, "u1")]
    v = views_df(spark, rows, with_batch=True)
    blended = H.fold_history(H.empty_history(spark), S.row_scores(v, by=["batch_id"]), "batch_id")
    assert blended.count() == 0
    assert scores(S.distinct_similarity(v)) == {(30, 40): 1.0}


def test_smoothing_and_carry_over(spark):
    batches = [SHARED_BY_ONE, ONE_OF_THREE, [(30, "u4"), (40, "u5")], ONE_OF_THREE]
    rows = [(b, d, u) for b, views in enumerate(batches) for d, u in views]
    v = views_df(spark, rows, with_batch=True)
    blended = H.fold_history(H.empty_history(spark), S.row_scores(v, by=["batch_id"]), "batch_id")
    assert scores(blended)[(30, 40)] == pytest.approx(0.5, abs=1e-12)
    assert scores(S.distinct_similarity(v))[(30, 40)] == pytest.approx(1 / 5, abs=1e-12)
    # After batch 1 and 2 the blend holds 2/3; the exact score 1/3 then 1/5.
    two = v.where(F.col("batch_id") <= 2)
    assert scores(H.fold_history(H.empty_history(spark), S.row_scores(two, by=["batch_id"]),
                                 "batch_id"))[(30, 40)] == pytest.approx(2 / 3)


RANKING_VIEWS = [(1, "u1"), (2, "u1"), (3, "u1"), (1, "u2"), (2, "u2"), (2, "u3"), (4, "u3"), (3, "u4")]


def test_ranking_and_ties(spark):
    s = S.distinct_similarity(views_df(spark, RANKING_VIEWS))
    got = scores(s)
    assert got == pytest.approx({(1, 2): 2 / 3, (1, 3): 1 / 3, (2, 4): 1 / 3, (2, 3): 1 / 4})
    top = [(r["rank"], r["doc_a"], r["doc_b"]) for r in R.top_pairs(s, 2).collect()]
    assert top == [(1, 1, 2), (2, 1, 3)]
    low = [(r["doc_a"], r["doc_b"]) for r in R.top_pairs(s, 2, ascending=True).orderBy("rank").collect()]
    assert low == [(2, 3), (1, 3)]
    nb = R.nearest_neighbours(s).where(F.col("document_id") == 2).orderBy("rank")
    assert [r["similar_id"] for r in nb.collect()] == [1, 4, 3]
    unknown = spark.createDataFrame([(99,)], "document_id BIGINT")
    assert R.nearest_neighbours(s, documents=unknown).count() == 0


def test_empty_and_disjoint_inputs_leave_history_unchanged(spark):
    history = spark.createDataFrame([(1, 2, 0.5)], "doc_a BIGINT, doc_b BIGINT, jaccard DOUBLE")
    for rows in ([], [(30, "u1")], [(30, "u1"), (40, "u2")]):
        out = process_views(views_df(spark, rows), history)
        assert as_set(out) == {(1, 2, 0.5)}


def test_null_rows(spark):
    rows = [(30, "u1"), (40, "u1"), (30, None), (None, "u1")]
    assert scores(S.similarity(views_df(spark, rows), distinct=False)) == {(30, 40): 0.5}
    assert scores(S.similarity(views_df(spark, rows), distinct=True)) == {(30, 40): 1.0}


def test_history_blend_keeps_null_and_infinite_scores(spark):
    history = spark.createDataFrame(
        [(1, 2, None), (1, 3, float("inf")), (5, 6, 0.25)], "doc_a BIGINT, doc_b BIGINT, jaccard FLOAT")
    batch = views_df(spark, [(1, "a"), (2, "a"), (1, "b"), (3, "b")])
    out = scores(H.blend_history(history, S.row_scores(batch)))
    # doc 1 has two rows, docs 2 and 3 one each: each pair scores 1 / (2 + 1 - 1) = 0.5
    assert out[(1, 2)] == 0.5
    assert out[(1, 3)] == math.inf
    assert out[(5, 6)] == 0.25


def test_validate_history_reports_first_problem(spark):
    history = spark.createDataFrame(
        [(2, 1, 0.5), (3, 4, 0.5), (3, 4, 0.6), (5, 6, None), (7, 8, float("nan")),
         (9, 10, 1.5), (11, 12, 0.0), (13, 14, 1.0)], "doc_a BIGINT, doc_b BIGINT, jaccard FLOAT")
    got = {(r["doc_a"], r["doc_b"], r["problem"]) for r in H.validate_history(history).collect()}
    assert got == {(2, 1, "not_ordered"), (3, 4, "repeated_pair"), (5, 6, "null_score"),
                   (7, 8, "out_of_range"), (9, 10, "out_of_range"), (11, 12, "out_of_range")}
