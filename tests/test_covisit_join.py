"""The co-visit self-join and its hot-reader grid split against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from covisit.operators.edges import reader_pair_volume
from covisit.operators import similarity as S
from covisit.operators.covisit import reader_pairs

from .conftest import views_df
from .model import exact_jaccard, row_jaccard


def sample_views(seed, n=400):
    # Made-up views for the test.
    rng = random.Random(seed)
    rows = [(rng.randint(1, 40), f"user_{rng.randint(1, 60)}") for _ in range(n)]
    # A crawler that reads every document, repeated views, odd names and nulls.
    rows += [(d, "crawler") for d in range(1, 41)]
    rows += [(3, "USER_1"), (3, "user_1 "), (3, "é"), (4, "é"), (4, "é")]
    rows += [(5, None), (None, "user_1"), (7, "user_2"), (7, "user_2")]
    return rows


@pytest.mark.parametrize("threshold", [None, 3, 20_000])
def test_exact_scores_match_model(spark, threshold):
    rows = sample_views(1)
    got = {(r["doc_a"], r["doc_b"]): r["jaccard"]
           for r in S.distinct_similarity(views_df(spark, rows), threshold).collect()}
    want = exact_jaccard(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


@pytest.mark.parametrize("threshold", [None, 2])
def test_row_scores_match_model(spark, threshold):
    rows = sample_views(2)
    got = {(r["doc_a"], r["doc_b"]): r["jaccard"]
           for r in S.row_scores(views_df(spark, rows), hot_threshold=threshold).collect()}
    want = row_jaccard(rows)
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] or abs(got[k] - want[k]) < 1e-12 for k in want)


def test_grid_split_emits_each_pair_once(spark):
    rows = [(d, "crawler") for d in range(200)] + [(1, "a"), (2, "a")]
    edges = views_df(spark, rows).distinct()
    split = reader_pairs(edges, relation="<", keep_user=True, hot_threshold=16)
    plain = reader_pairs(edges, relation="<", keep_user=True, hot_threshold=None)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    assert split.count() == 200 * 199 // 2 + 1


def test_scores_ignore_repeats_and_order(spark):
    rows = sample_views(3)
    shuffled = rows * 2
    random.Random(4).shuffle(shuffled)
    a = S.distinct_similarity(views_df(spark, rows)).collect()
    b = S.distinct_similarity(views_df(spark, shuffled)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(0 < r["jaccard"] <= 1 for r in a)


def test_grid_split_with_batch_key(spark):
    rows = [(b, d, u) for b in range(3) for (d, u) in sample_views(10 + b, n=150)]
    v = views_df(spark, rows, with_batch=True)
    split = S.row_scores(v, by=["batch_id"], hot_threshold=3).collect()
    plain = S.row_scores(v, by=["batch_id"], hot_threshold=None).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))
    assert len(split) > 0


def test_covisit_rows_of_a_reader_with_many_repeats(spark, tmp_path):
    from covisit.plans.row_count_jobs import canonical_pairs, covisit_join

    # One made-up reader: 60,000 views of a document, and 2 of another.
    rows = spark.range(60_002).selectExpr("0L AS batch_id", "if(id < 60000, 1L, 2L) AS document_id", "'bot' AS user_id")
    rows.write.parquet(str(tmp_path / "doc_views.parquet"))
    assert canonical_pairs(spark, str(tmp_path)).count() == 120_000
    assert covisit_join(spark, str(tmp_path)).limit(5).count() == 5


@pytest.mark.parametrize("name, rows", [("canonical_pairs", 300 * 100), ("covisit_join", 400 * 400)])
def test_covisit_rows_of_one_reader_come_from_several_tasks(spark, tmp_path, monkeypatch, name, rows):
    from covisit.plans import row_count_jobs

    monkeypatch.setattr(row_count_jobs, "BUSY_READER_VIEWS", 40, raising=False)
    monkeypatch.setattr(row_count_jobs, "VIEWS_PER_PART", 5, raising=False)
    # One made-up reader: 300 views of a document, and 100 of another.
    seen = spark.range(400).selectExpr("0L AS batch_id", "if(id < 300, 1L, 2L) AS document_id", "'bot' AS user_id")
    seen.write.parquet(str(tmp_path / "doc_views.parquet"))
    # Plan these few rows like many: no broadcast, and no merging of small tasks.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in large.items():
        spark.conf.set(key, value)
    try:
        found = getattr(row_count_jobs, name)(spark, str(tmp_path))
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key in large:
            spark.conf.unset(key)
    assert sum(per_task) == rows
    assert max(per_task) < rows / 2


def test_large_joins_get_more_tasks(spark, monkeypatch):
    from covisit.operators import covisit

    edges = views_df(spark, [(d, f"user_{u}") for u in range(50) for d in range(u, u + 10)])
    plain = reader_pairs(edges)
    monkeypatch.setattr(covisit, "PAIRS_PER_TASK", 100, raising=False)
    dealt = reader_pairs(edges)
    assert dealt.rdd.getNumPartitions() == 51
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, plain.collect()))


def test_hot_readers_and_their_share_of_pairs(spark):
    rows = [(d, "hot") for d in (1, 2, 3, 4, 4)] + [(1, "b"), (2, "b"), (None, "b"), (5, None)]
    found = reader_pair_volume(views_df(spark, rows), threshold=2).collect()
    assert [tuple(r) for r in found] == [("hot", 4, 6, 6 / 7)]


def test_pairs_of_a_crawler_are_dealt_out_evenly(spark):
    # One made-up reader of 3,000 documents, so 4.5 million pairs.
    edges = spark.range(3000).selectExpr("id AS document_id", "'crawler' AS user_id")
    found = reader_pairs(edges)
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 3000 * 2999 // 2
    assert max(per_task) <= 2_000_000


def test_pairs_of_a_large_join_are_counted_in_more_tasks(spark, monkeypatch):
    from covisit.operators import covisit, similarity

    edges = views_df(spark, [(d, f"user_{u}") for u in range(50) for d in range(u, u + 10)])
    plain = similarity.overlap_counts(edges).collect()
    monkeypatch.setattr(covisit, "PAIRS_PER_TASK", 100)
    dealt = similarity.overlap_counts(edges)
    # The documents' totals come to the pairs, which stay where they were counted.
    assert dealt.rdd.getNumPartitions() == 51
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, plain))
    monkeypatch.setattr(similarity, "MAX_BROADCAST_TOTALS", 0)
    assert sorted(map(tuple, similarity.overlap_counts(edges).collect())) == sorted(map(tuple, plain))
