"""Estimated audiences and similarities stay within their error bounds of the exact values."""

import os
import random
import re
from collections import defaultdict

import pytest

from covisit.operators import sketches as K
from covisit.plans import approx_jobs, similarity_jobs, view_stats_jobs

from .conftest import views_df
from .model import exact_jaccard
from .test_plans import plan_text


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact(spark, folder):
    return {(r[0], r[1]): r[2] for r in similarity_jobs.distinct_similarity(spark, folder).collect()}


def test_audience_within_five_percent(spark, folder):
    est = {r[0]: r[1] for r in approx_jobs.approx_document_audience(spark, folder).collect()}
    true = {r["document_id"]: r["viewers"]
            for r in view_stats_jobs.document_audience(spark, folder).collect() if r["viewers"]}
    assert est.keys() == true.keys()
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in true.items())


def test_pair_estimates(spark, folder, exact):
    est = {(r[0], r[1]): r[2] for r in approx_jobs.approx_pair_similarity(spark, folder).collect()}
    assert all(v >= 0.3 and abs(v - exact[k]) <= 0.1 and exact[k] >= 0.2 for k, v in est.items())
    strong = [k for k, v in exact.items() if v >= 0.4]
    assert sum(k in est for k in strong) >= 0.99 * len(strong)


def test_top_pairs_and_neighbours(spark, folder, exact):
    s10 = sorted(exact.values(), reverse=True)[9]
    top = approx_jobs.approx_top_similar_pairs(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(exact[(r[1], r[2])] >= s10 - 0.1 and abs(exact[(r[1], r[2])] - r[3]) <= 0.1
               for r in top)
    lists = defaultdict(list)
    for (a, b), v in exact.items():
        lists[a].append(v)
        lists[b].append(v)
    rows = approx_jobs.approx_similar_documents(spark, folder).collect()
    for r in rows:
        scores = sorted(lists[r[0]], reverse=True)
        t = scores[min(9, len(scores) - 1)]
        e = exact[(min(r[0], r[1]), max(r[0], r[1]))]
        assert e >= t - 0.1 and abs(e - r[2]) <= 0.1
    assert len(rows) >= 0.9 * sum(min(10, len(v)) for v in lists.values())


def test_large_audiences_are_sampled_accurately(spark):
    # Made-up audiences larger than the sketch, with known overlaps.
    rng = random.Random(7)
    readers = [f"reader-{i}" for i in range(3000)]
    rows = [(1, u) for u in readers[:2000]] + [(2, u) for u in readers[1000:3000]]
    rows += [(3, u) for u in rng.sample(readers[:2000], 1500)]
    want = exact_jaccard(rows)
    got = {(r[0], r[1]): r[2] for r in K.approx_pair_scores(views_df(spark, rows), k=256).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.1 for k in want)


def test_no_sketch_is_shuffled_with_its_pairs(spark):
    # Made-up views; the joins are shuffled as they are for a large catalogue.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(K.approx_pair_scores(views_df(spark, [(1, "a"), (2, "a"), (2, "b")])))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"^\(\d+\) Exchange\nInput.*$", plan, re.MULTILINE)
    of_pairs = [line for line in moved if "doc_b#" in line and "doc_a#" in line]
    assert of_pairs
    assert not any(re.search(r"\b(sketch|s_a|s_b)#", line) for line in of_pairs)


def test_banding_finds_strong_pairs_and_skips_weak_ones(spark):
    # Made-up audiences: documents 1-4 share most readers, 10-40 share one reader each.
    rows = [(d, f"core-{i}") for d in (1, 2, 3, 4) for i in range(20)]
    rows += [(d, f"own-{d}-{i}") for d in (1, 2, 3, 4) for i in range(3)]
    rows += [(d, f"single-{d}-{i}") for d in range(10, 41) for i in range(30)]
    rows += [(d, "shared") for d in range(10, 41)]
    rows += [(1, "core-0"), (None, "core-1"), (2, None)]
    want = exact_jaccard([r for r in rows if r[0] is not None and r[1] is not None])
    got = {(r[0], r[1]): r[2] for r in K.approx_strong_pairs(views_df(spark, rows)).collect()}
    strong = {p for p, v in want.items() if v >= 0.4}
    assert strong == {(a, b) for a in (1, 2, 3, 4) for b in (1, 2, 3, 4) if a < b}
    assert strong <= got.keys()
    assert all(abs(got[p] - want[p]) <= 0.1 for p in got)
    # 465 weak pairs (score 1/61) share a reader; banding forms only a few of them.
    weak = [p for p in want if p[0] >= 10]
    assert len(weak) == 465
    assert sum(p in got for p in weak) < 0.1 * len(weak)


def test_weak_catalogue_top_list_falls_back_to_all_pairs(spark, tmp_path):
    # Made-up views where no pair scores above 1/4, so the banded list cannot be trusted.
    rows = [(d, f"r{d}-{i}") for d in range(1, 13) for i in range(3)]
    rows += [(d, f"link-{d}") for d in range(1, 13)] + [(d + 1, f"link-{d}") for d in range(1, 12)]
    folder = tmp_path / "weak"
    batches = [(0, d, u) for d, u in rows]
    views_df(spark, batches, with_batch=True).write.parquet(str(folder / "doc_views.parquet"))
    want = exact_jaccard(rows)
    s10 = sorted(want.values(), reverse=True)[9]
    top = approx_jobs.approx_top_similar_pairs(spark, str(folder)).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(want[(r[1], r[2])] >= s10 - 0.1 for r in top)


def test_ten_pairs_are_listed_even_if_none_is_related(spark, tmp_path):
    # Made-up views: twelve pairs of documents, each with one common reader among 201.
    rows = [(d, f"r{d}-{i}") for d in range(24) for i in range(100)] + [(d, f"both-{d // 2}") for d in range(24)]
    folder = tmp_path / "unrelated"
    views_df(spark, [(0, d, u) for d, u in rows], with_batch=True).write.parquet(str(folder / "doc_views.parquet"))
    top = approx_jobs.approx_top_similar_pairs(spark, str(folder)).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert {(r[1], r[2]) for r in top} < {(d, d + 1) for d in range(0, 24, 2)}
