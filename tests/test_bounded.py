"""The top list found by bounds equals the full ranking, with fewer pairs formed."""

import random

import pytest

from covisit.operators.bounded import bounded_top_pairs

from .conftest import views_df
from .model import exact_jaccard


def related_views(seed, share):
    """Made-up groups of documents with common readers, besides casual readers and a crawler."""
    pick = random.Random(seed)
    rows = [(d, "crawler") for d in range(200)]
    for d in range(200):
        rows += [(d, f"group{d // 4}-{i}") for i in range(12) if pick.random() < share]
        rows += [(d, f"casual{pick.randint(0, 400)}") for _ in range(pick.randint(0, 12))]
    return rows + rows[:30] + [(None, "x"), (5, None)]


@pytest.mark.parametrize("seed,share,k", [(1, 0.95, 10), (2, 0.6, 10), (3, 0.3, 10), (4, 0.9, 300), (5, 0.0, 10)])
def test_list_equals_the_full_ranking(spark, seed, share, k):
    rows = related_views(seed, share)
    scores = exact_jaccard(rows)
    top = sorted(scores, key=lambda p: (-scores[p], p))[:k]
    found = bounded_top_pairs(views_df(spark, rows), k, hot_threshold=50)
    assert [tuple(r) for r in found.pairs.orderBy("rank").collect()] == [(i + 1, *p, scores[p]) for i, p in enumerate(top)]
    if share > 0.5 and k == 10:
        assert found.formed < len(scores) / 10


def test_fewer_pairs_than_asked_for(spark):
    rows = [(1, "a"), (2, "a"), (3, "b")]
    assert [tuple(r) for r in bounded_top_pairs(views_df(spark, rows)).pairs.collect()] == [(1, 1, 2, 1.0)]
    assert bounded_top_pairs(views_df(spark, [])).pairs.count() == 0
