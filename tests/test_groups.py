"""Groups of related documents against a plain union of closest neighbours, on made-up views."""

import random
from collections import Counter

import pytest

from covisit.operators.groups import related_groups
from covisit.operators.similarity import distinct_similarity

from .conftest import views_df
from .model import exact_jaccard


@pytest.mark.parametrize("rows", [
    [(d, f"r{i}") for i, d in enumerate(random.Random(1).choices(range(80), k=500)) for i in (i % 150,)],
    # A chain in which each document is a little closer to the next one than to the one before.
    [(d, f"{min(d, e)}-{i}") for d in range(20) for e in (d - 1, d + 1) if 0 <= e < 20 for i in range(3 + min(d, e))],
    [(d, "all") for d in range(9)] + [(50, "alone")],
    [],
])
def test_groups_equal_connected_neighbours(spark, rows):
    scores = exact_jaccard(rows)
    near = {}
    for (a, b), s in scores.items():
        for d, e in ((a, b), (b, a)):
            near[d] = min(near.get(d, (0, 0)), (-s, e))
    group = {d: d for d in near}
    for _ in near:
        for d, (_, e) in near.items():
            group[d] = group[e] = min(group[d], group[e])
    size = Counter(group.values())
    found = related_groups(distinct_similarity(views_df(spark, rows))).collect()
    assert sorted(tuple(r) for r in found) == sorted((d, group[d], size[group[d]], near[d][1]) for d in near)
