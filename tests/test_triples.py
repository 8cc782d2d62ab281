"""What readers of two documents also read against plain sets, on made-up views."""

import random
from itertools import combinations

import pytest

from covisit.operators.triples import also_read

from .conftest import views_df


@pytest.mark.parametrize("hot_threshold", [5000, 4])
def test_triples_equal_plain_sets(spark, hot_threshold):
    pick = random.Random(3)
    rows = [(pick.randint(1, 9), f"r{pick.randint(0, 14)}") for _ in range(90)]
    rows += [(d, "crawler") for d in range(1, 12)] + [(None, "r1"), (3, None), (3, " r1"), (3, "R1")] + rows[:20]
    readers = {}
    for d, u in rows:
        if d is not None and u is not None:
            readers.setdefault(d, set()).add(u)
    everyone = set().union(*readers.values())
    want = {}
    for c in readers:
        for a, b in combinations(sorted(set(readers) - {c}), 2):
            both = readers[a] & readers[b]
            if len(both & readers[c]) >= 3:
                share = len(both & readers[c]) / len(both)
                want[a, b, c] = (len(both & readers[c]), share, share / (len(readers[c]) / len(everyone)))
    found = also_read(views_df(spark, rows), min_readers=3, hot_threshold=hot_threshold).collect()
    assert len(found) == len(want) > 50
    assert {tuple(r)[:3]: pytest.approx(tuple(r)[3:]) for r in found} == want


def test_no_views(spark):
    assert also_read(views_df(spark, [])).count() == 0
