"""Recommendations, the evaluation of lists and the delivery audit against plain Python, on made-up views."""

import random
import re
from collections import Counter, defaultdict

import pytest

from covisit.operators import recommend as R
from covisit.operators import skew
from covisit.plans import delivery_jobs, recommendation_jobs
from covisit.schemas import VIEW_DELIVERIES, VIEW_REQUESTS

from .conftest import views_df
from .model import exact_jaccard
from .test_plans import plan_text


def made_up_views(seed, readers=60, documents=80):
    """Casual readers, a crawler that reads most documents and a document that nearly everybody reads."""
    pick = random.Random(seed)
    rows = [(d, f"r{u}") for u in range(readers) for d in pick.sample(range(documents), pick.randint(1, 6))]
    rows += [(d, "crawler") for d in range(0, documents - 15)] + [(0, f"r{u}") for u in range(readers - 5)]
    return rows + rows[:20] + [(500, "alone"), (None, "r1"), (3, None), (3, "R1"), (3, " r1")]


def neighbours(rows):
    lists = defaultdict(dict)
    for (a, b), score in exact_jaccard(rows).items():
        lists[a][b] = lists[b][a] = score
    return lists


@pytest.mark.parametrize("block,k,share", [(32, 10, 1000), (4, 10, 10), (4, 3, 1000)])
def test_recommendations_equal_a_full_search(spark, monkeypatch, block, k, share):
    monkeypatch.setattr(skew, "SHARE", share)
    rows = made_up_views(block + k)
    lists, read = neighbours(rows), defaultdict(set)
    for d, u in rows:
        if d is not None and u is not None:
            read[u].add(d)
    want = set()
    for user, own in read.items():
        best = {}
        for d in sorted(own, reverse=True):
            for c, score in lists[d].items():
                if c not in own and score >= best.get(c, (0, 0))[0]:
                    best[c] = (score, d)
        top = sorted(best, key=lambda c: (-best[c][0], c))[:k]
        want |= {(user, i + 1, c, *best[c]) for i, c in enumerate(top)}
    found = R.recommend(views_df(spark, rows), k, block).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert R.recommend(views_df(spark, [])).count() == 0


def test_candidates_of_ordinary_readers_are_not_shuffled(spark):
    plan = plan_text(R.recommend(views_df(spark, [(d, f"r{u}") for u in range(5) for d in range(u, u + 4)])))  # made-up views
    moved = re.findall(r"^\(\d+\) Exchange\nInput.*$", plan, re.MULTILINE)
    assert moved and not any("why#" in line or "max#" in line for line in moved)


def test_evaluation_equals_a_plain_version(spark):
    pick = random.Random(3)
    landed = [(pick.randint(0, 30), d, u) for d, u in made_up_views(8)]
    first = {}
    for b, d, u in landed:
        if d is not None and u is not None:
            first[(u, d)] = min(b, first.get((u, d), b))
    order = defaultdict(list)
    for (u, d), b in sorted(first.items(), key=lambda x: (x[1], x[0][1])):
        order[u].append(d)
    held = {u: ds[-1] for u, ds in order.items() if len(ds) > 1}
    lists = neighbours([(d, u) for u, d in first if held.get(u) != d])
    trials = defaultdict(list)
    for u, d in held.items():
        source = order[u][-2]
        top = sorted(lists[source], key=lambda c: (-lists[source][c], c))[:10]
        trials[source].append(1 / (top.index(d) + 1) if d in top else 0)
    found = recommendation_jobs.evaluate_lists(views_df(spark, landed, with_batch=True)).collect()
    assert {r[0]: (r[1], r[2], round(r[3], 9)) for r in found} == {
        d: (len(t), sum(x > 0 for x in t), round(sum(t) / len(t), 9)) for d, t in trials.items()}
    assert sum(r["hits"] for r in found) > 0


def test_every_delivery_problem_is_named_in_order(spark):
    # Made-up calls and records.
    calls = {1: (5, "ann"), 2: (5, "a;b"), 3: (5, ""), 4: (-7, "ann"), 5: (5, "bob"), 6: (5, "bob"), 7: (5, "eve"), 8: (5, "")}
    values = {1: ["5;ann"], 2: ["5;a;b", "5;a;b"], 4: [], 5: ["5;bob", "5;Bob"], 6: ["5;bob"] * 3, 7: [None], 8: [None], 99: ["x"], None: ["5;ann"]}
    requests = spark.createDataFrame([(i, None, "s", *c) for i, c in calls.items()], VIEW_REQUESTS)
    records = [(i, v) for i, vs in values.items() for v in vs]
    sent = spark.createDataFrame([("t", 0, n, None, None, i, "k", v) for n, (i, v) in enumerate(records)], VIEW_DELIVERIES)
    found = {tuple(r) for r in delivery_jobs.delivery_problems(requests, sent).collect()}
    assert found == {(2, "refused_but_sent", 2), (4, "lost", 0), (5, "altered", 2), (6, "repeated", 3), (7, "altered", 1), (8, "refused_but_sent", 1)}
    assert Counter(p for _, p, _ in found)["lost"] == 1
