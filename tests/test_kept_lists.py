"""Lists kept current over late, repeated and expiring views: any split and any stop gives the same."""

import datetime as dt
import random
from collections import Counter

import pytest
from covisit.sources.snapshots import state_root
from covisit.streaming.recent import RecentLists

from .conftest import views_df
from .model import exact_jaccard

BASE = dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc)


def record(offset, minutes, value):
    """A made-up topic record; ``offset`` also gives its arrival."""
    return ("view_doc", 0, offset, BASE + dt.timedelta(hours=offset), BASE + dt.timedelta(minutes=minutes), None, "k", value)


def next_lists(rows):
    views = {}
    for r in rows:
        doc, _, reader = (r[7] or "").partition(";")
        if doc.isdigit() and reader:
            views.setdefault(reader, set()).add((r[4], int(doc)))
    steps = {(a, b, reader) for reader, seen in views.items() for (s, a), (t, b) in zip(sorted(seen), sorted(seen)[1:])
             if a != b and t - s <= dt.timedelta(minutes=30)}
    readers = Counter((a, b) for a, b, _ in steps)
    want = set()
    for doc in {a for a, _ in readers}:
        best = sorted((-n, b) for (a, b), n in readers.items() if a == doc)[:3]
        want |= {(doc, i + 1, b, -n) for i, (n, b) in enumerate(best)}
    return want


def test_applying_all_messages_gives_the_lists_of_the_day(spark):
    pick = random.Random(3)
    rows = [(pick.randint(0, 79), pick.randint(1, 14), f"r{pick.randint(0, 12)}") for _ in range(160)]
    rows = [r for r in rows if r[0] // 10 not in (2, 5)] + [(51, None, "r1")]  # day 2 is absent, day 5 has no valid view
    landed, root = views_df(spark, rows, with_batch=True), state_root(spark, "test-recent")
    RecentLists(spark, root, k=4, per_day=10).publish(landed.where("batch_id < 40"))
    first = RecentLists(spark, root).messages().collect()
    job = RecentLists(spark, root, k=4, per_day=10)
    job.publish(landed)
    job.publish(landed)  # nothing is new
    messages = job.messages().collect()
    assert set(first) == {m for m in messages if m.day < 4}
    store = {}
    for day in range(8):
        changes = [m for m in messages if m.day == day]
        assert len({m.key for m in changes}) == len(changes)
        assert all(store.get(m.key) != m.value for m in changes)
        store |= {m.key: m.value for m in changes}
        if day == 2:
            assert not changes
            continue
        scores = exact_jaccard([(d, u) for b, d, u in rows if day - 2 <= b // 10 <= day])
        want = {}
        for doc in {d for pair in scores for d in pair}:
            near = sorted((-s, a + b - doc) for (a, b), s in scores.items() if doc in (a, b))[:4]
            want[str(doc)] = ";".join(str(d) for _, d in near)
        assert {k: v for k, v in store.items() if v is not None} == want
    active = job.store.read("views", 7, "last_day BIGINT")
    assert active.where("last_day < 5").count() == 0
