"""The ordered fold equals blending batch after batch; handlers apply a batch id once."""

import datetime as dt
import random

from covisit.operators import history as H
from covisit.operators import similarity as S
from covisit.schemas import SCORES, VIEW_MESSAGES

from .conftest import views_df


def test_fold_equals_repeated_blend(spark):
    # Made-up views in five batches with repeats, nulls and a stored history.
    rng = random.Random(5)
    rows = [(rng.randrange(5), rng.randint(1, 8), f"r{rng.randint(1, 6)}") for _ in range(120)]
    rows += [(2, 3, None), (4, None, "r1")]
    history = spark.createDataFrame([(1, 2, 0.5), (3, 4, None), (2, 9, float("inf"))],
                                    "doc_a BIGINT, doc_b BIGINT, jaccard FLOAT")
    v = views_df(spark, rows, with_batch=True)
    folded = H.fold_history(history, S.row_scores(v, by=["batch_id"]), "batch_id")
    step = H.as_history(history)
    for b in range(5):
        batch = views_df(spark, [(d, u) for k, d, u in rows if k == b])
        step = H.blend_history(step, S.row_scores(batch))
        step = spark.createDataFrame(step.collect(), step.schema)
    want = {(r[0], r[1]): r[2] for r in step.collect()}
    got = {(r[0], r[1]): r[2] for r in folded.collect()}
    assert got == want


def test_fold_of_a_long_history(spark):
    # Made-up scores of three pairs over 1,500 batches: plain, with an early infinite one, and with gaps.
    rng = random.Random(7)
    rows = [(b, 1, 2, rng.random()) for b in range(1500)]
    rows += [(b, 1, 3, float("inf") if b == 3 else rng.random()) for b in range(1500)]
    rows += [(b, 2, 3, None if b % 3 else rng.random()) for b in range(300)]
    history = spark.createDataFrame([(1, 2, 5.0), (7, 8, 0.5), (7, 9, None)], SCORES)
    want = {(7, 8): 0.5, (7, 9): None, (1, 2): 5.0}
    for _, a, b, score in rows:
        old = want.get((a, b))
        want[a, b] = old if score is None else score if old is None else (old + score) / 2
    scores = spark.createDataFrame(rows, "b BIGINT, doc_a BIGINT, doc_b BIGINT, jaccard DOUBLE")
    got = {(r[0], r[1]): r[2] for r in H.fold_history(history, scores, "b").collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] or abs(got[k] - want[k]) < 1e-12 for k in want)


def made_up_batch(spark, values):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("view_doc", 0, i, base + dt.timedelta(seconds=i), "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, VIEW_MESSAGES)
