"""Erased readers leave no trace: the state equals one built without them."""

import random

import pytest
from pyspark.sql import functions as F

from covisit.plans.erasure import AudienceState
from covisit.sources.snapshots import state_root

from .conftest import views_df
from .model import exact_jaccard

# Made-up readers; "Ann" and "ann " are other people than "ann".
NAMES = ["ann", "Ann", "ann ", "bob", "eve", "zoë", "crawler"]


def scores(state):
    return {(r["doc_a"], r["doc_b"]): r["jaccard"] for r in state.scores().collect()}


@pytest.mark.parametrize("erased", [["ann", "crawler"], ["nobody", None], NAMES])
def test_erasure_equals_a_rebuild_without_the_readers(spark, erased):
    pick = random.Random(7)
    rows = [(pick.randint(1, 12), pick.choice(NAMES[:-1])) for _ in range(50)]
    rows += [(d, "crawler") for d in range(1, 20)] + [(3, None), (None, "ann")]
    names = spark.createDataFrame([(n,) for n in erased + erased], "user_id STRING")
    full = AudienceState(spark, state_root(spark, "test-erasure"), hot_threshold=5).build(views_df(spark, rows))
    assert scores(full) == pytest.approx(exact_jaccard(rows))
    once = full.forget(names, state_root(spark, "test-erasure"))
    kept = [r for r in rows if r[1] not in erased]
    assert scores(once) == pytest.approx(exact_jaccard(kept))
    assert {tuple(r) for r in once.views().collect()} == {r for r in kept if None not in r}
    assert full.views().count() == 0  # the former state keeps no name either
    first = sorted(once.scores().collect())
    twice = once.forget(names, state_root(spark, "test-erasure"))
    assert sorted(twice.scores().collect()) == first


def test_erasure_that_failed_can_be_run_again(spark):
    rows = [(1, "ann"), (2, "ann"), (1, "bob"), (2, "bob"), (3, "bob")]
    root = state_root(spark, "test-erasure")
    AudienceState(spark, root).build(views_df(spark, rows))
    state = AudienceState(spark, root)  # opened by a later run
    names = spark.createDataFrame([("ann",)], "user_id STRING")
    with pytest.raises(Exception):
        state.forget(names.select(F.raise_error(F.lit("lost")).cast("string").alias("user_id")), state_root(spark, "test-erasure"))
    assert state.views().count() == 5
    left = state.forget(names, state_root(spark, "test-erasure"))
    assert {tuple(r) for r in left.scores().collect()} == {(1, 2, 1, 1, 1, 1.0), (1, 3, 1, 1, 1, 1.0), (2, 3, 1, 1, 1, 1.0)}
    assert state.views().count() == 5  # an earlier run's folder is its owner's to delete
