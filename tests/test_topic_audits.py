"""Offset audits across chunk boundaries against a brute-force model."""

import datetime as dt
import random

import pytest

from covisit.operators import topic as T
from covisit.schemas import VIEW_MESSAGES

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up_records(seed):
    """Made-up topic records: two partitions, holes, late timestamps and dump copies."""
    rng = random.Random(seed)
    rows = []
    for partition in (0, 1):
        t = 0.0
        for offset in range(60):
            if rng.random() < 0.15:
                continue  # a hole in the offsets
            t += rng.random() * 10
            late = rng.random() < 0.2
            ts = BASE + dt.timedelta(seconds=t - (rng.random() * 40 if late else 0))
            rows.append(("view_doc", partition, offset, ts, "k", f"{offset};u"))
    rows += rng.sample(rows, 10)
    return rows


def model_gaps(rows):
    out = set()
    for p in {r[1] for r in rows}:
        offsets = sorted({r[2] for r in rows if r[1] == p})
        for a, b in zip(offsets, offsets[1:]):
            if b > a + 1:
                out.add(("view_doc", p, a + 1, b - 1, b - a - 1))
    return out


def model_late(rows):
    out = set()
    records = {(r[1], r[2]): r[3] for r in rows}
    for (p, o), ts in records.items():
        earlier = [t for (q, k), t in records.items() if q == p and k < o]
        if earlier and max(earlier) > ts:
            out.add((p, o, round((max(earlier) - ts).total_seconds(), 6)))
    return out


@pytest.mark.parametrize("chunk", [1, 4, 7, 1 << 20])
def test_offset_gaps_across_chunks(spark, chunk):
    rows = made_up_records(1)
    df = spark.createDataFrame(rows, VIEW_MESSAGES)
    got = {tuple(r) for r in T.offset_gaps(df, chunk=chunk).collect()}
    assert got == model_gaps(rows)


@pytest.mark.parametrize("chunk", [1, 5, 1 << 20])
def test_late_records_across_chunks(spark, chunk):
    rows = made_up_records(2)
    df = spark.createDataFrame(rows, VIEW_MESSAGES)
    got = {(r["partition"], r["offset"], round(r["lag_seconds"], 6))
           for r in T.out_of_order_records(df, chunk=chunk).collect()}
    assert got == model_late(rows)


def test_restart_scores_decode_the_topic_once(spark, tmp_path):
    from covisit.plans.topic_jobs import restart_replay_scores

    # Made-up messages: two readers of both documents, one dump copy and one message that does not decode.
    values = ["1;ann", "2;ann", "1;bob", "2;bob", "1;eve", "junk"]
    rows = [("view_doc", 0, offset, BASE, "k", value) for offset, value in enumerate(values)]
    spark.createDataFrame(rows + rows[:1], VIEW_MESSAGES).write.parquet(str(tmp_path / "view_messages.parquet"))
    scores = restart_replay_scores(spark, str(tmp_path))
    assert [tuple(r) for r in scores.collect()] == [(1, 2, 2 / 3)]
    assert not any("view_messages" in file for file in scores.inputFiles())
