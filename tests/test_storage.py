"""Snapshots, history replacement and publishing: atomic versions, reruns, round trips."""

import os

import pytest
from pyspark.sql import functions as F
from covisit.plans import snapshot_jobs
from covisit.plans.history_jobs import HistoryTable
from covisit.schemas import SCORES
from covisit.sources import snapshots
from covisit.sources.snapshots import SnapshotStore, state_root


def test_replace_overwrites_and_failed_write_keeps_previous(spark):
    table = HistoryTable(spark, state_root(spark, "test-history"), name="test_history")
    first = spark.createDataFrame([(1, 2, 0.5), (3, 4, 0.25)], SCORES)
    table.replace(first)
    second = spark.createDataFrame([(5, 6, 1.0)], SCORES)
    table.replace(second)
    assert [tuple(r) for r in spark.table("global_temp.test_history").collect()] == [(5, 6, 1.0)]
    broken = second.withColumn("jaccard", F.raise_error(F.lit("disk full")).cast("double"))
    with pytest.raises(Exception):
        table.replace(broken)
    assert [tuple(r) for r in table.current().collect()] == [(5, 6, 1.0)]


def test_commit_log_summaries_bound_the_files_read(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "LOG_EPOCH", 3)
    root = state_root(spark, "test-commit-log")
    writer = SnapshotStore(spark, root)
    for version in range(11):
        writer.commit(version, {"n": version})
    # Epochs 0..3 hold the commit rows; summaries were written on entering epochs 1, 2, 3.
    reader = SnapshotStore(spark, root)
    assert reader.versions() == list(range(11))
    assert reader.meta(7) == {"n": "7"}
    assert reader._summary_upto == 3
    summary = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(root, "_commit_summary", "upto=3"))
    assert summary.inputFiles() and len(summary.inputFiles()) == 1
    assert sorted(r["version"] for r in summary.collect()) == list(range(9))
    # A writer that stopped before its summary writes it with its next commit.
    reopened = SnapshotStore(spark, root)
    reopened._summary_upto = 2
    reopened.commit(11)
    assert SnapshotStore(spark, root).versions() == list(range(12))


def test_snapshot_tables_appear_together(spark, data_root):
    scores = spark.createDataFrame([(1, 2, 0.5), (1, 3, 1.0), (2, 3, 0.25)], SCORES)
    root = state_root(spark, "test-snapshot")
    store = snapshot_jobs.write_similarity_snapshot(spark, scores, root)
    version = store.latest()
    assert version == 0
    top = spark.read.parquet(store.path("top_pairs", version)).orderBy("rank").collect()
    assert [(r["doc_a"], r["doc_b"]) for r in top] == [(1, 3), (1, 2), (2, 3)]
    nb = spark.read.parquet(store.path("neighbours", version))
    assert nb.where(F.col("document_id") == 3).orderBy("rank").first()["similar_id"] == 1
    # A half-written next version is not visible.
    store.write("scores", 1, scores.limit(1))
    assert store.latest() == 0


def test_ingest_writes_views_and_quarantine_in_one_pass(spark, data_root):
    from covisit.plans import topic_jobs
    from covisit.sources.snapshots import SnapshotStore

    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "view_messages.parquet"))
    store = SnapshotStore(spark, state_root(spark, "test-ingest-batch"))
    version = topic_jobs.ingest_records(raw, store)
    views = topic_jobs.ingested_views(spark, store, version)
    quarantine = topic_jobs.ingest_quarantine(spark, store, version)
    expected = topic_jobs.rejected_view_messages(spark, folder)
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, expected.collect()))
    records = raw.dropDuplicates(["topic", "partition", "offset"]).count()
    assert views.count() + quarantine.count() == records
