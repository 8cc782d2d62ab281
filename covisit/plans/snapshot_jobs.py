"""Stored similarity state: incremental pair counts and full snapshot rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import incremental as I
from covisit.operators import ranking as R
from covisit.operators import similarity as S
from covisit.plans.similarity_jobs import DISTINCT_SIMILARITY_SQL, PAIR_OVERLAP_COUNTS_SQL, views
from covisit.plans.view_stats_jobs import SECOND_HALF_BATCH
from covisit.schemas import SCORES
from covisit.sources.snapshots import SnapshotStore, state_root
from covisit.streaming.exact import ExactStateStore

UPSERT_PAIR_COUNTS_SQL = PAIR_OVERLAP_COUNTS_SQL
REBUILD_SIMILARITY_SNAPSHOT_SQL = DISTINCT_SIMILARITY_SQL

# 15-second batches of a day.
BATCHES_PER_DAY = 5760

EXACT_SIMILARITY_SNAPSHOT_VERSIONS_SQL = f"""
WITH days AS (SELECT DISTINCT batch_id // {BATCHES_PER_DAY} AS version FROM doc_views),
seen AS (SELECT document_id, user_id, min(batch_id // {BATCHES_PER_DAY}) AS since FROM doc_views
         WHERE document_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT version, document_id, user_id FROM days JOIN seen ON since <= version),
aud AS (SELECT version, document_id, count(*) AS n FROM e GROUP BY 1, 2),
c AS (SELECT l.version, l.document_id AS doc_a, q.document_id AS doc_b, count(*) AS c
      FROM e l JOIN e q ON l.version = q.version AND l.user_id = q.user_id AND l.document_id < q.document_id GROUP BY 1, 2, 3),
sc AS (SELECT c.version, doc_a, doc_b, CAST(c AS DOUBLE) / (x.n + y.n - c) AS jaccard
       FROM c JOIN aud x ON x.version = c.version AND x.document_id = doc_a JOIN aud y ON y.version = c.version AND y.document_id = doc_b),
rk AS (SELECT *, row_number() OVER (PARTITION BY version ORDER BY jaccard DESC, doc_a, doc_b) AS rank FROM sc)
SELECT version, CAST(rank AS INTEGER) AS rank, doc_a, doc_b, jaccard FROM rk WHERE rank <= 10
"""


def upsert_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counts of the first half of the week, merged with the second half."""
    v = views(spark, data_dir)
    state = ExactStateStore(spark, state_root(spark, "pair-counts"))
    state.apply(v.where(F.col("batch_id") < SECOND_HALF_BATCH))
    state.apply(v.where(F.col("batch_id") >= SECOND_HALF_BATCH))
    return I.overlap_table(state.state())


def publish_days(landed: DataFrame, state: ExactStateStore, per_day: int = BATCHES_PER_DAY) -> DataFrame:
    """Publish the top list after each day of ``landed(batch_id, document_id, user_id)``, oldest first.

    Returns all lists as ``version, rank, doc_a, doc_b, jaccard``; a version is a day. The state grows by the day's new views only. Days that are
    published stay as they are, so a run that stopped goes on with the next day. A day is to be complete when it is published.
    """
    day = F.floor(F.col("batch_id") / per_day)
    for row in landed.select(day.alias("day")).distinct().orderBy("day").collect():
        state.apply(landed.where(day == row["day"]), version=row["day"], publish=True)
    return state.published_lists()


def exact_similarity_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar pairs as they stood after each day."""
    return publish_days(views(spark, data_dir), ExactStateStore(spark, state_root(spark, "daily-lists")))


def write_similarity_snapshot(spark: SparkSession, scores: DataFrame, root: str,
                              version: int | None = None) -> SnapshotStore:
    """Write scores, the top-ten list and the neighbour table as one version.

    The three tables become visible together when the version is committed;
    until then readers keep getting the previous version.
    """
    store = SnapshotStore(spark, root)
    if version is None:
        latest = store.latest()
        version = 0 if latest is None else latest + 1
    store.write("scores", version, scores)
    written = store.read("scores", version, SCORES)
    store.write("top_pairs", version, R.top_pairs(written))
    store.write("neighbours", version, R.nearest_neighbours(written))
    store.commit(version)
    return store


def rebuild_similarity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all unique-reader scores from the landed views as a new snapshot."""
    scores = S.distinct_similarity(views(spark, data_dir))
    store = write_similarity_snapshot(spark, scores, state_root(spark, "similarity"))
    return store.read_latest("scores", SCORES)


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "upsert_pair_counts",
    "rebuild_similarity_snapshot",
    "exact_similarity_snapshot_versions",
)
