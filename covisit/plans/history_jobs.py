"""Jobs over the stored pair history (``pair_history``) and the landed views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covisit.operators import history as H
from covisit.operators import ranking as R
from covisit.operators import similarity as S
from covisit.plans.row_count_jobs import BLEND_FOLD_SQL, JACCARD_SCORE_SQL, batch_row_scores_sql
from covisit.plans.similarity_jobs import DISTINCT_SIMILARITY_SQL, views
from covisit.schemas import SCORES
from covisit.sources.snapshots import SnapshotStore, state_root
from covisit.sources.tables import read_table

# Name under which the current history is readable (global_temp.<name>).
# Names in global_temp: the history as it was stored, and the one that replaced it.
STORED_VIEW, CURRENT_VIEW = "stored_pair_history", "pair_history"

HISTORY_SCAN_SQL = """
SELECT doc_a, doc_b, CAST(jaccard AS DOUBLE) AS jaccard FROM pair_history
"""

HISTORY_UNION_SQL = f"""
SELECT doc_a, doc_b, jaccard FROM ({JACCARD_SCORE_SQL})
UNION ALL SELECT doc_a, doc_b, CAST(jaccard AS DOUBLE) FROM pair_history
"""

HISTORY_BLEND_SQL = f"""
WITH s AS ({JACCARD_SCORE_SQL}),
h AS (SELECT doc_a, doc_b, CAST(jaccard AS DOUBLE) AS jaccard FROM pair_history)
SELECT coalesce(h.doc_a, s.doc_a) AS doc_a, coalesce(h.doc_b, s.doc_b) AS doc_b,
       CASE WHEN h.jaccard IS NOT NULL AND s.jaccard IS NOT NULL
            THEN (h.jaccard + s.jaccard) / 2 ELSE coalesce(s.jaccard, h.jaccard) END AS jaccard
FROM h FULL OUTER JOIN s ON h.doc_a = s.doc_a AND h.doc_b = s.doc_b
"""

PROCESS_BATCH_SQL = HISTORY_BLEND_SQL

RELATION_EXPORT_SQL = """
SELECT doc_a AS document_a, doc_b AS document_b, CAST(jaccard AS FLOAT) AS jaccard_index
FROM pair_history
"""

LEAST_SIMILAR_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY jaccard ASC NULLS FIRST, doc_a, doc_b) AS INTEGER)
         AS rank, doc_a, doc_b, CAST(jaccard AS DOUBLE) AS jaccard
FROM pair_history ORDER BY jaccard ASC NULLS FIRST, doc_a, doc_b LIMIT 10
"""

VALIDATE_HISTORY_SQL = """
WITH h AS (SELECT doc_a, doc_b, CAST(jaccard AS DOUBLE) AS jaccard,
                  count(*) OVER (PARTITION BY doc_a, doc_b) AS copies FROM pair_history),
p AS (SELECT doc_a, doc_b, jaccard,
             CASE WHEN NOT (doc_a < doc_b) THEN 'not_ordered'
                  WHEN copies > 1 THEN 'repeated_pair'
                  WHEN jaccard IS NULL THEN 'null_score'
                  WHEN isnan(jaccard) OR NOT (jaccard > 0 AND jaccard <= 1) THEN 'out_of_range'
             END AS problem FROM h)
SELECT * FROM p WHERE problem IS NOT NULL
"""

HISTORY_DIFF_SQL = f"""
WITH n AS ({DISTINCT_SIMILARITY_SQL}),
o AS (SELECT doc_a, doc_b, CAST(jaccard AS DOUBLE) AS jaccard FROM pair_history),
j AS (SELECT coalesce(o.doc_a, n.doc_a) AS doc_a, coalesce(o.doc_b, n.doc_b) AS doc_b,
             o.jaccard AS old_jaccard, n.jaccard AS new_jaccard,
             CASE WHEN o.doc_a IS NULL THEN 'new' WHEN n.doc_a IS NULL THEN 'dropped'
                  WHEN o.jaccard IS NULL OR abs(o.jaccard - n.jaccard) > 1e-6 THEN 'changed'
             END AS status
      FROM o FULL OUTER JOIN n ON o.doc_a = n.doc_a AND o.doc_b = n.doc_b)
SELECT * FROM j WHERE status IS NOT NULL
"""

HISTORY_REPLACE_SQL = DISTINCT_SIMILARITY_SQL

# Stored history (as batch -1) followed by every landed batch, folded in order.
REPLAY_BLENDED_HISTORY_SQL = "WITH " + batch_row_scores_sql(
    "SELECT batch_id AS b, document_id, user_id FROM doc_views") + """,
h AS (SELECT doc_a, doc_b, CAST(jaccard AS DOUBLE) AS jaccard FROM pair_history),
u AS (SELECT -1 AS b, doc_a, doc_b, jaccard FROM h WHERE jaccard IS NOT NULL
      UNION ALL SELECT b, doc_a, doc_b, jaccard FROM s)
SELECT doc_a, doc_b, list_reduce(list(jaccard ORDER BY b), lambda a, x: (a + x) / 2) AS jaccard
FROM u GROUP BY doc_a, doc_b
UNION ALL
SELECT doc_a, doc_b, jaccard FROM h
WHERE jaccard IS NULL AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.doc_a = h.doc_a AND s.doc_b = h.doc_b)
"""

BLEND_EXACT_COMPARISON_SQL = "WITH " + batch_row_scores_sql(
    "SELECT batch_id AS b, document_id, user_id FROM doc_views") + f""",
bl AS ({BLEND_FOLD_SQL}),
ex AS ({DISTINCT_SIMILARITY_SQL})
SELECT coalesce(bl.doc_a, ex.doc_a) AS doc_a, coalesce(bl.doc_b, ex.doc_b) AS doc_b,
       bl.jaccard AS blended, ex.jaccard AS exact
FROM bl FULL OUTER JOIN ex ON bl.doc_a = ex.doc_a AND bl.doc_b = ex.doc_b
"""


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history, scores widened to double with the same values."""
    return H.as_history(read_table(spark, data_dir, "pair_history"))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole stored history by name, nothing filtered or repaired."""
    stored_history(spark, data_dir).createOrReplaceGlobalTempView(STORED_VIEW)
    return spark.table(f"global_temp.{STORED_VIEW}")


def history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch's row-counting scores stacked on the stored history."""
    return H.union_history(S.row_scores(views(spark, data_dir)),
                           read_table(spark, data_dir, "pair_history"))


def history_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed views as one batch, blended into the stored history as coded."""
    return H.blend_history(stored_history(spark, data_dir), S.row_scores(views(spark, data_dir)))


def process_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a batch of views and blend it into the history (the original entry point)."""
    return process_views(views(spark, data_dir), stored_history(spark, data_dir))


def process_views(batch: DataFrame, history: DataFrame, distinct: bool = False) -> DataFrame:
    """``(views, history) -> history``: score the batch, then blend it in.

    ``distinct=False`` counts rows as the original did; ``True`` scores
    unique readers. An empty batch returns the history unchanged.
    """
    return H.blend_history(history, S.similarity(batch, distinct=distinct))


def relation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history as the public relation record (single precision)."""
    return R.relation_export(read_table(spark, data_dir, "pair_history"))


def least_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lowest-scoring stored pairs, what the original served as its top ten."""
    return R.top_pairs(stored_history(spark, data_dir), 10, ascending=True)


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that break the history's rules, with the first problem."""
    return H.validate_history(read_table(spark, data_dir, "pair_history"))


def history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history against fresh unique-reader scores: new, dropped, changed."""
    return H.diff_history(read_table(spark, data_dir, "pair_history"),
                          S.distinct_similarity(views(spark, data_dir)))


class HistoryTable:
    """The current history: a versioned snapshot readable as ``global_temp.<name>``.

    ``replace`` writes a whole new version and only then makes it current,
    so a failed write leaves the previous history in place. It never merges.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = CURRENT_VIEW):
        self.store = SnapshotStore(spark, root)
        self.spark = spark
        self.name = name

    def replace(self, scores: DataFrame) -> DataFrame:
        latest = self.store.latest()
        version = 0 if latest is None else latest + 1
        self.store.write("history", version, H.as_history(scores))
        self.store.commit(version)
        return self.current()

    def current(self) -> DataFrame:
        df = self.store.read_latest("history", SCORES)
        df.createOrReplaceGlobalTempView(self.name)
        return self.spark.table(f"global_temp.{self.name}")


def history_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the old history, then overwrite it with fresh unique-reader scores."""
    table = HistoryTable(spark, state_root(spark, "history"))
    table.replace(stored_history(spark, data_dir))
    return table.replace(S.distinct_similarity(views(spark, data_dir)))


def replay_blended_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the landed batches, in batch order, into the stored snapshot.

    Every batch is scored by row counts in one job (keyed by batch id), and
    each pair's scores are folded in batch order; the final history is
    written as a snapshot and read back.
    """
    batch_scores = S.row_scores(views(spark, data_dir), by=["batch_id"])
    final = H.fold_history(stored_history(spark, data_dir), batch_scores, "batch_id")
    table = HistoryTable(spark, state_root(spark, "replay"), name="replayed_history")
    return table.replace(final)


def blend_exact_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended (as coded, batch by batch) against exact unique-reader scores."""
    v = views(spark, data_dir)
    blended = H.fold_history(None, S.row_scores(v, by=["batch_id"]),
                             "batch_id").withColumnRenamed("jaccard", "blended")
    exact = S.distinct_similarity(v).withColumnRenamed("jaccard", "exact")
    return blended.join(exact, ["doc_a", "doc_b"], "full_outer").select(
        "doc_a", "doc_b", "blended", "exact")


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "history_scan",
    "history_union",
    "history_blend",
    "process_batch",
    "relation_export",
    "least_similar_pairs",
    "validate_history",
    "history_diff",
    "history_replace",
    "replay_blended_history",
    "blend_exact_comparison",
)
