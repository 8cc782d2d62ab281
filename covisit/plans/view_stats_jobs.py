"""Load and shape figures of the landed views: audiences, readers, batches, edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import edges as E
from covisit.operators.similarity import pair_overlaps
from covisit.plans.similarity_jobs import views

# First batch of the second half of the landed week (2026-03-05 12:00 UTC).
SECOND_HALF_BATCH = 20160

DOCUMENT_AUDIENCE_SQL = """
SELECT document_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM doc_views WHERE document_id IS NOT NULL GROUP BY document_id
"""

USER_DOCUMENT_COUNTS_SQL = """
SELECT user_id, count(*) AS views, count(DISTINCT document_id) AS documents,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM doc_views WHERE user_id IS NOT NULL GROUP BY user_id
"""

HEAVY_VIEWERS_SQL = """
WITH k AS (
  SELECT user_id, count(DISTINCT document_id) AS documents FROM doc_views
  WHERE user_id IS NOT NULL AND document_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY documents DESC, user_id) AS INTEGER) AS rank,
       user_id, documents, documents * (documents - 1) // 2 AS pairs
FROM k ORDER BY documents DESC, user_id LIMIT 20
"""

CANDIDATE_PAIR_VOLUME_SQL = """
WITH e AS (SELECT DISTINCT document_id, user_id FROM doc_views
           WHERE document_id IS NOT NULL AND user_id IS NOT NULL),
k AS (SELECT user_id, count(*) AS k FROM e GROUP BY user_id),
p AS (SELECT DISTINCT l.document_id AS a, r.document_id AS b FROM e l JOIN e r
      ON l.user_id = r.user_id AND l.document_id < r.document_id)
SELECT count(*) AS readers, sum(k) AS edges,
       CAST(sum(k * (k - 1) // 2) AS BIGINT) AS candidate_pairs,
       (SELECT count(*) FROM p) AS distinct_pairs,
       max(k * (k - 1) // 2) AS max_reader_pairs
FROM k
"""

BATCH_VIEW_STATS_SQL = """
SELECT batch_id, count(*) AS views, count(DISTINCT document_id) AS documents,
       count(DISTINCT user_id) AS readers,
       count(*) FILTER (WHERE document_id IS NULL OR user_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE document_id IS NOT NULL AND user_id IS NOT NULL)
         - count(DISTINCT (document_id, user_id))
             FILTER (WHERE document_id IS NOT NULL AND user_id IS NOT NULL) AS repeat_rows
FROM doc_views GROUP BY batch_id
"""

DISTINCT_VIEW_EDGES_SQL = """
SELECT document_id, user_id, min(batch_id) AS first_batch, count(*) AS views
FROM doc_views WHERE document_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY document_id, user_id
"""

NEW_VIEW_EDGES_SQL = f"""
SELECT document_id, user_id, min(batch_id) AS first_batch
FROM doc_views WHERE document_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY document_id, user_id HAVING min(batch_id) >= {SECOND_HALF_BATCH}
"""

ISOLATED_DOCUMENTS_SQL = """
WITH e AS (SELECT DISTINCT document_id, user_id FROM doc_views
           WHERE document_id IS NOT NULL AND user_id IS NOT NULL),
k AS (SELECT user_id, count(*) AS k FROM e GROUP BY user_id)
SELECT e.document_id, count(*) AS viewers
FROM e JOIN k USING (user_id) GROUP BY e.document_id HAVING max(k.k) = 1
"""


def document_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its view count and its distinct audience."""
    return E.document_audience(views(spark, data_dir))


def user_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader: views, distinct documents, first and last batch."""
    return E.reader_document_counts(views(spark, data_dir))


def heavy_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty readers with the most distinct documents and their pair counts."""
    return E.heavy_readers(E.distinct_edges(views(spark, data_dir)), 20)


def candidate_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row sizing the co-visit work: readers, edges, candidate and distinct pairs.

    The reader figures and the distinct-pair count are two aggregates; they
    are stacked and summed into one row rather than cross-joined.
    """
    v = views(spark, data_dir)
    edges = E.distinct_edges(v)
    k = E.reader_degrees(edges)
    pairs_of = (F.col("documents") * (F.col("documents") - 1) / 2).cast("long")
    readers = k.agg(F.count(F.lit(1)).alias("readers"),
                    F.sum("documents").alias("edges"),
                    F.sum(pairs_of).alias("candidate_pairs"),
                    F.lit(None).cast("long").alias("distinct_pairs"),
                    F.max(pairs_of).alias("max_reader_pairs"))
    distinct = pair_overlaps(edges, reader_rows=E.valid_views(v)).agg(F.count(F.lit(1)).alias("distinct_pairs"))
    stacked = readers.unionByName(distinct, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
                         for c in ("readers", "edges", "candidate_pairs", "distinct_pairs",
                                   "max_reader_pairs")])


def batch_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch load figures."""
    return E.batch_load(views(spark, data_dir))


def distinct_view_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reader-document edges with first batch and number of views."""
    return E.edge_history(views(spark, data_dir))


def new_view_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges first seen in the second half of the week."""
    return E.edges_first_seen_from(views(spark, data_dir), SECOND_HALF_BATCH)


def isolated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with readers but no reader shared with another document.

    A document is isolated exactly when each of its readers read nothing
    else, so this needs reader degrees only, not the pair join.
    """
    edges = E.distinct_edges(views(spark, data_dir))
    return (edges.join(E.reader_degrees(edges), "user_id")
            .groupBy("document_id")
            .agg(F.count(F.lit(1)).alias("viewers"), F.max("documents").alias("widest"))
            .where(F.col("widest") == 1).select("document_id", "viewers"))


def hot_reader_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document pairs of each reader with more than 20 documents, and their share of all pairs."""
    return E.reader_pair_volume(views(spark, data_dir), threshold=20)


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "hot_reader_pair_volume",
    "document_audience",
    "user_document_counts",
    "heavy_viewers",
    "candidate_pair_volume",
    "batch_view_stats",
    "distinct_view_edges",
    "new_view_edges",
    "isolated_documents",
)
