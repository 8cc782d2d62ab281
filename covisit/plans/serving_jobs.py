"""Answering and sizing "similar documents" lookups (``similar_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import edges as E
from covisit.operators import ranking as R
from covisit.operators import similarity as S
from covisit.operators.covisit import count_pairs
from covisit.plans.similarity_jobs import SIMILAR_DOCUMENTS_SQL, views
from covisit.sources.tables import read_table

SERVE_SIMILAR_REQUESTS_SQL = f"""
WITH n AS ({SIMILAR_DOCUMENTS_SQL})
SELECT q.request_id, n.rank, n.similar_id, n.jaccard
FROM similar_requests q JOIN n ON n.document_id = q.document_id
"""

_NEIGHBOUR_DEGREES = """
WITH e AS (SELECT DISTINCT document_id, user_id FROM doc_views
           WHERE document_id IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT DISTINCT l.document_id AS a, q.document_id AS b FROM e l JOIN e q
      ON l.user_id = q.user_id AND l.document_id <> q.document_id),
g AS (SELECT a AS document_id, count(*) AS neighbours FROM p GROUP BY a)
"""

REQUESTED_DOCUMENT_COUNTS_SQL = _NEIGHBOUR_DEGREES + """
SELECT q.document_id, count(*) AS requests, min(q.requested_at) AS first_at,
       max(q.requested_at) AS last_at, coalesce(max(g.neighbours), 0) AS neighbours
FROM similar_requests q LEFT JOIN g ON g.document_id = q.document_id
GROUP BY q.document_id
"""

UNANSWERED_SIMILAR_REQUESTS_SQL = """
WITH e AS (SELECT DISTINCT document_id, user_id FROM doc_views
           WHERE document_id IS NOT NULL AND user_id IS NOT NULL),
k AS (SELECT user_id, count(*) AS k FROM e GROUP BY user_id),
d AS (SELECT e.document_id, max(k.k) AS widest FROM e JOIN k USING (user_id)
      GROUP BY e.document_id)
SELECT q.request_id, q.document_id,
       CASE WHEN d.document_id IS NULL THEN 'unknown_document' ELSE 'no_common_viewer' END
         AS reason
FROM similar_requests q LEFT JOIN d ON d.document_id = q.document_id
WHERE d.widest IS NULL OR d.widest = 1
"""


def serve_requests(requests: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each lookup joined to its document's neighbour list."""
    return (requests.select("request_id", "document_id")
            .join(neighbours, "document_id", "inner")
            .select("request_id", "rank", "similar_id", "jaccard"))


def serve_similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged lookup answered with up to ten neighbours."""
    requests = read_table(spark, data_dir, "similar_requests")
    # Lists are needed only for documents somebody asked about.
    neighbours = R.rank_neighbours(S.neighbour_scores(views(spark, data_dir), requests))
    return serve_requests(requests, neighbours)


def requested_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested document: demand, time span and how many neighbours it has."""
    requests = read_table(spark, data_dir, "similar_requests")
    v = views(spark, data_dir)
    edges = E.distinct_edges(v)
    # Only the co-visits of requested documents are needed, not every pair.
    asked = edges.join(requests.select("document_id").distinct(), "document_id", "left_semi")
    degrees = (count_pairs(asked, edges, relation="!=", reader_rows=E.valid_views(v))
               .groupBy(F.col("doc_a").alias("document_id"))
               .agg(F.count(F.lit(1)).alias("neighbours")))
    demand = requests.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"))
    return (demand.join(degrees, "document_id", "left")
            .select("document_id", "requests", "first_at", "last_at",
                    F.coalesce(F.col("neighbours"), F.lit(0)).alias("neighbours")))


def unanswered_similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that get no neighbours: unknown documents or no shared reader.

    A document has a neighbour exactly when one of its readers read another
    document, so only reader degrees are needed.
    """
    requests = read_table(spark, data_dir, "similar_requests")
    edges = E.distinct_edges(views(spark, data_dir))
    widest = (edges.join(E.reader_degrees(edges), "user_id")
              .groupBy("document_id").agg(F.max("documents").alias("widest")))
    return (requests.select("request_id", "document_id")
            .join(widest, "document_id", "left")
            .where(F.col("widest").isNull() | (F.col("widest") == 1))
            .select("request_id", "document_id",
                    F.when(F.col("widest").isNull(), F.lit("unknown_document"))
                    .otherwise(F.lit("no_common_viewer")).alias("reason")))


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "serve_similar_requests",
    "requested_document_counts",
    "unanswered_similar_requests",
)
