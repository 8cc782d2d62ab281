"""Unique-reader similarity jobs over the landed views (``doc_views``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import bounded as B
from covisit.operators import edges as E
from covisit.operators import ranking as R
from covisit.operators import similarity as S
from covisit.operators.groups import related_groups
from covisit.sources.tables import read_table

# Unique-reader Jaccard of every co-viewed pair, written for DuckDB.
DISTINCT_SIMILARITY_SQL = """
WITH e AS (
  SELECT DISTINCT document_id, user_id FROM doc_views
  WHERE document_id IS NOT NULL AND user_id IS NOT NULL),
aud AS (SELECT document_id, count(*) AS n FROM e GROUP BY document_id),
common AS (
  SELECT l.document_id AS doc_a, r.document_id AS doc_b, count(*) AS in_common
  FROM e l JOIN e r ON l.user_id = r.user_id AND l.document_id < r.document_id
  GROUP BY 1, 2)
SELECT c.doc_a, c.doc_b,
       CAST(c.in_common AS DOUBLE) / (x.n + y.n - c.in_common) AS jaccard
FROM common c JOIN aud x ON x.document_id = c.doc_a JOIN aud y ON y.document_id = c.doc_b
"""

# The ten most similar pairs, ties by ids.
TOP_SIMILAR_PAIRS_SQL = f"""
WITH s AS ({DISTINCT_SIMILARITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY jaccard DESC, doc_a, doc_b) AS INTEGER) AS rank,
       doc_a, doc_b, jaccard
FROM s ORDER BY jaccard DESC, doc_a, doc_b LIMIT 10
"""

# Audience sizes, overlap and union of every co-viewed pair.
PAIR_OVERLAP_COUNTS_SQL = """
WITH e AS (
  SELECT DISTINCT document_id, user_id FROM doc_views
  WHERE document_id IS NOT NULL AND user_id IS NOT NULL),
aud AS (SELECT document_id, count(*) AS n FROM e GROUP BY document_id),
common AS (
  SELECT l.document_id AS doc_a, r.document_id AS doc_b, count(*) AS in_common
  FROM e l JOIN e r ON l.user_id = r.user_id AND l.document_id < r.document_id
  GROUP BY 1, 2)
SELECT c.doc_a, c.doc_b, x.n AS audience_a, y.n AS audience_b, c.in_common,
       x.n + y.n - c.in_common AS union_size
FROM common c JOIN aud x ON x.document_id = c.doc_a JOIN aud y ON y.document_id = c.doc_b
"""

# Every document's ten best neighbours, ties by neighbour id.
SIMILAR_DOCUMENTS_SQL = f"""
WITH s AS ({DISTINCT_SIMILARITY_SQL}),
b AS (SELECT doc_a AS document_id, doc_b AS similar_id, jaccard FROM s
      UNION ALL SELECT doc_b, doc_a, jaccard FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY document_id
                                   ORDER BY jaccard DESC, similar_id) AS rank FROM b)
SELECT document_id, similar_id, jaccard, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

# Per document: how many documents it is co-viewed with and its best score.
DOCUMENT_NEIGHBOUR_COUNTS_SQL = f"""
WITH s AS ({DISTINCT_SIMILARITY_SQL}),
b AS (SELECT doc_a AS document_id, jaccard FROM s UNION ALL SELECT doc_b, jaccard FROM s)
SELECT document_id, count(*) AS neighbours, max(jaccard) AS best_jaccard
FROM b GROUP BY document_id
"""


# Pairs per tenth of the score range: bucket 1 holds (0, 0.1], bucket 10 (0.9, 1].
SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({DISTINCT_SIMILARITY_SQL})
SELECT CAST(greatest(1, ceil(jaccard * 10)) AS INTEGER) AS bucket,
       count(*) AS pairs, min(jaccard) AS min_jaccard, max(jaccard) AS max_jaccard
FROM s GROUP BY 1
"""


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_views").select("batch_id", "document_id", "user_id")


def distinct_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique-reader Jaccard of every co-viewed document pair."""
    return S.distinct_similarity(views(spark, data_dir))


def top_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten document pairs that share the most of their audience."""
    return R.top_pairs(S.distinct_similarity(views(spark, data_dir)))


def pair_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience sizes, overlap and union behind every pair's score."""
    return S.overlap_counts(E.distinct_edges(views(spark, data_dir)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every document."""
    return R.nearest_neighbours(S.distinct_similarity(views(spark, data_dir)))


def document_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and best score of every document in the similarity graph."""
    return S.neighbour_degrees(S.distinct_similarity(views(spark, data_dir)))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per tenth of the score range, to watch the score distribution drift."""
    scores = S.distinct_similarity(views(spark, data_dir))
    bucket = F.greatest(F.lit(1), F.ceil(F.col("jaccard") * 10)).cast("int")
    return scores.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("pairs"), F.min("jaccard").alias("min_jaccard"),
        F.max("jaccard").alias("max_jaccard"))


def bounded_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar pairs, found without forming every co-viewed pair."""
    return B.bounded_top_pairs(views(spark, data_dir)).pairs


def related_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue in groups of documents that are read together, for topic pages."""
    return related_groups(S.distinct_similarity(views(spark, data_dir)))


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "related_document_groups",
    "bounded_top_pairs",
    "distinct_similarity",
    "top_similar_pairs",
    "pair_overlap_counts",
    "similar_documents",
    "document_neighbour_counts",
    "score_histogram",
)
