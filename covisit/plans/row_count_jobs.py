"""The original scorer's steps, counting rows rather than readers.

These reproduce what the first version of the service computed: every view
row counts, so repeat views inflate totals and common counts. They exist to
explain and migrate stored scores; the unique-reader jobs are the metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import edges as E
from covisit.operators import similarity as S
from covisit.operators.covisit import reader_pairs
from covisit.plans.similarity_jobs import views

# Readers with more views are split over several tasks, each of which makes about the square of this many rows.
BUSY_READER_VIEWS = 2_000
# Views of one document by one reader that are kept together.
VIEWS_PER_PART = 100

_ROW_COUNTS = """
WITH r AS (SELECT document_id, user_id FROM doc_views WHERE document_id IS NOT NULL),
t AS (SELECT document_id, count(*) AS n FROM r GROUP BY document_id),
m AS (SELECT document_id, user_id, count(*) AS m FROM r WHERE user_id IS NOT NULL
      GROUP BY document_id, user_id),
c AS (SELECT l.document_id AS doc_a, q.document_id AS doc_b,
             CAST(sum(l.m * q.m) AS BIGINT) AS in_common
      FROM m l JOIN m q ON l.user_id = q.user_id AND l.document_id < q.document_id
      GROUP BY 1, 2)
SELECT c.doc_a, c.doc_b, x.n AS total_a, y.n AS total_b, c.in_common
FROM c JOIN t x ON x.document_id = c.doc_a JOIN t y ON y.document_id = c.doc_b
"""

# Row-counting totals and common counts of every co-visited pair.
PAIR_COUNTS_SQL = _ROW_COUNTS

# Row-counting Jaccard, +Infinity on a zero denominator.
JACCARD_SCORE_SQL = f"""
SELECT doc_a, doc_b,
       CASE WHEN total_a + total_b - in_common = 0 THEN CAST('inf' AS DOUBLE)
            ELSE CAST(in_common AS DOUBLE) / (total_a + total_b - in_common) END AS jaccard
FROM ({_ROW_COUNTS})
"""

DOCUMENT_VIEW_TOTALS_SQL = """
SELECT document_id, user_id,
       CASE WHEN document_id IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY document_id) END AS total_views
FROM doc_views
"""

COVISIT_JOIN_SQL = """
WITH r AS (SELECT document_id, user_id FROM doc_views
           WHERE document_id IS NOT NULL AND user_id IS NOT NULL)
SELECT l.user_id, l.document_id AS doc_a, q.document_id AS doc_b
FROM r l JOIN r q ON l.user_id = q.user_id
"""

CANONICAL_PAIRS_SQL = COVISIT_JOIN_SQL + " WHERE l.document_id < q.document_id"


def batch_row_scores_sql(source: str) -> str:
    """DuckDB CTEs scoring every batch ``b`` of ``src`` separately, by row counts.

    ``source`` is a query yielding ``b, document_id, user_id``; the result
    CTE ``s`` holds ``b, doc_a, doc_b, jaccard``.
    """
    return f"""
src AS ({source}),
t AS (SELECT b, document_id, count(*) AS n FROM src WHERE document_id IS NOT NULL
      GROUP BY b, document_id),
m AS (SELECT b, document_id, user_id, count(*) AS m FROM src
      WHERE document_id IS NOT NULL AND user_id IS NOT NULL GROUP BY b, document_id, user_id),
c AS (SELECT l.b, l.document_id AS doc_a, q.document_id AS doc_b, sum(l.m * q.m) AS ic
      FROM m l JOIN m q ON l.b = q.b AND l.user_id = q.user_id AND l.document_id < q.document_id
      GROUP BY l.b, l.document_id, q.document_id),
s AS (SELECT c.b, c.doc_a, c.doc_b,
             CASE WHEN x.n + y.n - c.ic = 0 THEN CAST('inf' AS DOUBLE)
                  ELSE CAST(c.ic AS DOUBLE) / (x.n + y.n - c.ic) END AS jaccard
      FROM c JOIN t x ON x.b = c.b AND x.document_id = c.doc_a
             JOIN t y ON y.b = c.b AND y.document_id = c.doc_b)
"""


# Ordered blend of the batch scores ``s``: h -> (h + s) / 2, batch by batch.
BLEND_FOLD_SQL = """
SELECT doc_a, doc_b, list_reduce(list(jaccard ORDER BY b), lambda h, x: (h + x) / 2) AS jaccard
FROM s GROUP BY doc_a, doc_b
"""


def _row_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views paired by reader, as ``user_id, doc_a, doc_b, m_a, m_b``: each row stands for m_a times m_b view pairs.

    A reader's views of one document are counted in parts. So a reader who opens one document over and over is spread over
    the join's grid like one who reads many.
    """
    seen = E.valid_views(views(spark, data_dir))
    counted = seen.groupBy("document_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    size = F.lit(VIEWS_PER_PART)
    parts = (counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(n - 1) div {VIEWS_PER_PART}"))))
             .select("user_id", F.struct("document_id", "part").alias("views"),
                     F.least(size, F.col("n") - F.col("part") * size).alias("m")))
    pairs = reader_pairs(parts, doc_col="views", carry=["m"], relation=None, keep_user=True,
                         hot_threshold=BUSY_READER_VIEWS, reader_rows=seen)
    return pairs.select("user_id", F.col("doc_a.document_id").alias("doc_a"), F.col("doc_b.document_id").alias("doc_b"), "m_a", "m_b")


def _expand(pairs: DataFrame) -> DataFrame:
    # One output row per joined pair of view rows: m_a times m_b copies.
    for copies in ("m_a", "m_b"):
        pairs = pairs.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col(copies))))
    return pairs.select("user_id", "doc_a", "doc_b")


def covisit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view paired with every view of the same reader, self pairs included."""
    return _expand(_row_pairs(spark, data_dir))


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-visit rows in one orientation (first document id smaller)."""
    return _expand(_row_pairs(spark, data_dir).where(F.col("doc_a") < F.col("doc_b")))


def document_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view with its document's total view count."""
    return E.document_view_totals(views(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-counting totals and joined-row count of every co-visited pair."""
    return S.row_pair_counts(views(spark, data_dir))


def jaccard_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-counting Jaccard of every co-visited pair, out-of-range values kept."""
    return S.row_scores(views(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "covisit_join",
    "canonical_pairs",
    "document_view_totals",
    "pair_counts",
    "jaccard_score",
)
