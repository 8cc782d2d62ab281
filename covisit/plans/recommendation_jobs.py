"""Recommendations for readers, and how well the similar-documents lists predict what they open next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.operators.edges import edge_history
from covisit.operators.ranking import rank_neighbours
from covisit.operators.recommend import recommend
from covisit.operators.similarity import neighbour_scores
from covisit.operators.triples import MIN_READERS, also_read
from covisit.plans.similarity_jobs import views
from covisit.settings import TOP_K
from covisit.sources.snapshots import checkpoint_base
from covisit.sources.tables import read_table

# Scores of all pairs of documents with a common reader, in both directions, from edges e.
_BOTH_WAYS = """
aud AS (SELECT document_id, count(*) AS n FROM e GROUP BY document_id),
common AS (SELECT l.document_id AS d, q.document_id AS s, count(*) AS c
           FROM e l JOIN e q ON l.user_id = q.user_id AND l.document_id <> q.document_id GROUP BY 1, 2),
sc AS (SELECT d, s, CAST(c AS DOUBLE) / (x.n + y.n - c) AS jaccard
       FROM common JOIN aud x ON x.document_id = d JOIN aud y ON y.document_id = s)
"""

READER_RECOMMENDATIONS_SQL = f"""
WITH e AS (SELECT DISTINCT document_id, user_id FROM doc_views
           WHERE document_id IS NOT NULL AND user_id IS NOT NULL), {_BOTH_WAYS},
cand AS (SELECT e.user_id, sc.s AS document_id, sc.jaccard, e.document_id AS because_of,
                row_number() OVER (PARTITION BY e.user_id, sc.s ORDER BY sc.jaccard DESC, e.document_id) AS k
         FROM e JOIN sc ON sc.d = e.document_id),
unread AS (SELECT * FROM cand WHERE k = 1
           AND NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = cand.user_id AND e.document_id = cand.document_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY jaccard DESC, document_id) AS rank FROM unread)
SELECT user_id, CAST(rank AS INTEGER) AS rank, document_id, jaccard AS score, because_of FROM ranked WHERE rank <= 10
"""

EVALUATE_SIMILAR_DOCUMENTS_SQL = f"""
WITH seen AS (SELECT document_id, user_id, min(batch_id) AS b FROM doc_views
              WHERE document_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY b DESC, document_id DESC) AS back,
             count(*) OVER (PARTITION BY user_id) AS n FROM seen),
e AS (SELECT document_id, user_id FROM o WHERE n = 1 OR back > 1), {_BOTH_WAYS},
lists AS (SELECT d, s, row_number() OVER (PARTITION BY d ORDER BY jaccard DESC, s) AS rank FROM sc),
trials AS (SELECT p.document_id, l.document_id AS next_id FROM o l JOIN o p ON l.user_id = p.user_id AND l.back = 1 AND p.back = 2)
SELECT t.document_id, count(*) AS trials, count(lists.rank) AS hits, sum(coalesce(1.0 / lists.rank, 0)) / count(*) AS mean_reciprocal_rank
FROM trials t LEFT JOIN lists ON lists.d = t.document_id AND lists.s = t.next_id AND lists.rank <= 10
GROUP BY t.document_id
"""

# Sets of three documents that enough readers have read, seen from each of their pairs.
READERS_OF_BOTH_ALSO_READ_SQL = f"""
WITH e AS (SELECT DISTINCT document_id AS d, user_id AS u FROM doc_views WHERE document_id IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT x.d AS a, y.d AS b, count(*) AS n FROM e x JOIN e y ON x.u = y.u AND x.d < y.d GROUP BY 1, 2),
t AS (SELECT x.d AS a, y.d AS b, z.d AS c, count(*) AS n FROM e x JOIN e y ON x.u = y.u AND x.d < y.d
      JOIN e z ON y.u = z.u AND y.d < z.d GROUP BY 1, 2, 3 HAVING count(*) >= {MIN_READERS}),
m AS (SELECT a, b, c, n FROM t UNION ALL SELECT a, c, b, n FROM t UNION ALL SELECT b, c, a, n FROM t),
aud AS (SELECT d, count(*) AS n FROM e GROUP BY d)
SELECT m.a AS doc_a, m.b AS doc_b, m.c AS also_read, m.n AS readers, m.n / p.n AS confidence,
       m.n / p.n / (aud.n / (SELECT count(DISTINCT u) FROM e)) AS lift
FROM m JOIN p ON p.a = m.a AND p.b = m.b JOIN aud ON aud.d = m.c
"""


def evaluate_lists(landed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Hold out each reader's last document and look it up in the list of the one before it.

    ``landed`` has ``batch_id, document_id, user_id``. The lists are built without the held-out views. Returns
    ``document_id, trials, hits, mean_reciprocal_rank`` for every document that was the last but one of some reader.
    """
    checkpoint_base(landed.sparkSession)
    seen = edge_history(landed).select("document_id", "user_id", "first_batch").checkpoint()
    latest = Window.partitionBy("user_id").orderBy(F.desc("first_batch"), F.desc("document_id"))
    # At most two rows of a reader leave a task, however much they read.
    ends = seen.withColumn("back", F.row_number().over(latest)).where("back <= 2")
    trials = (ends.groupBy("user_id").agg(F.max(F.when(F.col("back") == 1, F.col("document_id"))).alias("similar_id"),
                                          F.max(F.when(F.col("back") == 2, F.col("document_id"))).alias("document_id"))
              .where("document_id IS NOT NULL").checkpoint())
    held_out = trials.select("user_id", F.col("similar_id").alias("document_id"))
    known = seen.select("document_id", "user_id").join(held_out, ["user_id", "document_id"], "left_anti").checkpoint()
    # Only these documents' lists are needed. Equal trials are counted first, so that a popular document is one row per list place.
    lists = rank_neighbours(neighbour_scores(known, trials), k)
    tried = trials.groupBy("document_id", "similar_id").agg(F.count(F.lit(1)).alias("n"))
    return (tried.join(lists, ["document_id", "similar_id"], "left").groupBy("document_id").agg(
        F.sum("n").alias("trials"), F.sum(F.when(F.col("rank").isNotNull(), F.col("n")).otherwise(0)).alias("hits"),
        (F.sum(F.coalesce(F.col("n") / F.col("rank"), F.lit(0.0))) / F.sum("n")).alias("mean_reciprocal_rank")))


def reader_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader's ten best unread documents, each with the read document that explains it."""
    return recommend(views(spark, data_dir))


def evaluate_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the similar-documents lists hold what readers opened next."""
    return evaluate_lists(read_table(spark, data_dir, "doc_views"))


def readers_of_both_also_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for someone who has opened two documents: what at least five readers of both also read."""
    return also_read(views(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "reader_recommendations",
    "evaluate_similar_documents",
    "readers_of_both_also_read",
)
