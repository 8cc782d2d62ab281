"""Estimated audiences and similarities, for catalogues too large for exact scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import ranking as R
from covisit.operators import similarity as S
from covisit.operators import sketches as K
from covisit.plans.similarity_jobs import views
from covisit.settings import TOP_K

# Pairs reported by approx_pair_similarity: estimated score at least this.
STRONG_PAIR = 0.3
# Bands of one hash for the top list: a pair of score 0.1 is a candidate with probability 0.9998.
TOP_BANDS = 80


def _estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates under the exact scores' column name, for the shared rankers."""
    return K.approx_pair_scores(views(spark, data_dir)).withColumnRenamed(
        "approx_jaccard", "jaccard")


def approx_document_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct readers per document (HLL sketch)."""
    return K.approx_audience(views(spark, data_dir))


def approx_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly related pairs and their estimated unique-reader similarity.

    Candidates come from MinHash banding, so weakly related co-visited pairs
    are mostly never formed; see ``operators.sketches``.
    """
    scores = K.approx_strong_pairs(views(spark, data_dir))
    return scores.where(F.col("approx_jaccard") >= STRONG_PAIR)


def approx_top_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pairs with the highest estimated similarity.

    Candidates share at least one of ``TOP_BANDS`` reader-hash minima, which weakly related
    pairs seldom do and related ones nearly always. Where that gives too few pairs, the catalogue has hardly any
    related ones, and all pairs with a common reader are scored instead.
    """
    v = views(spark, data_dir)
    scores = K.approx_strong_pairs(v, bands=TOP_BANDS, rows=1)
    top = R.top_pairs(scores.withColumnRenamed("approx_jaccard", "jaccard"), TOP_K).checkpoint()
    if top.count() < TOP_K:
        top = R.top_pairs(S.distinct_similarity(v), TOP_K)
    return top.withColumnRenamed("jaccard", "approx_jaccard")


def approx_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's ten neighbours with the highest estimated similarity."""
    ranked = R.rank_neighbours(S.both_directions(_estimates(spark, data_dir)), TOP_K)
    return ranked.select("document_id", "similar_id", F.col("jaccard").alias("approx_jaccard"),
                         "rank")


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "approx_document_audience",
    "approx_pair_similarity",
    "approx_top_similar_pairs",
    "approx_similar_documents",
)
