"""Global top-k pair lists, per-document neighbour lists and the public export.

Top-k is sort-and-limit, which Spark plans as ``TakeOrderedAndProject``:
every task keeps its own k best and only those reach the final merge. The
per-document lists use ``row_number() <= k``, which Spark plans with a
``WindowGroupLimit`` before the shuffle, so a popular document ships at
most k candidates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.similarity import both_directions
from covisit.settings import TOP_K


def top_pairs(scores: DataFrame, k: int = TOP_K, ascending: bool = False) -> DataFrame:
    """The ``k`` best (or, with ``ascending``, worst) pairs with rank 1..k.

    Ties break by ``doc_a`` then ``doc_b``. Ascending order puts NULL scores
    first, as the original list did.
    """
    score = F.asc_nulls_first("jaccard") if ascending else F.desc_nulls_last("jaccard")
    order = [score, F.asc("doc_a"), F.asc("doc_b")]
    best = scores.select("doc_a", "doc_b", "jaccard").orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "doc_a", "doc_b", "jaccard")


def nearest_neighbours(scores: DataFrame, k: int = TOP_K,
                       documents: DataFrame | None = None) -> DataFrame:
    """Each document's ``k`` best neighbours: ``document_id, similar_id, jaccard, rank``.

    Ties break by ``similar_id``. ``documents`` (a frame with a
    ``document_id`` column) restricts the lists to those documents.
    """
    both = both_directions(scores)
    if documents is not None:
        both = both.join(documents.select("document_id").distinct(), "document_id",
                         "left_semi")
    return rank_neighbours(both, k)


def rank_neighbours(neighbours: DataFrame, k: int = TOP_K) -> DataFrame:
    """Keep each document's ``k`` best ``similar_id`` rows, ranked from 1."""
    w = Window.partitionBy("document_id").orderBy(F.desc("jaccard"), F.asc("similar_id"))
    return (neighbours.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("document_id", "similar_id", "jaccard", "rank"))


def relation_export(history: DataFrame) -> DataFrame:
    """The public relation record: ``document_a, document_b, jaccard_index`` (float)."""
    return history.select(F.col("doc_a").alias("document_a"),
                          F.col("doc_b").alias("document_b"),
                          F.col("jaccard").cast("float").alias("jaccard_index"))
