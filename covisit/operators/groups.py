"""Groups of documents that are read together, by following each document's closest neighbour.

The closest neighbour is the one with the highest score, the smallest id on ties. Such links form no ring of
three or more documents: around a ring all scores would be equal, and then the ids would have to fall all the way round. So every group
has exactly one pair of documents that are each other's closest, and all others lead there. Each pass lets every document
skip to where its present target leads, which halves the way, so long chains need few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.operators.ranking import rank_neighbours
from covisit.operators.similarity import both_directions
from covisit.sources.snapshots import checkpoint_base


def related_groups(scores: DataFrame) -> DataFrame:
    """``document_id, group_id, documents, closest_id`` for every document in ``scores(doc_a, doc_b, jaccard)``.

    ``group_id`` is the smallest document id of the group and ``documents`` its size.
    """
    checkpoint_base(scores.sparkSession)
    links = rank_neighbours(both_directions(scores), 1).select("document_id", F.col("similar_id").alias("closest_id")).checkpoint()
    back = links.select(F.col("document_id").alias("closest_id"), F.col("closest_id").alias("its"))
    # The smaller one of a mutual pair leads to itself.
    ends = (F.col("its") == F.col("document_id")) & (F.col("document_id") < F.col("closest_id"))
    ways = links.join(back, "closest_id").select(
        "document_id", "closest_id", F.when(ends, F.col("document_id")).otherwise(F.col("closest_id")).alias("target"))
    moved = True
    while moved:
        ways = ways.checkpoint()
        onward = ways.select(F.col("document_id").alias("target"), F.col("target").alias("next"))
        further = ways.join(onward, "target").checkpoint()
        moved = not further.where("next != target").isEmpty()
        ways = further.select("document_id", "closest_id", F.col("next").alias("target"))
    groups = ways.groupBy("target").agg(F.min("document_id").alias("group_id"), F.count(F.lit(1)).alias("documents"))
    return ways.join(groups, "target").select("document_id", "group_id", "documents", "closest_id")
