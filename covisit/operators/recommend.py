"""Unread documents for every reader, by similarity to what they have read.

A reader's candidates are the neighbours of all their documents, which for a document that
everybody reads is the whole catalogue. Few of them can make the list. Say a reader has read n documents. If a
candidate stands at place n + k or further down in a document's neighbour list, at least k of those
before it are unread, and all of them score at least as high. So the first n + k - 1 places suffice.

Lists are cut into blocks. The first blocks serve nearly all readers completely. For crawlers, whose n is large, they give
the score that the k-th recommendation has at least, and only further blocks whose best score reaches it are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.edges import distinct_edges, reader_degrees, valid_views
from covisit.operators.similarity import both_directions, overlap_counts, scores_from_overlaps
from covisit.operators.skew import join_groups
from covisit.settings import TOP_K
from covisit.sources.snapshots import checkpoint_base

# Places of a neighbour list in one block.
BLOCK = 32


def neighbour_blocks(scores: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each document's neighbours, best first, in blocks: ``document_id, block, best, similar``."""
    order = Window.partitionBy("document_id").orderBy(F.desc("jaccard"), "similar_id")
    placed = both_directions(scores).withColumn("place", F.row_number().over(order))
    return placed.groupBy("document_id", F.floor((F.col("place") - 1) / block).alias("block")).agg(
        F.max("jaccard").alias("best"), F.array_sort(F.collect_list(F.struct("place", "similar_id", "jaccard"))).alias("similar"))


def _found(asked: DataFrame, blocks: DataFrame) -> DataFrame:
    """The blocks that each reader asks for, cut at place ``reach``: ``user_id, document_id, similar``."""
    key = ["document_id", "block"]
    wanted = asked.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    found = join_groups(asked, blocks.drop("best").join(wanted, key), key)
    near = F.slice("similar", F.lit(1), (F.col("reach") - F.col("similar")[0]["place"] + 1).cast("int"))
    return found.select("user_id", "document_id", near.alias("similar"))


def _candidates(found: DataFrame) -> DataFrame:
    """One row per neighbour in ``found``: ``user_id, document_id, why``."""
    return (found.select("user_id", "document_id", F.explode("similar").alias("s"))
            .select("user_id", F.col("s.similar_id").alias("document_id"),
                    F.struct("s.jaccard", (-F.col("document_id")).alias("of")).alias("why")))


def _best_unread(candidates: DataFrame, k: int) -> DataFrame:
    """Each reader's ``k`` best candidates with their rank; those with a row without ``why`` are read."""
    unread = (candidates.groupBy("user_id", "document_id")
              .agg(F.max("why").alias("why"), F.max(F.col("why").isNull()).alias("read")).where(~F.col("read")))
    order = Window.partitionBy("user_id").orderBy(F.desc("why.jaccard"), "document_id")
    return (unread.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "document_id", "why"))


def _best_of_few(asked: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Recommendations for readers whom the first blocks serve completely.

    A row is a read document with its neighbours. They are brought together by reader once and taken apart only there.
    """
    own = F.array(F.struct(F.lit(0).alias("place"), F.col("document_id").alias("similar_id"), F.lit(None).cast("double").alias("jaccard")))
    rows = (_found(asked, blocks).repartition("user_id")
            .select("user_id", "document_id", F.explode(F.concat("similar", own)).alias("s")))
    why = F.when(F.col("s.jaccard").isNotNull(), F.struct("s.jaccard", (-F.col("document_id")).alias("of")))
    return _best_unread(rows.select("user_id", F.col("s.similar_id").alias("document_id"), why.alias("why")), k)


def recommend(views: DataFrame, k: int = TOP_K, block: int = BLOCK) -> DataFrame:
    """The ``k`` unread documents that are most similar to one that the reader has read.

    Returns ``user_id, rank, document_id, score, because_of``; ``because_of`` is the read document that gives the score,
    the smallest id on ties. Readers without candidates have no rows.
    """
    checkpoint_base(views.sparkSession)
    edges = distinct_edges(views).checkpoint()
    scores = scores_from_overlaps(overlap_counts(edges, reader_rows=valid_views(views)))
    blocks = neighbour_blocks(scores, block).checkpoint()
    reach = reader_degrees(edges).select("user_id", (F.col("documents") + k - 1).alias("reach"))
    asked = edges.join(reach, "user_id").withColumn("block", F.lit(0).cast("bigint"))
    best = _best_of_few(asked.where(F.col("reach") <= block), blocks, k)

    heavy = asked.where(F.col("reach") > block)
    if not heavy.isEmpty():
        heavy = heavy.checkpoint()
        nothing = F.lit(None).cast("struct<jaccard: double, of: bigint>")
        read = heavy.select("user_id", "document_id", nothing.alias("why"))
        first = _best_unread(_candidates(_found(heavy, blocks)).unionByName(read), k).checkpoint()
        least = first.where(F.col("rank") == k).select("user_id", F.col("why.jaccard").alias("least"))
        more = (heavy.drop("block").join(least, "user_id", "left")
                .join(blocks.where("block > 0").select("document_id", "block", "best"), "document_id")
                .where((F.col("block") * block < F.col("reach")) & (F.col("best") >= F.coalesce("least", F.lit(0.0))))
                .select("user_id", "document_id", "reach", "block"))
        found = _candidates(_found(more.checkpoint(), blocks)).unionByName(first.drop("rank"))
        best = best.unionByName(_best_unread(found.unionByName(read), k))
    return best.select("user_id", "rank", "document_id", F.col("why.jaccard").alias("score"), (-F.col("why.of")).alias("because_of"))
