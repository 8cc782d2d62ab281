"""Pair counts and Jaccard scores, in the two counting modes.

*Unique readers* (the stated metric): a view is a distinct (document,
reader) edge; ``jaccard = common readers / readers of either``, always in
(0, 1].

*Row counting* (what the original scorer computed): with ``m(u, d)`` views
of ``d`` by ``u``, a document's total is all of its rows (NULL readers
included) and the common count is ``sum_u m(u, a) * m(u, b)``. Repeat views
push this score above 1, to +Infinity or below 0.

Both modes aggregate before they join: per-(reader, document) counts go into
the co-visit join, and the per-document totals are joined to the much
smaller pair table afterwards. An optional ``by`` key (a batch id or a time
window) scores every group separately in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.functions.scoring import jaccard_ratio
from covisit.operators.covisit import count_pairs
from covisit.operators.edges import distinct_edges, valid_views
from covisit.settings import HOT_READER_DOCUMENTS

# Largest table of document totals that is broadcast to the pairs (about 40 bytes a row, so ~80 MB).
MAX_BROADCAST_TOTALS = 2_000_000


def audiences(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct readers per document, from distinct edges."""
    return edges.groupBy(*by, "document_id").agg(F.count(F.lit(1)).alias("viewers"))


def pair_overlaps(edges: DataFrame, by: Sequence[str] = (),
                  hot_threshold: int | None = HOT_READER_DOCUMENTS,
                  reader_rows: DataFrame | None = None) -> DataFrame:
    """Common readers of every co-viewed pair ``doc_a < doc_b``, from distinct edges."""
    return count_pairs(edges, by=by, hot_threshold=hot_threshold, reader_rows=reader_rows)


def attach_totals(pairs: DataFrame, totals: DataFrame, total_col: str,
                  by: Sequence[str] = (), names: tuple[str, str] = ("total_a", "total_b")
                  ) -> DataFrame:
    """Join a per-document total to both ends of each pair.

    Pairs are many more than documents, so the totals go to the pairs, unless there are too many of them to broadcast.
    """
    few = totals.count() <= MAX_BROADCAST_TOTALS
    for end, name in zip(("a", "b"), names):
        side = totals.select(*by, F.col("document_id").alias(f"doc_{end}"),
                             F.col(total_col).alias(name))
        pairs = pairs.join(F.broadcast(side) if few else side, [*by, f"doc_{end}"], "inner")
    return pairs


def overlap_counts(edges: DataFrame, hot_threshold: int | None = HOT_READER_DOCUMENTS,
                   reader_rows: DataFrame | None = None) -> DataFrame:
    """Audience sizes, overlap and union of every co-viewed pair."""
    counted = attach_totals(pair_overlaps(edges, hot_threshold=hot_threshold,
                                          reader_rows=reader_rows),
                            audiences(edges), "viewers",
                            names=("audience_a", "audience_b"))
    return counted.select(
        "doc_a", "doc_b", "audience_a", "audience_b", "in_common",
        (F.col("audience_a") + F.col("audience_b") - F.col("in_common")).alias("union_size"))


def scores_from_overlaps(counts: DataFrame) -> DataFrame:
    return counts.select("doc_a", "doc_b", (F.col("in_common").cast("double")
                                            / F.col("union_size").cast("double")).alias("jaccard"))


def distinct_similarity(views: DataFrame,
                        hot_threshold: int | None = HOT_READER_DOCUMENTS) -> DataFrame:
    """Unique-reader Jaccard of every co-viewed pair: ``doc_a, doc_b, jaccard``."""
    return scores_from_overlaps(overlap_counts(distinct_edges(views), hot_threshold,
                                               reader_rows=valid_views(views)))


def row_pair_counts(views: DataFrame, by: Sequence[str] = (),
                    hot_threshold: int | None = HOT_READER_DOCUMENTS) -> DataFrame:
    """Row-counting totals and common counts of every co-visited pair."""
    rows = views.where(F.col("document_id").isNotNull())
    totals = rows.groupBy(*by, "document_id").agg(F.count(F.lit(1)).alias("total"))
    per_reader = (rows.where(F.col("user_id").isNotNull())
                  .groupBy(*by, "document_id", "user_id").agg(F.count(F.lit(1)).alias("m")))
    common = count_pairs(per_reader, by=by, carry=["m"], weight=F.col("m_a") * F.col("m_b"),
                         hot_threshold=hot_threshold,
                         reader_rows=rows.where(F.col("user_id").isNotNull()))
    counted = attach_totals(common, totals, "total", by)
    return counted.select(*by, "doc_a", "doc_b", "total_a", "total_b", "in_common")


def row_scores(views: DataFrame, by: Sequence[str] = (),
               hot_threshold: int | None = HOT_READER_DOCUMENTS) -> DataFrame:
    """Row-counting Jaccard of every co-visited pair, out-of-range values kept."""
    counts = row_pair_counts(views, by, hot_threshold)
    return counts.select(*by, "doc_a", "doc_b",
                         jaccard_ratio("in_common", "total_a", "total_b").alias("jaccard"))


def similarity(views: DataFrame, distinct: bool = True,
               hot_threshold: int | None = HOT_READER_DOCUMENTS) -> DataFrame:
    """Scores of one batch of views: unique readers by default, row counts on request."""
    if distinct:
        return distinct_similarity(views, hot_threshold)
    return row_scores(views, hot_threshold=hot_threshold)


def both_directions(scores: DataFrame) -> DataFrame:
    """Each pair as two neighbour rows: ``document_id, similar_id, jaccard``."""
    return scores.select(F.inline(F.array(
        F.struct(F.col("doc_a").alias("document_id"), F.col("doc_b").alias("similar_id"),
                 F.col("jaccard")),
        F.struct(F.col("doc_b").alias("document_id"), F.col("doc_a").alias("similar_id"),
                 F.col("jaccard")))))


def neighbour_degrees(scores: DataFrame) -> DataFrame:
    """Per document: number of co-viewed documents and its best score."""
    return both_directions(scores).groupBy("document_id").agg(
        F.count(F.lit(1)).alias("neighbours"), F.max("jaccard").alias("best_jaccard"))


def neighbour_scores(views: DataFrame, documents: DataFrame,
                     hot_threshold: int | None = HOT_READER_DOCUMENTS) -> DataFrame:
    """Unique-reader scores of the pairs that contain one of ``documents``.

    Output rows are ``document_id`` (a chosen document), ``similar_id`` and
    ``jaccard``. Only the chosen documents' co-visits are joined, so serving
    a few documents does not score the whole catalogue.
    """
    edges = distinct_edges(views)
    chosen = edges.join(documents.select("document_id").distinct(), "document_id", "left_semi")
    common = count_pairs(chosen, edges, relation="!=", hot_threshold=hot_threshold,
                         reader_rows=valid_views(views))
    counted = attach_totals(common, audiences(edges), "viewers")
    return counted.select(
        F.col("doc_a").alias("document_id"), F.col("doc_b").alias("similar_id"),
        jaccard_ratio("in_common", "total_a", "total_b").alias("jaccard"))
