"""The most similar pairs without forming every co-viewed pair.

Two documents with a score of at least t have at least the share t of each audience in common. So if
each audience is put in one common order, their first common reader stands among the first
``size - t size + 1`` readers of both: only these prefixes need to be joined. The order is by how much a reader reads, so prefixes hold
readers who form few pairs, and crawlers come last. Audiences whose sizes differ by more than t can't reach it either.

The bound starts at 1 and is halved until enough pairs reach it; no pair that was never formed can then beat them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.covisit import reader_pairs
from covisit.operators.edges import distinct_edges, reader_degrees
from covisit.operators.ranking import top_pairs
from covisit.operators.similarity import distinct_similarity
from covisit.operators.skew import join_groups
from covisit.settings import HOT_READER_DOCUMENTS, TOP_K
from covisit.sources.snapshots import checkpoint_base

# Bounds 1, 1/2, 1/4 ...; below the last one all pairs are scored.
HALVINGS = 5


class BoundedTop(NamedTuple):
    """The list, the number of pairs formed for it, and one over the bound it was found with (None: all pairs)."""

    pairs: DataFrame
    formed: int | None
    parts: int | None


def _placed_edges(edges: DataFrame) -> DataFrame:
    """Edges with the audience's ``size`` and how many of its readers read less than this one, ``before``.

    Readers are counted by document and number of documents read, so no task sorts a whole audience.
    """
    known = edges.join(reader_degrees(edges), "user_id")
    counts = known.groupBy("document_id", "documents").agg(F.count(F.lit(1)).alias("n"))
    of = Window.partitionBy("document_id")
    places = counts.select("document_id", "documents", "n", F.sum("n").over(of).alias("size"),
                           (F.sum("n").over(of.orderBy("documents")) - F.col("n")).alias("before")).checkpoint()
    # Who reads one document only is counted, but forms no pair.
    return join_groups(known.where("documents > 1"), places.where("documents > 1"), ["document_id", "documents"])


def _share(size: Column, parts: int) -> Column:
    """A size divided by ``parts``, rounded up."""
    return F.ceil(size / parts)


def _scored(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Exact scores of ``doc_a, doc_b, size_a, size_b``: the smaller audience is looked up in the larger one."""
    a_first = F.col("size_a") <= F.col("size_b")
    sides = candidates.withColumn("document_id", F.when(a_first, F.col("doc_a")).otherwise(F.col("doc_b"))).withColumn(
        "other", F.when(a_first, F.col("doc_b")).otherwise(F.col("doc_a")))
    readers = sides.join(edges, "document_id").drop("document_id").withColumnRenamed("other", "document_id")
    return (readers.join(edges, ["document_id", "user_id"]).groupBy("doc_a", "doc_b", "size_a", "size_b")
            .agg(F.count(F.lit(1)).alias("c"))
            .select("doc_a", "doc_b", (F.col("c").cast("double") / (F.col("size_a") + F.col("size_b") - F.col("c"))).alias("jaccard")))


def bounded_top_pairs(views: DataFrame, k: int = TOP_K, hot_threshold: int | None = HOT_READER_DOCUMENTS) -> BoundedTop:
    """The ``k`` pairs with the highest unique-reader score, exact and with the same ties as the full ranking."""
    checkpoint_base(views.sparkSession)
    edges = distinct_edges(views).checkpoint()
    placed = _placed_edges(edges).checkpoint()
    for parts in (1 << i for i in range(HALVINGS)):
        prefix = placed.where(F.col("before") <= F.col("size") - _share(F.col("size"), parts))
        pairs = reader_pairs(prefix, carry=["size"], hot_threshold=hot_threshold)
        alike = F.least("size_a", "size_b") * parts >= F.greatest("size_a", "size_b")
        candidates = pairs.where(alike).distinct().checkpoint()
        found = _scored(candidates, edges).where(F.col("jaccard") >= 1 / parts).checkpoint()
        if found.count() >= k:
            return BoundedTop(top_pairs(found, k), candidates.count(), parts)
    return BoundedTop(top_pairs(distinct_similarity(views, hot_threshold), k), None, None)
