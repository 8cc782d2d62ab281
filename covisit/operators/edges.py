"""Views as reader-document edges, and the per-document and per-reader totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def valid_views(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Views with both a document and a reader; repeats kept."""
    return (views.where(F.col("document_id").isNotNull() & F.col("user_id").isNotNull())
            .select(*by, "document_id", "user_id"))


def distinct_edges(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (document, reader); names compare exactly."""
    return valid_views(views, by).distinct()


def edge_history(views: DataFrame) -> DataFrame:
    """Distinct edges with the batch each was first seen in and how often it occurs."""
    return (valid_views(views, ["batch_id"])
            .groupBy("document_id", "user_id")
            .agg(F.min("batch_id").alias("first_batch"), F.count(F.lit(1)).alias("views")))


def edges_first_seen_from(views: DataFrame, start_batch: int) -> DataFrame:
    """Edges whose first view is in batch ``start_batch`` or later."""
    return (edge_history(views).where(F.col("first_batch") >= start_batch)
            .select("document_id", "user_id", "first_batch"))


def document_view_totals(views: DataFrame) -> DataFrame:
    """Every view with its document's total row count (0 for a NULL document).

    Computed as a grouped count joined back, not a window: a window would
    send every view of a hot document to a single task.
    """
    totals = (views.where(F.col("document_id").isNotNull())
              .groupBy("document_id").agg(F.count(F.lit(1)).alias("total_views")))
    return (views.select("document_id", "user_id")
            .join(totals, "document_id", "left")
            .select("document_id", "user_id",
                    F.coalesce(F.col("total_views"), F.lit(0)).alias("total_views")))


def document_audience(views: DataFrame) -> DataFrame:
    """Per document: rows (repeats and NULL readers included) and distinct readers."""
    per_edge = (views.where(F.col("document_id").isNotNull())
                .groupBy("document_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_edge.groupBy("document_id").agg(
        F.sum("n").alias("views"), F.count("user_id").alias("viewers"))


def reader_document_counts(views: DataFrame) -> DataFrame:
    """Per reader: rows, distinct documents and first and last batch."""
    per_edge = (views.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "document_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min("batch_id").alias("lo"),
                     F.max("batch_id").alias("hi")))
    return per_edge.groupBy("user_id").agg(
        F.sum("n").alias("views"), F.count("document_id").alias("documents"),
        F.min("lo").alias("first_batch"), F.max("hi").alias("last_batch"))


def reader_degrees(edges: DataFrame) -> DataFrame:
    """Distinct documents per reader, from distinct edges."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("documents"))


def heavy_readers(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` readers with most distinct documents and the pairs each creates."""
    order = [F.desc("documents"), F.asc("user_id")]
    top = reader_degrees(edges).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "user_id", "documents",
        (F.col("documents") * (F.col("documents") - 1) / 2).cast("long").alias("pairs"))


def reader_pair_volume(views: DataFrame, threshold: int) -> DataFrame:
    """Pairs that each reader with over ``threshold`` documents creates, and the share of all readers' pairs."""
    readers = (distinct_edges(views).groupBy("user_id").agg(F.count(F.lit(1)).alias("documents"))
               .withColumn("pairs", F.expr("documents * (documents - 1) div 2")))
    total = readers.agg(F.sum("pairs")).scalar()
    return (readers.where(F.col("documents") > threshold)
            .select("user_id", "documents", "pairs", (F.col("pairs") / total).alias("pair_share")))


def batch_load(views: DataFrame) -> DataFrame:
    """Per batch: rows, distinct documents and readers, NULL rows and repeated rows."""
    per_edge = views.groupBy("batch_id", "document_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    both = F.col("document_id").isNotNull() & F.col("user_id").isNotNull()
    return per_edge.groupBy("batch_id").agg(
        F.sum("n").alias("views"),
        F.countDistinct("document_id").alias("documents"),
        F.countDistinct("user_id").alias("readers"),
        F.coalesce(F.sum(F.when(~both, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(both, F.col("n") - 1)), F.lit(0)).alias("repeat_rows"))
