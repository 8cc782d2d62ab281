"""The stored pair history: union, blend, ordered fold, checks and diffs.

The history holds one score per pair (``doc_a < doc_b``). The original job
folded every batch into it with ``new = (old + batch) / 2``, or kept
whichever side existed; a NULL stored score counts as absent. The fold over
many batches blends a pair's latest 64 scores one after the other, in the same
floating-point steps as batch after batch. All earlier scores come in as one weighted
sum, whose share of the result is below a double's precision unless scores are
infinite. So no list grows with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.schemas import SCORES

# Latest scores of a pair that are blended one by one.
EXACT_BLENDS = 64

NOT_ORDERED = "not_ordered"
REPEATED_PAIR = "repeated_pair"
NULL_SCORE = "null_score"
OUT_OF_RANGE = "out_of_range"


def empty_history(spark: SparkSession) -> DataFrame:
    """A new, empty history with the score schema."""
    return spark.createDataFrame([], SCORES)


def as_history(df: DataFrame) -> DataFrame:
    """Take the first three columns by position as ``doc_a, doc_b, jaccard`` (double).

    Score tables arrive under other names too (the relation record uses
    ``document_a, document_b, jaccard_index``), so columns are matched by
    position, as the original union did.
    """
    a, b, j = df.columns[:3]
    return df.select(F.col(a).cast("long").alias("doc_a"), F.col(b).cast("long").alias("doc_b"),
                     F.col(j).cast("double").alias("jaccard"))


def union_history(scores: DataFrame, history: DataFrame) -> DataFrame:
    """Every batch score row followed by every stored row; a pair may appear twice."""
    return as_history(scores).unionByName(as_history(history))


def blend_history(history: DataFrame, scores: DataFrame) -> DataFrame:
    """One blend step: the mean where both scores exist, else the one that exists."""
    h = as_history(history).withColumnRenamed("jaccard", "old")
    s = as_history(scores).withColumnRenamed("jaccard", "new")
    both = h.join(s, ["doc_a", "doc_b"], "full_outer")
    blended = (F.when(F.col("old").isNotNull() & F.col("new").isNotNull(),
                      (F.col("old") + F.col("new")) / 2)
               .otherwise(F.coalesce(F.col("new"), F.col("old"))))
    return both.select("doc_a", "doc_b", blended.alias("jaccard"))


def fold_history(history: DataFrame | None, batch_scores: DataFrame,
                 order_col: str) -> DataFrame:
    """Blend many batches into the history in ``order_col`` order.

    ``batch_scores`` holds ``order_col, doc_a, doc_b, jaccard``. Each pair
    starts from its stored score (absent or NULL: the first batch score
    wins) and takes ``(acc + s) / 2`` for every later batch it occurs in.
    ``history=None`` starts from an empty history without joining one.
    """
    latest_first = Window.partitionBy("doc_a", "doc_b").orderBy(
        F.col("jaccard").isNull(), F.desc(order_col), F.desc("jaccard"))
    score, place = F.col("jaccard"), F.col("_place")
    recent = score.isNotNull() & (place <= EXACT_BLENDS)
    per_pair = (batch_scores.select("doc_a", "doc_b", "jaccard", F.row_number().over(latest_first).alias("_place"))
                .groupBy("doc_a", "doc_b").agg(
        F.array_sort(F.collect_list(F.when(recent, F.struct((-place).alias("o"), score.alias("s"))))).alias("seq"),
        F.sum(F.when(place > EXACT_BLENDS, score * _halved(place - EXACT_BLENDS))).alias("earlier"),
        F.max_by(score, F.when(score.isNotNull(), place)).alias("first"),
        (F.count(score) - EXACT_BLENDS).alias("n_earlier")))
    if history is None:
        both = per_pair.withColumn("old", F.lit(None).cast("double"))
    else:
        h = as_history(history).withColumnRenamed("jaccard", "old")
        both = h.join(per_pair, ["doc_a", "doc_b"], "full_outer")
    start = F.when(F.col("n_earlier") > 0, F.coalesce("old", "first") * _halved(F.col("n_earlier"))
                   + F.col("earlier")).otherwise(F.col("old"))
    folded = F.aggregate(
        F.coalesce(F.col("seq"), F.array().cast("array<struct<o:int,s:double>>")),
        start,
        lambda acc, x: F.when(acc.isNull(), x["s"]).otherwise((acc + x["s"]) / 2))
    return both.select("doc_a", "doc_b", folded.alias("jaccard"))


def _halved(times: Column) -> Column:
    """What is left of 1 after halving it; never 0, so that an infinite score stays infinite."""
    return F.pow(F.lit(0.5), F.least(times, F.lit(1000)))


def validate_history(history: DataFrame) -> DataFrame:
    """Stored rows that break the rules, with the first problem found.

    Rules: ``doc_a < doc_b``; one row per pair; a score present and in
    (0, 1] (NaN and infinities are out of range).
    """
    h = as_history(history)
    copies = F.count(F.lit(1)).over(Window.partitionBy("doc_a", "doc_b"))
    j = F.col("jaccard")
    in_range = (j > 0) & (j <= 1) & ~F.isnan(j)
    problem = (F.when(~(F.col("doc_a") < F.col("doc_b")) | F.col("doc_a").isNull()
                      | F.col("doc_b").isNull(), F.lit(NOT_ORDERED))
               .when(F.col("_copies") > 1, F.lit(REPEATED_PAIR))
               .when(j.isNull(), F.lit(NULL_SCORE))
               .when(~in_range, F.lit(OUT_OF_RANGE)))
    return (h.withColumn("_copies", copies)
            .withColumn("problem", problem)
            .where(F.col("problem").isNotNull())
            .select("doc_a", "doc_b", "jaccard", "problem"))


def diff_history(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Pairs that are new, dropped, or changed by more than ``tolerance``."""
    o = as_history(old).select("doc_a", "doc_b", F.col("jaccard").alias("old_jaccard"),
                               F.lit(True).alias("_in_old"))
    n = as_history(new).select("doc_a", "doc_b", F.col("jaccard").alias("new_jaccard"),
                               F.lit(True).alias("_in_new"))
    both = o.join(n, ["doc_a", "doc_b"], "full_outer")
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    status = (F.when(~in_old, F.lit("new"))
              .when(~in_new, F.lit("dropped"))
              .when(F.col("old_jaccard").isNull()
                    | (F.abs(F.col("old_jaccard") - F.col("new_jaccard")) > tolerance)
                    | F.isnan(F.col("old_jaccard")), F.lit("changed")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("doc_a", "doc_b", "old_jaccard", "new_jaccard", "status"))
