"""Sketches for catalogues too large for exact audiences or exact pair scores.

*Audience size*: an HLL sketch per document (``hll_sketch_agg``), which can be
stored and merged with later sketches; repeated views do not change it.

*Pair similarity*: a bottom-k MinHash sketch per document — the ``k``
smallest 64-bit hashes of its readers. For two documents let ``tau`` be the
smaller of their ``k``-th hashes (no limit for a document with fewer than
``k`` readers). Every reader of either document hashing at or below ``tau``
is in one of the two sketches, so those readers are a uniform sample of the
union of at least ``k`` readers, and the share of them that read both
documents estimates the Jaccard score; it is exact when both audiences are
smaller than ``k``. Candidate pairs are documents whose sketches share a
hash, found with the same grid-split join as the exact co-visit join but
over at most ``k`` entries per document instead of whole audiences.

*Strong pairs*: to list only pairs above a score, candidates come from
MinHash banding instead (locality-sensitive hashing). Every reader gets
``bands * rows`` seeded hashes; per document and hash seed the smallest one
is kept, which matches between two documents with probability equal to
their Jaccard score ``J``. A band joins ``rows`` of these minima into one
key, and documents that share a key in any band are candidates, so a pair
becomes a candidate with probability ``1 - (1 - J**rows)**bands``. With 40
bands of 2 that is 0.999 at ``J = 0.4``, 0.98 at 0.3, 0.33 at 0.1 and 0.016
at 0.02: weakly related pairs, the bulk of all co-visits, are mostly never
formed. Candidates are then scored with the bottom-k sketches as above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.covisit import reader_pairs
from covisit.operators.edges import valid_views
from covisit.operators.similarity import attach_totals, pair_overlaps
from covisit.sources.snapshots import checkpoint_base

# Default sketch size: estimates have a standard error of at most 0.5 / sqrt(k).
SKETCH_SIZE = 512
# HLL precision (log2 of buckets): relative standard error about 1.6%/sqrt(2**(lg-10)).
HLL_LG_K = 14
_NO_LIMIT = (1 << 63) - 1
# MinHash banding for strong pairs: number of bands and minima per band.
BANDS = 40
ROWS_PER_BAND = 2


def approx_audience(views: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct readers per document: ``document_id, approx_viewers``."""
    sketches = valid_views(views).groupBy("document_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    return sketches.select("document_id",
                           F.hll_sketch_estimate("sketch").cast("double").alias("approx_viewers"))


def minhash_sketches(views: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Bottom-k reader hashes per document: ``document_id, h`` rows and the sketch arrays."""
    hashed = (valid_views(views).select("document_id", F.xxhash64("user_id").alias("h"))
              .distinct())
    rank = F.row_number().over(Window.partitionBy("document_id").orderBy("h"))
    return hashed.withColumn("_r", rank).where(F.col("_r") <= k).drop("_r")


def _sketch_arrays(entries: DataFrame, k: int) -> DataFrame:
    """Per document: its sorted sketch and ``tau``, its ``k``-th hash or no limit."""
    arrays = entries.groupBy("document_id").agg(
        F.array_sort(F.collect_list("h")).alias("sketch"))
    return arrays.select(
        "document_id", "sketch",
        F.when(F.size("sketch") >= k, F.element_at("sketch", -1))
        .otherwise(F.lit(_NO_LIMIT)).alias("tau"))


def _estimate(candidates: DataFrame, arrays: DataFrame) -> DataFrame:
    """Jaccard estimate of each ``doc_a, doc_b`` candidate from both sketches."""
    for end in ("a", "b"):
        side = arrays.select(F.col("document_id").alias(f"doc_{end}"),
                             F.col("sketch").alias(f"s_{end}"), F.col("tau").alias(f"t_{end}"))
        candidates = candidates.join(side, f"doc_{end}")
    tau = F.least("t_a", "t_b")
    below_a = F.filter("s_a", lambda x: x <= tau)
    below_b = F.filter("s_b", lambda x: x <= tau)
    both = F.size(F.array_intersect(below_a, below_b))
    union = F.size(below_a) + F.size(below_b) - both
    return candidates.select("doc_a", "doc_b",
                             (both.cast("double") / union.cast("double")).alias("approx_jaccard"))


def approx_pair_scores(views: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Estimated Jaccard of every candidate pair: ``doc_a, doc_b, approx_jaccard``.

    A hash in both sketches is at or below both limits, so the join that finds the candidates also
    counts their common readers. Of the sketch with the lower limit all hashes count; only the other one is
    looked up, and no row of a pair carries a sketch from one shuffle to the next.
    """
    checkpoint_base(views.sparkSession)
    entries = minhash_sketches(views, k).checkpoint()  # read by the join, its count of readers and the sketches
    arrays = _sketch_arrays(entries, k)
    limits = arrays.select("document_id", F.struct("tau", F.size("sketch").alias("n")).alias("limit"))
    pairs = attach_totals(pair_overlaps(entries.withColumnRenamed("h", "user_id")), limits, "limit", names=("a", "b"))
    a_is_lower = F.col("a.tau") < F.col("b.tau")
    lower, higher = F.when(a_is_lower, F.col("a")).otherwise(F.col("b")), F.when(a_is_lower, F.col("b")).otherwise(F.col("a"))
    pairs = pairs.select("doc_a", "doc_b", "in_common", lower.alias("lower"), higher.alias("higher"),
                         F.when(a_is_lower, F.col("doc_b")).otherwise(F.col("doc_a")).alias("document_id"))
    below = F.when(F.col("higher.tau") == F.col("lower.tau"), F.col("higher.n")).otherwise(
        F.size(F.filter("sketch", lambda h: h <= F.col("lower.tau"))))
    return pairs.join(arrays.select("document_id", "sketch"), "document_id").select(
        "doc_a", "doc_b", (F.col("in_common") / (F.col("lower.n") + below - F.col("in_common"))).alias("approx_jaccard"))


def band_keys(views: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Per document and band, one key of its ``rows`` reader-hash minima: ``band, key, document_id``.

    All minima are taken in one grouped aggregation with map-side partials, so the
    shuffle carries one row per document and partition; only its results are expanded.
    """
    reader = F.xxhash64("user_id")
    minima = (valid_views(views).select("document_id", reader.alias("u")).groupBy("document_id")
              .agg(*[F.min(F.xxhash64("u", F.lit(j))).alias(f"m{j}") for j in range(bands * rows)]))
    keys = F.array(*[F.struct(F.lit(b).alias("band"),
                              F.xxhash64(F.lit(b), *[f"m{b * rows + j}" for j in range(rows)]).alias("key"))
                     for b in range(bands)])
    return minima.select("document_id", F.explode(keys).alias("k")).select("k.band", "k.key", "document_id")


def approx_strong_pairs(views: DataFrame, k: int = SKETCH_SIZE, bands: int = BANDS,
                        rows: int = ROWS_PER_BAND) -> DataFrame:
    """Estimated Jaccard of the pairs that share a MinHash band: ``doc_a, doc_b, approx_jaccard``.

    Documents with a common band key are paired by the same grid-split join
    as the co-visit join (a key shared by very many documents is spread over
    a grid of tasks), one pair is kept however many bands it shares, and the
    survivors are estimated from the bottom-k sketches.
    """
    keys = band_keys(views, bands, rows)
    candidates = (reader_pairs(keys, by=["band"], user_col="key", relation="<")
                  .select("doc_a", "doc_b").distinct())
    # Used three times below: computed once and kept in the checkpoint folder.
    checkpoint_base(views.sparkSession)
    candidates = candidates.checkpoint()
    # Sketches only for documents in some candidate pair.
    paired = (candidates.select(F.col("doc_a").alias("document_id"))
              .union(candidates.select("doc_b")).distinct())
    entries = minhash_sketches(views.join(paired, "document_id", "left_semi"), k)
    return _estimate(candidates, _sketch_arrays(entries, k))
