"""What readers of two documents also read: sets of three documents with enough common readers.

Three documents have no more common readers than any two of them. So pairs are counted first, and only the views behind
pairs with enough readers go on. A reader's pairs are then matched by their first document too, which splits
a crawler's triples over as many join keys as it has read documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.operators.covisit import count_pairs, reader_pairs
from covisit.operators.edges import distinct_edges
from covisit.operators.similarity import audiences
from covisit.operators.skew import join_groups
from covisit.settings import HOT_READER_DOCUMENTS
from covisit.sources.snapshots import checkpoint_base

MIN_READERS = 5


def also_read(views: DataFrame, min_readers: int = MIN_READERS,
              hot_threshold: int | None = HOT_READER_DOCUMENTS) -> DataFrame:
    """``doc_a, doc_b, also_read, readers, confidence, lift`` of all three with ``min_readers`` common readers.

    ``confidence`` is the share of the readers of both documents that read the third, and ``lift`` is how many times
    higher this is than the third document's share of all readers.
    """
    checkpoint_base(views.sparkSession)
    pair = ["doc_a", "doc_b"]
    edges = distinct_edges(views).checkpoint()
    pairs = reader_pairs(edges, keep_user=True, hot_threshold=hot_threshold)
    strong = (count_pairs(edges, hot_threshold=hot_threshold).withColumnRenamed("in_common", "n")
              .where(F.col("n") >= min_readers).checkpoint())
    shared = join_groups(pairs, strong, pair).select("user_id", *pair).checkpoint()
    others = shared.select("user_id", "doc_a", F.col("doc_b").alias("doc_c"))
    triples = (shared.join(others, ["user_id", "doc_a"]).where("doc_b < doc_c")
               .groupBy("doc_a", "doc_b", "doc_c").agg(F.count(F.lit(1)).alias("readers")).where(F.col("readers") >= min_readers))
    member = lambda a, b, c: F.struct(F.col(a).alias("doc_a"), F.col(b).alias("doc_b"), F.col(c).alias("also_read"))
    rows = triples.select("readers", F.explode(F.array(
        member("doc_a", "doc_b", "doc_c"), member("doc_a", "doc_c", "doc_b"), member("doc_b", "doc_c", "doc_a"))).alias("m"))
    confidence = F.col("readers") / F.col("n")
    everyone = edges.select(F.count_distinct("user_id")).scalar()
    return (rows.select("m.*", "readers").join(strong, pair)
            .join(audiences(edges).withColumnRenamed("document_id", "also_read"), "also_read")
            .select(*pair, "also_read", "readers", confidence.alias("confidence"),
                    (confidence / (F.col("viewers") / everyone)).alias("lift")))
