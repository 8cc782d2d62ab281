"""Erasing readers from stored views, pair counts and scores, as if they had never read anything."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators.edges import distinct_edges
from covisit.operators.incremental import AUDIENCES, COUNTS, EDGES, merge_counts
from covisit.operators.similarity import attach_totals, audiences, pair_overlaps
from covisit.settings import HOT_READER_DOCUMENTS

SCORED_PAIRS = "doc_a BIGINT, doc_b BIGINT, audience_a BIGINT, audience_b BIGINT, in_common BIGINT, jaccard DOUBLE"


class AudienceState:
    """Distinct views, audience sizes, pair counts and scores in one folder of plain Parquet tables.

    Only ``views`` holds reader names. A state is never changed: ``forget`` writes a new one beside it, so a run that
    fails leaves the old one whole, and the next run starts from it again with another new folder.
    """

    def __init__(self, spark: SparkSession, folder: str, hot_threshold: int | None = HOT_READER_DOCUMENTS):
        self.spark, self.folder, self.hot_threshold = spark, folder, hot_threshold
        self._made = False

    def _store(self, table: str, rows: DataFrame, schema) -> DataFrame:
        path = os.path.join(self.folder, table)
        rows.write.parquet(path)  # fails if there is such a table
        return self.spark.read.schema(schema).parquet(path)

    def _read(self, table: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(os.path.join(self.folder, table))

    def _store_scores(self, counts: DataFrame, sizes: DataFrame) -> None:
        counts, sizes = self._store("counts", counts, COUNTS), self._store("audiences", sizes, AUDIENCES)
        either = F.col("audience_a") + F.col("audience_b") - F.col("in_common")
        scored = attach_totals(counts, sizes, "viewers", names=("audience_a", "audience_b"))
        self._store("scores", scored.select("doc_a", "doc_b", "audience_a", "audience_b", "in_common",
                                            (F.col("in_common") / either).alias("jaccard")), SCORED_PAIRS)

    def build(self, views: DataFrame) -> AudienceState:
        """Fill a new folder from ``views(document_id, user_id)``; rows with a NULL and repeats don't count."""
        edges = self._store("views", distinct_edges(views), EDGES)
        self._made = True
        self._store_scores(pair_overlaps(edges, hot_threshold=self.hot_threshold), audiences(edges))
        return self

    def forget(self, readers: DataFrame, folder: str) -> AudienceState:
        """The state without ``readers(user_id)``, written to the new ``folder``; names match exactly.

        Only the pairs of erased readers are formed; they are subtracted from the stored counts. When the new state is complete, this
        one's views are emptied if this object wrote them. A folder from an earlier run is left for its owner to delete.
        """
        left = AudienceState(self.spark, folder, self.hot_threshold)
        views, names = self._read("views", EDGES), readers.select("user_id").distinct()
        left._store("views", views.join(names, "user_id", "left_anti").select("document_id", "user_id"), EDGES)
        left._made = True
        gone = views.join(names, "user_id", "left_semi")
        lost = left._store("lost_counts", pair_overlaps(gone, hot_threshold=self.hot_threshold)
                           .withColumn("in_common", -F.col("in_common")), COUNTS)
        stored = self._read("counts", COUNTS)
        sizes = (self._read("audiences", AUDIENCES).unionByName(audiences(gone).withColumn("viewers", -F.col("viewers")))
                 .groupBy("document_id").agg(F.sum("viewers").alias("viewers")))
        left._store_scores(merge_counts(stored, lost, lost.count(), stored.count()).where(F.col("in_common") > 0),
                           sizes.where(F.col("viewers") > 0))
        if self._made:
            self.spark.createDataFrame([], EDGES).write.mode("overwrite").parquet(os.path.join(self.folder, "views"))
        return left

    def views(self) -> DataFrame:
        return self._read("views", EDGES)

    def scores(self) -> DataFrame:
        """Every pair with a common reader: ``doc_a, doc_b, audience_a, audience_b, in_common, jaccard``."""
        return self._read("scores", SCORED_PAIRS)
