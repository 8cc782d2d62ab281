"""A key-value store of similar-documents lists over the last days, kept current by messages for changed lists only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators.edges import distinct_edges
from covisit.operators.ranking import nearest_neighbours
from covisit.operators.similarity import distinct_similarity
from covisit.settings import BATCH_SECONDS, TOP_K
from covisit.sources.snapshots import SnapshotStore

BATCHES_PER_DAY = 86_400 // BATCH_SECONDS
ACTIVE = "document_id BIGINT, user_id STRING, last_day BIGINT"
LISTS = "document_id BIGINT, similar_ids STRING"


def list_values(neighbours: DataFrame) -> DataFrame:
    """Neighbour rows as one value per document: the ids joined by ``;``, best first."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "similar_id")))
    return neighbours.groupBy("document_id").agg(F.concat_ws(";", ranked["similar_id"].cast("array<string>")).alias("similar_ids"))


class RecentLists:
    """Lists that rest on the views of the last ``days`` days, published once a day.

    A day's state holds each view that still counts with the day it was last seen; expired views aren't carried over. Messages are
    keyed by document, and a NULL value deletes the key, as in a compacted topic. All tables of a day
    appear together, so a run that stopped publishes the same messages for that day when it is started again.
    """

    def __init__(self, spark: SparkSession, root: str, days: int = 3, k: int = TOP_K, per_day: int = BATCHES_PER_DAY):
        self.spark, self.store = spark, SnapshotStore(spark, root)
        self.days, self.k, self.per_day = days, k, per_day

    def publish(self, landed: DataFrame) -> None:
        """Publish every new day of ``landed(batch_id, document_id, user_id)``, oldest first; days must be complete."""
        last = self.store.latest()
        new = landed if last is None else landed.where(F.col("batch_id") >= (last + 1) * self.per_day)
        days = new.select(F.floor(F.col("batch_id") / self.per_day).alias("day")).distinct().orderBy("day").collect()
        for (day,) in days:
            first = day * self.per_day
            self.publish_day(landed.where(F.col("batch_id").between(first, first + self.per_day - 1)), day)

    def publish_day(self, views: DataFrame, day: int) -> None:
        """Take in the views of one day and publish each list that differs from the stored one."""
        last = self.store.latest()
        active = distinct_edges(views).withColumn("last_day", F.lit(day).cast("long"))
        old = self.spark.createDataFrame([], LISTS)
        if last is not None:
            carried = self.store.read("views", last, ACTIVE).where(F.col("last_day") > day - self.days)
            active = carried.unionByName(active).groupBy("document_id", "user_id").agg(F.max("last_day").alias("last_day"))
            old = self.store.read("lists", last, LISTS)
        self.store.write("views", day, active)
        scores = distinct_similarity(self.store.read("views", day, ACTIVE))
        self.store.write("lists", day, list_values(nearest_neighbours(scores, self.k)))
        new = self.store.read("lists", day, LISTS)
        changes = new.join(old.withColumnRenamed("similar_ids", "stored"), "document_id", "full_outer")
        self.store.write("messages", day, changes.where(~F.col("similar_ids").eqNullSafe(F.col("stored"))).select(
            F.col("document_id").cast("string").alias("key"), F.col("similar_ids").alias("value")))
        self.store.commit(day)

    def messages(self) -> DataFrame:
        """All messages so far: ``day, key, value``."""
        paths = [self.store.path("messages", day) for day in self.store.versions()]
        if not paths:
            return self.spark.createDataFrame([], "day BIGINT, key STRING, value STRING")
        return (self.spark.read.schema("key STRING, value STRING, v BIGINT").option("basePath", self.store.folder("messages"))
                .parquet(*paths).select(F.col("v").alias("day"), "key", "value"))
