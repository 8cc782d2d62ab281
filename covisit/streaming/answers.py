"""The whole loop: view calls are published, the topic is consumed, and lookups are answered from what came through.

Two streams are chained by a folder that holds the topic's records. The publisher only validates
and encodes, so Structured Streaming's own file sink writes each message exactly once. Its consumer keeps the exact similarity
of all documents and a complete neighbour table per micro-batch. Each stream has its own checkpoint below one
state folder, so either may be stopped at any point and goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covisit.functions.messages import encode_message, request_reject_reason
from covisit.plans.serving_jobs import serve_requests
from covisit.settings import BATCH_SECONDS, VIEW_TOPIC
from covisit.sources.topic import read_view_topic
from covisit.streaming.exact import NEIGHBOUR_SCHEMA, ExactSimilarityStream
from covisit.streaming.runner import run_to_end, start_foreach_batch


def topic_records(requests: DataFrame, topic: str = VIEW_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Split view calls, streamed or not, into topic records and refused calls with a reason.

    A record's offset is the id of its call, which is unique and rises with time: a call has the same record however often it is read.
    """
    checked = requests.withColumn("reason", request_reject_reason("user_name"))
    records = checked.where(F.col("reason").isNull()).select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("request_id").alias("offset"),
        F.col("received_at").alias("msg_ts"), F.col("user_name").alias("key"), encode_message("document_id", "user_name").alias("value"))
    return records, checked.where(F.col("reason").isNotNull()).select("request_id", "user_name", "reason")


class AnswerLoop:
    """Publisher, consumer and answers over one state folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.topic, self.refused = os.path.join(root, "topic"), os.path.join(root, "refused")
        self.similarity = ExactSimilarityStream(spark, os.path.join(root, "similarity"))

    def _sink(self, rows: DataFrame, path: str, available_now: bool) -> StreamingQuery:
        trigger = {"availableNow": True} if available_now else {"processingTime": f"{BATCH_SECONDS} seconds"}
        return (rows.writeStream.format("parquet").option("path", path)
                .option("checkpointLocation", os.path.join(self.root, "checkpoints", os.path.basename(path)))
                .trigger(**trigger).start())

    def publish(self, requests: DataFrame, available_now: bool = False) -> list[StreamingQuery]:
        """Publish a stream of view calls to the topic folder and set refused ones aside."""
        records, refused = topic_records(requests)
        return [self._sink(records, self.topic, available_now), self._sink(refused, self.refused, available_now)]

    def consume(self, available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Keep similarity and the neighbour table current with the topic folder."""
        stream = read_view_topic(self.spark, path=self.topic, max_files_per_trigger=max_files_per_trigger)
        return start_foreach_batch(stream, self.similarity.handle, self.similarity.store.root, "answers", available_now=available_now)

    def run(self, requests: DataFrame, available_now: bool = False) -> list[StreamingQuery]:
        """Catch up with all present calls; unless ``available_now``, both streams then run on until stopped."""
        for query in self.publish(requests, available_now=True):
            run_to_end(query)
        if available_now:
            run_to_end(self.consume(available_now=True))
            return []
        return [*self.publish(requests), self.consume()]

    def neighbours(self) -> DataFrame:
        """The neighbour table of the last complete micro-batch."""
        return self.similarity.read("neighbours", NEIGHBOUR_SCHEMA)

    def answer(self, lookups: DataFrame) -> DataFrame:
        """Up to ten neighbours for every lookup: ``request_id, rank, similar_id, jaccard``."""
        return serve_requests(lookups, self.neighbours())
