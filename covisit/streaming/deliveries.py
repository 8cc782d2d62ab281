"""Typed views from a topic whose producer may send a message again, hours or days later.

A message that was sent again carries the id of its call, as the first one did. The record that was appended first
stands for the call. Streaming state keeps that record for every call id and passes on each change; this is
one small row for each call, without a time limit, so choose the disk-backed RocksDB state store for a long-lived
topic. What was passed on is appended to plain Parquet files. Every row there is a record that was once the earliest known of its
call, so the table is right whatever is written twice after a failure: readers take the earliest row of a call.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covisit.operators.topic import decode_records
from covisit.streaming.runner import start_foreach_batch

FOUND = "request_id BIGINT, own STRING, first STRUCT<appended_at: TIMESTAMP, topic: STRING, partition: INT, offset: BIGINT, document_id: BIGINT, user_id: STRING>"
QUARANTINE = "topic STRING, partition INT, offset BIGINT, request_id BIGINT, value STRING, reason STRING"
# A record without a call id is a call of its own, named by its place in the topic.
_CALL = ["request_id", "own"]


def first_records(records: DataFrame) -> DataFrame:
    """The earliest record of every call among decoded ``records``; works on streams and tables."""
    own = F.when(F.col("request_id").isNull(), F.concat_ws("/", "topic", "partition", "offset"))
    record = F.struct("appended_at", "topic", "partition", "offset", "document_id", "user_id")
    return records.withColumn("own", own).groupBy(*_CALL).agg(F.min(record).alias("first"))


class DeliveredViews:
    """Views and quarantine under one folder, from which both streams resume."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.found = os.path.join(root, "found")
        self.rejected = os.path.join(root, "quarantine")

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(self.found)

    def start(self, deliveries: DataFrame, available_now: bool = False) -> list[StreamingQuery]:
        """Consume a stream of ``view_deliveries``; the second query sets undecodable records aside."""
        records = decode_records(deliveries)
        accepted = first_records(records.where(F.col("reason").isNull()))
        views = start_foreach_batch(accepted, self.handle, os.path.join(self.root, "views"), "delivered-views",
                                    available_now=available_now, output_mode="update")
        rejected = (records.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "request_id", "value", "reason")
                    .writeStream.format("parquet").option("path", self.rejected)
                    .option("checkpointLocation", os.path.join(self.root, "rejects", "checkpoint")))
        trigger = {"availableNow": True} if available_now else {"processingTime": "15 seconds"}
        return [views, rejected.trigger(**trigger).start()]

    def views(self) -> DataFrame:
        """One row per view: ``topic, partition, offset, request_id, document_id, user_id``."""
        earliest = self.spark.read.schema(FOUND).parquet(self.found).groupBy(*_CALL).agg(F.min("first").alias("first"))
        return earliest.select("first.topic", "first.partition", "first.offset", "request_id", "first.document_id", "first.user_id")

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE).parquet(self.rejected)
