"""Decoding the view topic and auditing its records.

A topic record is identified by ``(topic, partition, offset)``; a dump of the
topic may repeat rows, and those copies are one record. Re-sent messages
have new offsets and are separate records.

The offset audits never put a whole topic partition in one task: offsets are
cut into fixed-size chunks, each chunk is scanned on its own, and a small
per-chunk summary links neighbouring chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.functions.messages import decode_document, decode_reader, message_reject_reason

RECORD_KEY = ["topic", "partition", "offset"]

# Offsets per chunk in the offset audits; bounds the rows one window task sorts.
OFFSET_CHUNK = 1 << 20


def unique_records(messages: DataFrame) -> DataFrame:
    """One row per topic record (dump copies are identical rows)."""
    return messages.dropDuplicates(RECORD_KEY)


def decode_records(records: DataFrame) -> DataFrame:
    """Records with ``document_id``, ``user_id`` and ``reason`` (NULL when accepted)."""
    return (records
            .withColumn("reason", message_reject_reason("value"))
            .withColumn("document_id", F.when(F.col("reason").isNull(), decode_document("value")))
            .withColumn("user_id", F.when(F.col("reason").isNull(), decode_reader("value"))))


def accepted_views(records: DataFrame) -> DataFrame:
    """Accepted records as ``partition, offset, document_id, user_id`` (plus msg_ts)."""
    return (decode_records(records).where(F.col("reason").isNull())
            .select("partition", "offset", "msg_ts", "document_id", "user_id"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that do not decode: ``partition, offset, value, reason``."""
    return (decode_records(records).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def decode_values(messages: DataFrame) -> DataFrame:
    """Row-level decoder: every decodable value as ``document_id, user_id``, repeats kept."""
    return (messages.where(message_reject_reason("value").isNull())
            .select(decode_document("value").alias("document_id"),
                    decode_reader("value").alias("user_id")))


def reject_reason_counts(records: DataFrame) -> DataFrame:
    return rejected_records(records).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def duplicate_offsets(messages: DataFrame) -> DataFrame:
    """Records that occur in more than one dump row, with the number of copies."""
    return (messages.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def partition_end_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, next offset, record count and time range."""
    return (unique_records(messages).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("records"),
        F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")))


def offset_gaps(messages: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's offset range."""
    offsets = (messages.select("topic", "partition", "offset").distinct()
               .withColumn("chunk", F.floor(F.col("offset") / chunk)))
    inside = Window.partitionBy("topic", "partition", "chunk").orderBy("offset")
    within = (offsets.withColumn("next", F.lead("offset").over(inside))
              .where(F.col("next") > F.col("offset") + 1)
              .select("topic", "partition", "offset", "next"))
    ends = offsets.groupBy("topic", "partition", "chunk").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    chunks = Window.partitionBy("topic", "partition").orderBy("chunk")
    across = (ends.withColumn("next", F.lead("lo").over(chunks))
              .where(F.col("next") > F.col("hi") + 1)
              .select("topic", "partition", F.col("hi").alias("offset"), "next"))
    gaps = within.unionByName(across)
    return gaps.select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                       (F.col("next") - 1).alias("gap_end"),
                       (F.col("next") - F.col("offset") - 1).alias("missing"))


def out_of_order_records(messages: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Records older than some record appended before them in the same partition.

    ``lag_seconds`` is the newest earlier timestamp minus the record's own.
    The running maximum is taken inside each offset chunk and combined with
    the maximum of all earlier chunks.
    """
    records = (unique_records(messages).select("topic", "partition", "offset", "msg_ts")
               .withColumn("chunk", F.floor(F.col("offset") / chunk)))
    inside = (Window.partitionBy("topic", "partition", "chunk").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    per_chunk = records.groupBy("topic", "partition", "chunk").agg(
        F.max("msg_ts").alias("chunk_max"))
    earlier = (Window.partitionBy("topic", "partition").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = per_chunk.select("topic", "partition", "chunk",
                              F.max("chunk_max").over(earlier).alias("before_chunk"))
    with_prev = (records.withColumn("in_chunk", F.max("msg_ts").over(inside))
                 .join(before, ["topic", "partition", "chunk"], "left")
                 .withColumn("prev_max", F.greatest("in_chunk", "before_chunk")))
    lag = (F.unix_micros(F.col("prev_max")) - F.unix_micros(F.col("msg_ts"))) / 1e6
    return (with_prev.where(F.col("prev_max") > F.col("msg_ts"))
            .select("partition", "offset", "msg_ts", lag.alias("lag_seconds")))
