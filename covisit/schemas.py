"""Fixed schemas of every table the engine reads or writes.

Reading with a declared schema (never inference) keeps batch and streaming
reads identical and lets a stream start before any file exists.
"""

from pyspark.sql import types as T

# Raw dump of the view topic: one row per topic record.
VIEW_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Typed views as landed per micro-batch.
DOC_VIEWS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("document_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

# A typed view event.
VIEW = T.StructType([
    T.StructField("document_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

# Stored pair history as kept on disk (single-precision scores).
PAIR_HISTORY = T.StructType([
    T.StructField("doc_a", T.LongType()),
    T.StructField("doc_b", T.LongType()),
    T.StructField("jaccard", T.FloatType()),
])

# Pair scores as computed: double precision throughout.
SCORES = T.StructType([
    T.StructField("doc_a", T.LongType()),
    T.StructField("doc_b", T.LongType()),
    T.StructField("jaccard", T.DoubleType()),
])

# The public relation record served to clients.
RELATION = T.StructType([
    T.StructField("document_a", T.LongType()),
    T.StructField("document_b", T.LongType()),
    T.StructField("jaccard_index", T.FloatType()),
])

# View calls received by the web tier.
VIEW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("site", T.StringType()),
    T.StructField("document_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])

# "Similar documents" lookups received by the web tier.
SIMILAR_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("site", T.StringType()),
    T.StructField("document_id", T.LongType()),
])

# Published view messages: topic records with the id of the call behind them (NULL: none).
PUBLISHED_MESSAGES = T.StructType([*VIEW_MESSAGES.fields, T.StructField("request_id", T.LongType())])

# Records of the view topic with their append time and, from a record header, the id of the call behind them (NULL: none).
VIEW_DELIVERIES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("appended_at", T.TimestampType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLE_SCHEMAS = {
    "view_messages": VIEW_MESSAGES,
    "doc_views": DOC_VIEWS,
    "pair_history": PAIR_HISTORY,
    "view_requests": VIEW_REQUESTS,
    "similar_requests": SIMILAR_REQUESTS,
    "view_deliveries": VIEW_DELIVERIES,
}
