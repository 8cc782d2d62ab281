"""Jobs over the raw dump of the view topic (``view_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import incremental as I
from covisit.operators import similarity as S
from covisit.operators import topic as T
from covisit.sources.snapshots import SnapshotStore, state_root
from covisit.sources.tables import read_table

# Decoded topic records, each once: a CTE prefix shared by the topic queries'
# SQL. The document field is the text before the first ';', the reader field
# the text up to the next one.
DECODED_RECORDS_SQL = """
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS k
                 FROM view_messages) WHERE k = 1),
f AS (
  SELECT "partition", "offset", msg_ts, value,
         split_part(value, ';', 1) AS doc_txt,
         CASE WHEN strpos(value, ';') > 0 THEN split_part(value, ';', 2) END AS reader
  FROM rec),
d AS (
  SELECT *, CASE WHEN regexp_full_match(doc_txt, '[+-]?[0-9]+')
                 THEN TRY_CAST(doc_txt AS BIGINT) END AS doc
  FROM f),
r AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN doc IS NULL THEN 'bad_document'
                 WHEN reader IS NULL OR reader = '' THEN 'no_reader' END AS reason
  FROM d)
"""

INGEST_VIEW_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT "partition", "offset", doc AS document_id, reader AS user_id FROM r WHERE reason IS NULL
"""

REJECTED_VIEW_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT "partition", "offset", value, reason FROM r WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = DECODED_RECORDS_SQL + """
SELECT reason, count(*) AS records FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

INGEST_VIEWS_SQL = """
WITH f AS (
  SELECT split_part(value, ';', 1) AS doc_txt,
         CASE WHEN strpos(value, ';') > 0 THEN split_part(value, ';', 2) END AS reader
  FROM view_messages WHERE value IS NOT NULL),
d AS (SELECT CASE WHEN regexp_full_match(doc_txt, '[+-]?[0-9]+')
                  THEN TRY_CAST(doc_txt AS BIGINT) END AS document_id, reader AS user_id FROM f)
SELECT document_id, user_id FROM d WHERE document_id IS NOT NULL AND user_id <> ''
"""

RESTART_REPLAY_SCORES_SQL = DECODED_RECORDS_SQL + """,
v AS (SELECT doc AS document_id, reader AS user_id FROM r WHERE reason IS NULL),
t AS (SELECT document_id, count(*) AS n FROM v GROUP BY document_id),
m AS (SELECT document_id, user_id, count(*) AS m FROM v GROUP BY document_id, user_id),
c AS (SELECT l.document_id AS doc_a, q.document_id AS doc_b, sum(l.m * q.m) AS ic
      FROM m l JOIN m q ON l.user_id = q.user_id AND l.document_id < q.document_id
      GROUP BY 1, 2)
SELECT c.doc_a, c.doc_b,
       CASE WHEN x.n + y.n - c.ic = 0 THEN CAST('inf' AS DOUBLE)
            ELSE CAST(c.ic AS DOUBLE) / (x.n + y.n - c.ic) END AS jaccard
FROM c JOIN t x ON x.document_id = c.doc_a JOIN t y ON y.document_id = c.doc_b
"""

DUPLICATE_OFFSETS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM view_messages
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

PARTITION_END_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM view_messages GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM view_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

OUT_OF_ORDER_MESSAGES_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", msg_ts FROM view_messages),
p AS (SELECT *, max(msg_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM rec)
SELECT "partition", "offset", msg_ts,
       (epoch_us(prev) - epoch_us(msg_ts)) / 1e6 AS lag_seconds
FROM p WHERE prev > msg_ts
"""


_DECODED_SCHEMA = ("partition INT, offset BIGINT, document_id BIGINT, user_id STRING, "
                   "value STRING, reason STRING")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_messages")


def ingest_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the dump into typed views and quarantine bad records, both written.

    The views and the quarantine are written as one snapshot and the views
    are read back from it.
    """
    store = SnapshotStore(spark, state_root(spark, "ingest"))
    return ingested_views(spark, store, ingest_records(messages(spark, data_dir), store))


def ingest_records(raw: DataFrame, store: SnapshotStore) -> int:
    """Decode a dump of topic records into a new committed version; returns the version.

    Each record counts once. Views and quarantined records are the two
    ``outcome`` partitions of one write.
    """
    latest = store.latest()
    version = 0 if latest is None else latest + 1
    records = T.decode_records(T.unique_records(raw))
    # One pass over the dump: views and quarantine are the two partitions of
    # one write, instead of two reads and two deduplication shuffles.
    outcome = F.when(F.col("reason").isNull(), F.lit("view")).otherwise(F.lit("quarantine"))
    (records.select("partition", "offset", "document_id", "user_id", "value", "reason",
                    outcome.alias("outcome"))
     .write.mode("overwrite").partitionBy("outcome").parquet(store.path("decoded", version)))
    store.commit(version)
    return version


def ingested_views(spark: SparkSession, store: SnapshotStore, version: int) -> DataFrame:
    """Typed views of a committed ingest: ``partition, offset, document_id, user_id``."""
    return (spark.read.schema(_DECODED_SCHEMA)
            .parquet(store.path("decoded", version) + "/outcome=view")
            .select("partition", "offset", "document_id", "user_id"))


def ingest_quarantine(spark: SparkSession, store: SnapshotStore, version: int) -> DataFrame:
    """Quarantined records of a committed ingest: ``partition, offset, value, reason``."""
    return (spark.read.schema(_DECODED_SCHEMA)
            .parquet(store.path("decoded", version) + "/outcome=quarantine")
            .select("partition", "offset", "value", "reason"))


def ingest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-by-row decoding of message values; undecodable values are dropped."""
    return T.decode_values(messages(spark, data_dir))


def rejected_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value cannot be decoded, with the reason."""
    return T.rejected_records(T.unique_records(messages(spark, data_dir)))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per reason."""
    return T.reject_reason_counts(T.unique_records(messages(spark, data_dir)))


def restart_replay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole retained topic scored as one batch, counting rows (a restart's state)."""
    # Scoring reads the views several times, so the topic is decoded once before.
    store = SnapshotStore(spark, state_root(spark, "restart"))
    accepted = T.decode_records(messages(spark, data_dir)).where(F.col("reason").isNull())
    # Copies of a record are equal in all columns, and whole rows are told apart without sorting them.
    store.write("views", 0, accepted.select(*T.RECORD_KEY, "document_id", "user_id").distinct().select("document_id", "user_id"))
    return S.row_scores(store.read("views", 0, I.EDGES))


def duplicate_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that appear more than once in the dump."""
    return T.duplicate_offsets(messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return T.offset_gaps(messages(spark, data_dir))


def partition_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offset range, resume offset, record count and time range."""
    return T.partition_end_offsets(messages(spark, data_dir))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records and how far behind the newest earlier record they are."""
    return T.out_of_order_records(messages(spark, data_dir))



# Jobs of this module that take (spark, data_dir).
JOBS = (
    "ingest_view_messages",
    "ingest_views",
    "rejected_view_messages",
    "reject_reason_counts",
    "restart_replay_scores",
    "duplicate_offsets",
    "offset_gaps",
    "partition_end_offsets",
    "out_of_order_messages",
)
