"""Reconciling view calls with the records that reached the view topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.messages import encode_message, request_reject_reason
from covisit.sources.tables import read_table

AUDIT_VIEW_DELIVERIES_SQL = """
WITH j AS (
  SELECT q.request_id, q.user_name = '' OR strpos(q.user_name, ';') > 0 AS refused, count(d."offset") AS deliveries,
         coalesce(bool_or(d."offset" IS NOT NULL AND d.value IS DISTINCT FROM CAST(q.document_id AS VARCHAR) || ';' || q.user_name), false) AS altered
  FROM view_requests q LEFT JOIN view_deliveries d ON d.request_id = q.request_id GROUP BY ALL),
p AS (SELECT request_id, deliveries, CASE
        WHEN refused THEN CASE WHEN deliveries > 0 THEN 'refused_but_sent' END
        WHEN deliveries = 0 THEN 'lost' WHEN altered THEN 'altered' WHEN deliveries > 1 THEN 'repeated' END AS problem FROM j)
SELECT request_id, problem, deliveries FROM p WHERE problem IS NOT NULL
"""


def delivery_problems(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Calls that were sent though refused, lost, altered or repeated: ``request_id, problem, deliveries``.

    The first problem that applies names the call. All records of a call are equal to the expected value if
    the smallest, the largest and the number of values say so; hence records are reduced to one row
    per call before the join, and a call that was sent again without end is no hot key.
    """
    sent = records.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("records"), F.count("value").alias("filled"), F.min("value").alias("low"), F.max("value").alias("high"))
    expected = encode_message("document_id", "user_name")
    intact = (F.col("filled") == F.col("records")) & (F.col("low") == expected) & (F.col("high") == expected)
    refused = request_reject_reason("user_name").isNotNull()
    problem = (F.when(refused, F.when(F.col("records") > 0, "refused_but_sent"))
               .when(F.col("records").isNull(), "lost")
               .when(~F.coalesce(intact, F.lit(False)), "altered")
               .when(F.col("records") > 1, "repeated"))
    return (requests.join(sent, "request_id", "left")
            .select("request_id", problem.alias("problem"), F.coalesce("records", F.lit(0)).alias("deliveries"))
            .where(F.col("problem").isNotNull()))


def audit_view_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """View calls that the topic lost, altered, repeated or should not have received."""
    return delivery_problems(read_table(spark, data_dir, "view_requests"), read_table(spark, data_dir, "view_deliveries"))


# Jobs of this module that take (spark, data_dir).
JOBS = ("audit_view_deliveries",)
