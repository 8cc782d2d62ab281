"""Decoding and encoding of view messages."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from covisit.functions.messages import (
    decode_document,
    decode_reader,
    encode_message,
    message_reject_reason,
    request_reject_reason,
)

# Made-up message values for the test, malformed ones included on purpose.
CASES = [
    ("30;u1", (30, "u1", None)),
    ("+30;u1", (30, "u1", None)),
    ("-5;u1", (-5, "u1", None)),
    ("007;u1", (7, "u1", None)),
    ("30;a;b", (30, "a", None)),
    ("30;u1\n", (30, "u1\n", None)),
    ("30; padded ", (30, " padded ", None)),
    ("9223372036854775807;u", (9223372036854775807, "u", None)),
    ("-9223372036854775808;u", (-9223372036854775808, "u", None)),
    ("30;;x", (None, None, "no_reader")),
    ("30", (None, None, "no_reader")),
    ("30;", (None, None, "no_reader")),
    ("30;;", (None, None, "no_reader")),
    ("x;u", (None, None, "bad_document")),
    ("doc30;u", (None, None, "bad_document")),
    ("3.0;u", (None, None, "bad_document")),
    (" 30;u", (None, None, "bad_document")),
    ("30 ;u", (None, None, "bad_document")),
    ("30\n", (None, None, "bad_document")),
    ("+-3;u", (None, None, "bad_document")),
    ("", (None, None, "bad_document")),
    ("9223372036854775808;u", (None, None, "bad_document")),
    ("３０;u", (None, None, "bad_document")),
    (None, (None, None, "null_value")),
]


def decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    reason = message_reject_reason("value")
    out = df.select(F.when(reason.isNull(), decode_document("value")).alias("d"),
                    F.when(reason.isNull(), decode_reader("value")).alias("u"),
                    reason.alias("r"))
    return [tuple(r) for r in out.collect()]


def test_message_cases(spark):
    got = decode(spark, [v for v, _ in CASES])
    assert got == [want for _, want in CASES]


readers = st.text(min_size=1, max_size=40).filter(lambda s: ";" not in s)
documents = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(documents, readers), min_size=1, max_size=20))
def test_encoded_views_decode_back(spark, views):
    df = spark.createDataFrame(views, "document_id BIGINT, user_id STRING")
    encoded = df.select(encode_message().alias("value"), "document_id", "user_id")
    back = encoded.select(decode_document("value").alias("d"), decode_reader("value").alias("u"),
                          "document_id", "user_id").collect()
    assert all(r["d"] == r["document_id"] and r["u"] == r["user_id"] for r in back)


def test_request_rejects(spark):
    df = spark.createDataFrame([("",), ("a;b",), (" ",), ("\tx",), ("ok",)], "user_name STRING")
    got = [r[0] for r in df.select(request_reject_reason("user_name")).collect()]
    assert got == ["empty_user", "separator_in_user", None, None, None]
