import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[4]")
               .appName("covisit-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def views_df(spark, rows, with_batch=False):
    """A views frame from ``(document_id, user_id)`` or ``(batch, document_id, user_id)`` tuples."""
    if with_batch:
        return spark.createDataFrame(rows, "batch_id BIGINT, document_id BIGINT, user_id STRING")
    return spark.createDataFrame(rows, "document_id BIGINT, user_id STRING")


def as_set(df, digits=9):
    out = set()
    for r in df.collect():
        out.add(tuple(round(v, digits) if isinstance(v, float) and v == v and abs(v) != float("inf")
                      else v for v in r))
    return out
