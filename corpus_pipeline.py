"""Clean a text corpus and turn it into token ids, stage by stage.

Each stage takes all documents that the one before it kept, and its result is written to the shared
checkpoint folder before the next one starts, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.decontaminate import drop_contaminated
from covisit.llm.personal_data import redact
from covisit.llm.pieces import read_model, with_pieces
from covisit.llm.simhash import drop_near_duplicates
from covisit.llm.storage import read_corpus, stored
from covisit.llm.toxicity import DECISION, fit_toxicity, labelled_texts


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; the model learns from the corpus's labels."""
    model = fit_toxicity(labelled_texts(docs, read_corpus(spark, data_dir, "labels")))
    return model.with_score(docs, name="_toxicity").where(F.col("_toxicity") < DECISION).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: 4-word shingles, at most 4 bits apart."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return with_pieces(docs, read_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
