"""Choosing documents that resemble a target corpus, by importance weights over hashed words.

Words and runs of words fall into a fixed number of buckets by their CRC. A bucket that is more common in
the target than in the corpus speaks for a document, and the sum over its words is its weight. Documents
are then drawn without replacement: the weight plus Gumbel noise, which depends on the doc_id only, ranks them.

Few words make up most of any text. Their CRC states are computed once and sent to all tasks, with
those of frequent pairs if runs of words count too; the long tail of other words is hashed where it occurs.
Both give the same CRC, so bucket totals are exact whatever the head holds.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored

BUCKETS = 10_000
# A word or pair is frequent if it is at least one in so many, so there are never more of them than this.
# All are sent to every task if they have at most HEAD_BYTES bytes.
HEAD_SIZE, HEAD_BYTES = 50_000, 64
# Different words that a task counts before it passes the counts on.
_COUNTED = 500_000
MIN_WORDS, PERCENT, SEED = 20, 10, 2024
# ASCII letters in lower case, digits and all bytes of other characters; anything else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


class Head(dict):
    """CRC states of frequent words or pairs; those of all others are computed when asked for."""

    def __missing__(self, key: bytes) -> int:
        return zlib.crc32(key)


def frequent(texts: DataFrame, run: int) -> list[bytes]:
    """All runs of ``run`` words that are at least one in HEAD_SIZE in ``texts(text)``, as UTF-8."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def taken():
            rows = pa.RecordBatch.from_pydict({"run": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})
            counts.clear()
            return rows

        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                counts.update(words if run == 1 else map(b" ".join, zip(*(words[i:] for i in range(run)))))
                if len(counts) > _COUNTED:
                    yield taken()
        yield taken()

    counts = stored(texts.select(F.col("text").cast("binary")).mapInArrow(scan, "run binary, n bigint")
                    .groupBy("run").agg(F.sum("n").alias("n")), "word-counts")
    least = (counts.agg(F.sum("n")).first()[0] or 0) / HEAD_SIZE
    return [bytes(r["run"]) for r in counts.where((F.col("n") >= least) & (F.octet_length("run") <= HEAD_BYTES)).collect()]


def features(words: list[bytes], longest: int, heads: list[Head]) -> np.ndarray:
    """CRCs of all runs of 1 to ``longest`` words; a run's state goes on from that of the run one word shorter."""
    state = list(map(heads[0].__getitem__, words))
    found = [state]
    for run in range(2, longest + 1):
        head = heads[1] if run == 2 else {}
        state = [crc if (crc := head.get(words[i] + b" " + words[i + 1])) is not None else zlib.crc32(b" " + words[i + run - 1], state[i])
                 for i in range(len(words) - run + 1)]
        found.append(state)
    return np.concatenate([np.array(s, np.int64) for s in found])


def with_buckets(texts: DataFrame, longest: int, heads: list[Head], buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, buckets) of ``texts(doc_id, text)``; a null text has no words."""
    sent = texts.sparkSession.sparkContext.broadcast([dict(h) for h in heads])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Head(h) for h in sent.value]
        for batch in batches:
            lists = [words_of(t.as_py()) for t in batch.column(1)]
            rows = [(features(w, longest, known) % buckets).astype(np.int32) for w in lists]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(w) for w in lists], pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))], names=["doc_id", "n_words", "buckets"])

    return texts.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, "doc_id bigint, n_words bigint, buckets array<int>")


def bucket_totals(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features in each bucket over all ``rows(buckets)``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    total = np.zeros(buckets, np.int64)
    for row in rows.select("buckets").mapInArrow(scan, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target and in the source, rounded down."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(doc_id: str = "doc_id", seed: int = SEED) -> Column:
    """A thousandfold Gumbel variate that depends on the seed and the id only, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(unit)))


class Sample(NamedTuple):
    """What to count and how much to draw."""

    longest: int = 1
    buckets: int = BUCKETS
    min_words: int = MIN_WORDS
    percent: int = PERCENT
    seed: int = SEED


def resample(docs: DataFrame, target: DataFrame, sample: Sample = Sample()) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words that resemble the texts of ``target``.

    Returns (doc_id, n_features, weight, score, rank) for every row of ``docs(doc_id, text)``; ``rank`` counts the drawn
    ones from 1 by falling score, ties by doc_id, and is null for the others. Null and empty texts have no
    features and a weight of 0. An empty target prefers rare buckets. Repeated rows are drawn apart, and a row without an id is
    scored as if its id were empty.
    """
    both = docs.select("text").union(target.select("text"))
    heads = [Head({run: zlib.crc32(run) for run in frequent(both, n)}) for n in range(1, min(sample.longest, 2) + 1)]
    count = lambda texts: with_buckets(texts, sample.longest, heads, sample.buckets)
    rows = stored(count(docs), "word-buckets")
    wanted = count(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"))
    gains = bucket_gains(bucket_totals(rows, sample.buckets), bucket_totals(wanted, sample.buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy()
            # The first sum is that of nothing.
            sums = np.concatenate([[0], np.cumsum(gains[batch.column(2).values.to_numpy()[:ends[-1]]])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums[ends[1:]] - sums[ends[:-1]])],
                names=["doc_id", "n_words", "n_features", "weight"])

    scored = (rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
              .withColumn("score", F.col("weight") + gumbel_noise(seed=sample.seed)))
    return _ranked(scored, sample).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, sample: Sample) -> DataFrame:
    """Number the best rows; sorted ranges are counted first, so that no task ranks all rows."""
    order = [F.col("n_words") < sample.min_words, F.desc("score"), F.asc("doc_id")]
    rows = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id()), "scores")
    spot = F.shiftright("at", 33)
    # One row per range.
    ranges = rows.groupBy(spot.alias("range")).agg(F.count("*").alias("n"), F.sum((F.col("n_words") >= sample.min_words).cast("int")).alias("able"))
    drawn = (ranges.agg(F.sum("able")).first()[0] or 0) * sample.percent // 100
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (rows.withColumn("range", spot).join(F.broadcast(ranges.select("range", before.alias("before"))), "range")
            .withColumn("rank", F.when(rank <= drawn, rank)))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their resemblance to the benchmark's texts."""
    return resample(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
