"""Short codes for vectors: each part is replaced by the nearest entry of a small codebook.

Vectors become whole numbers and are cut into equal parts. Every part position has a codebook
that is refined in rounds: all parts go to their nearest entry, then each entry moves to the mean of its
parts. Distances are exact integers. Most of them need not be computed: the distances from
every part to a few fixed pivots are measured once and kept. In each round, the pivots' distances
to the entries give a lower bound for each part and entry, by the triangle inequality. Entries
are tried by rising bound until no bound can beat the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
PIVOTS = 4
# Largest component whose squared distances stay exact.
LIMIT = 1 << 26


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of neighbouring rows, or of all pairs if the axes are spread that way."""
    return ((a - b) ** 2).sum(axis=-1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other, the first one included."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        away = squared(entries[:, None], entries[chosen][None]).min(axis=1)
        chosen.append(int(away.argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the smallest on ties, and the squared distance to it."""
    between = np.sqrt(squared(pivots[:, None], entries[None]).astype(float))
    bound = np.zeros((len(parts), len(entries)))
    for known, from_pivot in zip(to_pivots.T, between, strict=True):
        np.maximum(bound, np.abs(known[:, None] - from_pivot), out=bound)
    # Less than what rounding may have added to a bound.
    bound -= 1e-12 * (to_pivots.max(initial=0) + between.max())
    np.maximum(bound, 0, out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    rows = np.arange(len(parts))
    for entry in order.T:
        tried = entry[rows]
        near = bound[rows, tried] ** 2 <= best[rows]
        rows, tried = rows[near], tried[near]  # bounds rise, so the others are done
        if not len(rows):
            break
        found = squared(parts[rows], entries[tried])
        better = (found < best[rows]) | ((found == best[rows]) & (tried < code[rows]))
        best[rows[better]], code[rows[better]] = found[better], tried[better]
    return code, best


class Codes(NamedTuple):
    """(vec_id, label, codes, error) of every vector, and the codebooks: part, entry, component."""

    rows: DataFrame
    codebooks: np.ndarray


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, v) with components floor(scale x); rows with null or non-finite components are left out."""
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(finite).select("vec_id", "label", F.transform(
        "embedding", lambda c: F.floor(F.lit(scale) * c.cast("double")).cast("bigint")).alias("v"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Codes of ``vectors(vec_id, label, v)``, whose whole components are below LIMIT.

    The codebooks start from the vectors with the ``entries`` smallest ids, or all if there are fewer. Rows
    without an id get codes but start no entry; of rows that share an id, the smallest vector does. All
    vectors must have the length of the first one, a multiple of ``parts``; others are left out. Equal rows get equal codes.
    """
    spark = vectors.sparkSession
    ids = [r[0] for r in vectors.select("vec_id").where("vec_id IS NOT NULL").distinct().orderBy("vec_id").limit(entries).collect()]
    first = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").collect()
    size = len(first[0]["v"]) if first else 0
    if not size or size % parts:
        return Codes(spark.createDataFrame([], "vec_id bigint, label int, codes array<int>, error bigint"), np.zeros((parts, 0, 0), np.int64))
    width = size // parts
    books = np.array([r["v"] for r in first if len(r["v"]) == size], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(book) for book in books])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(2), parts, 1, width)
            if len(v) and np.abs(v).max() >= LIMIT:
                raise ValueError(f"whole components must be below {LIMIT}")
            away = np.sqrt(squared(v, pivots[None]).astype(float))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(away.ravel(), away[0].size if len(v) else 1).cast(pa.list_(pa.float64()))],
                names=["vec_id", "label", "v", "to_pivots"])

    known = vectors.where(F.size("v") == size).select("vec_id", "label", "v")
    label = known.schema["label"].dataType.simpleString()
    known = stored(known.mapInArrow(measure, f"vec_id bigint, label {label}, v array<bigint>, to_pivots array<double>"), "measured-vectors")

    def assign(batch: pa.RecordBatch, books: np.ndarray):
        v, away = _matrix(batch["v"], parts, width), _matrix(batch["to_pivots"], parts, pivots.shape[1])
        return v, [nearest(v[:, p], away[:, p], pivots[p], books[p]) for p in range(parts)]

    def sums(books: np.ndarray):
        """Per part, entry and component the sum over its parts; their number stands behind the components."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                v, found = assign(batch, books)
                for p, (code, _) in enumerate(found):
                    np.add.at(total[p], code, np.hstack([v[:, p], np.ones((len(v), 1), np.int64)]))
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

        return scan

    for _ in range(rounds):
        # One number per place in the codebooks, however many vectors there are.
        rows = (known.select("v", "to_pivots").mapInArrow(sums(books), "place bigint, total bigint")
                .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
        total = np.array([r["total"] for r in rows], np.int64).reshape(*books.shape[:2], width + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = assign(batch, books)
            codes, errors = (np.stack(c, axis=1) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.FixedSizeListArray.from_arrays(codes.astype(np.int32).ravel(), parts).cast(pa.list_(pa.int32())),
                 pa.array(errors.sum(axis=1))], names=["vec_id", "label", "codes", "error"])

    coded = known.mapInArrow(encode, f"vec_id bigint, label {label}, codes array<int>, error bigint")
    return Codes(stored(coded, "vector-codes"), books)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-part codes of all vectors, with their errors by vector and by label."""
    rows, books = compress(whole_vectors(read_corpus(spark, data_dir, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"), "label-errors")
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return rows.join(by_label, rows["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
