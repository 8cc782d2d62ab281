"""Removal of long repeated strings with a logarithmic family of suffix arrays.

A string of ``LENGTH`` bytes that stands in two places is removed from both. Instead of all suffixes,
the arrays hold those at anchors: in every window of LENGTH bytes, the place whose next ``DEPTH`` bytes
hash lowest. Equal windows have equal anchors, so no repeat is missed, with a suffix for
about every 185 bytes of text.

Documents come in batches. Each gets its own array, whose sorted suffixes are merged with the levels of
earlier batches to find those that they share; two levels of equal rank
merge into one of the next, so n batches leave about log n levels. Shared suffixes
are then extended: an anchor stands for a cell, the text of all windows that chose it. Cells
that recur are repeats as a whole; in the others each window is compared by its hash, if the half of it
that holds the anchor's longer side recurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored, text_digest
from covisit.operators.skew import join_groups

LENGTH = 400
DEPTH = 32
# A window with at least so many bytes before its anchor holds all of them, any other window the bytes behind it.
HALF = (LENGTH - DEPTH) // 2
BATCHES = 3
# Bytes hashed at once in a task.
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(2 * _BLOCK + 2, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table))
    return tables[0], tables[1]


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return value ^ (value >> np.uint64(32))


class _Hashes:
    """Hashes of any stretch of ``data`` from one pass of sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``data`` that start where ``valid`` is set.

    Returns (anchor, first, last, cell, halves): the anchor's place, the first and last window
    that chose it, a hash of the text of all these windows, and two short hashes in one number: of the
    HALF bytes before the anchor and of those behind it, zero where no window needs them.
    """
    hashes = _Hashes(data)
    at = np.arange(len(data) - DEPTH + 1)
    keys = (hashes.of(at, at + DEPTH) & ~_PLACE) | at.astype(np.uint64)
    chosen = (_lowest(keys, LENGTH - DEPTH + 1) & _PLACE).astype(np.int64)
    starts = np.flatnonzero(valid[:len(chosen)])
    chosen = chosen[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] if len(starts) else starts
    anchor = chosen[new]
    shape = ((anchor - first) << 20 | (last - first)).astype(np.uint64)
    cell = _mixed(hashes.of(first, last + LENGTH) ^ _mixed(shape + np.uint64(1)))
    before, behind = first <= anchor - HALF, last > anchor - HALF
    left = np.where(before, hashes.of(np.where(before, anchor - HALF, 0), anchor + DEPTH), np.uint64(0))
    right = np.where(behind, hashes.of(anchor, np.where(behind, anchor + HALF + DEPTH, anchor)), np.uint64(0))
    return anchor, first, last, cell, left >> np.uint64(32) << np.uint64(32) | right >> np.uint64(32)


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of LENGTH bytes or more in blocks: (data, valid starts, owner and place of each piece)."""
    pieces, size = [], 0
    for owner, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), _BLOCK - LENGTH):
            piece = text[at:at + _BLOCK - 1]
            if len(piece) < LENGTH:
                continue
            if size + len(piece) > _BLOCK and pieces:
                yield _joined(pieces)
                pieces, size = [], 0
            pieces.append((owner, at, piece))
            size += len(piece)
    if pieces:
        yield _joined(pieces)


def _joined(pieces):
    lengths = np.array([len(p) for _, _, p in pieces])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    valid = np.ones(starts[-1], bool)
    for stop in starts[1:]:
        valid[stop - LENGTH + 1:stop] = False
    return (np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8), valid,
            np.array([o for o, _, _ in pieces]), np.stack([starts[:-1], [a for _, a, _ in pieces]]))


_ARRAY = "suffix binary, digest binary, first int, last int, lead int, cell bigint, halves bigint"


def suffix_array(texts: DataFrame) -> DataFrame:
    """Sampled suffixes of ``texts(digest, text)`` with their cells.

    Two copies show that a text recurs, so a task leaves out any further ones that it meets.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter = Counter()
        for batch in batches:
            digests = batch.column(0).to_numpy(zero_copy_only=False)
            data_of = []
            for digest, text in zip(digests, batch.column(1), strict=True):
                met[digest] += 1
                data_of.append(text.as_py() or b"" if met[digest] <= 2 else b"")
            for data, valid, owner, (start, offset) in _blocks(data_of):
                anchor, first, last, cell, halves = anchors(data, valid)
                piece = np.searchsorted(start, first, "right") - 1
                shift = (offset - start)[piece]
                suffixes = np.lib.stride_tricks.sliding_window_view(data, DEPTH)[anchor]
                ends = pa.py_buffer(np.arange(len(anchor) + 1, dtype=np.int32) * DEPTH)
                yield pa.RecordBatch.from_arrays([
                    pa.Array.from_buffers(pa.binary(), len(anchor), [None, ends, pa.py_buffer(suffixes.tobytes())]),
                    pa.array(digests[owner[piece]], pa.binary()), pa.array(first + shift, pa.int32()),
                    pa.array(last + shift, pa.int32()), pa.array(anchor - first, pa.int32()),
                    pa.array(cell.view(np.int64)), pa.array(halves.view(np.int64))],
                    names=["suffix", "digest", "first", "last", "lead", "cell", "halves"])

    return texts.select("digest", F.col("text").cast("binary")).mapInArrow(scan, _ARRAY)


class SuffixIndex:
    """Sorted suffixes in levels of ranks 0, 1, 2...; a level of rank r holds those of 2**r batches, each once.

    What stands at the suffixes stays in a table of its batch, so sorting and merging move the suffixes alone,
    and a suffix that very many texts have is one row.
    """

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []
        self.arrays: list[DataFrame] = []
        self.shared: list[DataFrame] = []

    @staticmethod
    def _sorted(suffixes: DataFrame) -> DataFrame:
        """Each suffix once with its number of places, in order within every partition."""
        return stored(suffixes.groupBy("suffix").agg(F.sum("n").alias("n")).sortWithinPartitions("suffix"), "suffixes")

    def add(self, texts: DataFrame) -> None:
        """Index a batch; remember the suffixes that it repeats or shares with earlier batches."""
        array = stored(suffix_array(texts), "suffix-array")
        own = self._sorted(array.select("suffix", F.lit(1).alias("n")))
        found = own.where("n > 1")
        for _, level in self.levels:
            found = found.union(own.join(level.select("suffix"), "suffix", "left_semi"))
        self.shared.append(found)
        self.arrays.append(array)
        self.levels.append((0, own))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((rank + 1, self._sorted(a.union(b))))

    def repeated_cells(self) -> DataFrame:
        """All cells at suffixes that occur more than once."""
        shared, cells = self.shared[0], self.arrays[0]
        for more, array in zip(self.shared[1:], self.arrays[1:], strict=True):
            shared, cells = shared.union(more), cells.union(array)
        shared = stored(shared.groupBy("suffix").agg(F.sum("n").alias("n")), "shared-suffixes")
        return join_groups(cells, shared, ["suffix"]).drop("n")


def _stretches(cells: DataFrame) -> DataFrame:
    """Windows of ``cells`` that may recur in another cell: (no, digest, first, last, single)."""
    left, right = F.shiftrightunsigned("halves", 32), F.col("halves").bitwiseAND(F.lit(0xFFFFFFFF))
    shared = lambda half: (half != 0) & (F.count("*").over(Window.partitionBy("suffix", half)) > 1)
    anchor = F.col("place.first") + F.col("lead")
    middle = anchor - HALF
    ranges = F.array(
        F.when(F.col("in_left"), F.struct(F.col("place.first").alias("first"), F.least("place.last", middle).alias("last"))),
        F.when(F.col("in_right"), F.struct(F.greatest("place.first", middle + 1).alias("first"), F.col("place.last").alias("last"))))
    # Both counts are taken where the suffix is, so that the cells are moved once.
    return stored(cells.repartition("suffix").withColumn("in_left", shared(left)).withColumn("in_right", shared(right))
                  .select("place.digest", (F.col("n") == 1).alias("single"), F.explode(F.array_compact(ranges)).alias("r"))
                  .select(F.monotonically_increasing_id().alias("no"), "digest", "r.first", "r.last", "single"), "stretches")


def _window_hashes(texts: DataFrame) -> DataFrame:
    """Hash of every window of ``texts(text, stretches)``; its place is 512 no + its number in the stretch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, stretches in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(text, np.uint8)
                for part in stretches:
                    piece = data[part["first"]:part["last"] + LENGTH]
                    at = np.arange(len(piece) - LENGTH + 1)
                    yield pa.RecordBatch.from_arrays([pa.array(_Hashes(piece).of(at, at + LENGTH).view(np.int64)),
                                                      pa.array(at + 512 * part["no"])], names=["window", "place"])

    return texts.mapInArrow(scan, "window bigint, place bigint")


def _runs(places: str) -> Column:
    """Runs of consecutive numbers in a sorted array: structs of ``begin`` and ``end``."""
    at = F.col(places)
    apart = lambda step: lambda x, i: F.coalesce(F.get(at, i + step) != x + step, F.lit(True))
    return F.arrays_zip(F.filter(at, apart(-1)).alias("begin"), F.filter(at, apart(1)).alias("end"))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, ranges in zip(texts, spans, strict=True):
        edge = np.zeros(len(text) + 1, np.int64)
        np.add.at(edge, [r["first"] for r in ranges], 1)
        np.add.at(edge, [r["last"] + LENGTH for r in ranges], -1)
        gone = np.cumsum(edge[:-1]) > 0
        starts = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        rows.append((int(gone.sum()), starts, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Texts of ``docs`` that hold repeats: (digest, n_removed, n_spans, kept), one row per text.

    ``kept`` is what is left, as bytes. A text that occurs in several rows repeats itself, so all of it
    goes if it has LENGTH bytes. Null and short texts have no repeats.
    """
    texts = docs.select(text_digest().alias("digest"), "text").where(F.octet_length("text") >= LENGTH)
    index = SuffixIndex()
    for batch in range(batches):
        index.add(texts.where(F.pmod(F.xxhash64("digest"), F.lit(batches)) == batch))
    places = stored(index.repeated_cells(), "places")
    cells = places.groupBy("suffix", "cell").agg(
        F.count("*").alias("n"), F.min(F.struct("digest", "first", "last")).alias("place"),
        F.first("lead").alias("lead"), F.first("halves").alias("halves"))
    cells = stored(cells, "cells")
    whole = join_groups(places, cells.where("n > 1").select("suffix", "cell", "n"), ["suffix", "cell"])
    stretches = _stretches(cells)
    by_text = stretches.groupBy("digest").agg(F.collect_list(F.struct("no", "first", "last")).alias("stretches"))
    needed = stored(whole.select("digest").union(stretches.select("digest")).distinct(), "texts-with-repeats")
    bodies = stored(texts.join(needed, "digest", "left_semi").select("digest", F.col("text").cast("binary").alias("text"))
                    .dropDuplicates(["digest"]).join(by_text, "digest", "left"), "texts")  # moved once for both
    windows = _window_hashes(bodies.where("stretches IS NOT NULL").select("text", "stretches"))
    repeated = (windows.withColumn("n", F.count("*").over(Window.partitionBy("window"))).where("n > 1")
                .select(F.shiftright("place", 9).alias("no"), F.col("place").bitwiseAND(F.lit(511)).cast("int").alias("at"))
                .join(stretches.where("single").select("no", "digest", "first"), "no")
                .groupBy("no", "digest", "first").agg(F.array_sort(F.collect_list("at")).alias("at"))
                .select("digest", "first", F.explode(_runs("at")).alias("run"))
                .select("digest", (F.col("first") + F.col("run.begin")).alias("first"), (F.col("first") + F.col("run.end")).alias("last")))
    spans = (whole.select("digest", "first", "last").union(repeated).distinct().groupBy("digest")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    cut = F.pandas_udf(_cut, "n_removed bigint, n_spans bigint, kept binary")
    return bodies.join(spans, "digest").select("digest", cut("text", "spans").alias("cut")).select("digest", "cut.*")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing strings of 400 bytes that occur twice takes from every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", text_digest().alias("digest"), F.octet_length(body).cast("bigint").alias("n_bytes"),
                       F.sha2(body, 256).alias("text_sha256"))
    cuts = remove_repeats(docs).select("digest", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return rows.join(cuts, "digest", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))
