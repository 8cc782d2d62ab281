"""Removal of passages that an earlier document has, found by difference-cover anchors.

A difference cover of a period is a set of residues in which any two numbers find a common shift:
for all i and j there is a k below the period so that (i + k) and (j + k) both fall on the cover. So if two
documents share ``window`` words, at i and at j, they also share the shorter run of words that begins
k words later, and both of them have an anchor there. Only runs at anchors, about one word in
five, are hashed and compared across documents.

Matches are then extended around the anchors that recur. An anchor's cell is the text of all windows that could hold
its run. Where an earlier document has the same cell, all these windows are repeats at once, as in the
inside of long copies. Where a run stands in different cells, near the ends of a match, each window is compared by itself.
A window that an earlier document's cell has settled needn't be compared with others: the first document that has
it is never settled this way, so it is always there to be found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.memory import Recent
from covisit.llm.storage import read_corpus, stored
from covisit.operators.skew import join_groups

WINDOW = 50
# Difference covers by period.
COVERS = {3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27)}
# Odd factors of the two hashes of a run of words.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Words per hashed stretch of a very long text.
_STRETCH = 1 << 20


def period_of(window: int) -> int:
    """The longest period that leaves at least a third of a window to the run at an anchor."""
    return max((p for p in COVERS if 3 * (window - p + 1) >= window), default=3)


def run_hashes(values: np.ndarray, length: int, factor: int) -> np.ndarray:
    """Hash of every ``length`` neighbouring values, modulo 2**64, by doubling shorter runs."""
    count = len(values) - length + 1
    total, at, size, block = np.zeros(count, np.uint64), 0, 1, values
    while True:
        if length & size:
            total += block[at:at + count] * np.uint64(pow(factor, at, 1 << 64))
            at += size
        if 2 * size > length:
            return total
        block = block[:-size] + block[size:] * np.uint64(pow(factor, size, 1 << 64))
        size *= 2


class _WordHashes:
    """64-bit hashes of a text's words; frequent words are remembered."""

    def __init__(self):
        self.known = Recent(xxhash.xxh64_intdigest)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


def _scan(texts: DataFrame, schema: str, blocks_of: Callable) -> DataFrame:
    """Rows that ``blocks_of(word hashes, *row)`` makes of each row of ``texts``, as blocks of equally long columns."""
    names = [column.split()[0] for column in schema.split(", ")]

    def joined(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names=names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = _WordHashes(), [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                for block in blocks_of(hashes, *row):
                    held.append(block)
                    size += len(block[0])
                    if size > _STRETCH:
                        yield joined(held)
                        held, size = [], 0
        if held:
            yield joined(held)

    return texts.mapInArrow(scan, schema)


def _stretches(places: np.ndarray) -> list[np.ndarray]:
    """Rising places in parts that each span a bounded stretch of text."""
    return [p for p in np.split(places, np.flatnonzero(np.diff(places // _STRETCH)) + 1) if len(p)]


def anchors(texts: DataFrame, window: int) -> DataFrame:
    """Runs at the cover's places in ``texts(doc_id, version, text)``: (run, doc_id, place).

    ``place`` is the run's first word, below the text's version in the upper half.
    """
    period = period_of(window)
    cover = np.isin(np.arange(period), COVERS[period])
    length = window - period + 1

    def blocks(hashes, doc_id, version, text):
        words = text.as_py().split()
        if len(words) >= window:
            for start in range(0, len(words) - length + 1, _STRETCH):
                runs = run_hashes(hashes.of(words[start:start + _STRETCH + length - 1]), length, _FACTORS[0])
                at = np.flatnonzero(cover[(np.arange(len(runs)) + start) % period])
                yield runs[at].view(np.int64), np.full(len(at), doc_id.as_py()), at + start + (version.as_py() << 32)

    return _scan(texts, "run bigint, doc_id bigint, place bigint", blocks)


def cells(texts: DataFrame, window: int) -> DataFrame:
    """Runs at the given anchors of ``texts(doc_id, version, text, anchors)`` with their cells: (run, cell, doc_id, place)."""
    reach = period_of(window) - 1

    def blocks(hashes, doc_id, version, text, near):
        words = text.as_py().split()
        for at in _stretches(np.sort(near.values.to_numpy())):
            start, stop = at[0] - reach, at[-1] + window
            # Zeros stand for words before and behind the text, so that its ends count as part of a cell.
            values = np.pad(hashes.of(words[max(start, 0):stop]), (max(-start, 0), max(stop - len(words), 0)))
            run = run_hashes(values, window - reach, _FACTORS[0])[at - start]
            cell = run_hashes(values, reach + window, _FACTORS[1])[at - at[0]]
            yield run.view(np.int64), cell.view(np.int64), np.full(len(at), doc_id.as_py()), at + (version.as_py() << 32)

    return _scan(texts, "run bigint, cell bigint, doc_id bigint, place bigint", blocks)


def _near(anchors: np.ndarray, reach: int, count: int) -> np.ndarray:
    """For each of ``count`` windows, whether it could hold the run at one of ``anchors``."""
    edge = np.zeros(count + reach + 2, np.int64)
    np.add.at(edge, np.maximum(anchors - reach, 0), 1)
    np.add.at(edge, np.minimum(anchors, count) + 1, -1)
    return np.cumsum(edge)[:count] > 0


def windows(texts: DataFrame, window: int) -> DataFrame:
    """Windows at open anchors of ``texts(doc_id, version, text, open, settled)``: (high, low, doc_id, place)."""
    reach = period_of(window) - 1

    def blocks(hashes, doc_id, version, text, unsure, settled):
        words = text.as_py().split()
        count = len(words) - window + 1
        wanted = _near(unsure.values.to_numpy(), reach, count) & ~_near(settled.values.to_numpy(), reach, count)
        for at in _stretches(np.flatnonzero(wanted)):
            values = hashes.of(words[at[0]:at[-1] + window])
            high, low = (run_hashes(values, window, f)[at - at[0]].view(np.int64) for f in _FACTORS)
            yield high, low, np.full(len(at), doc_id.as_py()), at + (version.as_py() << 32)

    return _scan(texts, "high bigint, low bigint, doc_id bigint, place bigint", blocks)


_TEXT = ["doc_id", "version"]


def _by_text(places: DataFrame, **lists: Column) -> DataFrame:
    """Places of each text in lists, one for each condition; no list is longer than the text."""
    at = F.col("place").bitwiseAND(F.lit((1 << 32) - 1))
    return places.groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("version")).agg(
        *[F.collect_list(F.when(condition, at)).alias(name) for name, condition in lists.items()])


def remove_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from ``docs(doc_id, version, text)`` the words of every window that an earlier document has too.

    Returns (doc_id, version, n_removed, kept) for the texts that lose words; ``kept`` is what is left, as
    UTF-8 bytes, its words joined by one space. An earlier document is one with a smaller doc_id.
    Texts under ``window`` words, null and empty ones lose nothing, and so do documents without an id,
    which don't count as earlier ones either. ``version`` tells texts with the same doc_id apart; none of them is the earlier one.
    """
    reach = period_of(window) - 1
    every = F.lit(True)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.col("version").cast("int"), F.col("text").cast("binary"))
    runs = anchors(texts, window)
    recurring = stored(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1"), "recurring-runs")
    near = stored(_by_text(join_groups(runs, recurring, ["run"]), anchors=every), "anchors")
    # The short list of texts comes first: while it is small, only these texts are moved.
    named = stored(near.select(*_TEXT), "anchored")
    bodies = stored(texts.join(named, _TEXT, "left_semi").join(near, _TEXT), "anchored-texts")

    around = stored(cells(bodies, window), "cells")
    same = stored(around.groupBy("run", "cell").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "equal-cells")
    mixed = stored(same.groupBy("run").agg(F.count("*").alias("cells"), F.sum("n").alias("n")).where("cells > 1"), "mixed-runs")
    settled = join_groups(around, same.where("n > 1"), ["run", "cell"]).where("doc_id > first_id")
    unsure = join_groups(around, mixed, ["run"])
    marks = (settled.select("doc_id", "place", F.lit(True).alias("done"))
             .union(unsure.select("doc_id", "place", F.lit(False))))
    marked = stored(bodies.drop("anchors").join(_by_text(marks, open=~F.col("done"), settled=F.col("done")), _TEXT), "marked-texts")

    full = windows(marked.select("doc_id", "version", "text", "open", "settled"), window)
    groups = full.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
    shared = stored(groups.where("first_id < last_id").drop("last_id"), "shared-windows")
    later = join_groups(full, shared, ["high", "low"]).where("doc_id > first_id")

    @F.pandas_udf("n_removed bigint, kept binary")
    def cut(text: pd.Series, starts: pd.Series, settled: pd.Series) -> pd.DataFrame:
        rows = []
        for body, at, whole in zip(text, starts, settled, strict=True):
            words = body.split()
            begins = _near(whole, reach, len(words) - window + 1)
            if at is not None:
                begins[at] = True
            edge = np.zeros(len(words) + 1, np.int64)
            edge[:len(begins)] += begins
            edge[window:] -= begins
            gone = np.cumsum(edge[:-1]) > 0
            rows.append((int(gone.sum()), b" ".join([words[i] for i in np.flatnonzero(~gone)])))
        return pd.DataFrame(rows, columns=["n_removed", "kept"])

    return (marked.join(_by_text(later, starts=every), _TEXT, "left").where("starts IS NOT NULL OR size(settled) > 0")
            .select(*_TEXT, cut("text", "starts", "settled").alias("cut")).select(*_TEXT, "cut.*"))


def text_words(text: str = "text"):
    """Words of a text, split at ASCII white space."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to passages of 50 words that an earlier document has."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)).cast("int").alias("version"), "text")
    words = text_words()
    rows = docs.select("doc_id", "version", F.size(words).cast("bigint").alias("n_words"),
                       F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("words_sha256"))
    cuts = remove_passages(docs).dropDuplicates(["doc_id", "version"]).select(
        "doc_id", "version", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return rows.join(cuts, ["doc_id", "version"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"))
