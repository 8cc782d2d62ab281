"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; documents whose fingerprints differ in at most
``max_distance`` bits are linked, and links form groups. To find links without
comparing all pairs, a fingerprint is cut into ``max_distance + 2`` segments on a
ring. Two linked fingerprints agree on at least two segments, so every pair of
segments is an index key. Within a key, a candidate must also show a chain: from
one of the two agreeing segments onwards around the ring, the differences summed
over the first l segments stay within ``l * max_distance / segments`` for every l.
Any linked pair has such a chain from some segment; most chance collisions fail it
after a step or two and never reach the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.components import connected_components
from covisit.llm.storage import read_corpus, stored, text_digest, unused_name

# Fingerprints compared in one run of equal keys; larger buckets are split over a grid of blocks.
BLOCK_ROWS = 2_000
_XXH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; zero when it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, _XXH_SEED)]
    else:
        starts = [0, *(ends[:-shingle_words] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], _XXH_SEED)
                  for a, b in zip(starts, ends[shingle_words - 1:].tolist(), strict=True)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = np.array(hashes[at:at + 65_536], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed BIGINT with the same 64 bits."""

    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn(name, bits(F.col(text)))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(shift, width) of each ring segment, lowest bits first."""
    n = max_distance + 2
    cuts = [round(64 * i / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _index_keys(prints: DataFrame, max_distance: int) -> DataFrame:
    """One row per fingerprint and pair of segments: (pair, key, fp)."""
    part = [F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
            for shift, width in _segments(max_distance)]
    width = max(w for _, w in _segments(max_distance))
    keys = [F.struct(F.lit(i).alias("pair"),
                     (F.shiftleft(part[a], width) + part[b]).alias("key"))
            for i, (a, b) in enumerate(combinations(range(len(part)), 2))]
    return prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("k.pair", "k.key", "fp")


def _has_chain(delta: np.ndarray, pair: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether XORed fingerprints keep a chain within budget from one of their key's segments."""
    segments = _segments(max_distance)
    n = len(segments)
    starts = np.array(list(combinations(range(n), 2)))[pair]
    bits = np.stack([np.bitwise_count((delta >> np.uint64(shift)) & np.uint64((1 << width) - 1))
                     for shift, width in segments], axis=1).astype(np.int64)
    found = np.zeros(len(delta), bool)
    rows = np.arange(len(delta))
    for side in (0, 1):
        alive, total = np.ones(len(delta), bool), np.zeros(len(delta), np.int64)
        for length in range(1, n):
            total += bits[rows, (starts[:, side] + length - 1) % n]
            alive &= total * n <= length * max_distance
        found |= alive
    return found


def _merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Join the groups of linked rows; returns the new labels and the links that joined two groups."""
    used = []
    while True:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return label, used
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        high, first = np.unique(high, return_index=True)
        used.append((a[first], b[first]))
        parent = np.arange(len(label))
        parent[high] = low[first]
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        label = parent[label]


def _link_runs(max_distance: int):
    """Compare the rows of each run of equal keys; emit links that span every run's groups."""

    def links(pair, cell, fp):
        label, found = np.arange(len(fp)), []
        at, step = np.arange(len(fp)), 1
        while True:
            at = at[at + step < len(fp)]
            at = at[cell[at] == cell[at + step]]
            if not len(at):
                return found
            ask = at[label[at] != label[at + step]]
            delta = fp[ask] ^ fp[ask + step]
            ask, delta = (x[_has_chain(delta, pair[ask], max_distance)] for x in (ask, delta))
            ask = ask[np.bitwise_count(delta) <= max_distance]
            if len(ask):
                label, used = _merge_labels(label, ask, ask + step)
                found += used
            step += 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(table):
            key = [table.column(c).to_numpy() for c in ("pair", "key", "block_a", "block_b")]
            new = np.ones(table.num_rows, bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in key], axis=0)
            fp = table.column("fp").to_numpy().view(np.uint64)
            found = links(key[0], np.cumsum(new), fp)
            a, b = ([fp[x[i]] for x in found] for i in (0, 1))
            a, b = (np.concatenate([np.empty(0, np.uint64), *x]).view(np.int64) for x in (a, b))
            return pa.RecordBatch.from_pydict({"a": a, "b": b})

        for batch in batches:
            if not batch.num_rows:
                continue
            key = [batch.column(batch.schema.get_field_index(c)).to_numpy()
                   for c in ("pair", "key", "block_a", "block_b")]
            last = np.all([c == c[-1] for c in key], axis=0)
            cut = batch.num_rows - int(np.argmin(last[::-1])) if not last.all() else 0
            if cut:  # the last run may go on in the next batch
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))

    return scan


def linked_fingerprints(prints: DataFrame, max_distance: int,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_distance``.

    Not every close pair is returned, but every close pair is connected by the
    returned links, which is what grouping needs; a crowded key yields at most one
    link per row instead of all its pairs. Keys with more than ``block_rows``
    fingerprints are split into blocks, and each pair of blocks is compared apart.
    """
    keys = _index_keys(prints, max_distance)
    crowded = stored(keys.groupBy("pair", "key").count().where(F.col("count") > block_rows)
                     .select("pair", "key", F.ceil(F.col("count") / block_rows).alias("blocks")),
                     "crowded-keys")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (keys.join(crowded, ["pair", "key"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("pair", "key", "fp", own.alias("own"), other.alias("other"))
             .select("pair", "key", F.least("own", "other").alias("block_a"),
                     F.greatest("own", "other").alias("block_b"), "fp"))
    order = ["pair", "key", "block_a", "block_b"]
    return (cells.repartition(*order).sortWithinPartitions(*order, "fp")
            .mapInArrow(_link_runs(max_distance), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``digest`` (identity of the text),
    ``fp`` (signed fingerprint) and ``component_id``, the smallest doc_id of the
    group. Null, empty and blank texts have fingerprint zero and are grouped like any
    other; repeated rows stay repeated; a group without any id has a null
    component_id. Other columns of ``docs`` are ignored.
    """
    rows = stored(with_fingerprint(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words, name="fp")
        .select("doc_id", text_digest().alias("digest"), "fp"), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    stars = connected_components(linked_fingerprints(prints.select("fp"), max_distance))
    grouped = prints.join(stars.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(least, "component").select("fp", "component_id")
    return rows.join(ids, "fp").select("doc_id", "digest", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Documents without an id can't be told apart by it; where a group has only such
    rows, the one with the smallest text digest stays. Repeated rows count as copies.
    All columns of ``docs`` stay, whatever their names.
    """
    digest, kept_id, kept_digest = (unused_name(docs, n) for n in ("_digest", "_kept_id", "_kept_digest"))
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    # Any link joins whole fingerprints, so (component_id, or fp without one) names the group.
    group = F.coalesce(F.col("component_id"), F.col("fp"))
    kept = (groups.groupBy(F.col("component_id").isNull().alias("no_id"), group.alias("group"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("row"))
            .select(F.col("row.doc_id").alias(kept_id), F.col("row.digest").alias(kept_digest)))
    marked = docs.withColumn(digest, text_digest())
    return (marked.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id))
                        & (F.col(digest) == F.col(kept_digest)), "left_semi")
            .dropDuplicates(["doc_id", digest]).drop(digest))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
