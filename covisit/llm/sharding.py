"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of ``SLOTS`` virtual slots for good. Bytes are summed per
slot, and a map says which shard holds which slot. Balancing edits the map only: it
moves whole slots, so a record moves only with its slot. Each edit is stored as a new version.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored
from covisit.sources.snapshots import SnapshotStore, state_root

SLOTS = 8192
# Bytes a record takes besides its text.
RECORD_OVERHEAD = 16


def slot_of(*keys: str) -> Column:
    """Virtual slot of a record; records with null keys have slots too."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame) -> list[int]:
    """Bytes per slot of ``records(virtual_slot, size)``: one number for each of the fixed slots."""
    sizes = [0] * SLOTS
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect():
        sizes[row["virtual_slot"]] = row["bytes"]
    return sizes


def assign_slots(sizes: Sequence[int], shards: int) -> list[int]:
    """A first map: slots by falling size, each to the shard with the fewest bytes so far."""
    heap = [(0, 0, shard) for shard in range(shards)]
    shard_of = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        held, count, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (held + sizes[slot], count + 1, shard))
    return shard_of


def rebalance(shard_of: Sequence[int], sizes: Sequence[int], shards: int) -> list[int]:
    """Edit a map for new sizes or another number of shards, moving few slots.

    Slots of shards that no longer exist move first. Then the fullest shard gives the slot
    that best closes its gap to the emptiest one, as long as this makes them more equal.
    """
    edited = list(shard_of)
    held, owned = [0] * shards, [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(edited):
        if shard < shards:
            held[shard] += sizes[slot]
            owned[shard].add(slot)
        else:
            homeless.append(slot)

    def give(slot, shard):
        edited[slot] = shard
        held[shard] += sizes[slot]
        owned[shard].add(slot)

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        give(slot, min(range(shards), key=lambda s: (held[s], s)))
    while True:
        full = max(range(shards), key=lambda s: (held[s], -s))
        low = min(range(shards), key=lambda s: (held[s], s))
        gap = held[full] - held[low]
        movable = [s for s in owned[full] if 0 < sizes[s] < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        owned[full].remove(slot)
        held[full] -= sizes[slot]
        give(slot, low)


class SlotMap:
    """Stored versions of a slot-to-shard map under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = SnapshotStore(spark, root)

    def commit(self, version: int, shard_of: Sequence[int]) -> None:
        table = self.spark.range(len(shard_of)).select(
            F.col("id").cast("int").alias("virtual_slot"), shard_column(F.col("id"), shard_of).alias("shard"))
        self.store.write("slot_map", version, table.coalesce(1))
        self.store.commit(version, {"slots": str(len(shard_of))})

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(self.store.path("slot_map", version))


def shard_column(slot: Column, shard_of: Sequence[int]) -> Column:
    """Shard of a slot by a map that is part of the plan; its length is the fixed number of slots."""
    return F.get(F.from_json(F.lit(json.dumps(list(shard_of))), "array<int>"), slot.cast("int"))


def shard_documents(docs: DataFrame, shards: int, root: str | None = None) -> DataFrame:
    """Deal documents out to ``shards`` shards of nearly equal bytes.

    Returns (doc_id, size, text_crc32, shard, slot), one row per input row; ``slot`` is the
    record's place in its shard, without gaps from 0. A null text has no bytes; repeated rows
    keep a place each. The map's versions are stored under ``root``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = stored(rows.withColumn("virtual_slot", slot_of("doc_id", "text_crc32")), "records")
    sizes = slot_sizes(rows)
    versions = SlotMap(spark, root or state_root(spark, "slot-map"))
    first = assign_slots(sizes, shards)
    versions.commit(1, first)
    versions.commit(2, rebalance(first, sizes, shards))
    slots = rows.groupBy("virtual_slot").agg(F.count("*").alias("records")).join(versions.read(2), "virtual_slot")
    # The fixed number of slots bounds these two tables and each window over a shard's slots.
    before = F.sum("records").over(_by("shard", "virtual_slot")) - F.col("records")
    places = F.broadcast(slots.select("virtual_slot", "shard", before.alias("before")))
    place = F.row_number().over(_by("virtual_slot", "doc_id", "text_crc32")) - 1
    return (rows.withColumn("place", place).join(places, "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def _by(group: str, *order: str):
    from pyspark.sql import Window
    return Window.partitionBy(group).orderBy(*order)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_documents(read_corpus(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
