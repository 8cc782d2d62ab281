"""What readers open next: for each document, the documents most of its readers went on to.

A step is two consecutive views of one reader within half an hour. Streaming state keeps the views of each reader
by half-hour cells, and each cell also knows the first view of the cell after it. So a
cell holds all its steps by itself: a late record changes only its own cell and the one before, a reader's whole past is never
in one row, and repeats fall away. The micro-batch receives just the changed cells. State has no time limit, as records may be
late by any time; choose the disk-backed RocksDB store for a long-lived topic.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covisit.operators.topic import decode_records
from covisit.settings import TOP_K
from covisit.sources.snapshots import SnapshotStore
from covisit.streaming.runner import start_foreach_batch

# Longest time between the two views of a step, and the length of a cell.
STEP_MICROS = 30 * 60 * 1_000_000
CELLS_PER_DAY = 48

STEPS = "day BIGINT, cell BIGINT, user_id STRING, document_id BIGINT, next_id BIGINT"
LISTS = "document_id BIGINT, rank INT, next_id BIGINT, readers BIGINT"
QUARANTINE = "topic STRING, partition INT, offset BIGINT, value STRING, reason STRING"
_CELL = ["day", "cell", "user_id"]


def _steps(views: Column, after: Column) -> Column:
    """The distinct steps that start in a cell, from its sorted views and the first view ``after`` it."""
    def step(view: Column, place: Column) -> Column:
        then = F.coalesce(F.get(views, place + 1), after)
        near = (then["at"] - view["at"] <= STEP_MICROS) & (then["document_id"] != view["document_id"])
        return F.when(near, F.struct(view["document_id"].alias("document_id"), then["document_id"].alias("next_id")))

    return F.array_distinct(F.filter(F.transform(views, step), lambda s: s.isNotNull()))


def reader_cells(views: DataFrame) -> DataFrame:
    """``day, cell, user_id, steps`` from ``msg_ts, document_id, user_id``; works on streams and tables."""
    at = F.unix_micros("msg_ts")
    home = F.floor(at / STEP_MICROS)
    placed = views.select("user_id", F.struct(at.alias("at"), "document_id").alias("view"), home.alias("home"),
                          F.explode(F.array(home, home - 1)).alias("cell"))
    own = F.col("cell") == F.col("home")
    cells = placed.groupBy("user_id", "cell").agg(F.collect_set(F.when(own, F.col("view"))).alias("views"),
                                                  F.min(F.when(~own, F.col("view"))).alias("after"))
    return cells.select(F.floor(F.col("cell") / CELLS_PER_DAY).alias("day"), "cell", "user_id",
                        _steps(F.array_sort("views"), F.col("after")).alias("steps"))


def next_document_lists(steps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each document's ``k`` next documents by distinct readers, ties by the smaller id."""
    counted = (steps.select("document_id", "next_id", "user_id").distinct()
               .groupBy("document_id", "next_id").agg(F.count(F.lit(1)).alias("readers")))
    best = Window.partitionBy("document_id").orderBy(F.desc("readers"), "next_id")
    return (counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("document_id", "rank", "next_id", "readers"))


class NextDocuments:
    """A complete table of lists after each micro-batch, under one state folder.

    Steps are stored by day. A micro-batch writes only the days that it touches and ranks only the documents whose steps changed.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = TOP_K):
        self.spark, self.root, self.k = spark, root, k
        self.store = SnapshotStore(spark, root)
        self.rejected = os.path.join(root, "quarantine")

    def _stored(self, newest: dict[int, int]) -> DataFrame:
        """Steps of the days in ``newest``, each from the version that wrote the day last."""
        if not newest:
            return self.spark.createDataFrame([], STEPS)
        steps = (self.spark.read.schema(STEPS + ", v BIGINT").option("basePath", self.store.folder("steps"))
                 .parquet(*[self.store.path("steps", v) for v in sorted(set(newest.values()))]))
        version = F.create_map(*[F.lit(x).cast("long") for pair in newest.items() for x in pair])
        return steps.where(F.col("v") == version[F.col("day")]).drop("v")

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        last = self.store.latest(before=batch_id)
        newest = {} if last is None else {int(day): int(v) for day, v in self.store.meta(last).items()}
        changed = changed.persist()
        days = [day for (day,) in changed.select("day").distinct().collect()]
        stored = self._stored({day: newest[day] for day in days if day in newest})
        fresh = changed.select(*_CELL, F.inline("steps"))
        self.store.write("steps", batch_id, stored.join(changed, _CELL, "left_anti").unionByName(fresh))
        replaced = stored.join(changed, _CELL, "left_semi")
        self.store.write("touched", batch_id, replaced.select("document_id").union(fresh.select("document_id")).distinct())
        touched = self.store.read("touched", batch_id, "document_id BIGINT")
        newest |= dict.fromkeys(days, batch_id)
        lists = next_document_lists(self._stored(newest).join(touched, "document_id", "left_semi"), self.k)
        if last is not None:
            lists = self.store.read("lists", last, LISTS).join(touched, "document_id", "left_anti").unionByName(lists)
        self.store.write("lists", batch_id, lists)
        self.store.commit(batch_id, {str(day): v for day, v in newest.items()})
        changed.unpersist()

    def start(self, deliveries: DataFrame, available_now: bool = False) -> list[StreamingQuery]:
        """Consume a stream of topic records; the second query sets undecodable ones aside with a reason."""
        records = decode_records(deliveries)
        cells = reader_cells(records.where(F.col("reason").isNull()))
        lists = start_foreach_batch(cells, self.handle, self.root, "next-documents", available_now=available_now, output_mode="update")
        rejected = (records.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")
                    .writeStream.format("parquet").option("path", self.rejected)
                    .option("checkpointLocation", os.path.join(self.root, "rejects", "checkpoint")))
        trigger = {"availableNow": True} if available_now else {"processingTime": "15 seconds"}
        return [lists, rejected.trigger(**trigger).start()]

    def lists(self) -> DataFrame:
        """The lists after the last complete micro-batch: ``document_id, rank, next_id, readers``."""
        last = self.store.latest()
        return self.spark.createDataFrame([], LISTS) if last is None else self.store.read("lists", last, LISTS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE).parquet(self.rejected)
