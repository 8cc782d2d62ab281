"""Versioned table snapshots with an append-only commit log.

A snapshot is a set of tables written under one version number. Each table
goes to ``<root>/<table>/v=<version>/run-<writer>``; only after every table of
the version is written is one row appended to ``<root>/_commits``. Readers take
the newest committed version, so they never see a half-written snapshot,
and a failed write leaves the previous version as the current one. The commit
names the writer whose folders count, so a micro-batch that is retried after a
restart writes folders of its own and removes none of the earlier attempt.

The commit log grows by one small file per version, so a stream on a short
trigger would leave thousands of files for every restart to read. Commit
rows therefore go to ``_commits/epoch=<version // LOG_EPOCH>``, and when the
first version of a new epoch is committed the whole log before that epoch
is written as one file to ``_commit_summary/upto=<epoch>``. A reader lists
both folders (file names only), then reads the newest summary and the commit
files of its epoch and later ones: a bounded number of files, however long
the stream has run. A summary is a single file, so it is either complete or
absent; a writer that stopped before writing it writes it on its next commit.

Only Spark's own readers and writers touch storage, so the same code runs on
a local folder, HDFS or an object store. Reading back from files also cuts
the lineage between micro-batches.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Versions per commit-log folder; a summary of all earlier epochs is written per epoch.
LOG_EPOCH = 256
_EPOCH = re.compile(r"/epoch=(\d+)/")
_UPTO = re.compile(r"/upto=(\d+)/")
# Entry of a commit's metadata that names the store object that wrote the version.
_RUN = "run"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
])


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    The shared checkpoint folder is the one the cluster names in
    ``spark.checkpoint.dir``. Only a local-mode session without one gets a
    private temporary folder (set as its checkpoint dir); on a cluster a
    missing setting is an error, never a machine-local fallback.
    """
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        context = None
    base = context.getCheckpointDir() if context is not None else None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base and context is not None:
            context.setCheckpointDir(base)
    if not base:
        master = context.master if context is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        base = tempfile.mkdtemp(prefix="covisit-")
        if context is not None:
            context.setCheckpointDir(base)
            base = context.getCheckpointDir() or base
    return base


def state_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's state, under the session's checkpoint folder."""
    return os.path.join(checkpoint_base(spark), "covisit", f"{name}-{uuid.uuid4().hex[:12]}")


class SnapshotStore:
    """Committed, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits_path = os.path.join(root, "_commits")
        self.summary_path = os.path.join(root, "_commit_summary")
        self._log: dict[int, dict[str, str]] | None = None
        self._summary_upto = 0
        self._run = uuid.uuid4().hex[:12]

    def folder(self, table: str) -> str:
        """Folder of all versions of a table, partitioned by ``v``."""
        return os.path.join(self.root, table)

    def path(self, table: str, version: int) -> str:
        """Folder of a committed version, or the one that this store writes the version to."""
        run = self._commit_log().get(version, {}).get(_RUN, self._run)
        return os.path.join(self.folder(table), f"v={version}", f"run-{run}")

    def _files(self, folder: str) -> list[str]:
        """Data files under ``folder`` (a listing only; no file is opened)."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(folder).inputFiles()
        except AnalysisException:
            return []

    def _commit_log(self) -> dict[int, dict[str, str]]:
        """Committed versions and their metadata (one small row per version).

        Read once per store object and extended by its own commits: each
        root has a single writer, and readers open their own store.
        """
        if self._log is None:
            summaries = {}
            for f in self._files(self.summary_path):
                found = _UPTO.search(f)
                if found:
                    summaries.setdefault(int(found.group(1)), []).append(f)
            upto = max(summaries, default=0)
            files = list(summaries.get(upto, []))
            for f in self._files(self.commits_path):
                found = _EPOCH.search(f)
                if found is None or int(found.group(1)) >= upto:
                    files.append(f)
            rows = []
            if files:
                rows = (self.spark.read.schema(_COMMIT_SCHEMA).parquet(*files)
                        .select("version", "meta").collect())
            self._log = {int(r["version"]): dict(r["meta"] or {}) for r in rows}
            self._summary_upto = upto
        return self._log

    def refresh(self) -> None:
        """Forget the cached commit log (to see versions committed by another writer)."""
        self._log = None

    def latest(self, before: int | None = None) -> int | None:
        """Newest committed version, optionally only among versions below ``before``."""
        found = [v for v in self._commit_log() if before is None or v < before]
        return max(found) if found else None

    def versions(self, upto: int | None = None) -> list[int]:
        """Committed versions in ascending order, optionally only up to ``upto``."""
        return sorted(v for v in self._commit_log() if upto is None or v <= upto)

    def meta(self, version: int) -> dict[str, str]:
        return {k: v for k, v in self._commit_log().get(version, {}).items() if k != _RUN}

    def is_committed(self, version: int) -> bool:
        return version in self._commit_log()

    def write(self, table: str, version: int, df: DataFrame) -> None:
        """Write (or rewrite) one table of a version that is not yet committed."""
        df.write.mode("overwrite").parquet(self.path(table, version))

    def commit(self, version: int, meta: dict[str, str] | None = None) -> None:
        """Publish a version once all of its tables are written."""
        text = {k: str(v) for k, v in (meta or {}).items()} | {_RUN: self._run}
        log = self._commit_log()
        epoch = version // LOG_EPOCH
        (self.spark.createDataFrame([(version, None, text)], _COMMIT_SCHEMA)
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append")
         .parquet(os.path.join(self.commits_path, f"epoch={epoch}")))
        log[version] = text
        if epoch > self._summary_upto:
            self._write_summary(epoch)

    def _write_summary(self, epoch: int) -> None:
        """Write every committed version before ``epoch`` as one file."""
        rows = [(v, None, m) for v, m in sorted(self._commit_log().items())
                if v < epoch * LOG_EPOCH]
        (self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(self.summary_path, f"upto={epoch}", f"run-{self._run}")))
        self._summary_upto = epoch

    def read(self, table: str, version: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table, version))

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame:
        """The table of the newest committed version, empty before any commit."""
        version = self.latest()
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.read(table, version, schema)
