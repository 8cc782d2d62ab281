"""Batch and streaming readers for the engine's tables, always with a fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from covisit.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_source(data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream and file-name filter for table ``name``.

    File streams watch a folder. A table stored as a single local file is
    streamed from its parent folder with a file-name filter; a table folder
    is streamed as it is.
    """
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        return data_dir, os.path.basename(path)
    return path, None


def stream_folder(spark: SparkSession, name: str, folder: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` as a stream: every new file becomes input of a micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
