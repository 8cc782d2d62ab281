"""Token ids in files of length-delimited binary records, with an offset index.

A record is framed as

    u64 length, u32 masked crc32 of those 8 bytes, body, u32 masked crc32 of the body, a line end

all little-endian. The body is one flag byte (bit 0: has a doc_id, bit 1: ids take 4 bytes and not 2), the
doc_id as i64 and the token ids. The masks keep a checksum of data that holds checksums from
weakening. The line end is what Spark's text writer puts behind every row; writing through it gives
the files Spark's commit protocol and any file system that Spark knows.

Files hold the documents in ascending order of doc_id, and so do their names. The index is a Parquet
table with each record's file, offset and length, for reads in any other order.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from covisit.llm.memory import SLICE, Recent
from covisit.llm.storage import read_corpus, stored
from covisit.sources.snapshots import state_root

# Bytes of text that go into one file, about.
FILE_BYTES = 16 << 20
_HEAD, _CRC, _BODY = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<Bq")
# How byte-level BPE splits texts before merging, for texts of the characters in _COMMON; for
# others, Unicode tables may differ between libraries.
_BYTE_LEVEL = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]++| ?\d++| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+")
_COMMON = re.compile(r"[\n -~À-ÖØ-öø-ɏ]*")


def masked_crc(data: bytes) -> int:
    """crc32, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without its line end."""
    wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
    flags = (doc_id is not None) | wide << 1
    body = _BODY.pack(flags, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    head = _HEAD.pack(len(body))
    return head + _CRC.pack(masked_crc(head)) + body + _CRC.pack(masked_crc(body))


def unframe(data: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """(doc_id, ids, length with the line end) of the record at ``offset``; raises if it is damaged."""
    head = data[offset:offset + 8]
    if len(head) < 8 or _CRC.unpack_from(data, offset + 8)[0] != masked_crc(head):
        raise ValueError(f"damaged record length at {offset}")
    size = _HEAD.unpack(head)[0]
    body = data[offset + 12:offset + 12 + size]
    if len(body) < size or _CRC.unpack_from(data, offset + 12 + size)[0] != masked_crc(body):
        raise ValueError(f"damaged record at {offset}")
    flags, doc_id = _BODY.unpack_from(body)
    ids = np.frombuffer(body, "<u4" if flags & 2 else "<u2", offset=_BODY.size).astype("<u4")
    return doc_id if flags & 1 else None, ids, size + 17


class WordEncoder:
    """The tokenizers library's encoding, remembered word by word where its splits allow that."""

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        parts = json.loads(config)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        other = (b for b in range(256) if b not in set(plain))
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}
        self.parts = Recent(self._part)
        self.words = Recent(self._ids)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or any(s in text for s in self.special):
            return np.frombuffer(self._ids(text), "<u4")
        if _COMMON.fullmatch(text):
            return np.frombuffer(b"".join(map(self.parts.__getitem__, _BYTE_LEVEL.findall(text))), "<u4")
        # A space before a visible character always begins a new part.
        return np.frombuffer(b"".join(
            b"".join(map(self.parts.__getitem__, _BYTE_LEVEL.findall(word))) if _COMMON.fullmatch(word)
            else self.words[word] for word in re.split(r"(?= \S)", text)), "<u4")


@lru_cache(maxsize=1)
def _encoder(config: str) -> WordEncoder:
    return WordEncoder(config)


def write_records(docs: DataFrame, config: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs(doc_id, text)`` and write them to ``path`` in ascending order of doc_id.

    ``end_id`` follows each document. A null text counts as empty; documents without an id come
    first; equal ids are ordered by text, and repeated rows are all written.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tie = F.xxhash64("text")
    ordered = (docs.select("doc_id", "text").repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id", tie)
               .sortWithinPartitions("doc_id", tie))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(config)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in map(batch.slice, range(0, batch.num_rows, SLICE), repeat(SLICE)):
                yield pa.RecordBatch.from_arrays([pa.array(
                    [frame(i, np.concatenate([coder.encode(t or ""), end]))
                     for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)],
                    pa.binary())], names=["value"])

    ordered.mapInArrow(frames, "value binary").select(F.col("value").cast("string")).write.text(path)


def _file_number(path: str = "path") -> Column:
    return F.regexp_extract(path, r"part-(\d+)", 1).cast("int")


def build_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of ``path``, check them and list them.

    Returns (doc_id, file, offset, length, start, n_tokens, ids_crc32); ``start`` counts the ids of all
    records before. Each task reads whole files of about FILE_BYTES.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0), batch.column(1), strict=True):
                data, offset, before, rows = content.as_py(), 0, 0, []
                while offset < len(data):
                    doc_id, ids, length = unframe(data, offset)
                    rows.append((doc_id, number.as_py(), offset, length, before, len(ids), zlib.crc32(ids.tobytes())))
                    offset, before = offset + length, before + len(ids)
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names, dtype=object), schema=schema)

    names = ["doc_id", "file", "offset", "length", "before", "n_tokens", "ids_crc32"]
    schema = pa.schema([(n, pa.int32() if n == "file" else pa.int64()) for n in names])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select(_file_number().alias("file"), "content"))
    records = stored(files.mapInArrow(scan, "doc_id bigint, file int, offset bigint, length bigint, before bigint, "
                                            "n_tokens bigint, ids_crc32 bigint"), "records")
    # One row per file: a short table, whatever the number of documents.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files_before = (records.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
                    .select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("ids_before")))
    return records.join(files_before, "file").select(
        "doc_id", "file", "offset", "length", (F.col("ids_before") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_shuffled(spark: SparkSession, path: str, index: DataFrame, seed: int) -> DataFrame:
    """All records of ``path`` in a random order by ``seed``: (place, doc_id, ids), sorted by place.

    Only the records' places in the index are shuffled; each file is opened once.
    """
    order = F.xxhash64(F.lit(seed), "file", "offset")
    wanted = index.select("file", F.struct(order.alias("place"), "offset").alias("record")).groupBy("file").agg(
        F.collect_list("record").alias("records"))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select(_file_number().alias("file"), "content").join(wanted, "file").select("content", "records"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in frames:
            for content, records in zip(files["content"], files["records"], strict=True):
                rows = [(r["place"], *unframe(content, r["offset"])[:2]) for r in records]
                yield pd.DataFrame(rows, columns=["place", "doc_id", "ids"])

    return files.mapInPandas(cut, "place bigint, doc_id bigint, ids array<bigint>").orderBy("place")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default the 50k byte-level BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report them as read back from the files."""
    path = os.path.join(state_root(spark, "token-records"), "records")
    write_records(read_corpus(spark, data_dir, "documents"), read_tokenizer(), path)
    return build_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")
