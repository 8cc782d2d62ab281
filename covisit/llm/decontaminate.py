"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question keeps its template
when somebody changes the figures or the people in it. Windows of five template words
are hashed; windows of the documents are joined with those of the benchmark; and windows
whose placeholders stand for other values than in the rest of the passage don't count. A
document holds an item if consistent windows cover enough of the item. Items without a usable
window, being short or mostly numbers and names, are found by all their words in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored, text_digest, unused_name

WINDOW = 5
MIN_COVERAGE = 0.5
# Literal words a window needs; with fewer it fits too many texts.
MIN_LITERALS = 3
# Share of a passage's numbers and units that must map one to one for the others not to matter. Small
# numbers recur with different meanings, so a changed question seldom maps all of them.
MIN_CONSISTENT = 0.5
# Shorter items are found only as the whole text, as one or two words stand in too many others.
MIN_WORDS = 3
# Bits of the window filter sent to every task: 1 MB whatever the benchmark's size.
FILTER_BITS = 23
UNITS = frozenset("mm cm m km mg g kg t ml l s min h ms kb mb gb tb w kw v a hz khz mhz ghz "
                  "inch inches ft feet yard yards mile miles lb lbs pound pounds oz ounce ounces "
                  "meter meters metre metres kilometer kilometers kilometre kilometres gram grams "
                  "kilogram kilograms liter liters litre litres second seconds minute minutes hour "
                  "hours day days week weeks month months year years percent dollar dollars euro "
                  "euros cent cents degree degrees".split())

_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?:\n]")
_NUMBER, _CAPITAL, _UNIT, _STOP = 1, 2, 4, 8
# Marks the slot values of names; hashes of words are shorter.
_NAME = 1 << 61
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACEHOLDER = np.array([0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class _Codes(dict):
    """Word to (hash << 4 | kind flags), remembered within bounds."""

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        kind = (_NUMBER if token[0].isdigit() else _STOP if token in ".!?:\n"
                else _CAPITAL * token[0].isupper() | _UNIT * (token.lower() in UNITS))
        code = self[token] = _stable_hash(token.lower()) << 4 | kind
        return code


def _stable_hash(word: str) -> int:
    import xxhash
    return xxhash.xxh64_intdigest(word) >> 4


def word_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; runs shorter than MIN_WORDS only if they are all there is."""
    if len(words) < length or length < MIN_WORDS and len(words) != length:
        return np.zeros(0, np.uint64)
    # Sums of word hash times power of an odd base, divided by the power at the run's start, modulo 2**64.
    power = lambda base: np.cumprod(np.where(np.arange(len(words)) > 0, base, np.uint64(1)), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power(_BASE), dtype=np.uint64)])
    runs = (sums[length:] - sums[:-length]) * power(_INVERSE)[:len(words) - length + 1]
    runs = (runs ^ (runs >> np.uint64(32)) ^ np.uint64(length)) * np.uint64(0xFF51AFD7ED558CCD)
    return np.maximum(runs ^ (runs >> np.uint64(32)), np.uint64(1))


def template_windows(text: str | None, codes: _Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of ``text`` (0: too few literal words), each word's slot value, and each word's hash.

    A slot value is the hash of the word that a placeholder stands for, and 0 for literal words.
    A capitalised word counts as a name unless it begins a sentence; a unit follows a number.
    """
    all_codes = np.array([codes[t] for t in _TOKEN.findall(text or "")], np.uint64)
    kind = (all_codes & np.uint64(15)).astype(np.int64)
    word = kind != _STOP
    before = np.concatenate([[_STOP], kind[:-1]])[word] if len(kind) else kind
    kind, value = kind[word], all_codes[word] >> np.uint64(4)
    slot = np.where(kind == _NUMBER, 1, np.where((kind & _CAPITAL > 0) & (before != _STOP), 2,
                    np.where((kind & _UNIT > 0) & (before == _NUMBER), 3, 0)))
    shape = np.where(slot > 0, _PLACEHOLDER[slot], value)
    n = max(0, len(shape) - WINDOW + 1)
    windows, literal = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for k in range(WINDOW):
        windows = (windows ^ shape[k:k + n]) * np.uint64(0xFF51AFD7ED558CCD)
        windows ^= windows >> np.uint64(32)
        literal += slot[k:k + n] == 0
    windows[literal < MIN_LITERALS] = 0
    return windows, np.where(slot > 0, value | np.where(slot == 2, np.uint64(_NAME), np.uint64(0)), np.uint64(0)), value


def consistent_windows(ats: list[int], slots: list[list[int]], doc_slots: list[list[int]]) -> list[int]:
    """Those windows of a passage, by their place in the item, whose slots map to each other one to one.

    The most frequent mappings hold, and the earlier of equals. Names must keep to them; numbers and units only if too few do.
    """
    places = {at + k: (int(own), int(other)) for at, owns, others in zip(ats, slots, doc_slots, strict=True)
              for k, (own, other) in enumerate(zip(owns, others, strict=True)) if own}
    there, back = {}, {}
    for (own, other), _ in Counter(places[at] for at in sorted(places)).most_common():
        if own not in there and other not in back:
            there[own], back[other] = other, own
    wrong = {at for at, (own, other) in places.items() if there.get(own) != other}
    figures = {at for at, (own, _) in places.items() if not own & _NAME}
    if len(figures - wrong) >= MIN_CONSISTENT * len(figures):
        wrong -= figures
    return [int(at) for at in ats if wrong.isdisjoint(range(at, at + WINDOW))]


def _windows(df: DataFrame, key: str, key_type: str, bits: bytes | None = None,
             lengths: tuple[int, ...] = ()) -> DataFrame:
    """Explode ``(key, text)`` into (key, at, window, slots); ``bits`` keeps windows it may hold.

    Without ``bits``, a text that has no window gets one of all its words, with their number below zero as ``at``.
    With them, runs of as many words as in ``lengths`` are windows too.
    """
    fields = pa.schema([("key", pa.binary() if key_type == "binary" else pa.int64()), ("at", pa.int32()),
                        ("window", pa.int64()), ("slots", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        held = None if bits is None else np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        for batch in batches:
            keys, ats, windows, slots = [], [], [], []
            for owner, text in zip(batch.column(0), batch.column(1), strict=True):
                found, values, words = template_windows(text.as_py(), codes)
                runs = [(word_runs(words, n), None) for n in lengths]
                if held is None and not found.any() and len(words):
                    runs = [(word_runs(words, len(words)), -len(words))]
                for hashes, place in [(found, None), *runs]:
                    keep = hashes != 0
                    if held is not None:
                        keep &= held[hashes >> np.uint64(64 - FILTER_BITS)] > 0
                    at = np.flatnonzero(keep)
                    if len(at):
                        keys += [owner.as_py()] * len(at)
                        ats.append(at if place is None else np.full(1, place))
                        windows.append(hashes[at].view(np.int64))
                        slots.append(values[at[:, None] + np.arange(WINDOW)].view(np.int64) if hashes is found
                                     else np.zeros((len(at), WINDOW), np.int64))
            if keys:
                flat = np.concatenate(slots)
                lists = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * WINDOW, flat.ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, fields.field(0).type), pa.array(np.concatenate(ats), pa.int32()),
                     pa.array(np.concatenate(windows)), lists], schema=fields)

    return df.select(key, "text").mapInArrow(
        scan, f"key {key_type}, at int, window bigint, slots array<bigint>")


def _window_filter(windows: DataFrame) -> bytes:
    """Bitmap of the windows' leading bits, put together in Spark; its size is fixed."""
    at = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    words = (windows.select(F.shiftright(at, 5).alias("word"), at.bitwiseAND(F.lit(31)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for row in words.toLocalIterator():
        bitmap[row["word"]] = row["bits"]
    return bitmap.tobytes()


def contaminated_texts(docs: DataFrame, benchmark: DataFrame,
                       min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Benchmark items found in the texts of ``docs``: (digest, item_id, coverage).

    ``digest`` is the identity of the text, so copies are judged once. ``coverage`` is the
    share of the item's windows found with consistent slots, and 1 for items found by all
    their words. Items without any word are never found.
    """
    items = stored(_windows(benchmark.select("item_id", "text").distinct(), "item_id", "bigint"),
                   "benchmark-windows")
    lengths = tuple(-r["at"] for r in items.where("at < 0").select("at").distinct().collect())
    texts = docs.select(text_digest().alias("digest"), "text")
    hits = stored(_windows(texts, "digest", "binary", _window_filter(items), lengths)
                  .withColumnsRenamed({"key": "digest", "at": "doc_at", "slots": "doc_slots"}).distinct(),
                  "template-hits")

    @F.pandas_udf("array<int>")
    def consistent(ats: pd.Series, slots: pd.Series, doc_slots: pd.Series) -> pd.Series:
        return pd.Series([consistent_windows(*p) for p in zip(ats, slots, doc_slots, strict=True)], dtype=object)

    passages = (hits.join(items, "window")
                .select("digest", F.col("key").alias("item_id"), (F.col("doc_at") - F.col("at")).alias("shift"),
                        F.struct("at", "slots", "doc_slots").alias("window"))
                .groupBy("digest", "item_id", "shift").agg(F.collect_set("window").alias("w"))
                .select("digest", "item_id", consistent("w.at", "w.slots", "w.doc_slots").alias("ats")))
    sizes = items.groupBy(F.col("key").alias("item_id")).agg(F.count_distinct("at").alias("windows"))
    return (passages.select("digest", "item_id", F.explode("ats").alias("at"))
            .groupBy("digest", "item_id").agg(F.count_distinct("at").alias("found"))
            .join(sizes, "item_id")
            .select("digest", "item_id", (F.col("found") / F.col("windows")).alias("coverage"))
            .where(F.col("coverage") >= min_coverage))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leave out documents that hold a benchmark item; rows without a text and all columns of ``docs`` stay."""
    leak = unused_name(docs, "_leak")
    leaks = stored(contaminated_texts(docs, benchmark).select(F.col("digest").alias(leak)).distinct(),
                   "contaminated")
    return docs.join(leaks, text_digest() == F.col(leak), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: (doc_id, item_id, coverage)."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    leaks = stored(contaminated_texts(docs, read_corpus(spark, data_dir, "benchmark")), "contaminated")
    return (docs.select("doc_id", text_digest().alias("digest")).join(leaks, "digest")
            .select("doc_id", "item_id", "coverage"))
