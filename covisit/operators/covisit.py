"""The co-visit self-join: pair the documents of each reader.

A reader with ``k`` documents yields ``k * (k - 1) / 2`` pairs, so a crawler
that reads a large part of the catalogue dominates the join, and a plain
equi-join on the reader sends all of that work to one task. Readers whose
document count passes a threshold are therefore split over a grid of
``cells x cells`` join keys: every document of the reader hashes to one
row and one column of the grid, the left side is copied along its row and
the right side along its column. Each document pair then meets in exactly
one grid cell, and each cell does about ``threshold**2`` work. Ordinary
readers use a 1 x 1 grid, which is the plain join.

Hot readers are counted before the join is planned (one aggregation over
the reader column). With none, the join is the plain equi-join and adds no
shuffle. The hot-reader table has at most ``rows / threshold`` entries; it is
broadcast only when its counted size is at most ``MAX_BROADCAST_HOT_READERS``
rows and joined by a shuffle otherwise.

The same count tells about how many pairs the join makes; for hot readers, whose rows may be
repeats, their documents are counted too. The pairs are many more than
its input rows, by which Spark sizes tasks, so a large join is dealt out to one task per
``PAIRS_PER_TASK``: the pairs that a task holds then stay the same as the input grows. A grid cell has
far fewer pairs than that, so a task that gets several cells by chance holds little more. Where the pairs
are counted (``count_pairs``), they are dealt out by document pair to as many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.settings import HOT_READER_DOCUMENTS

# Largest hot-reader table that is broadcast (about 100 bytes a row, so ~20 MB).
MAX_BROADCAST_HOT_READERS = 200_000
# Ordered pairs that one task of a large join makes.
PAIRS_PER_TASK = 2_000_000


def _reader_sizes(left: DataFrame, right: DataFrame, keys: list[str],
                  reader_rows: DataFrame | None) -> DataFrame:
    """Rows per reader (and key group)."""
    if reader_rows is not None:
        rows = reader_rows.select(*keys)
    else:
        rows = left.select(*keys)
        if right is not left:
            rows = rows.unionByName(right.select(*keys))
    return rows.groupBy(*keys).count()


def _hot_pairs(left: DataFrame, right: DataFrame, keys: list[str], hot: DataFrame) -> float:
    """Ordered document pairs of the ``hot`` readers."""
    rows = left.select(*keys, F.lit(1).alias("l"), F.lit(1 if right is left else 0).alias("r"))
    if right is not left:
        rows = rows.unionByName(right.select(*keys, F.lit(0).alias("l"), F.lit(1).alias("r")))
    sides = rows.join(hot, keys, "left_semi").groupBy(*keys).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    return sides.agg(F.sum(F.col("l").cast("double") * F.col("r"))).first()[0] or 0.0


def reader_pairs(left: DataFrame, right: DataFrame | None = None, *,
                 by: Sequence[str] = (), user_col: str = "user_id",
                 doc_col: str = "document_id", carry: Sequence[str] = (),
                 relation: str | None = "<", keep_user: bool = False,
                 hot_threshold: int | None = HOT_READER_DOCUMENTS,
                 reader_rows: DataFrame | None = None) -> DataFrame:
    """Join ``left`` and ``right`` on the reader (and ``by``), pairing their documents.

    Output columns: ``by``, optionally the reader, ``doc_a`` (from ``left``),
    ``doc_b`` (from ``right``) and every ``carry`` column as ``<name>_a`` and
    ``<name>_b``. ``relation`` filters the pair: ``"<"`` keeps one
    orientation without self pairs, ``"!="`` drops self pairs, ``None`` keeps
    everything. ``hot_threshold=None`` turns the grid split off.

    ``reader_rows`` (raw rows with the key and reader columns) lets the hot
    readers be found from the input before its deduplication: per-reader row
    counts bound the document counts from above and are computed with a
    map-side partial aggregation, without repeating the dedup shuffle.
    """
    return _reader_pairs(left, right, by, user_col, doc_col, carry, relation, keep_user, hot_threshold, reader_rows)[0]


def count_pairs(left: DataFrame, right: DataFrame | None = None, *, by: Sequence[str] = (), carry: Sequence[str] = (),
                weight: Column | None = None, relation: str | None = "<",
                hot_threshold: int | None = HOT_READER_DOCUMENTS,
                reader_rows: DataFrame | None = None) -> DataFrame:
    """Common readers of every pair that ``reader_pairs`` forms: ``by, doc_a, doc_b, in_common``.

    With ``weight``, an expression over the carried columns, its sum takes the place of the number of readers.
    """
    pairs, tasks = _reader_pairs(left, right, by, "user_id", "document_id", carry, relation, False, hot_threshold, reader_rows)
    pair = [*by, "doc_a", "doc_b"]
    total = F.count(F.lit(1))
    if weight is not None:
        pairs, total = pairs.select(*pair, weight.alias("weight")), F.sum("weight")
    if tasks > left.sparkSession.sparkContext.defaultParallelism:
        # Most pairs of a large join have few common readers, so counting them before the shuffle saves little and takes memory.
        pairs = pairs.repartition(tasks, *pair)
    return pairs.groupBy(*pair).agg(total.alias("in_common"))


def _reader_pairs(left: DataFrame, right: DataFrame | None, by: Sequence[str], user_col: str, doc_col: str,
                  carry: Sequence[str], relation: str | None, keep_user: bool, hot_threshold: int | None,
                  reader_rows: DataFrame | None) -> tuple[DataFrame, int]:
    """The joined pairs, and the number of tasks that suits them."""
    right = left if right is None else right
    keys = [*by, user_col]

    def side(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(*keys, F.col(doc_col).alias(f"doc_{suffix}"),
                         *[F.col(c).alias(f"{c}_{suffix}") for c in carry])

    lhs, rhs = side(left, "a"), side(right, "b")
    join_keys = list(keys)
    cells = None
    tasks = 1
    if hot_threshold is not None:
        sizes = _reader_sizes(left, right, keys, reader_rows)
        is_hot = F.col("count") > hot_threshold
        each = F.when(~is_hot, F.col("count").cast("double"))
        hot, volume = sizes.agg(F.count_if(is_hot), F.sum(each * each)).first()
        volume = volume or 0.0
        if hot:
            cells = sizes.where(is_hot).select(
                *keys, F.ceil(F.col("count") / hot_threshold).cast("int").alias("_cells"))
            if hot <= MAX_BROADCAST_HOT_READERS:
                cells = F.broadcast(cells)
            volume += _hot_pairs(left, right, keys, cells)
        tasks = int(volume // PAIRS_PER_TASK) + 1
    if cells is not None:
        span = F.coalesce(F.col("_cells"), F.lit(1))
        lhs = (lhs.join(cells, keys, "left")
               .withColumn("_row", F.pmod(F.xxhash64("doc_a"), span).cast("int"))
               .withColumn("_col", F.explode(F.sequence(F.lit(0), span - 1)))
               .drop("_cells"))
        rhs = (rhs.join(cells, keys, "left")
               .withColumn("_col", F.pmod(F.xxhash64("doc_b"), span).cast("int"))
               .withColumn("_row", F.explode(F.sequence(F.lit(0), span - 1)))
               .drop("_cells"))
        join_keys += ["_row", "_col"]

    if tasks > left.sparkSession.sparkContext.defaultParallelism:
        lhs, rhs = lhs.repartition(tasks, *join_keys), rhs.repartition(tasks, *join_keys)
    pairs = lhs.join(rhs, join_keys, "inner")
    if relation == "<":
        pairs = pairs.where(F.col("doc_a") < F.col("doc_b"))
    elif relation == "!=":
        pairs = pairs.where(F.col("doc_a") != F.col("doc_b"))
    elif relation is not None:
        raise ValueError(f"unknown relation {relation!r}")
    out = [*by] + ([user_col] if keep_user else []) + ["doc_a", "doc_b"]
    out += [f"{c}_{s}" for c in carry for s in ("a", "b")]
    return pairs.select(*out), tasks
