"""Joining rows with what their groups have in common, when one group may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is hot when it holds over one row in so many, so there are never more hot groups than this.
SHARE = 1000
# Parts that a hot group is dealt out to.
SPREAD = 256


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Join ``rows`` with ``groups``, one row per ``key``, whose column ``n`` counts the key's rows.

    Rows of hot groups are dealt out to SPREAD parts, each with a copy of the group's row, so that no task gets more than a
    thousandth of the rows for one key.
    """
    least = (groups.agg(F.sum("n")).first()[0] or 0) // SHARE + 1
    hot = groups.where(F.col("n") > least).select(*key, F.lit(SPREAD).alias("parts"))
    if hot.isEmpty():
        return rows.join(groups, key)
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("parts", F.lit(1)))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("part", part).drop("parts")
    parts = F.when(F.col("n") > least, F.lit(SPREAD)).otherwise(1)
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts.cast("bigint") - 1)))
    return dealt.join(copies, [*key, "part"]).drop("part")
