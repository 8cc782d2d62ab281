"""Similarity scores as column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard_ratio(in_common: str | Column, total_a: str | Column,
                  total_b: str | Column) -> Column:
    """``in_common / (total_a + total_b - in_common)`` in double precision.

    With unique readers the denominator is the size of the union and the
    score lies in (0, 1]. With row counts (repeat views counted) the
    denominator can reach zero or go negative: zero gives +Infinity and a
    negative one a negative score, as the row-counting scorer always did.
    The CASE keeps ANSI mode from raising on a zero divisor.
    """
    c = F.col(in_common) if isinstance(in_common, str) else in_common
    a = F.col(total_a) if isinstance(total_a, str) else total_a
    b = F.col(total_b) if isinstance(total_b, str) else total_b
    denominator = a + b - c
    return F.when(denominator == 0, F.lit(float("inf"))).otherwise(
        c.cast("double") / denominator.cast("double"))
