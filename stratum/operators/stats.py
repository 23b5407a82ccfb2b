"""Exact order statistics without sorting or collecting a column.

Two approximate quantiles around the wanted rank serve as pivots.  Counting the
values below, at and between them tells which part holds the rank; the pivots
themselves leave the search each round, so it ends at one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, column: str, k: int, error: float = 0.001):
    """The value of rank ``k`` (0-based) among the non-null values of ``column``."""
    rest = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    remaining = rest.count()
    if not 0 <= k < remaining:
        raise IndexError(f"rank {k} outside 0..{remaining - 1}")
    while True:
        share = (k + 0.5) / remaining
        low, high = rest.approxQuantile("_v", [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        v = F.col("_v")
        parts = ((v < low, None), (v == low, low), ((v > low) & (v < high), None), ((v == high) & (v > low), high), (v > high, None))
        counts = rest.agg(*[F.count_if(part) for part, _ in parts]).first()
        for (part, value), count in zip(parts, counts):
            if k < count:
                break
            k -= count
        if value is not None:
            return value
        rest, remaining = rest.where(part), count


def upper_median(df: DataFrame, column: str):
    """The value at 0-based rank floor(n / 2) of the non-null values."""
    n = df.where(F.col(column).isNotNull()).count()
    return kth_smallest(df, column, n // 2)
