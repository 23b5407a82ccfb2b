"""Grouping, top-1 and deduplication operators.

Per-key survivor rules ("keep the row with the greatest id", "keep the first row in
source order") are written as aggregations of a struct instead of ranking windows:
an aggregation is combined map-side before the shuffle, so a key that holds a third
of all rows is reduced to one row per input partition before it reaches a single
task.  A ranking window would sort that whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(df: DataFrame, order_cols: Sequence[str], payload: Sequence[str]) -> Column:
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c).alias(c) for c in payload if c not in order_cols]
    return F.struct(*fields)


def _survivor(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], pick) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(pick(_order_struct(df, order_cols, payload)).alias("_best"))
    place = {c: f"_o{i}" for i, c in enumerate(order_cols)}
    return best.select(*keys, *[F.col("_best")[place.get(c, c)].alias(c) for c in payload]).select(*df.columns)


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order_cols`` (nulls sort lowest)."""
    return _survivor(df, keys, order_cols, F.max)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row smallest by ``order_cols`` (e.g. source position)."""
    return _survivor(df, keys, order_cols, F.min)


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key, skipping rows with a null key part."""
    return df.dropna(subset=list(keys)).groupBy(*keys).count()


def group_sum(df: DataFrame, key: str | Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Sum of a column per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(column).alias(alias or column))


def dominant_value(column: Column | str) -> Column:
    """Aggregate: the most frequent non-null value, ties to the smallest value."""
    c = F.col(column) if isinstance(column, str) else column
    return F.mode(c, deterministic=True)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Keys that occur more than once, with how many rows carry them."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def latest_row(df: DataFrame, order_cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """The row greatest by ``order_cols``, overall or per key."""
    if keys:
        return dedup_keep_last(df, keys, order_cols)
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in order_cols]).limit(1)


def batch_high_water(column: Column | str) -> Column:
    """Aggregate: the largest cursor value of a batch."""
    c = F.col(column) if isinstance(column, str) else column
    return F.max(c)
