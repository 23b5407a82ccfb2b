"""Projections, filters and stamps: the narrow operators every layer uses.

All are ``DataFrame -> DataFrame`` and usable through ``df.transform``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import ntz_literal


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and order the named columns."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not present are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns if present."""
    return df.drop(*columns)


def audit_stamp(df: DataFrame, column: str, run_time: dt.datetime) -> DataFrame:
    """Add one load time (no zone) to every row of a batch."""
    return df.withColumn(column, ntz_literal(run_time))


def require_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the listed columns is null."""
    return df.dropna(how="any", subset=list(columns))


def non_negative_filter(df: DataFrame, column: Column | str) -> DataFrame:
    """Keep rows whose value is at or above zero (nulls are dropped)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c >= 0)


def watermark_filter(df: DataFrame, column: Column | str, mark: dt.datetime | None) -> DataFrame:
    """Keep rows strictly after ``mark``; with no mark keep every row (nulls included)."""
    if mark is None:
        return df
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c > ntz_literal(mark))


def all_of(*predicates: Column) -> Column:
    """Conjunction of row predicates (true for an empty list)."""
    out = F.lit(True)
    for p in predicates:
        out = out & p
    return out
