"""Equi-join operators of the warehouse.

Dimension lookups broadcast the dimension only behind a checked row count; above the
bound they fall back to a shuffle join, where adaptive execution splits hot keys
(``spark.sql.adaptive.skewJoin``).  Lookups compare keys exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every executor.  Key lookups carry
# two narrow columns, so this stays well below executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``rows`` is the known row count (e.g. observed when the table was written);
    when unknown it is counted, which is cheap for the small tables this is
    meant for and bounded by ``max_rows + 1`` rows read.
    """
    if rows is None:
        rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``keys``, a stored table that names each key once.

    Too many keys to broadcast as text may still be few beside ``df``: up to four times
    ``max_rows``, their short hashes are broadcast, and only the rows that share a hash
    are shuffled and compared exactly.
    """
    rows = keys.count() if rows is None else rows
    if max_rows < rows <= 4 * max_rows:
        hashes = F.broadcast(keys.select(F.xxhash64(key).alias("_hash")))
        df = df.join(hashes, F.xxhash64(df[key]) == F.col("_hash"), "left_semi")
    return df.join(sized_broadcast(keys.select(key), rows, max_rows), key, "left_semi")


def lookup_with_default(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    value: str,
    alias: str,
    default: str = "unknown",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join a translation table; a null key matches a null name; misses get ``default``.

    A name with two translations multiplies the row, as a relational lookup does;
    merge-key validation downstream catches it.
    """
    lk = lookup.select(F.col(right_key).alias("_lk_key"), F.col(value).alias("_lk_value"))
    lk = sized_broadcast(lk, lookup_rows)
    joined = df.join(lk, df[left_key].eqNullSafe(lk["_lk_key"]), "left")
    return joined.withColumn(alias, F.coalesce(F.col("_lk_value"), F.lit(default))).drop("_lk_key", "_lk_value")


def header_detail_join(detail: DataFrame, header: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner-join detail rows (order lines) to their header (order)."""
    keys = [key] if isinstance(key, str) else list(key)
    return detail.join(header, keys, "inner")


def dimension_key_lookup(
    fact: DataFrame,
    dim: DataFrame,
    natural_key: str,
    surrogate_key: str,
    fact_key: str | None = None,
    dim_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Swap a natural key for the dimension's surrogate key; unmatched rows vanish (inner)."""
    fk = fact_key or natural_key
    d = dim.select(F.col(natural_key).alias(f"_dk_{fk}"), F.col(surrogate_key))
    d = sized_broadcast(d, dim_rows)
    joined = fact.join(d, fact[fk] == d[f"_dk_{fk}"], how)
    return joined.drop(f"_dk_{fk}")


def optional_measure_join(df: DataFrame, measures: DataFrame, key: str, column: str,
                          default: Column | None = None) -> DataFrame:
    """Left-join a per-key measure; a miss becomes ``default`` (zero)."""
    m = measures.select(F.col(key), F.col(column).alias("_m_value"))
    joined = df.join(m, key, "left")
    fill = default if default is not None else F.lit(0).cast(measures.schema[column].dataType)
    return joined.withColumn(column, F.coalesce(F.col("_m_value"), fill)).drop("_m_value")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key has no parent row; a null key counts as an orphan."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_parent_key")).distinct()
    return child.join(parents, child[key] == parents["_parent_key"], "left_anti")
