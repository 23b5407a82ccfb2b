"""Keyed upsert and insert-if-absent on immutable Parquet tables.

Plain Parquet has no ``MERGE``.  An upsert therefore joins the current table version
with the new source rows and adds those whose key is new, written as a **new**
version; the previous version stays readable until the new one is published.  This
assumes one writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.keys import DuplicateKeyError, Numbered, assign_surrogate_keys, current_max_key, number_rows


# What a merge did to a row, when it keeps track.
CHANGE = "change"
CHANGED_COLUMNS = "changed_columns"


class MergeKeyError(DuplicateKeyError):
    """The source of a merge has a null or repeated merge key."""


def reject_bad_merge_keys(source: DataFrame, keys: Sequence[str], label: str = "source") -> None:
    """Raise when any merge key is null or occurs more than once in ``source``.

    One aggregation over the keys (combined map-side); only the offending
    counts reach the driver.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    stats = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.count_if(F.col("_n") > 1).alias("dup_keys"),
            F.sum(F.when(any_null, F.col("_n")).otherwise(0)).alias("null_rows"),
        )
        .first()
    )
    dup, nulls = int(stats["dup_keys"] or 0), int(stats["null_rows"] or 0)
    if dup or nulls:
        raise MergeKeyError(
            f"{label}: {dup} merge key value(s) repeated and {nulls} row(s) with a null merge key on {keys}"
        )


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    surrogate_key: str | None = None,
    columns: Sequence[str] | None = None,
    start_after: int | None = None,
    track_changes: bool = False,
) -> DataFrame:
    """Insert new keys, update **only** ``update_columns`` of existing keys, delete nothing.

    * A source null overwrites an updatable column (presence decides, not
      ``coalesce``).
    * Columns not listed keep their target value (they are frozen).
    * Target rows absent from the source are kept unchanged.
    * With ``surrogate_key`` new rows are numbered after the current largest key
      in natural-key order; existing rows keep their key.
    * With ``track_changes`` each row also says what the merge did to it:
      ``change`` is ``insert``, ``update`` or null, ``changed_columns`` lists the
      updated columns whose value differs from before, in their given order.

    The caller is expected to have validated the merge keys
    (:func:`reject_bad_merge_keys`).  ``start_after`` overrides the largest key
    in use when ``target`` is only a slice of the table.  New rows are found by
    an anti join that reads nothing but the target's keys.
    """
    keys = list(keys)
    out_cols = list(columns) if columns else (
        ([surrogate_key] if surrogate_key else []) + [c for c in source.columns if c != surrogate_key]
    )
    src = source.select(*[c for c in out_cols if c != surrogate_key])
    if target is None:
        new_rows = first_load(src, keys, surrogate_key, out_cols).frame if surrogate_key else src
        return _inserted(new_rows.select(*out_cols), track_changes)

    new_rows = src.join(target.select(*keys), keys, "left_anti")
    if surrogate_key:
        start = current_max_key(target, surrogate_key) if start_after is None else start_after
        new_rows = assign_surrogate_keys(new_rows, keys, surrogate_key, start)

    updates = [c for c in out_cols if c in update_columns and c not in keys]
    found = src.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in updates], F.lit(True).alias("_found"))
    joined = target.select(*out_cols).join(found, keys, "left")
    picked = [F.when(F.col("_found"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
              for c in out_cols]
    if track_changes:
        ordered = [c for c in update_columns if c in updates]
        differ = F.concat_ws(",", *[F.when(F.col("_found") & ~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c))
                                    for c in ordered])
        changed = F.when(differ != "", differ)
        picked += [F.when(changed.isNotNull(), F.lit("update")).alias(CHANGE), changed.alias(CHANGED_COLUMNS)]
    return joined.select(*picked).unionByName(_inserted(new_rows.select(*out_cols), track_changes))


def _inserted(rows: DataFrame, track_changes: bool) -> DataFrame:
    return rows.withColumns({CHANGE: F.lit("insert"), CHANGED_COLUMNS: F.lit("")}) if track_changes else rows


def first_load(source: DataFrame, keys: Sequence[str], surrogate_key: str, columns: Sequence[str],
               label: str = "source", row_checks=None, identical_ok: bool = False) -> Numbered:
    """Load ``source`` into an empty keyed table: number it, rejecting null or repeated keys.

    The key check happens inside the numbering pass, so a first load costs one
    shuffle.  The frame is returned in ``columns`` order with the row count.
    """
    numbered = number_rows(source, keys, surrogate_key, 0, row_checks=row_checks, identical_ok=identical_ok)
    if numbered.repeated_keys or numbered.null_key_rows:
        raise MergeKeyError(
            f"{label}: {numbered.repeated_keys} merge key value(s) repeated and {numbered.null_key_rows} "
            f"row(s) with a null merge key on {list(keys)}"
        )
    numbered.frame = numbered.frame.select(*columns)
    return numbered


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key is not in the target; leave existing rows alone."""
    if target is None:
        return source
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))
