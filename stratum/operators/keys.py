"""Stable surrogate keys.

New natural keys get consecutive integers after the current largest key, in the
natural keys' sort order.  A global ``row_number`` would put every row in one task,
and ``monotonically_increasing_id`` changes with partitioning, so the numbering is
done in three distributed steps:

1. range-partition the rows by the natural key; one aggregation per key on that
   same partitioning (no second shuffle) counts rows per key, so repeated or null
   keys are found in the same pass, and leaves each partition sorted;
2. checkpoint that layout to the shared checkpoint folder, so the sampled range
   bounds are fixed and every later pass sees identical partitions;
3. count rows per partition (one small row per partition reaches the driver), turn
   the counts into offsets, and add each row's offset to its position inside its
   partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.runtime import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


class DuplicateKeyError(ValueError):
    """Rows to be numbered repeat a natural key or have a null key part."""


@dataclass
class Numbered:
    """Numbered rows plus what the numbering pass observed."""

    frame: DataFrame
    rows: int
    input_rows: int
    repeated_keys: int
    null_key_rows: int
    checks: dict = field(default_factory=dict)


def _range_partitioned(rows: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a
    # small input; merged ranges stay in key order, which is all the numbering needs.
    if partitions:
        return rows.repartitionByRange(partitions, *keys)
    return rows.repartitionByRange(*keys)


def number_rows(
    rows: DataFrame,
    natural_keys: Sequence[str],
    key_column: str,
    start_after: int = 0,
    partitions: int | None = None,
    row_checks: Mapping[str, Column] | None = None,
    identical_ok: bool = False,
) -> Numbered:
    """Number ``rows`` 1.. in ``natural_keys`` order, after ``start_after``.

    Rows sharing a natural key are collapsed to one and counted in
    ``repeated_keys`` -- with ``identical_ok`` only when their other columns
    differ (equal repeats are simply one row).  ``row_checks`` are boolean row
    predicates whose true counts are reported in ``checks``.  The frame has
    ``key_column`` (long) first, then the columns of ``rows``, and is backed by a
    checkpoint.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(natural_keys)
    payload = [c for c in rows.columns if c not in keys]
    checks = dict(row_checks or {})
    # Range partitioning first samples its input, which would run the whole
    # upstream plan twice; keeping the input (memory, spilling to disk) for the
    # length of this step runs it once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = _range_partitioned(rows, keys, partitions)
        chk = [F.count_if(cond).alias(f"_chk_{name}") for name, cond in checks.items()]
        if identical_ok and payload:
            whole = F.struct(*[F.col(c) for c in payload])
            per_key = ranged.groupBy(*keys).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"), *chk)
            per_key = per_key.select(
                *keys,
                F.when(F.col("_lo").eqNullSafe(F.col("_hi")), 1).otherwise(2).cast("long").alias("_n"),
                *[F.col(f"_lo.{c}").alias(c) for c in payload],
                *[f"_chk_{name}" for name in checks],
            )
        else:
            per_key = ranged.groupBy(*keys).agg(
                F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in payload], *chk)
        laid_out = per_key.sortWithinPartitions(*keys).checkpoint(eager=True)
    finally:
        rows.unpersist()
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    stats = (
        laid_out.select(F.spark_partition_id().alias("_pid"), "_n", any_null.alias("_null"),
                        *[f"_chk_{name}" for name in checks])
        .groupBy("_pid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("_n").alias("input_rows"),
            F.count_if(F.col("_n") > 1).alias("repeated"),
            F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("nulls"),
            *[F.sum(f"_chk_{name}").alias(f"_chk_{name}") for name in checks],
        )
        .collect()
    )
    stats = sorted(stats, key=lambda r: r["_pid"])
    offsets, running = [], 0
    for r in stats:
        offsets.append((r["_pid"], running))
        running += r["rows"]
    positioned = laid_out.select(
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
        *[F.col(c) for c in rows.columns],
    )
    if offsets:
        # One entry per non-empty partition: bounded by the partition count, not the data.
        offset_map = F.create_map(*[x for pid, off in offsets for x in (F.lit(pid), F.lit(off))])
        row_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
        key = F.lit(start_after).cast("long") + offset_map[F.col("_pid")] + row_in_partition + 1
    else:
        key = F.lit(None)
    frame = positioned.select(key.cast("long").alias(key_column), *[F.col(c) for c in rows.columns])
    return Numbered(
        frame=frame,
        rows=running,
        input_rows=int(sum(r["input_rows"] or 0 for r in stats)),
        repeated_keys=int(sum(r["repeated"] for r in stats)),
        null_key_rows=int(sum(r["nulls"] or 0 for r in stats)),
        checks={name: int(sum(r[f"_chk_{name}"] or 0 for r in stats)) for name in checks},
    )


def assign_surrogate_keys(
    rows: DataFrame,
    natural_keys: Sequence[str],
    key_column: str,
    start_after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` (one per natural key, no null key part) 1.. after ``start_after``."""
    numbered = number_rows(rows, natural_keys, key_column, start_after, partitions)
    if numbered.repeated_keys or numbered.null_key_rows:
        raise DuplicateKeyError(
            f"{numbered.repeated_keys} key value(s) repeated and {numbered.null_key_rows} row(s) with a null "
            f"key on {list(natural_keys)}"
        )
    return numbered.frame


def current_max_key(target: DataFrame | None, key_column: str) -> int:
    """Largest surrogate key already used (0 for an empty or missing target)."""
    if target is None:
        return 0
    value = target.agg(F.max(key_column)).first()[0]
    return int(value) if value is not None else 0
