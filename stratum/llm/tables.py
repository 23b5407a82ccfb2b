"""Storing intermediate tables, and walking sorted partitions group by group."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.runtime import join_path, scratch_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The plan behind it runs once, later steps start from the files, and a lost
    executor costs only the tasks it was running.  Nothing reads the shuffle
    files of that plan again, so Spark removes them as soon as it has ended.
    """
    return _written(df, scratch_dir(df.sparkSession, purpose))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A :func:`stored` for tables that nothing reads after the ``with`` block.

    They lie in a folder made for the block and removed at its end, so a chain of
    operators doesn't fill the shared folder with what each needed on its way.
    """
    folder, number = scratch_dir(spark, "passing"), itertools.count()
    try:
        yield lambda df, purpose: _written(df, join_path(folder, f"{purpose}-{next(number)}"))
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch as UTF-8, in runs of about ``max_bytes``, with the first row's number.

    A text longer than that is a run of its own; null counts as empty.
    """
    values = batch.column(column).cast(pa.binary()) if batch.num_rows else []
    first, run, size = 0, [], 0
    for i, value in enumerate(values):
        text = value.as_py() or b""
        if run and size + len(text) > max_bytes:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Join the batches of a partition sorted by the number ``key`` into tables that split no group.

    Tables hold at least ``rows`` rows, or what is left; one group larger than
    that is one table with what came before it.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if count >= rows or count + len(keys) > rows:
            if held and held[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held, count = [], 0
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, count, batch = [], 0, batch.slice(cut)
        held.append(batch)
        count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def by_groups(df: DataFrame, key: str, solve: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Map tables of whole groups of the number ``key`` with ``solve``; groups must be of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, key):
            yield from solve(groups)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and where they end."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return starts, np.append(starts[1:], len(values)).astype(int)[: len(starts)]
