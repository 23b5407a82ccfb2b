"""Retry-safe incremental load driven by a high-water mark in the run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.columns import audit_stamp, watermark_filter
from stratum.operators.runlog import RunLog
from stratum.operators.storage import TableStore


def incremental_batch(
    source: DataFrame, cursor: Column, mark: dt.datetime | None, run_time: dt.datetime,
    stamp_column: str = "_ingested_at",
) -> DataFrame:
    """Rows strictly after ``mark`` (all rows when there is none), stamped with ``run_time``."""
    return audit_stamp(watermark_filter(source, cursor, mark), stamp_column, run_time)


def write_batch(
    store: TableStore, table: str, run_id: int, batch: DataFrame, cursor: Column
) -> dict:
    """Write one batch as its own folder, observing its row count and largest cursor."""
    return store.write(table, batch, run_id, observe={"high_water": F.max(cursor)})


def incremental_load(
    store: TableStore,
    log: RunLog,
    table: str,
    source: DataFrame,
    cursor: Column,
    run_time: dt.datetime,
    stamp_column: str = "_ingested_at",
) -> dict:
    """Append the rows after the last successful mark and advance the mark.

    Steps: log ``running``; read the mark of the latest successful run; filter;
    write the batch to its own folder while observing count and maximum in the
    same pass; log ``success`` with the count and the new mark (the old mark for
    an empty batch).  Any error is logged ``failed`` and re-raised.  Readers use
    :func:`read_loaded` and so never see a batch whose run was not logged as
    successful -- a retry after a crash cannot duplicate rows.
    """

    def load(run_id: int) -> dict:
        mark = log.mark(table)
        batch = incremental_batch(source, cursor, mark, run_time, stamp_column)
        metrics = write_batch(store, table, run_id, batch, cursor)
        rows = int(metrics["rows"])
        new_mark = metrics["high_water"] if rows and metrics["high_water"] is not None else mark
        return {"rows": rows, "watermark": new_mark}

    return log.audited(table, load)


def read_loaded(store: TableStore, log: RunLog, table: str, schema: T.StructType,
                run_ids: list[int] | None = None) -> DataFrame:
    """The appended table as readers see it: only batches of successful runs."""
    ids = log.successful_run_ids(table) if run_ids is None else run_ids
    return store.read_batches(table, ids, schema)
