"""The run log: one record per table load, and the only store of incremental state.

Each load appends a ``running`` record when it starts and a final record
(``success`` with the rows submitted and, for incremental loads, the new
high-water mark; or ``failed`` with the error) when it ends.  Records are small
Parquet files appended to one folder; the log view keeps the latest record of
each run.  Nothing is ever rewritten in place; a compaction writes new files that
readers then use instead of the old ones.
"""

from __future__ import annotations

import datetime as dt
import threading
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.dates import ntz_literal
from stratum.runtime import join_path

# Columns of the run log; ``run_id`` is unique.
RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("run_started_at", T.TimestampNTZType()),
        T.StructField("run_finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("watermark_value", T.TimestampNTZType()),
        T.StructField("error_message", T.StringType()),
    ]
)

_EVENT = "_event"
_COMPACTED = "compacted-"
_COVERED = "covered-by-"  # lists the folders that a compaction replaces


def run_period() -> F.Column:
    """The calendar month a run started in, as ``yyyy-MM``."""
    return F.substring(F.col("run_started_at").cast("string"), 1, 7)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def latest_run_per_table(runs: DataFrame, table: str | None = None, status: str = "success") -> DataFrame:
    """Per table, the most recently finished run with ``status``.

    Order: latest ``run_finished_at``, then larger ``run_id``.  Runs with a null
    finish time are chosen only when every such run of the table has one.
    Aggregated with ``max_by`` so each table is reduced map-side.
    """
    chosen = runs.where(F.col("status") == status)
    if table is not None:
        chosen = chosen.where(F.col("table_name") == table)
    rank = F.struct(
        F.col("run_finished_at").isNotNull().alias("finished"),
        F.col("run_finished_at").alias("at"),
        F.col("run_id").alias("id"),
    )
    payload = F.struct(*[F.col(c) for c in RUN_LOG.fieldNames()])
    best = chosen.groupBy("table_name").agg(F.max_by(payload, rank).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in RUN_LOG.fieldNames()])


def last_watermark(runs: DataFrame) -> DataFrame:
    """For every table with a successful run: the chosen run and its mark (maybe null)."""
    return latest_run_per_table(runs).select(
        "table_name", "run_id", "run_finished_at", "watermark_value"
    )


def run_history(runs: DataFrame) -> DataFrame:
    """Every recorded load with its duration in whole seconds (truncated toward zero)."""
    micros = F.timestamp_diff("MICROSECOND", F.col("run_started_at"), F.col("run_finished_at"))
    duration = F.when(
        F.col("run_finished_at").isNotNull(),
        (micros / F.lit(1_000_000)).cast("long"),
    )
    return runs.select(*RUN_LOG.fieldNames(), duration.alias("duration_seconds"))


class RunLog:
    """Append-only run log stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # One writer per log: the driver keeps a mirror of the run records (one small
        # dict per load, loaded once) so ids, marks and visible versions need no job.
        self._records: dict[int, dict] | None = None
        self._lock = threading.Lock()

    def _mirror(self) -> dict[int, dict]:
        if self._records is None:
            ev = self._events()
            # of earlier history only each table's last success matters, and the largest id;
            # error texts stay in the log
            payload = F.struct(*[F.lit(None).cast("string").alias(c) if c == "error_message" else F.col(c)
                                 for c in RUN_LOG.fieldNames()])
            latest = ev.groupBy("run_id").agg(F.max_by(payload, F.col(_EVENT)).alias("_r"),
                                              (F.min(_EVENT) >= 1).alias("_own")).select("_r.*", "_own")
            own = latest.where("_own and status = 'success'")
            last = latest_run_per_table(latest.where("not _own")).withColumn("_own", F.lit(False))
            top = latest.where(F.col("run_id") == F.lit(ev.agg(F.max("run_id")).first()[0]))
            self._records = {int(r["run_id"]): r.asDict() for r in own.unionByName(last).unionByName(top).collect()}
        return self._records

    @classmethod
    def create(cls, spark: SparkSession, path: str, seed: DataFrame | None = None) -> "RunLog":
        """Start a log, optionally holding earlier runs (``seed`` in run-log columns)."""
        log = cls(spark, path)
        rows = seed.select(*RUN_LOG.fieldNames()) if seed is not None else spark.createDataFrame([], RUN_LOG)
        rows.withColumn(_EVENT, F.lit(0).cast("long")).coalesce(1).write.parquet(join_path(path, "seed"))
        return log

    def _folders(self, path: str) -> list[str]:
        """Names of the completely written folders in ``path``."""
        sc = self.spark.sparkContext
        where = sc._jvm.org.apache.hadoop.fs.Path(path)
        found = where.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(
            sc._jvm.org.apache.hadoop.fs.Path(where, "*/_SUCCESS"))
        return sorted(f.getPath().getParent().getName() for f in found or [])

    def _current(self) -> list[str]:
        """The folders that hold the log: the last compaction and all records it doesn't cover."""
        folders = self._folders(self.path)
        compacted = [f for f in folders if f.startswith(_COMPACTED)]
        if not compacted:
            return folders
        covered = self.spark.read.parquet(join_path(self.path, _COVERED + compacted[-1]))
        gone = {r[0] for r in covered.collect()}
        return [f for f in folders if f not in gone and not f.startswith(_COVERED)]

    def _events(self, folders: list[str] | None = None) -> DataFrame:
        paths = [join_path(self.path, f) for f in (folders or self._current())]
        schema = T.StructType([*RUN_LOG.fields, T.StructField(_EVENT, T.LongType())])
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    def compact(self) -> None:
        """Rewrite the log into one file per month of ``run_started_at``.

        Every record is kept as it is, so readers see the same runs.  They turn to
        the new files once those are complete; until then, and if the compaction
        stops midway, they read the old ones.  Records written meanwhile are not
        covered and stay on their own until the next compaction.  Folders that are
        covered are left for the storage's own clean-up.
        """
        folders = self._current()
        if [f for f in folders if f.startswith(_COMPACTED)] == folders:
            return
        name = f"{_COMPACTED}{_now():%Y%m%d%H%M%S%f}"
        covered = self.spark.createDataFrame([(f,) for f in folders], "folder string")
        covered.coalesce(1).write.parquet(join_path(self.path, _COVERED + name))
        events = self._events(folders).withColumn("period", run_period())
        events.repartition("period").write.partitionBy("period").parquet(join_path(self.path, name))

    def runs(self) -> DataFrame:
        """One row per run: its latest record."""
        ev = self._events()
        payload = F.struct(*[F.col(c) for c in RUN_LOG.fieldNames()])
        latest = ev.groupBy("run_id").agg(F.max_by(payload, F.col(_EVENT)).alias("_r"))
        return latest.select(*[F.col(f"_r.{c}").alias(c) for c in RUN_LOG.fieldNames()])

    def _append(self, record: dict, event: int) -> None:
        cols = [(ntz_literal(record.get(f.name)) if isinstance(f.dataType, T.TimestampNTZType)
                 else F.lit(record.get(f.name)).cast(f.dataType)).alias(f.name) for f in RUN_LOG.fields]
        row = self.spark.range(1).select(*cols, F.lit(event).cast("long").alias(_EVENT))
        # each record is its own folder, so loads running at the same time never share
        # a write's temporary files
        row.coalesce(1).write.parquet(join_path(self.path, f"run-{record['run_id']:012d}-{event}"))

    def start(self, table: str) -> tuple[int, dt.datetime]:
        """Record a ``running`` load of ``table`` and return its new run id."""
        with self._lock:
            records = self._mirror()
            run_id = max(records, default=0) + 1
            started = _now()
            record = {"run_id": run_id, "table_name": table, "run_started_at": started, "status": "running"}
            records[run_id] = {**{c: None for c in RUN_LOG.fieldNames()}, **record, "_own": True}
        self._append(record, 1)
        return run_id, started

    def finish(
        self,
        run_id: int,
        table: str,
        started: dt.datetime,
        status: str,
        rows_loaded: int | None = 0,
        watermark: dt.datetime | None = None,
        error: str | None = None,
    ) -> None:
        record = {
            "run_id": run_id,
            "table_name": table,
            "run_started_at": started,
            "run_finished_at": _now(),
            "status": status,
            "rows_loaded": rows_loaded,
            "watermark_value": watermark,
            "error_message": error,
        }
        self._append(record, 2)
        with self._lock:
            self._mirror()[run_id] = {**record, "_own": True}

    def last_success(self, table: str) -> dict | None:
        """The chosen successful run of ``table`` (same rule as :func:`latest_run_per_table`)."""
        with self._lock:
            done = [r for r in self._mirror().values() if r["table_name"] == table and r["status"] == "success"]
        if not done:
            return None
        return max(done, key=lambda r: (r["run_finished_at"] is not None,
                                        r["run_finished_at"] or dt.datetime.min, r["run_id"]))

    def mark(self, table: str) -> dt.datetime | None:
        row = self.last_success(table)
        return row["watermark_value"] if row is not None else None

    def own_successful_run_ids(self, table: str) -> list[int]:
        """Successful runs of ``table`` recorded by this log's own loads (not seeded history)."""
        with self._lock:
            return sorted(r["run_id"] for r in self._mirror().values()
                          if r["table_name"] == table and r["status"] == "success" and r["_own"])

    def successful_run_ids(self, table: str) -> list[int]:
        with self._lock:
            return sorted(r["run_id"] for r in self._mirror().values()
                          if r["table_name"] == table and r["status"] == "success")

    def audited(self, table: str, load: Callable[[int], dict]) -> dict:
        """Run ``load(run_id)`` between a ``running`` and a final record.

        ``load`` returns a dict with ``rows`` and optionally ``watermark``.  On any
        error the run is logged ``failed`` with the message and the error is
        re-raised.
        """
        run_id, started = self.start(table)
        try:
            result = load(run_id)
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
            self.finish(run_id, table, started, "failed", 0, None, message)
            raise
        self.finish(run_id, table, started, "success", int(result.get("rows", 0)), result.get("watermark"))
        return {"run_id": run_id, **result}


def order_runs(runs: DataFrame) -> DataFrame:
    """Runs in id order, for display."""
    return runs.orderBy("run_id")


__all__ = ["RUN_LOG", "RunLog", "last_watermark", "latest_run_per_table", "order_runs", "run_history"]


# Reference statements over a run-log table named ``load_runs`` (DuckDB dialect).
RUN_HISTORY_SQL = """
SELECT run_id, table_name, run_started_at, run_finished_at, status, rows_loaded, watermark_value, error_message,
  CASE WHEN run_finished_at IS NULL THEN NULL
       ELSE CAST(trunc(date_diff('microsecond', run_started_at, run_finished_at) / 1000000.0) AS BIGINT)
  END AS duration_seconds
FROM load_runs"""

LAST_WATERMARK_SQL = """
SELECT table_name, run_id, run_finished_at, watermark_value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name
                               ORDER BY run_finished_at IS NOT NULL DESC, run_finished_at DESC, run_id DESC) AS rn
  FROM load_runs WHERE status = 'success')
WHERE rn = 1"""
