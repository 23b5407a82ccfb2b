"""Versioned Parquet table storage.

Overwriting a Parquet path that the same plan reads destroys the data before the
new rows exist.  Every load therefore writes a **new directory** named after its
run id; which version readers see is decided by the run log (the last successful
run) or, for tables behind a quality gate, by an explicit publish record.  Append
tables keep one directory per batch and readers take only batches whose run is
logged as successful, so a crash between writing a batch and logging it can never
duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.buckets import read_maybe_bucketed, write_bucketed
from stratum.runtime import join_path


class TableStore:
    """Parquet tables under one root folder, one sub-folder per written version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return join_path(self.root, table)

    def version_dir(self, table: str, run_id: int) -> str:
        return join_path(self.root, table, f"run_id={run_id}")

    def write(
        self,
        table: str,
        df: DataFrame,
        run_id: int,
        partition_by: Sequence[str] = (),
        observe: dict | None = None,
        buckets: tuple[str, int] | None = None,
    ) -> dict:
        """Write ``df`` as version ``run_id`` of ``table``; return observed metrics.

        ``rows`` is always observed during the write itself (no second pass);
        ``observe`` adds further named aggregate columns, e.g. a high-water mark.
        ``buckets`` names a key and a number of buckets to hash its rows into.
        """
        obs = Observation(f"write_{table}_{run_id}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [col.alias(name) for name, col in (observe or {}).items()]
        observed = df.observe(obs, *metrics)
        if buckets:
            write_bucketed(observed, self.version_dir(table, run_id), *buckets, f"{table}/{run_id}")
            return dict(obs.get)
        # ids are long hexadecimal texts, which zstd halves
        writer = observed.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_dir(table, run_id))
        return dict(obs.get)

    def read(self, table: str, run_id: int) -> DataFrame:
        return read_maybe_bucketed(self.spark, self.version_dir(table, run_id), f"{table}/{run_id}")

    def read_batches(self, table: str, run_ids: Sequence[int], schema: T.StructType) -> DataFrame:
        """Union of the batches written by ``run_ids`` (empty with ``schema`` if none)."""
        ids = sorted(set(int(r) for r in run_ids))
        if not ids:
            return self.spark.createDataFrame([], schema)
        paths = [self.version_dir(table, r) for r in ids]
        return (
            self.spark.read.option("basePath", self.table_dir(table))
            .schema(schema)
            .parquet(*paths)
        )
