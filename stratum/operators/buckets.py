"""Parquet folders whose rows are hashed by a key into buckets, so that joins and groups on it need no shuffle.

Spark knows buckets only from its catalog.  A folder therefore notes its buckets in
the comment of the key column, which Parquet keeps, and is entered in the catalog
under a passing name for as long as a plan is being built.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@contextmanager
def _catalog_entry(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int, label: str = "") -> Iterator[str]:
    name = f"bucketed_{uuid.uuid4().hex}"
    note = f" COMMENT '{buckets} buckets of {label}'" if label else ""
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{note if f.name == key else ''}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {int(buckets)} BUCKETS LOCATION '{quoted}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")  # the entry alone: the files of a table with a location stay


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int, label: str) -> None:
    """Write ``rows`` to the new folder ``path``, one file per bucket of ``key``.

    ``label`` is a word that names this folder alone, as column comments can travel with
    a DataFrame into other folders.  All rows of a key are written by one task.
    """
    with _catalog_entry(rows.sparkSession, path, rows.schema, key, buckets, label) as name:
        rows.repartition(buckets, key).write.insertInto(name)


def read_maybe_bucketed(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Read a folder, with its buckets if :func:`write_bucketed` wrote it under ``label``."""
    rows = spark.read.parquet(path)
    for field in rows.schema:
        noted = re.fullmatch(rf"(\d+) buckets of {re.escape(label)}", (field.metadata or {}).get("comment", ""))
        if noted:
            with _catalog_entry(spark, path, rows.schema, field.name, int(noted[1])) as name:
                return spark.table(name)
    return rows
