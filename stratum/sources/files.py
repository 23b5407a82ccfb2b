"""Readers for raw exports.

A raw export is one table per file or directory, either headered CSV (as a daily
export delivers it) or Parquet.  Columns are bound **by header name**, never by
position, and read as text unless the table's schema says otherwise.  Each row
keeps its source position so that "first row wins" rules are well defined even
though a DataFrame has no order.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.text import MISSING_TOKENS, missing_to_null
from stratum.runtime import run_concurrently

SOURCE_POS = "_source_pos"

SOURCE_POS_TYPE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("row", T.LongType()),
    ]
)


def _detect_format(path: str) -> str:
    lowered = path.lower().rstrip("/")
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage Spark reads ``path`` from."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()).exists(where)


def resolve_table_path(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Find ``name`` in ``source_dir`` as ``name.parquet``, ``name.csv`` or a directory."""
    for suffix, fmt in ((".parquet", "parquet"), (".csv", "csv"), ("", None)):
        candidate = f"{source_dir.rstrip('/')}/{name}{suffix}"
        if path_exists(spark, candidate):
            return candidate, fmt or _detect_format(candidate)
    raise FileNotFoundError(f"no source table {name!r} under {source_dir}")


def _csv_reader(spark: SparkSession, multi_line: bool):
    return spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)


def csv_parts(spark: SparkSession, path: str, multi_line: bool = True) -> list[DataFrame]:
    """The headered CSV file or folder at ``path``, every column as text: one DataFrame per order of columns.

    The reader binds a column by its place in the first header it meets, so files
    whose columns stand in another order are read on their own.  ``multi_line``
    lets quoted fields hold line breaks; each file is then read by one task, so
    deliver large exports in several files.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    headers = run_concurrently([lambda f=f: tuple(_csv_reader(spark, False).csv(f).columns) for f in files])
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:  # an empty file has none
            alike.setdefault(header, []).append(file)
    texts = {header: T.StructType([T.StructField(c, T.StringType()) for c in header]) for header in alike}
    return [_csv_reader(spark, multi_line).schema(texts[header]).csv(found) for header, found in alike.items()]


def csv_scan(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    tokens: Sequence[str] | None = MISSING_TOKENS,
) -> DataFrame:
    """Read headered CSV with every column as text, bound by name across files.

    Doubled quotes are unescaped.  Missing-value tokens become null unless
    ``tokens`` is None.
    """
    df = reduce(DataFrame.unionByName, csv_parts(spark, path, multi_line))
    if tokens is not None:
        df = df.select(*[missing_to_null(F.col(c), tuple(tokens)).alias(c) for c in df.columns])
    return df


def csv_text_rows(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of whole headered CSV files, one file per row of the text column ``value``; also of a stream.

    Columns are bound by each file's own header; empty fields are null.  A file is
    held in memory by one task.
    """
    names = schema.fieldNames()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for text in batch.column("value").to_pylist():
                rows = csv.DictReader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
                while part := list(islice(rows, 10_000)):
                    yield pa.RecordBatch.from_arrays([pa.array([r[c] or None for r in part], pa.string()) for c in names], names)

    rows = texts.select("value").mapInArrow(parse, T.StructType([T.StructField(c, T.StringType()) for c in names]))
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def source_position(fmt: str) -> Column:
    """Position of each row in its source: file path, block start, row in block.

    Parquet exposes the exact row index inside the file.  For CSV the block
    start and a per-partition increasing id order the rows of one split.
    """
    if fmt == "parquet":
        return F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.lit(0).cast("long").alias("block"),
            F.col("_metadata.row_index").cast("long").alias("row"),
        )
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").cast("long").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    keep_position: bool = True,
) -> DataFrame:
    """Read one raw export table and bind it to ``schema`` by column name.

    Text columns stay text exactly as delivered (no trimming, no null tokens
    applied here); integer counters are cast with ``try_cast``.  When
    ``keep_position`` is set a ``_source_pos`` struct is added.
    """
    fmt = fmt or _detect_format(path)
    parts = csv_parts(spark, path) if fmt == "csv" else [spark.read.parquet(path)]
    return reduce(DataFrame.unionByName, [_bound(raw, path, schema, fmt, keep_position) for raw in parts])


def _bound(raw: DataFrame, path: str, schema: T.StructType, fmt: str, keep_position: bool) -> DataFrame:
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType) if fmt == "csv" else c.cast(field.dataType)
        cols.append(c.alias(field.name))
    if keep_position:
        cols.append(source_position(fmt).alias(SOURCE_POS))
    return raw.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType,
               keep_position: bool = True) -> DataFrame:
    """Read the export called ``name`` from a directory of exports."""
    path, fmt = resolve_table_path(spark, source_dir, name)
    return read_export(spark, path, schema, fmt, keep_position)


def table_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored Parquet table, or only the named columns of it."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
