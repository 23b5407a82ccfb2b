"""Raw layer: source rows kept as delivered, missing tokens made null, load time added.

Orders are appended incrementally behind a high-water mark on the purchase time
(strictly greater than the mark of the latest successful load); the other six
exports are replaced by a full snapshot on every load.  Each stored row keeps its
source position (``_source_pos``), which later "first row" rules depend on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.parse import coerce_timestamp
from stratum.functions.text import missing_to_null
from stratum.operators.columns import audit_stamp, watermark_filter
from stratum.plans.schemas import RAW, RAW_TABLES
from stratum.sources.files import SOURCE_POS

INGESTED_AT = "_ingested_at"


def null_missing_text(df: DataFrame) -> DataFrame:
    """Apply the missing-token rule to every text column; other columns unchanged."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(missing_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def raw_snapshot(source: DataFrame, run_time: dt.datetime) -> DataFrame:
    """A full snapshot of one export: text as delivered, missing tokens null, stamped."""
    return audit_stamp(null_missing_text(source), INGESTED_AT, run_time)


def purchase_time(df: DataFrame):
    """The parsed purchase time of a raw order row (null when missing or junk)."""
    return coerce_timestamp(F.col("order_purchase_timestamp"))


def raw_orders_batch(source: DataFrame, mark: dt.datetime | None, run_time: dt.datetime) -> DataFrame:
    """Orders purchased strictly after ``mark`` (every row when there is no mark)."""
    rows = null_missing_text(source)
    return audit_stamp(watermark_filter(rows, purchase_time(rows), mark), INGESTED_AT, run_time)


def visible_columns(export: str) -> list[str]:
    """Columns of a raw table as readers see them (source position left out)."""
    return RAW[export].fieldNames() + [INGESTED_AT]


def raw_table_schema(export: str) -> T.StructType:
    """Stored schema of a raw table, source position included."""
    from stratum.sources.files import SOURCE_POS_TYPE

    schema = T.StructType(list(RAW[export].fields))
    schema = schema.add(SOURCE_POS, SOURCE_POS_TYPE).add(INGESTED_AT, T.TimestampNTZType())
    return schema


__all__ = [
    "INGESTED_AT",
    "RAW_TABLES",
    "visible_columns",
    "null_missing_text",
    "purchase_time",
    "raw_orders_batch",
    "raw_snapshot",
    "raw_table_schema",
]
