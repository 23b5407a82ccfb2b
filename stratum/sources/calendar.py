"""Generated day sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_series(spark: SparkSession, start: dt.date, end: dt.date, column: str = "full_date") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, one row per day.

    Built from ``spark.range`` so the days are generated in parallel; the size
    is fixed by the range, not by the data.
    """
    if end < start:
        return spark.range(0).select(F.lit(None).cast("date").alias(column)).limit(0)
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column)
    )
