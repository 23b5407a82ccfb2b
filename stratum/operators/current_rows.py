"""A stored table of one current row per key, kept up to date delivery by delivery.

Rows lie in folders by a hash of their key.  A delivery rewrites only the folders
its keys fall into, so its cost follows its own keys and not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.dedup import dedup_keep_last
from stratum.sources.files import path_exists

BUCKET = "key_bucket"


def merge_current(path: str, delivery: DataFrame, keys: Sequence[str], order_cols: Sequence[str], buckets: int = 64) -> None:
    """Merge ``delivery`` into the table at ``path``: its latest row of each key replaces the stored one whole.

    ``order_cols`` tell which row of a key is the latest and are not stored.  New
    keys are added, others stay as they are.  Merging a delivery again changes
    nothing.  ``buckets`` must stay the same for the life of the table; choose it
    so that one holds a few hundred megabytes.

    Spark moves the rewritten folders into place once all of them are complete, so
    a merge that fails before leaves the table as it was.  One writer at a time.
    """
    spark = delivery.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    latest = dedup_keep_last(delivery, keys, order_cols).drop(*order_cols).withColumn(BUCKET, bucket)
    merged = latest
    if path_exists(spark, path):
        touched = [r[0] for r in delivery.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
        stored = spark.read.schema(latest.schema).parquet(path).where(F.col(BUCKET).isin(touched))
        kept = stored.join(latest.select(*keys), list(keys), "left_anti")
        merged = latest.unionByName(kept)
    merged.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def read_current(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)
