"""The order-line fact kept current from streams of orders, order lines and payments.

Rows may arrive in any order.  Each micro-batch stores its raw rows, cleans all rows
of the orders it touches again and writes the fact rows of these orders anew, so the
fact depends only on the rows that arrived, not on how they were cut into batches.

Layout under the fact's folder, all by hashed order id::

    rows/batch_id=<n>/       raw rows of a micro-batch
    lines/batch_id=<n>/      fact rows of the orders that it touched
    complete/batch_id=<n>/   written last: readers see only complete batches

A batch that is repeated after a crash replaces its own folders.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.joins import sized_broadcast
from stratum.operators.keys import assign_surrogate_keys
from stratum.plans import gold, silver
from stratum.plans.bronze import null_missing_text
from stratum.plans.changed_orders import PARTS, first_known_lines
from stratum.plans.exports import RetailExport
from stratum.plans.schemas import RAW
from stratum.plans.star import dimensions_of_single_customers
from stratum.runtime import DEFAULT_RUN_TIME, ensure_checkpoint_dir, join_path, scratch_dir
from stratum.sources.files import SOURCE_POS, SOURCE_POS_TYPE, resolve_table_path, source_position

KEY = "order_item_key"
_PLACE = [T.StructField("order_bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())]
_ROWS = T.StructType([T.StructField("order_id", T.StringType()), T.StructField(SOURCE_POS, SOURCE_POS_TYPE),
                      *[T.StructField(part, RAW[export]) for part, export in PARTS.items()], *_PLACE])
_LINES = T.StructType([*gold.FACT_SCHEMA, *_PLACE])


def parquet_stream(spark: SparkSession, files: str, export: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of one export's Parquet files with each row's source position."""
    rows = spark.readStream.schema(RAW[export]).option("maxFilesPerTrigger", files_per_batch).parquet(files)
    return rows.select("*", source_position("parquet").alias(SOURCE_POS))


def run_fact_stream(streams: Mapping[str, DataFrame], dims: gold.Dimensions, path: str, checkpoint: str,
                    buckets: int = 64, available_now: bool = True) -> None:
    """Keep the fact at ``path`` current from the ``orders``, ``lines`` and ``payments`` of ``streams``.

    An order counts in its latest row and a repeated line in its first row with known
    product and seller.  A line without order, purchase time or known customer is
    absent until these arrive.  ``buckets`` must stay the same for the life of the fact.
    """
    def whole(part: str) -> DataFrame:
        rows = null_missing_text(streams[part]).where(F.col("order_id").isNotNull())
        return rows.select("order_id", SOURCE_POS, F.struct(*RAW[PARTS[part]].fieldNames()).alias(part))

    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(whole, PARTS))
    every = every.withColumn("order_bucket", _order_bucket(buckets))
    writer = every.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: _load_batch(batch, batch_id, dims, path, buckets))
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()


def _order_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _load_batch(batch: DataFrame, batch_id: int, dims: gold.Dimensions, path: str, buckets: int) -> None:
    spark = batch.sparkSession

    def write(rows: DataFrame, folder: str) -> None:
        writer = rows.write.mode("overwrite").option("compression", "zstd").partitionBy("order_bucket")
        writer.parquet(join_path(path, folder, f"batch_id={batch_id}"))

    write(batch, "rows")
    arrived = spark.read.schema(_ROWS).parquet(join_path(path, "rows"))
    rows = new = arrived.where(F.col("batch_id") == batch_id)
    if batch_id:
        ids = new.select("order_id", "order_bucket").distinct().checkpoint()
        touched = F.col("order_bucket").isin([r[0] for r in ids.select("order_bucket").distinct().collect()])  # at most all buckets
        wanted = sized_broadcast(ids.select("order_id"))
        before = arrived.where((F.col("batch_id") < batch_id) & touched).join(wanted, "order_id", "left_semi")
        rows = new.unionByName(before)
    raw = {part: rows.where(F.col(part).isNotNull()).select(f"{part}.*", SOURCE_POS) for part in PARTS}
    lines = gold.fact_candidates(
        first_known_lines(silver.clean_order_items(raw["lines"], DEFAULT_RUN_TIME), dims),
        silver.latest_order_rows(gold.keyed_orders(silver.clean_orders(raw["orders"], DEFAULT_RUN_TIME), dims)),
        silver.clean_payments(raw["payments"], DEFAULT_RUN_TIME), dims).checkpoint()
    gold.check_fact_candidates(lines, dims.dim_date)

    unknown = lines
    if batch_id:
        earlier = spark.read.schema(_LINES).parquet(join_path(path, "lines")).where(F.col("batch_id") < batch_id)
        known = earlier.where(touched & F.col(KEY).isNotNull()).join(wanted, "order_id", "left_semi")
        known = known.groupBy(*gold.FACT_KEYS).agg(F.min(KEY).alias(KEY))
        unknown = lines.join(known, gold.FACT_KEYS, "left_anti")
    # each batch numbers its new lines in a range of its own
    keyed = assign_surrogate_keys(unknown, gold.FACT_KEYS, KEY, batch_id << 40)
    if batch_id:
        keyed = keyed.unionByName(lines.join(known, gold.FACT_KEYS))
        # an order without fact rows leaves a row without line, which hides its earlier ones
        bare = ids.select("order_id").join(lines.select("order_id"), "order_id", "left_anti")
        keyed = keyed.unionByName(bare, allowMissingColumns=True)
    write(keyed.withColumn("order_bucket", _order_bucket(buckets)), "lines")
    spark.range(1).write.mode("overwrite").parquet(join_path(path, "complete", f"batch_id={batch_id}"))


def read_fact_stream(spark: SparkSession, path: str) -> DataFrame:
    """The fact after its newest complete batch: each order's rows from the last batch that touched it."""
    newest = spark.read.parquet(join_path(path, "complete")).agg(F.max("batch_id")).first()[0]
    lines = spark.read.schema(_LINES).parquet(join_path(path, "lines")).where(F.col("batch_id") <= newest)
    if newest:  # the first batch has none before it to hide
        last = lines.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
        lines = lines.join(last, ["order_id", "batch_id"])
    return lines.where(F.col(KEY).isNotNull()).select(*gold.FACT_SCHEMA.fieldNames())


def stream_fact_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after streaming the order, line and payment files of an export in Parquet."""
    ensure_checkpoint_dir(spark)
    dims = dimensions_of_single_customers(spark, RetailExport(spark, source_dir), DEFAULT_RUN_TIME)

    def stream(export: str) -> DataFrame:
        file, _ = resolve_table_path(spark, source_dir, export)
        return parquet_stream(spark, f"{file[:-1]}[{file[-1]}]", export)  # a pattern, so that a single file will do

    root = scratch_dir(spark, "stream-fact")
    run_fact_stream({part: stream(export) for part, export in PARTS.items()}, dims, join_path(root, "fact"), join_path(root, "checkpoint"))
    return read_fact_stream(spark, join_path(root, "fact"))
