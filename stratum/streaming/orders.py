"""Structured Streaming jobs over order and order-line files.

Files dropped into a folder are read as a stream, each file exactly once; progress
and operator state live in a checkpoint folder, so a stopped job resumes where it
left off.  Aggregates that must count every row (no late-data cut-off) run in
complete mode and publish each micro-batch's full result to its own folder; the
watermarked daily count runs in append mode and drops rows more than three days
behind the newest event time seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.parse import coerce_timestamp, is_negative_number, money_or_zero
from stratum.functions.text import strip_lower
from stratum.plans.bronze import INGESTED_AT, null_missing_text
from stratum.plans.schemas import RAW
from stratum.runtime import join_path
from stratum.sources.files import csv_text_rows, resolve_table_path

EPOCH = "1970-01-01 00:00:00"


def export_stream(spark: SparkSession, source_dir: str, export: str) -> DataFrame:
    """A stream over one export table: Parquet or headered CSV, files or folders of files.

    CSV columns are bound by each file's header, as in the batch reader.
    """
    path, fmt = resolve_table_path(spark, source_dir, export)
    # a pattern, so that a single file is as good as a folder
    files = f"{path[:-1]}[{path[-1]}]"
    if fmt == "parquet":
        return spark.readStream.schema(RAW[export]).parquet(files)
    return csv_text_rows(spark.readStream.text(files, wholetext=True), RAW[export])


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


def utc_instant(ntz: F.Column) -> F.Column:
    """A zoned timestamp whose UTC wall clock equals the zone-less time (session-zone proof)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ntz)
    return F.timestamp_micros(micros)


# -------------------------------------------------------------- raw ingest
def ingest_orders(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append every streamed order row to the raw orders table (file sink, exactly once)."""
    rows = null_missing_text(stream).withColumn(INGESTED_AT, F.localtimestamp())
    _run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", table_path).outputMode("append"))


def read_sink(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows a file sink has committed (its log decides which files count)."""
    return spark.read.parquet(table_path)


# ---------------------------------------------------------- deduplication
def dedup_orders(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Emit each distinct order row once; the set of rows seen is kept in the state store."""
    rows = null_missing_text(stream).dropDuplicates(RAW["src_orders"].fieldNames())
    _run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", table_path).outputMode("append"))


# --------------------------------------------------- complete-mode aggregates
def _publish_batches(result: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(out_path, f"batch_id={batch_id}"))

    return _run(result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(publish), available_now)


def latest_published(spark: SparkSession, out_path: str) -> DataFrame:
    """The full result of the newest micro-batch."""
    df = spark.read.parquet(out_path)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == newest).drop("batch_id")


def hourly_order_counts(stream: DataFrame) -> DataFrame:
    """Orders per purchase hour (tumbling one-hour windows) and normalised status; every row counts."""
    rows = null_missing_text(stream)
    t = coerce_timestamp(F.col("order_purchase_timestamp"))
    rows = rows.select(t.alias("_t"), strip_lower(F.col("order_status")).alias("order_status"))
    rows = rows.where(F.col("_t").isNotNull())
    return rows.groupBy(F.date_trunc("hour", F.col("_t")).cast("timestamp_ntz").alias("window_start"),
                        "order_status").agg(F.count(F.lit(1)).alias("orders"))


def run_hourly_order_counts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    return _publish_batches(hourly_order_counts(stream), out_path, checkpoint, available_now)


def running_seller_revenue(stream: DataFrame) -> DataFrame:
    """Revenue and line count per seller over cleaned order lines (null seller is a group)."""
    lines = null_missing_text(stream)
    lines = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
                        & ~is_negative_number(F.col("price")))
    lines = lines.select("seller_id", money_or_zero(F.col("price"), "price").alias("price"))
    return lines.groupBy("seller_id").agg(F.sum("price").cast("decimal(20,2)").alias("revenue"),
                                          F.count(F.lit(1)).alias("items"))


def run_running_seller_revenue(stream: DataFrame, out_path: str, checkpoint: str):
    return _publish_batches(running_seller_revenue(stream), out_path, checkpoint)


# ------------------------------------------------------ watermark and lateness
def daily_counts_with_watermark(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily order counts; rows more than ``lateness`` behind the newest event time are dropped.

    Spark judges a row late against the watermark of the previous micro-batch, so
    a row is dropped once it is more than ``lateness`` behind times seen in
    earlier batches.  A day is emitted once, when the watermark passes its end.
    """
    rows = null_missing_text(stream)
    t = coerce_timestamp(F.col("order_purchase_timestamp"))
    rows = rows.select(utc_instant(t).alias("_event")).where(F.col("_event").isNotNull())
    counted = rows.withWatermark("_event", lateness).groupBy(F.window("_event", "1 day")).agg(
        F.count(F.lit(1)).alias("orders"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("window.start")) / F.lit(86_400_000_000)).cast("int"))
    return counted.select(day.alias("day"), "orders")


def run_daily_counts_with_watermark(stream: DataFrame, table_path: str, checkpoint: str,
                                    lateness: str = "3 days") -> None:
    counts = daily_counts_with_watermark(stream, lateness)
    _run(counts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", table_path).outputMode("append"))


# ---------------------------------------------------------------------- jobs
def _scratch(spark: SparkSession, purpose: str) -> tuple[str, str]:
    from stratum.runtime import scratch_dir

    root = scratch_dir(spark, purpose)
    return join_path(root, "table"), join_path(root, "checkpoint")


def stream_bronze_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order export files of ``source_dir`` into a raw orders table; return it."""
    table, ckpt = _scratch(spark, "stream-bronze-orders")
    ingest_orders(export_stream(spark, source_dir, "src_orders"), table, ckpt)
    return read_sink(spark, table)


def stream_order_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order row of the order stream once."""
    table, ckpt = _scratch(spark, "stream-order-dedup")
    dedup_orders(export_stream(spark, source_dir, "src_orders"), table, ckpt)
    return read_sink(spark, table)


def stream_hourly_order_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase hour and status from the order stream."""
    out, ckpt = _scratch(spark, "stream-hourly-counts")
    run_hourly_order_counts(export_stream(spark, source_dir, "src_orders"), out, ckpt)
    return latest_published(spark, out)


def stream_running_seller_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running revenue and lines per seller from the order-line stream."""
    out, ckpt = _scratch(spark, "stream-seller-revenue")
    run_running_seller_revenue(export_stream(spark, source_dir, "src_order_items"), out, ckpt)
    return latest_published(spark, out)


# --------------------------------------------------- reference statements (SQL)
def _reference_sql():
    from stratum.plans.sqltext import cleaned_ctes, missing, strip, ts, with_ctes

    cols = RAW["src_orders"].fieldNames()
    hourly = f"""
SELECT CAST(date_trunc('hour', t) AS TIMESTAMP) AS window_start, order_status, count(*) AS orders
FROM (SELECT {ts(missing('order_purchase_timestamp'))} AS t, lower({strip(missing('order_status'))}) AS order_status
      FROM src_orders)
WHERE t IS NOT NULL GROUP BY ALL"""
    dedup = "SELECT DISTINCT " + ", ".join(f"{missing(c)} AS {c}" for c in cols) + " FROM src_orders"
    sellers = with_ctes(cleaned_ctes(), """
SELECT seller_id, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) AS items FROM silver_order_items
GROUP BY seller_id""")
    return hourly, dedup, sellers


STREAM_HOURLY_ORDER_COUNTS_SQL, STREAM_ORDER_DEDUP_SQL, STREAM_RUNNING_SELLER_REVENUE_SQL = _reference_sql()
