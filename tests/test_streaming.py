"""Streams over small made-up order files: each file once, state kept across restarts."""

import os
import tempfile

from stratum.plans.schemas import RAW
from stratum.streaming import orders as streams

# made-up order rows for the test (ids, times and statuses are invented)
FILE_A = [
    ("o1", "c1", " Delivered ", "2020-01-01 10:15:00", None, None, None, None),
    ("o1", "c1", " Delivered ", "2020-01-01 10:15:00", None, None, None, None),
    ("o2", "NA", "shipped", "2020-01-01 10:59:59", None, None, None, None),
]
FILE_B = [
    ("o3", "c3", "SHIPPED", "2020-01-01 11:00:00", None, None, None, None),
    ("o1", "c1", " Delivered ", "2020-01-01 10:15:00", None, None, None, None),
    ("o4", "c4", "created", "junk", None, None, None, None),
]


def drop_file(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW["src_orders"]).coalesce(1).write.parquet(os.path.join(folder, name))


def stream(spark, incoming):
    return spark.readStream.schema(RAW["src_orders"]).parquet(os.path.join(incoming, "*", "*.parquet"))


def test_ingest_reads_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    incoming, table, ckpt = (os.path.join(root, p) for p in ("in", "table", "ckpt"))
    drop_file(spark, incoming, "a", FILE_A)
    streams.ingest_orders(stream(spark, incoming), table, ckpt)
    assert streams.read_sink(spark, table).count() == 3
    drop_file(spark, incoming, "b", FILE_B)
    streams.ingest_orders(stream(spark, incoming), table, ckpt)
    rows = streams.read_sink(spark, table).collect()
    assert len(rows) == 6
    assert sum(1 for r in rows if r["customer_id"] is None) == 1  # the NA token became null


def test_dedup_state_survives_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-dedup-")
    incoming, table, ckpt = (os.path.join(root, p) for p in ("in", "table", "ckpt"))
    drop_file(spark, incoming, "a", FILE_A)
    streams.dedup_orders(stream(spark, incoming), table, ckpt)
    drop_file(spark, incoming, "b", FILE_B)
    streams.dedup_orders(stream(spark, incoming), table, ckpt)
    ids = sorted(r["order_id"] for r in streams.read_sink(spark, table).collect())
    assert ids == ["o1", "o2", "o3", "o4"]


def test_hourly_counts_continue_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-hourly-")
    incoming, out, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    drop_file(spark, incoming, "a", FILE_A)
    streams.run_hourly_order_counts(stream(spark, incoming), out, ckpt)
    drop_file(spark, incoming, "b", FILE_B)
    streams.run_hourly_order_counts(stream(spark, incoming), out, ckpt)
    got = {(r["window_start"].hour, r["order_status"]): r["orders"]
           for r in streams.latest_published(spark, out).collect()}
    assert got == {(10, "delivered"): 3, (10, "shipped"): 1, (11, "shipped"): 1}


def test_watermark_drops_rows_more_than_three_days_late(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    incoming, table, ckpt = (os.path.join(root, p) for p in ("in", "table", "ckpt"))

    def row(oid, t):
        return (oid, "c", "created", t, None, None, None, None)

    drop_file(spark, incoming, "a", [row("o1", "2020-01-10 08:00:00"), row("o2", "2020-01-10 09:00:00")])
    drop_file(spark, incoming, "b", [row("o5", "2020-01-20 12:00:00")])
    drop_file(spark, incoming, "c", [row("o3", "2020-01-05 12:00:00"), row("o4", "2020-01-18 12:00:00")])
    late_stream = spark.readStream.schema(RAW["src_orders"]).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(incoming, "*", "*.parquet"))
    streams.run_daily_counts_with_watermark(late_stream, table, ckpt)
    got = {r["day"].isoformat(): r["orders"] for r in spark.read.parquet(table).collect()}
    # the 5 January row arrives after times up to 20 January were seen: dropped;
    # days whose window the watermark has passed are emitted once
    assert got == {"2020-01-10": 2}
