"""Profiles and streams of exports in both file forms, and the compaction of the run log."""

import datetime as dt
import os
import tempfile

from stratum.operators.runlog import RUN_LOG, RunLog
from stratum.plans.exports import RetailExport
from stratum.plans.history import source_column_profile
from stratum.plans.schemas import RAW
from stratum.streaming.orders import export_stream, ingest_orders, read_sink

# made-up order lines for the test
LINES = [
    ("o1", 1, "p1", "s1", "2020-01-01 00:00:00", "10.00", "abc"),
    ("o1", 1, "p1", "s1", "2020-01-01 00:00:00", "10.00", "NA"),
    (" o2", None, None, "", "soon", "12,50", None),
]


def test_profile_counts_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="profile-")
    for name, schema in RAW.items():
        spark.createDataFrame(LINES if name == "src_order_items" else [], schema).write.parquet(f"{folder}/{name}.parquet")
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in source_column_profile(RetailExport(spark, folder)).collect()}
    assert len(rows) == sum(len(s) for s in RAW.values())
    line = {c: rows["src_order_items", c] for c in RAW["src_order_items"].fieldNames()}
    # rows, missing, distinct, padded, longest, unreadable
    assert line["order_id"] == (3, 0, 2, 1, 3, None)
    assert line["order_item_id"] == (3, 1, 1, 0, 1, None)
    assert line["seller_id"] == (3, 1, 1, 0, 2, None)
    assert line["shipping_limit_date"] == (3, 0, 2, 0, 19, 1)
    assert line["price"] == (3, 0, 2, 0, 5, 1)
    assert line["freight_value"] == (3, 2, 1, 0, 3, 1)
    assert rows["src_payments", "payment_value"] == (0, 0, 0, 0, None, 0)


def test_streams_read_folders_and_csv(spark):
    row = ("o1", "c1", "shipped", "2020-01-01 10:15:00", None, None, None, None)  # made up
    orders = spark.createDataFrame([row], RAW["src_orders"])
    for form in ("parquet", "csv"):
        folder = tempfile.mkdtemp(prefix="stream-forms-")
        # columns in another order: they are bound by name
        turned = orders.select(*reversed(orders.columns))
        turned.write.option("header", True).format(form).save(f"{folder}/src_orders.{form}")
        ingest_orders(export_stream(spark, folder, "src_orders"), f"{folder}/table", f"{folder}/progress")
        assert [tuple(r)[:8] for r in read_sink(spark, f"{folder}/table").select(*orders.columns).collect()] == [row]


def test_compaction_keeps_every_run(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-log-"), "log")
    start = dt.datetime(2020, 1, 31, 23)
    seed = [(i, "bronze_orders", start + dt.timedelta(hours=i), None, "running", None, None, "line\nbreak") for i in (1, 2)]
    log = RunLog.create(spark, path, spark.createDataFrame(seed, RUN_LOG))
    open_run, started = log.start("silver_orders")
    before = log.runs().collect()
    log.compact()
    files = log._events().inputFiles()
    assert len(files) == len({f.split("period=")[1][:7] for f in files}) == 2  # 2020-02 and this month
    assert sorted(log.runs().collect(), key=lambda r: r.run_id) == sorted(before, key=lambda r: r.run_id)
    log.compact()
    assert log._events().inputFiles() == files
    # a run that was open, and one logged later
    log.finish(open_run, "silver_orders", started, "success", 5)
    log.start("silver_items")
    again = RunLog(spark, path)
    assert again.last_success("silver_orders")["rows_loaded"] == 5
    assert again.own_successful_run_ids("silver_orders") == [open_run]
    again.compact()
    assert [(r.run_id, r.status) for r in again.runs().orderBy("run_id").collect()] == [
        (1, "running"), (2, "running"), (3, "success"), (4, "running")]
