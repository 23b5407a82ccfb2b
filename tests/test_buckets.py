"""Cleaned tables stored in buckets of their order id."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from stratum.operators.storage import TableStore
from stratum.plans import gold
from stratum.plans.star import cleaned_layer
from stratum.plans.exports import RetailExport
from stratum.plans.warehouse import ORDER_TABLES, Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_need_no_shuffle_on_orders_lines_or_payments(spark, sf0001, tmp_path):
    cleaned = cleaned_layer(RetailExport(spark, sf0001), dt.datetime(2024, 1, 1))
    wh = Warehouse.create(spark, str(tmp_path / "warehouse"), order_buckets=5)
    for table in ORDER_TABLES:
        wh.replace_table(table, lambda t=table: cleaned[t])
        assert Counter(map(str, wh.table(table).collect())) == Counter(map(str, cleaned[table].select(*wh.table(table).columns).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # the tables are small here
    try:
        for rule in ("plain", "latest"):
            def joined(tables):
                return gold.order_lines(tables["silver_order_items"], tables["silver_orders"], tables["silver_payments"], rule)

            stored = joined({t: wh.table(t) for t in ORDER_TABLES})
            assert "Exchange" not in plan_text(stored) and "Exchange" in plan_text(joined(cleaned))
            assert Counter(map(str, stored.collect())) == Counter(map(str, joined(cleaned).select(*stored.columns).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_copied_from_a_bucketed_folder_are_read_whole(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(100).select(F.col("id").cast("string").alias("order_id"))
    assert store.write("a", rows, 1, buckets=("order_id", 7))["rows"] == 100
    # a plain read keeps the key column's comment, which says nothing about the copy
    store.write("b", spark.read.parquet(store.version_dir("a", 1)), 1)
    assert store.read("a", 1).count() == store.read("b", 1).count() == 100
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]
