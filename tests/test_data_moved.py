"""Jobs move and store no more data than they need. All rows are made up."""

from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratum.operators.dedup import dedup_keep_last
from stratum.operators.joins import rows_with_keys
from stratum.operators.storage import TableStore
from stratum.plans import gold, year_checks
from stratum.plans.quarantine import faulty_orders


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for tables too large to broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_lines_orders_and_payments_are_shuffled_once_for_the_fact(spark, no_small_tables):
    place = "_source_pos struct<file string, block long, row long>"
    items = spark.createDataFrame([("o", 1, "p", "s", D("1.00"), D("0.00"), ("f", 0, n)) for n in range(2)],
                                  f"order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2), {place}")
    orders = spark.createDataFrame([("o", "c", "created", 0, ("f", 0, 0)), ("o", "c", "shipped", 0, ("f", 0, 1))],
                                   f"order_id string, customer_id string, order_status string, delivery_delay_days int, {place}")
    orders = orders.withColumn("order_purchase_timestamp", F.lit("2018-01-02").cast("timestamp_ntz"))
    payments = spark.createDataFrame([("o", D("5.00"))], "order_id string, payment_value decimal(10,2)")
    dims = gold.Dimensions(None, *[spark.createDataFrame([(7, n[0])], f"{n}_key long, {n}_id string") for n in ("customer", "product", "seller")])
    found = gold.fact_candidates(items, orders, payments, dims, "latest")
    assert shuffles(found) == 3
    assert [(r.customer_key, r.order_status, r.payment_value) for r in found.collect()] == [(7, "shipped", D("5.00"))]


def test_rows_of_many_keys_are_found_by_their_hashes_first(spark, no_small_tables):
    rows = spark.range(100).select((F.col("id") % 10).cast("string").alias("k"), "id")
    keys = spark.createDataFrame([("1",), ("2",), ("x",)], "k string")
    for bound, broadcasts in ((3, 1), (2, 1), (0, 0)):
        found = rows_with_keys(rows, keys, "k", max_rows=bound)
        assert found._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == broadcasts
        assert {r.id % 10 for r in found.collect()} == {1, 2} and found.count() == 20


def test_the_rows_of_single_lines_are_shuffled_once_to_find_repeated_ones(spark, no_small_tables):
    fact = spark.createDataFrame([(2017, "a", 1, 1, 1), (2018, "a", 1, 1, 1), (2018, "b", 1, 1, 1), (2018, "b", None, 1, 1), (2018, "b", None, 1, 1)],
                                 "order_year int, order_id string, order_item_id int, customer_key long, product_key long")
    found = year_checks._repeated(year_checks._single_lines(fact))
    assert shuffles(found) == 1
    assert {tuple(r)[1:] for r in found.collect()} == {(2017, "a", 1, 1), (2018, "a", 1, 1), (2018, "b", None, 2)}


def test_tables_are_stored_with_zstd(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("t", spark.range(10), 1)
    file = next(tmp_path.glob("t/*/*.parquet"))
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_surviving_rows_carry_each_column_once(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", None, "y"), (None, 3, "z")], "k string, n int, v string")
    kept = dedup_keep_last(rows, ["k"], ["n"])
    assert {tuple(r) for r in kept.collect()} == {("a", 2, None), ("b", None, "y"), (None, 3, "z")}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "_o0, n#" in plan and ", n, n#" not in plan


def test_lines_that_share_a_number_are_found_with_and_without_number(spark):
    lines = [("same", 1, "p"), ("same", 1, "p"), ("differ", 1, "p"), ("differ", 1, "q"), ("unnumbered", None, "p"), ("unnumbered", None, "q"), ("one", None, "p"), ("fine", 1, "p"), ("fine", 2, "p")]
    items = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string")
    payments = spark.createDataFrame([("fine", D("1.00")), ("owing", D("-1.00"))], "order_id string, payment_value decimal(10,2)")
    assert {tuple(r) for r in faulty_orders(items, payments).collect()} == {
        ("differ", "lines that share a number"), ("unnumbered", "line without number; lines that share a number"),
        ("one", "line without number"), ("owing", "negative payment total")}
