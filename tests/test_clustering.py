"""The stored fact's layout: a filter on any of its four keys skips most row groups. All rows are made up."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratum.plans import gold, jobs


def test_row_groups_are_narrow_in_every_key(spark, tmp_path):
    tops = {"customer_key": 5000, "product_key": 300, "seller_key": 40}
    rows = spark.range(40_000).select(
        F.col("id").alias("order_item_key"), (20230101 + F.floor(F.rand(1) * 12) * 100 + F.floor(F.rand(2) * 28)).cast("int").alias("order_date_key"),
        *[(F.floor(F.rand(3 + n) * top) + 1).alias(key) for n, (key, top) in enumerate(tops.items())], F.lit(2023).alias("order_year"))
    gold.clustered_fact(rows, tops, partitions=256).write.partitionBy("order_year").parquet(str(tmp_path / "fact"))
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in tmp_path.glob("fact/*/*.parquet")]
    wanted = {"order_date_key": 20230615, "customer_key": 1234, "product_key": 77, "seller_key": 9}
    for key, value in wanted.items():
        ranges = [next(g.column(i).statistics for i in range(g.num_columns) if g.column(i).path_in_schema == key) for g in groups]
        read = sum(r.min <= value <= r.max for r in ranges)
        assert 0 < read < 0.5 * len(groups), (key, read, len(groups))
    assert spark.read.parquet(str(tmp_path / "fact")).count() == 40_000


def test_lookups_find_what_a_search_finds(spark):
    rows = [(1, 20230101, 1, 1, 1, "shipped"), (2, 20230101, 2, 1, 2, None), (3, 20230102, 1, 2, 1, "Shipped"), (4, 20230101, None, 3, 1, None)]
    fact = spark.createDataFrame(rows, "order_item_key long, order_date_key int, customer_key long, product_key long, seller_key long, order_status string")
    found = jobs.find_in_fact(fact, {"order_date_key": 20230101, "customer_key": 1, "product_key": 1, "seller_key": 2, "order_status": None})
    assert sorted((r.lookup, r.order_item_key) for r in found.collect()) == [
        ("customer_key", 1), ("customer_key", 3), ("order_date_key", 1), ("order_date_key", 2), ("order_date_key", 4),
        ("order_date_key,product_key", 1), ("order_date_key,product_key", 2), ("order_status", 2), ("order_status", 4),
        ("product_key", 1), ("product_key", 2), ("seller_key", 2)]
