"""Physical plans: no Python in the hot path, partitioned windows, pruning where claimed."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from stratum.plans import diagnostics, gold, reports
from stratum.plans.star import first_load
from stratum.runtime import DEFAULT_RUN_TIME


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_and_fact_plans_stay_in_the_jvm(spark, sf001):
    star = first_load(spark, sf001, DEFAULT_RUN_TIME, rule="latest")
    cands = gold.fact_candidates(star.silver["silver_order_items"], star.silver["silver_orders"],
                                 star.silver["silver_payments"], star.dims, "latest")
    for df in list(star.silver.values()) + [cands, reports.monthly_category_revenue(star)]:
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text
        assert "Window" not in text  # survivor rules are aggregations, not ranking windows


def test_order_history_window_is_partitioned(spark, sf001):
    from stratum.plans.exports import RetailExport
    from stratum.plans.star import cleaned_layer

    cleaned = cleaned_layer(RetailExport(spark, sf001), DEFAULT_RUN_TIME)
    df = diagnostics.order_status_history(cleaned)
    text = plan_text(df)
    assert "Window" in text and "order_id" in text.split("Window")[1].split("\n")[0]


def test_stored_fact_prunes_years(spark):
    root = tempfile.mkdtemp(prefix="prune-")
    path = os.path.join(root, "fact")
    fact = spark.range(1000).select(
        (F.lit(2019) + F.col("id") % 6).cast("int").alias("order_year"),
        F.col("id").alias("order_item_key"),
        *[(F.col("id") % 17).alias(key) for key in ("product_key", "customer_key", "seller_key")],
        (F.lit(20190101) + F.col("id") % 6 * 10000).cast("int").alias("order_date_key"),
    )
    gold.clustered_fact(fact, {}, 4).write.partitionBy("order_year").parquet(path)
    sliced = spark.read.parquet(path).where((F.col("order_year") == 2021) & (F.col("order_date_key") >= 20210101))
    text = plan_text(sliced)
    assert "PartitionFilters: [isnotnull(order_year" in text and "(order_year#" in text
    assert "PushedFilters: [IsNotNull(order_date_key), GreaterThanOrEqual(order_date_key,20210101)]" in text
    assert sliced.count() == sum(1 for i in range(1000) if i % 6 == 2)
