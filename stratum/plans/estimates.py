"""Approximate and sampled answers with stated error bounds.

These trade exactness for bounded memory and one pass over the data, which is what
a very large fact needs for exploratory questions: distinct persons per month from
mergeable HLL sketches, price quantiles per category, the most frequent products from
per-partition Misra-Gries summaries, and revenue per state from a reproducible sample
of whole orders with a Horvitz-Thompson standard error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.joins import sized_broadcast
from stratum.operators.sketches import distinct_sketch, heavy_hitters, key_sample, merged_estimate, sketch_estimate
from stratum.plans.exports import RetailExport
from stratum.plans.reports import person_orders
from stratum.plans.star import Star, cleaned_layer, first_load, raw_layer
from stratum.runtime import resolve_run_time

# HLL precision: 2^14 registers, about 0.8% relative standard error.
PERSON_SKETCH_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Misra-Gries counters kept per partition.
HEAVY_HITTER_CAPACITY = 1999


def monthly_person_sketches(person_orders_df: DataFrame) -> DataFrame:
    """Per purchase (year, month): an HLL sketch of the persons ordering."""
    t = F.col("order_purchase_timestamp")
    return person_orders_df.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        distinct_sketch("customer_unique_id", PERSON_SKETCH_LG_K).alias("persons_sketch")
    )


def persons_over_months(sketches: DataFrame) -> DataFrame:
    """Estimated distinct persons over all the given months, by merging their sketches."""
    return sketches.agg(merged_estimate("persons_sketch").alias("persons_estimate"))


def approx_distinct_customers_by_month(cleaned, raw) -> DataFrame:
    """Estimated distinct persons ordering per purchase month."""
    sketches = monthly_person_sketches(person_orders(cleaned, raw))
    return sketches.select("year", "month", sketch_estimate("persons_sketch").cast("long").alias("persons_estimate"))


def approx_price_quantiles_by_category(star: Star) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line price per English category."""
    products = sized_broadcast(star.dim_products.select("product_key", "category_english"),
                               star.dims.count("dim_products"))
    lines = star.fact.join(products, "product_key")
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = lines.groupBy("category_english").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category_english", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_products(star: Star, support: float = 0.005) -> DataFrame:
    """Products in at least ``support`` of the fact lines, with approximate line counts."""
    products = sized_broadcast(star.dim_products.select("product_key", "product_id"),
                               star.dims.count("dim_products"))
    lines = star.fact.select("product_key").join(products, "product_key")
    found = heavy_hitters(lines, "product_id", support, HEAVY_HITTER_CAPACITY)
    return found.select(F.col("item").alias("product_id"), "count_estimate")


def sampled_revenue_by_state(star: Star, seed: int = 17, fraction: float = 0.01) -> DataFrame:
    """Revenue per customer state estimated from a seeded sample of whole orders.

    Each order is kept with probability ``fraction`` by a hash of (seed, order id).
    The estimate is the sample sum divided by the fraction; its standard error is
    the Horvitz-Thompson one for Poisson sampling, sqrt((1-p)/p^2 * sum y^2) over
    the sampled orders' revenues y.
    """
    customers = sized_broadcast(star.dim_customers.select("customer_key", "state"),
                                star.dims.count("dim_customers"))
    sample = key_sample(star.fact.select("order_id", "customer_key", "price"), "order_id", fraction, seed)
    per_order = sample.join(customers, "customer_key").groupBy("state", "order_id").agg(
        F.sum(F.col("price").cast("double")).alias("y"))
    p = fraction
    return per_order.groupBy("state").agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        (F.sum("y") / p).alias("revenue_estimate"),
        F.sqrt(F.sum(F.col("y") * F.col("y")) * ((1 - p) / (p * p))).alias("std_error"),
    )


def _cleaned_job(report):
    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        export = RetailExport(spark, source_dir)
        rt = resolve_run_time(run_time)
        raw = raw_layer(export, rt)
        return report(cleaned_layer(export, rt, raw), raw)

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


def _star_job(report):
    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        return report(first_load(spark, source_dir, resolve_run_time(run_time), rule="latest"))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


approx_distinct_customers_by_month_job = _cleaned_job(approx_distinct_customers_by_month)
approx_price_quantiles_by_category_job = _star_job(approx_price_quantiles_by_category)
approx_top_products_job = _star_job(approx_top_products)
sampled_revenue_by_state_job = _star_job(sampled_revenue_by_state)
