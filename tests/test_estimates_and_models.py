"""Approximate answers, scores and models checked against exact or baseline answers."""

import math

import pytest
from pyspark.sql import functions as F

from stratum.plans import estimates, reports
from stratum.plans.exports import RetailExport
from stratum.plans.star import cleaned_layer, first_load, raw_layer
from stratum.runtime import DEFAULT_RUN_TIME


@pytest.fixture(scope="module")
def star(spark, sf001):
    return first_load(spark, sf001, DEFAULT_RUN_TIME, rule="latest")


@pytest.fixture(scope="module")
def layers(spark, sf001):
    export = RetailExport(spark, sf001)
    raw = raw_layer(export, DEFAULT_RUN_TIME)
    return raw, cleaned_layer(export, DEFAULT_RUN_TIME, raw)


def test_distinct_persons_within_bounds(layers):
    raw, cleaned = layers
    exact = {(r[0], r[1]): r[2] for r in reports.person_orders(cleaned, raw).groupBy(
        F.year("order_purchase_timestamp"), F.month("order_purchase_timestamp")).agg(
        F.countDistinct("customer_unique_id")).collect()}
    est = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_customers_by_month(cleaned, raw).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (5 if n < 1000 else 0.05 * n)
    # the union of all months comes from merging the monthly sketches
    sketches = estimates.monthly_person_sketches(reports.person_orders(cleaned, raw))
    total = estimates.persons_over_months(sketches).first()[0]
    true_total = reports.person_orders(cleaned, raw).select("customer_unique_id").distinct().count()
    assert abs(total - true_total) <= 0.05 * true_total


def test_price_quantiles_rank_error(star):
    q = {r["category_english"]: r for r in estimates.approx_price_quantiles_by_category(star).collect()}
    lines = star.fact.join(star.dim_products.select("product_key", "category_english"), "product_key")
    prices = {}
    for r in lines.select("category_english", F.col("price").cast("double")).collect():
        prices.setdefault(r[0], []).append(r[1])
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert q[cat]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = q[cat][col]
            assert v in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_top_products_bounds(star):
    got = {r[0]: r[1] for r in estimates.approx_top_products(star).collect()}
    lines = star.fact.join(star.dim_products.select("product_key", "product_id"), "product_key")
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    for pid, c in exact.items():
        if c >= 0.005 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.004 * n
        assert abs(est - exact[pid]) <= 0.001 * n and est >= exact[pid] - 0.001 * n


def test_sampled_revenue_is_reproducible(star):
    a = sorted(tuple(r) for r in estimates.sampled_revenue_by_state(star, seed=3).collect())
    b = sorted(tuple(r) for r in estimates.sampled_revenue_by_state(star, seed=3).collect())
    assert a == b and len(a) > 0
    assert all(r[1] >= 1 and r[3] >= 0 for r in a)
