"""The warehouse's quality gates: eight checks on the cleaned layer, seven on the star.

The cleaned-layer gate runs before any dimension or fact is loaded; the gold gate
runs on the new gold versions before they are published.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stratum.operators.quality import (
    check_foreign_key,
    check_has_rows,
    check_non_negative,
    check_not_null,
    check_unique,
)

SILVER_CHECKS = [
    check_not_null("silver", "orders", "order_id"),
    check_not_null("silver", "orders", "customer_id"),
    check_non_negative("silver", "order_items", "price"),
    check_not_null("silver", "order_items", "order_id"),
    check_not_null("silver", "customers", "customer_id"),
    check_not_null("silver", "products", "product_id"),
    check_non_negative("silver", "payments", "payment_value"),
    check_unique("silver", "payments", ["order_id"]),
]

GOLD_CHECKS = [
    check_has_rows("gold", "fact"),
    check_has_rows("gold", "dim_customers"),
    check_has_rows("gold", "dim_products"),
    check_has_rows("gold", "dim_date"),
    check_foreign_key("gold", "fact", "dim_customers", "customer_key", name="gold_fact_customer_fk"),
    check_foreign_key("gold", "fact", "dim_products", "product_key", name="gold_fact_product_fk"),
    check_unique("gold", "fact", ["order_id", "order_item_id"], name="gold_fact_unique_line"),
]


def silver_inputs(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleaned tables under the short names the checks use."""
    return {name.removeprefix("silver_"): df for name, df in tables.items()}


def gold_inputs(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Gold tables under the short names the checks use (the fact is ``fact``)."""
    out = dict(tables)
    if "fact_order_items" in out:
        out["fact"] = out.pop("fact_order_items")
    return out
