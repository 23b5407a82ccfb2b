"""Cleaned layer: typed, normalised and deduplicated tables built from the raw layer.

Every function here is a pure ``DataFrame -> DataFrame`` transformation; writing
and logging are done by :mod:`stratum.plans.warehouse`.  None needs a Python UDF,
and only customers, sellers and payments shuffle (one aggregation each, combined
map-side so a hot key cannot overload one task).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import floor_day_diff
from stratum.functions.parse import (
    coerce_timestamp,
    is_negative_number,
    money_or_zero,
    number_or_zero,
    to_money,
)
from stratum.functions.text import strip_lower, strip_upper
from stratum.operators.columns import audit_stamp, require_keys
from stratum.operators.dedup import dedup_keep_first, dedup_keep_last, dominant_value
from stratum.operators.joins import lookup_with_default
from stratum.plans.schemas import ORDER_TIME_COLUMNS
from stratum.plans.sqltext import cleaned_ctes, with_ctes
from stratum.sources.files import SOURCE_POS

CLEANED_AT = "_cleaned_at"

COLUMNS = {
    "silver_orders": ["order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS,
                      "delivery_delay_days", CLEANED_AT],
    "silver_order_items": ["order_id", "order_item_id", "product_id", "seller_id",
                           "shipping_limit_date", "price", "freight_value", CLEANED_AT],
    "silver_customers": ["customer_id", "customer_unique_id", "zip_code_prefix", "city", "state",
                         CLEANED_AT],
    "silver_products": ["product_id", "category_english", "weight_g", "length_cm", "height_cm",
                        "width_cm", CLEANED_AT],
    "silver_payments": ["order_id", "payment_type", "payment_value", CLEANED_AT],
    "silver_sellers": ["seller_id", "zip_code_prefix", "city", "state", CLEANED_AT],
}


def _with_position(df: DataFrame, columns: list[str]) -> list[str]:
    return columns + ([SOURCE_POS] if SOURCE_POS in df.columns else [])


def clean_orders(raw: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Require order and customer ids, parse the five times, normalise status, derive delay.

    Repeated rows stay; the delay is floored whole days from the estimate to the
    delivery (null when either is missing).
    """
    df = require_keys(raw, ["order_id", "customer_id"])
    df = df.withColumns({c: coerce_timestamp(F.col(c)) for c in ORDER_TIME_COLUMNS})
    df = df.withColumns(
        {
            "order_status": strip_lower(F.col("order_status")),
            "delivery_delay_days": floor_day_diff(
                F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
            ),
        }
    )
    df = audit_stamp(df, CLEANED_AT, run_time)
    return df.select(*_with_position(df, COLUMNS["silver_orders"]))


def clean_order_items(raw: DataFrame, run_time: dt.datetime, read_money: Callable[..., Column] = money_or_zero) -> DataFrame:
    """Require order and product, drop negative prices, read money (junk -> 0), parse the limit."""
    df = require_keys(raw, ["order_id", "product_id"])
    df = df.where(~is_negative_number(F.col("price")))
    df = df.withColumns(
        {
            "price": read_money(F.col("price"), "price"),
            "freight_value": read_money(F.col("freight_value"), "freight_value"),
            "shipping_limit_date": coerce_timestamp(F.col("shipping_limit_date")),
        }
    )
    df = audit_stamp(df, CLEANED_AT, run_time)
    return df.select(*_with_position(df, COLUMNS["silver_order_items"]))


def customer_rows(raw: DataFrame) -> DataFrame:
    """Cleaned customer rows before person deduplication (both ids present)."""
    df = require_keys(raw, ["customer_id", "customer_unique_id"])
    return df.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        strip_lower(F.col("customer_city")).alias("city"),
        strip_upper(F.col("customer_state")).alias("state"),
        *([SOURCE_POS] if SOURCE_POS in raw.columns else []),
    )


def clean_customers(raw: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One row per person: the row with the greatest customer id (then latest in source)."""
    rows = customer_rows(raw)
    order = ["customer_id"] + ([SOURCE_POS] if SOURCE_POS in rows.columns else [])
    df = dedup_keep_last(rows, ["customer_unique_id"], order)
    df = audit_stamp(df, CLEANED_AT, run_time)
    return df.select(*COLUMNS["silver_customers"])


def clean_products(raw: DataFrame, translations: DataFrame, run_time: dt.datetime,
                   translation_rows: int | None = None) -> DataFrame:
    """Require the id, translate the category exactly (default 'unknown'), read sizes."""
    df = require_keys(raw, ["product_id"])
    df = lookup_with_default(
        df, translations, "product_category_name", "product_category_name",
        "product_category_name_english", "category_english", "unknown", translation_rows,
    )
    df = df.select(
        "product_id",
        "category_english",
        money_or_zero(F.col("product_weight_g"), "weight_g").alias("weight_g"),
        money_or_zero(F.col("product_length_cm"), "length_cm").alias("length_cm"),
        money_or_zero(F.col("product_height_cm"), "height_cm").alias("height_cm"),
        money_or_zero(F.col("product_width_cm"), "width_cm").alias("width_cm"),
    )
    df = audit_stamp(df, CLEANED_AT, run_time)
    return df.select(*COLUMNS["silver_products"])


def clean_payments(raw: DataFrame, run_time: dt.datetime, read_number: Callable[..., Column] = number_or_zero,
                   store_total: Callable[..., Column] = to_money) -> DataFrame:
    """One row per order: the total paid and the type used in most of its rows.

    Values are summed exactly and rounded once; null types add to the total but
    not to the vote; ties go to the smallest type text; an order with only null
    types has no row.  One aggregation, combined map-side.
    """
    df = require_keys(raw, ["order_id"])
    per_order = df.groupBy("order_id").agg(
        F.sum(read_number(F.col("payment_value"))).alias("_total"),
        dominant_value(F.col("payment_type")).alias("payment_type"),
    )
    per_order = per_order.where(F.col("payment_type").isNotNull())
    per_order = per_order.select(
        "order_id", "payment_type", store_total(F.col("_total"), "payment_value").alias("payment_value")
    )
    return audit_stamp(per_order, CLEANED_AT, run_time).select(*COLUMNS["silver_payments"])


def clean_sellers(raw: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One row per seller: its first row in source order (file, then row)."""
    df = require_keys(raw, ["seller_id"])
    df = df.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        strip_lower(F.col("seller_city")).alias("city"),
        strip_upper(F.col("seller_state")).alias("state"),
        SOURCE_POS,
    )
    df = dedup_keep_first(df, ["seller_id"], [SOURCE_POS])
    df = audit_stamp(df, CLEANED_AT, run_time)
    return df.select(*COLUMNS["silver_sellers"])


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """Per order id, the cleaned row latest in source order."""
    return dedup_keep_last(orders, ["order_id"], [SOURCE_POS])


def distinct_lines(items: DataFrame) -> DataFrame:
    """Cleaned lines equal in every column counted once."""
    cols = [c for c in items.columns if c != SOURCE_POS]
    return items.select(*cols).distinct()


# Reference statements of the cleaned tables (DuckDB dialect, over the raw exports).
SILVER_ORDERS_SQL = with_ctes(cleaned_ctes(), "SELECT * EXCLUDE (pos) FROM silver_orders")
SILVER_ORDER_ITEMS_SQL = with_ctes(cleaned_ctes(), "SELECT * FROM silver_order_items")
SILVER_CUSTOMERS_SQL = with_ctes(cleaned_ctes(), "SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = with_ctes(cleaned_ctes(), "SELECT * FROM silver_products")
SILVER_PAYMENTS_SQL = with_ctes(cleaned_ctes(), "SELECT * FROM silver_payments")
SILVER_SELLERS_SQL = with_ctes(cleaned_ctes(), "SELECT * FROM silver_sellers")
