"""Schemas of the retail order warehouse: raw exports, cleaned tables and the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from stratum.operators import runlog

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()
D = T.DateType()
B = T.BooleanType()
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Calendar range of the date dimension (inclusive).
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Raw exports, keyed by the export name.
RAW = {
    "src_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        *[(c, S) for c in ORDER_TIME_COLUMNS],
    ),
    "src_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", S), ("freight_value", S),
    ),
    "src_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "src_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_weight_g", S),
        ("product_length_cm", S), ("product_height_cm", S), ("product_width_cm", S),
    ),
    "src_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", S),
    ),
    "src_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "src_categories": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

RUN_LOG = runlog.RUN_LOG

# Raw table name for each export, in load order.
RAW_TABLES = {
    "src_orders": "bronze_orders",
    "src_order_items": "bronze_order_items",
    "src_customers": "bronze_customers",
    "src_products": "bronze_products",
    "src_payments": "bronze_payments",
    "src_sellers": "bronze_sellers",
    "src_categories": "bronze_category_translation",
}

SILVER_TABLES = (
    "silver_orders",
    "silver_order_items",
    "silver_customers",
    "silver_products",
    "silver_payments",
    "silver_sellers",
)

GOLD_TABLES = ("dim_date", "dim_customers", "dim_products", "dim_sellers", "fact_order_items")

FACT_COLUMNS = (
    "order_item_key", "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
    "order_date_key", "price", "freight_value", "payment_value", "order_status",
    "delivery_delay_days", "order_year",
)
