"""Cleaned rows that would fail a later check or load, set aside so that the rest can go on.

An order is set aside whole: if one of its lines or its payments is at fault, all
rows of the order leave the cleaned orders, lines and payments, and the star never
holds half an order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.dedup import duplicate_keys
from stratum.operators.joins import sized_broadcast
from stratum.plans.silver import distinct_lines
from stratum.runtime import ensure_checkpoint_dir

REASON = "quarantine_reason"


def faulty_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Ids of orders with a negative payment total, a line without number, or differing lines of one number."""
    unnumbered = items.where(F.col("order_item_id").isNull())
    # only lines whose number comes again are compared in full
    number = ["order_id", "order_item_id"]
    again = duplicate_keys(items, number).select(F.col("order_id").alias("_order"), F.col("order_item_id").alias("_line")).checkpoint()
    shared = (F.col("order_id") == F.col("_order")) & F.col("order_item_id").eqNullSafe(F.col("_line"))
    clashing = duplicate_keys(distinct_lines(items.join(sized_broadcast(again), shared, "left_semi")), number)
    found = [(payments.where("payment_value < 0"), "negative payment total"), (unnumbered, "line without number"),
             (clashing, "lines that share a number")]
    every = None
    for rows, reason in found:
        named = rows.select("order_id", F.lit(reason).alias(REASON))
        every = named if every is None else every.unionByName(named)
    return every.groupBy("order_id").agg(F.array_join(F.array_sort(F.collect_set(REASON)), "; ").alias(REASON))


def repeated_customers(customers: DataFrame) -> DataFrame:
    """Customer ids that two persons share."""
    return duplicate_keys(customers, ["customer_id"]).select("customer_id", F.lit("customer id of several persons").alias(REASON))


def find_faults(cleaned: Mapping[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Per cleaned table the keys to set aside, with their reasons; worked out once and stored."""
    items = cleaned["silver_order_items"]()
    ensure_checkpoint_dir(items.sparkSession)
    orders = faulty_orders(items, cleaned["silver_payments"]()).checkpoint()
    by_order = dict.fromkeys(("silver_orders", "silver_order_items", "silver_payments"), orders)
    return by_order | {"silver_customers": repeated_customers(cleaned["silver_customers"]()).checkpoint()}


def without_faults(rows: DataFrame, faults: DataFrame | None) -> DataFrame:
    if faults is None:
        return rows
    return rows.join(sized_broadcast(faults.drop(REASON)), faults.columns[0], "left_anti").select(*rows.columns)


def faulty_rows(rows: DataFrame, faults: DataFrame) -> DataFrame:
    """The rows that :func:`without_faults` leaves out, with the reason."""
    return rows.join(sized_broadcast(faults), faults.columns[0]).select(*rows.columns, REASON)
