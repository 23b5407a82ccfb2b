"""Star schema: calendar, three dimensions with stable surrogate keys, and the
order-line fact.

Dimensions are upserted on their natural key (new keys numbered after the current
largest, in natural-key order; listed attributes updated, a null overwriting;
nothing deleted).  The fact joins cleaned lines to their order, the three
dimensions and the order's payment total, and is upserted on (order, line) with only
status, payment and delay updatable.

Join plan of the fact: ids are swapped for the far shorter surrogate keys first, by
broadcast when the dimension's checked size allows it.  Lines, orders and payments
then all join on ``order_id`` -- the two aggregations (latest order row, payment
total) already leave their outputs hash-partitioned on ``order_id``, and repeated
lines are dropped after the join, so each table is shuffled by its order once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.dates import date_key, day_name, is_weekend, iso_week, month_name
from stratum.operators.joins import dimension_key_lookup, optional_measure_join, sized_broadcast
from stratum.operators.merge import CHANGE, CHANGED_COLUMNS, MergeKeyError, reject_bad_merge_keys, upsert
from stratum.operators.merge import first_load as first_keyed_load
from stratum.plans.schemas import CALENDAR_END, CALENDAR_START, FACT_COLUMNS
from stratum.plans.silver import latest_order_rows
from stratum.plans.sqltext import star_ctes, with_ctes
from stratum.sources.calendar import date_series
from stratum.sources.files import SOURCE_POS


DIMENSIONS = {
    "dim_customers": {
        "natural": "customer_id",
        "key": "customer_key",
        "columns": ["customer_key", "customer_id", "customer_unique_id", "city", "state", "zip_prefix"],
        "update": ["city", "state", "zip_prefix"],
    },
    "dim_products": {
        "natural": "product_id",
        "key": "product_key",
        "columns": ["product_key", "product_id", "category_english", "weight_g", "length_cm",
                    "height_cm", "width_cm"],
        "update": ["category_english", "weight_g", "length_cm", "height_cm", "width_cm"],
    },
    "dim_sellers": {
        "natural": "seller_id",
        "key": "seller_key",
        "columns": ["seller_key", "seller_id", "city", "state", "zip_prefix"],
        "update": ["city", "state", "zip_prefix"],
    },
}

FACT_KEYS = ["order_id", "order_item_id"]

FACT_SCHEMA = T.StructType([
    T.StructField("order_item_key", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()), T.StructField("customer_key", T.LongType()),
    T.StructField("product_key", T.LongType()), T.StructField("seller_key", T.LongType()),
    T.StructField("order_date_key", T.IntegerType()), T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("freight_value", T.DecimalType(10, 2)), T.StructField("payment_value", T.DecimalType(10, 2)),
    T.StructField("order_status", T.StringType()), T.StructField("delivery_delay_days", T.IntegerType()),
    T.StructField("order_year", T.IntegerType()),
])
FACT_UPDATES = ["order_status", "payment_value", "delivery_delay_days"]
# Stored beside the fact's own columns: what the load that wrote a row did to it.
FACT_CHANGES = T.StructType([T.StructField(CHANGE, T.StringType()), T.StructField(CHANGED_COLUMNS, T.StringType())])


class FactLoadError(ValueError):
    """The fact candidates break a key or reference rule; nothing is written."""


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day: key yyyymmdd, date, year, quarter, month, names, ISO week, weekend."""
    days = date_series(spark, start, end, "full_date")
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        iso_week(d).alias("week"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def dimension_source(table: str, silver: DataFrame) -> DataFrame:
    """The cleaned rows shaped as the dimension's columns (without the surrogate key)."""
    spec = DIMENSIONS[table]
    df = silver.withColumnsRenamed({"zip_code_prefix": "zip_prefix"})
    return df.select(*[c for c in spec["columns"] if c != spec["key"]])


def load_dimension(table: str, silver: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert cleaned rows into a dimension; reject null or repeated natural keys first."""
    return load_dimension_counted(table, silver, current)[0]


def load_dimension_counted(table: str, silver: DataFrame,
                           current: DataFrame | None = None) -> tuple[DataFrame, int | None]:
    """As :func:`load_dimension`, also returning the row count when the load observed it.

    Into an empty dimension the key check and the numbering share one pass.
    """
    spec = DIMENSIONS[table]
    source = dimension_source(table, silver)
    if current is None:
        numbered = first_keyed_load(source, [spec["natural"]], spec["key"], spec["columns"], table)
        return numbered.frame, numbered.rows
    reject_bad_merge_keys(source, [spec["natural"]], table)
    return upsert(current, source, [spec["natural"]], spec["update"], spec["key"], spec["columns"]), None


@dataclass
class Dimensions:
    """The three keyed dimensions and the calendar, with known row counts."""

    dim_date: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    rows: dict | None = None

    def count(self, name: str) -> int | None:
        return (self.rows or {}).get(name)

    def largest_keys(self) -> dict[str, int]:
        """The largest surrogate key of each keyed dimension."""
        tables = {"customer_key": self.dim_customers, "product_key": self.dim_products, "seller_key": self.dim_sellers}
        return {key: table.agg(F.max(key)).first()[0] or 0 for key, table in tables.items()}


def order_lines(items: DataFrame, orders: DataFrame, payments: DataFrame, rule: str = "plain") -> DataFrame:
    """Cleaned lines with their order's attributes and payment total (before dimensions).

    ``rule='plain'`` pairs each line with every cleaned row of its order;
    ``rule='latest'`` first keeps each order's latest row in source order and
    counts lines equal in every column once.
    """
    if rule not in ("plain", "latest"):
        raise ValueError(f"unknown fact rule {rule!r}")
    o = orders.select(*_present(orders, ["order_id", "customer_id", "customer_key", "order_status", "order_purchase_timestamp",
                                         "delivery_delay_days", SOURCE_POS]))
    lines = items.drop(SOURCE_POS)
    if rule == "latest":
        # an order now has one row, so equal lines are still equal once joined with it
        lines = lines.join(latest_order_rows(o).drop(SOURCE_POS), "order_id", "inner").distinct()
    else:
        lines = lines.join(o.drop(SOURCE_POS), "order_id", "inner")
    lines = lines.withColumnRenamed("order_purchase_timestamp", "_purchase").select(*_present(lines, [
        "order_id", "order_item_id", "product_id", "product_key", "seller_id", "seller_key", "price", "freight_value",
        "customer_id", "customer_key", "order_status"]), "_purchase", "delivery_delay_days")
    return optional_measure_join(lines, payments.select("order_id", "payment_value"), "order_id",
                                 "payment_value")


def _present(df: DataFrame, columns: list[str]) -> list[str]:
    return [c for c in columns if c in df.columns]


def keyed_lines(items: DataFrame, dims: Dimensions) -> DataFrame:
    """Lines whose product and seller have dimension rows, with their keys in place of the ids."""
    for name, natural, key in (("dim_products", "product_id", "product_key"), ("dim_sellers", "seller_id", "seller_key")):
        if key not in items.columns:
            items = dimension_key_lookup(items, getattr(dims, name), natural, key, dim_rows=dims.count(name)).drop(natural)
    return items


def keyed_orders(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """The order columns that the fact needs, with the customer's key, null if unknown, in place of the id."""
    if "customer_key" in orders.columns:
        return orders
    needed = orders.select(*_present(orders, ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                                              "delivery_delay_days", SOURCE_POS]))
    return dimension_key_lookup(needed, dims.dim_customers, "customer_id", "customer_key",
                                dim_rows=dims.count("dim_customers"), how="left").drop("customer_id")


def customer_person_map(customer_rows: DataFrame) -> DataFrame:
    """customer_id -> person (smallest person when an id has several)."""
    return customer_rows.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))


def resolve_customer_keys(lines: DataFrame, dims: Dimensions, person_map: DataFrame) -> DataFrame:
    """Attach ``customer_key`` through the person whom the customer id belongs to."""
    person_key = dims.dim_customers.groupBy("customer_unique_id").agg(
        F.max_by("customer_key", "customer_id").alias("customer_key")
    )
    mapped = lines.join(person_map, "customer_id", "inner")
    return mapped.join(person_key, "customer_unique_id", "inner").drop("customer_unique_id")


def fact_candidates(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    dims: Dimensions,
    rule: str = "plain",
    person_map: DataFrame | None = None,
) -> DataFrame:
    """Fact rows before key checks and numbering.

    Lines drop out when their order has no purchase time, or the customer,
    product or seller has no dimension row (inner lookups).
    """
    known = orders if person_map is not None else keyed_orders(orders, dims)
    lines = order_lines(keyed_lines(items, dims), known, payments, rule).where(F.col("_purchase").isNotNull())
    if person_map is not None:
        lines = resolve_customer_keys(lines, dims, person_map)
    lines = lines.where(F.col("customer_key").isNotNull())
    return lines.select(
        "order_id",
        "order_item_id",
        "customer_key",
        "product_key",
        "seller_key",
        date_key(F.col("_purchase")).alias("order_date_key"),
        "price",
        "freight_value",
        "payment_value",
        "order_status",
        "delivery_delay_days",
        F.year(F.col("_purchase")).alias("order_year"),
    )


def check_fact_candidates(candidates: DataFrame, dim_date: DataFrame, rule: str = "plain") -> None:
    """Fail when a merge key is null or repeated, or a date key is not in the calendar.

    With ``rule='latest'`` a repeated key counts only when its candidates differ.
    One aggregation for the keys and one anti join against the small calendar;
    whole candidates are compared only if a key is found at fault.
    """
    try:
        try:
            reject_bad_merge_keys(candidates, FACT_KEYS, "fact_order_items")
        except MergeKeyError:
            if rule != "latest":
                raise
            reject_bad_merge_keys(candidates.distinct(), FACT_KEYS, "fact_order_items")
    except MergeKeyError as exc:
        raise FactLoadError(str(exc)) from exc
    calendar = sized_broadcast(dim_date.select(F.col("date_key").alias("order_date_key")))
    missing = candidates.select("order_date_key").join(calendar, "order_date_key", "left_anti")
    bad_dates = missing.agg(F.count(F.lit(1))).first()[0]
    if bad_dates:
        raise FactLoadError(f"fact_order_items: {bad_dates} row(s) with an order date outside dim_date")


def load_fact(candidates: DataFrame, current: DataFrame | None = None, rule: str = "plain",
              calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
              start_after: int | None = None, track_changes: bool = False) -> DataFrame:
    """Upsert candidates on (order, line); only status, payment and delay update.

    Into an empty fact, the merge-key and calendar checks run inside the
    numbering pass (one shuffle); otherwise :func:`check_fact_candidates` runs
    first.  Any violation raises :class:`FactLoadError` before anything is written.
    """
    if current is None:
        lo, hi = (int(d.strftime("%Y%m%d")) for d in calendar)
        outside = ~F.coalesce(F.col("order_date_key").between(lo, hi), F.lit(False))
        try:
            numbered = first_keyed_load(candidates, FACT_KEYS, "order_item_key", list(FACT_COLUMNS),
                                        "fact_order_items", {"outside_calendar": outside},
                                        identical_ok=(rule == "latest"))
        except MergeKeyError as exc:
            raise FactLoadError(str(exc)) from exc
        if numbered.checks["outside_calendar"]:
            raise FactLoadError(f"fact_order_items: {numbered.checks['outside_calendar']} row(s) with an "
                                "order date outside dim_date")
        if track_changes:
            return numbered.frame.withColumns({CHANGE: F.lit("insert"), CHANGED_COLUMNS: F.lit("")})
        return numbered.frame
    check_fact_candidates(candidates, build_dim_date(candidates.sparkSession, *calendar), rule)
    data = candidates.distinct() if rule == "latest" else candidates
    return upsert(current, data, FACT_KEYS, FACT_UPDATES, "order_item_key", list(FACT_COLUMNS), start_after,
                  track_changes)


def changed_candidates(candidates: DataFrame, current: DataFrame) -> DataFrame:
    """The candidates that are new or would update a stored row, with the year their row is stored under.

    ``stored_year`` is the year of the existing row (a key's year is frozen), or the
    candidate's own.  A load then merges these alone and rewrites only their years.
    """
    before = {c: f"_stored_{c}" for c in [*FACT_UPDATES, "order_year"]}
    stored = current.select(*FACT_KEYS, *[F.col(c).alias(name) for c, name in before.items()], F.lit(True).alias("_stored"))
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(before[c])) for c in FACT_UPDATES])
    joined = candidates.join(stored, FACT_KEYS, "left").where(F.col("_stored").isNull() | differs)
    return joined.select(*candidates.columns, F.coalesce(before["order_year"], "order_year").alias("stored_year"))


CLUSTER_KEYS = ["order_date_key", "product_key", "customer_key", "seller_key"]
_CLUSTER_BITS = 10


def clustered_fact(fact: DataFrame, largest: Mapping[str, int], partitions: int | None = None) -> DataFrame:
    """Lay the fact out for filters on day, product, customer or seller before writing by ``order_year``.

    Each key is scaled to a few bits by its ``largest`` value, and the bits of all
    four are interleaved into one sort key.  Rows near each other then resemble each
    other in every key, so the statistics of a row group are narrow in each and a
    filter on any of them skips most row groups.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    day = (F.col("order_date_key") % 10000 - 101).cast("long")  # within the year, which has its own folder
    position = F.lit(0).cast("long")
    for place, key in enumerate(reversed(CLUSTER_KEYS)):  # the first key's bit leads
        value, top = (day, 1131) if key == "order_date_key" else (F.col(key), largest.get(key) or 1)
        scaled = F.least(F.floor(value * (1 << _CLUSTER_BITS) / (top + 1)), F.lit((1 << _CLUSTER_BITS) - 1))
        for bit in range(_CLUSTER_BITS):
            own = F.shiftright(scaled, bit).bitwiseAND(F.lit(1).cast("long"))
            position = position.bitwiseOR(F.shiftleft(own, len(CLUSTER_KEYS) * bit + place))
    laid = fact.withColumn("_position", position)
    # the writer keeps this order only if it begins with the folder
    return laid.repartitionByRange(n, "order_year", "_position").sortWithinPartitions("order_year", "_position").drop("_position")


def dims_from_silver(spark: SparkSession, silver: dict[str, DataFrame],
                     current: dict[str, DataFrame] | None = None,
                     calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> Dimensions:
    """Load the three dimensions (checkpoint-backed) and the calendar from cleaned tables."""
    from stratum.runtime import run_concurrently

    current = current or {}
    names = (("dim_customers", "silver_customers"), ("dim_products", "silver_products"),
             ("dim_sellers", "silver_sellers"))
    loaded = run_concurrently([lambda n=n, s=s: load_dimension_counted(n, silver[s], current.get(n))
                               for n, s in names])
    built, rows = {}, {}
    for (name, _), (frame, count) in zip(names, loaded):
        built[name] = frame
        rows[name] = count if count is not None else frame.count()
    dim_date = build_dim_date(spark, *calendar)
    rows["dim_date"] = (calendar[1] - calendar[0]).days + 1
    return Dimensions(dim_date, built["dim_customers"], built["dim_products"], built["dim_sellers"], rows)



# Reference statements of the star schema of a first load (DuckDB dialect).
DIM_CUSTOMERS_SQL = with_ctes(star_ctes(), "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_ctes(star_ctes(), "SELECT * FROM dim_products")
DIM_SELLERS_SQL = with_ctes(star_ctes(), "SELECT * FROM dim_sellers")
DIM_DATE_SQL = with_ctes(star_ctes(), "SELECT * FROM dim_date")
FACT_ORDER_ITEMS_LATEST_SQL = with_ctes(star_ctes(), "SELECT * FROM fact")
FACT_RESOLVED_CUSTOMERS_SQL = with_ctes(star_ctes(resolve_customers=True), "SELECT * FROM fact")
