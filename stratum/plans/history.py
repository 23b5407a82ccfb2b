"""What happened to orders and persons over time, and what a new export holds.

Hours spent in each fulfilment stage, the places a person has received deliveries
at, and a profile of every column of an export before it is loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.parse import coerce_timestamp, is_number_text
from stratum.functions.text import strip_space
from stratum.operators.dedup import dedup_keep_first, dedup_keep_last
from stratum.plans.bronze import null_missing_text
from stratum.plans.exports import RetailExport
from stratum.plans.schemas import ORDER_TIME_COLUMNS, RAW
from stratum.plans.silver import SOURCE_POS, customer_rows, latest_order_rows
from stratum.plans.sqltext import cleaned_ctes, with_ctes
from stratum.plans.star import cleaned_layer, raw_layer
from stratum.runtime import resolve_run_time

# Each stage runs from one order time to the next.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "dispatch": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}

TIME_COLUMNS = (*ORDER_TIME_COLUMNS, "shipping_limit_date")
NUMBER_COLUMNS = ("price", "freight_value", "payment_value", "product_weight_g", "product_length_cm",
                  "product_height_cm", "product_width_cm")


def fulfilment_stage_times(orders: DataFrame) -> DataFrame:
    """Median and 90th percentile hours of each stage by purchase month.

    Stages that end before they start are only counted as ``reversed``.  Equal
    durations are counted first, so a percentile holds distinct durations, not orders.
    """
    rows = latest_order_rows(orders).where("order_purchase_timestamp is not null")
    stages = F.array(*[F.struct(F.lit(name).alias("stage"),
                                F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).alias("micros"))
                       for name, (start, end) in STAGES.items()])
    month = F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7)
    spent = rows.select(month.alias("purchase_month"), F.inline(stages)).where("micros is not null")
    counted = spent.groupBy("purchase_month", "stage", "micros").agg(F.count("*").alias("n"))
    forward = F.when(F.col("micros") >= 0, F.col("micros"))
    hours = F.percentile(forward, F.array(F.lit(0.5), F.lit(0.9)), F.col("n"))
    out = counted.groupBy("purchase_month", "stage").agg(
        F.coalesce(F.sum(F.when(F.col("micros") >= 0, F.col("n"))), F.lit(0)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("micros") < 0, F.col("n"))), F.lit(0)).alias("reversed"),
        hours.alias("_p"))
    return out.select("purchase_month", "stage", "orders", "reversed",
                      (F.col("_p")[0] / 3.6e9).alias("median_hours"), (F.col("_p")[1] / 3.6e9).alias("p90_hours"))


def customer_place_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's stays: runs of orders, by purchase time, to one city and state.

    ``customers`` are cleaned rows before one row per person is kept.  A customer id
    of several persons belongs to the smallest one.  Returning to an earlier place
    opens a new stay; the last stay has no end.
    """
    placed = dedup_keep_last(customers, ["customer_id", "customer_unique_id"], [SOURCE_POS])
    placed = dedup_keep_first(placed, ["customer_id"], ["customer_unique_id"])
    rows = latest_order_rows(orders).where("order_purchase_timestamp is not null")
    rows = rows.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("_t")).join(
        placed.select("customer_id", "customer_unique_id", "city", "state"), "customer_id")
    person = Window.partitionBy("customer_unique_id").orderBy("_t", "order_id")
    place = F.struct("city", "state")
    moved = F.coalesce(~place.eqNullSafe(F.lag(place).over(person)), F.lit(True))
    rows = rows.withColumn("_moved", moved.cast("int")).withColumn("stay_no", F.sum("_moved").over(person).cast("int"))
    stays = rows.groupBy("customer_unique_id", "stay_no").agg(
        F.min("city").alias("city"), F.min("state").alias("state"), F.min("_t").alias("valid_from"),
        F.count("*").alias("orders"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("stay_no"))
    return stays.withColumn("valid_to", following).select(
        "customer_unique_id", "stay_no", "city", "state", "valid_from", "valid_to", "orders")


def source_column_profile(export: RetailExport) -> DataFrame:
    """One row per export column: missing, distinct, padded, longest and unreadable values.

    Equal values of a column are counted first; the checks then run once per
    distinct value.  Columns of an empty table have a row too.
    """
    parts = []
    for table, schema in RAW.items():
        df = null_missing_text(export.read(table, keep_position=False))
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                           for c in schema.fieldNames()])
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(values)))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    value, column = F.col("value"), F.col("column_name")
    unreadable = F.when(column.isin(*TIME_COLUMNS), coerce_timestamp(value).isNull()).when(
        column.isin(*NUMBER_COLUMNS), ~is_number_text(value))

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    profile = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        rows_where(value.isNull()).alias("missing"),
        F.count("value").alias("distinct_values"),
        rows_where(strip_space(value) != value).alias("padded"),
        F.max(F.length(value)).alias("longest"),
        rows_where(value.isNotNull() & unreadable).alias("unreadable"))
    listed = [(table, c) for table, schema in RAW.items() for c in schema.fieldNames()]
    columns = export.spark.createDataFrame(listed, "table_name string, column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "missing", "distinct_values", "padded")]
    read = F.when(column.isin(*TIME_COLUMNS, *NUMBER_COLUMNS), F.coalesce("unreadable", F.lit(0)))
    return columns.join(profile, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *counts, "longest", read.cast("long").alias("unreadable"))


# ----------------------------------------------------------------------- jobs
def fulfilment_stage_times_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Where orders lose time: approval, dispatch and transit hours by purchase month."""
    cleaned = cleaned_layer(RetailExport(spark, source_dir), resolve_run_time(run_time))
    return fulfilment_stage_times(cleaned["silver_orders"])


def customer_place_history_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The places each person has received deliveries at, in order."""
    export, run_time = RetailExport(spark, source_dir), resolve_run_time(run_time)
    raw = raw_layer(export, run_time)
    cleaned = cleaned_layer(export, run_time, raw)
    return customer_place_history(cleaned["silver_orders"], customer_rows(raw["bronze_customers"]))


def source_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of an export."""
    return source_column_profile(RetailExport(spark, source_dir))


# Reference statements (DuckDB dialect, over the raw exports).
def _stage_sql(name: str, start: str, end: str) -> str:
    return (f"SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, '{name}' AS stage, "
            f"date_diff('microsecond', {start}, {end}) / 3.6e9 AS h FROM latest_orders "
            f"WHERE order_purchase_timestamp IS NOT NULL AND {start} IS NOT NULL AND {end} IS NOT NULL")


FULFILMENT_STAGE_TIMES_SQL = with_ctes(cleaned_ctes(), f"""
SELECT purchase_month, stage, count(*) FILTER (h >= 0) AS orders, count(*) FILTER (h < 0) AS reversed,
  quantile_cont(h, 0.5) FILTER (h >= 0) AS median_hours, quantile_cont(h, 0.9) FILTER (h >= 0) AS p90_hours
FROM ({" UNION ALL ".join(_stage_sql(n, *ends) for n, ends in STAGES.items())}) GROUP BY ALL""")

CUSTOMER_PLACE_HISTORY_SQL = with_ctes(cleaned_ctes() + """,
placed AS (
  SELECT * FROM customer_rows WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id, pos DESC) = 1),
visits AS (
  SELECT customer_unique_id, city, state, order_purchase_timestamp AS t, order_id,
    row_number() OVER person AS n, lag(city) OVER person AS city0, lag(state) OVER person AS state0
  FROM latest_orders JOIN placed USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
  WINDOW person AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)),
numbered AS (
  SELECT *, sum(CASE WHEN n = 1 OR city IS DISTINCT FROM city0 OR state IS DISTINCT FROM state0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY customer_unique_id ORDER BY n) AS stay FROM visits)""", """
SELECT customer_unique_id, CAST(stay AS INTEGER) AS stay_no, city, state, min(t) AS valid_from,
  lead(min(t)) OVER (PARTITION BY customer_unique_id ORDER BY stay) AS valid_to, count(*) AS orders
FROM numbered GROUP BY customer_unique_id, stay, city, state""")
