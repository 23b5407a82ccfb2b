"""Runnable jobs of the warehouse, each taking a session and the export folder.

Jobs that write run against a fresh warehouse folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) whose run log starts as the export's
``load_runs``, and return what the job reports or wrote, read back.  ``run_time``
is the logical time of the run, stamped on every row it writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import runlog
from stratum.plans import bronze, checks, gold, silver
from stratum.plans.exports import RetailExport
from stratum.plans.star import cleaned_layer, first_load
from stratum.plans.warehouse import LoadResult, Warehouse, quarantine_report, report
from stratum.operators.quality import run_checks
from stratum.runtime import resolve_run_time, scratch_dir


def new_warehouse(spark: SparkSession, source_dir: str, purpose: str) -> tuple[Warehouse, RetailExport]:
    """A fresh warehouse whose run log starts with the export's earlier runs."""
    export = RetailExport(spark, source_dir)
    wh = Warehouse.create(spark, scratch_dir(spark, purpose), export.load_runs())
    return wh, export


# ------------------------------------------------------------------ raw layer
def bronze_orders_incremental(spark: SparkSession, source_dir: str,
                              run_time: dt.datetime | None = None) -> DataFrame:
    """Append the orders purchased after the last successful mark; return the batch."""
    run_time = resolve_run_time(run_time)
    wh, export = new_warehouse(spark, source_dir, "bronze-orders")
    res = wh.load_raw_orders(export, run_time)
    return wh.raw_orders([res.run_id]).select(*bronze.visible_columns("src_orders"))


def _snapshot_job(export_name: str):
    table = bronze.RAW_TABLES[export_name]

    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        run_time = resolve_run_time(run_time)
        wh, export = new_warehouse(spark, source_dir, table)
        res = wh.replace_table(
            table, lambda: bronze.raw_snapshot(export.read(export_name, keep_position=True), run_time))
        return wh.table(table, res.run_id).select(*bronze.visible_columns(export_name))

    job.__name__ = f"{table}_snapshot"
    job.__doc__ = f"Replace ``{table}`` with a full snapshot of ``{export_name}``; return it."
    return job


bronze_order_items_snapshot = _snapshot_job("src_order_items")
bronze_customers_snapshot = _snapshot_job("src_customers")
bronze_products_snapshot = _snapshot_job("src_products")
bronze_payments_snapshot = _snapshot_job("src_payments")
bronze_sellers_snapshot = _snapshot_job("src_sellers")
bronze_categories_snapshot = _snapshot_job("src_categories")


def bronze_refresh(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Run the whole raw layer; one line per raw table loaded."""
    wh, export = new_warehouse(spark, source_dir, "bronze-refresh")
    return report(spark, wh.bronze_refresh(export, resolve_run_time(run_time)))


def raw_layer_rows(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Load an export into an empty raw layer; return every stored row as text, its columns joined by ``|``."""
    wh = Warehouse.create(spark, scratch_dir(spark, "raw-layer"))
    wh.bronze_refresh(RetailExport(spark, source_dir), resolve_run_time(run_time))

    def as_text(export_name: str, table: str) -> DataFrame:
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in bronze.RAW[export_name].fieldNames()]
        return wh.table(table).select(F.lit(table).alias("table_name"), F.concat_ws("|", *fields).alias("row_text"))

    return reduce(DataFrame.unionAll, [as_text(*names) for names in bronze.RAW_TABLES.items()])


def last_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, the mark of its most recently finished successful run."""
    return runlog.last_watermark(RetailExport(spark, source_dir).load_runs())


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded load with its duration in seconds."""
    return runlog.run_history(RetailExport(spark, source_dir).load_runs())


# -------------------------------------------------------------- cleaned layer
def run_log_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run log after its records were rewritten into one file per month."""
    wh, _ = new_warehouse(spark, source_dir, "run-log")
    wh.log.compact()
    return wh.log.runs().withColumn("period", runlog.run_period())


def _silver_job(table: str):
    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        wh, export = new_warehouse(spark, source_dir, table)
        cleaned = cleaned_layer(export, resolve_run_time(run_time))
        res = wh.replace_table(table, lambda: cleaned[table])
        return wh.table(table, res.run_id).select(*silver.COLUMNS[table])

    job.__name__ = table
    job.__doc__ = f"Replace the cleaned table ``{table}``, log the run, and return the table as stored."
    return job


silver_orders = _silver_job("silver_orders")
silver_order_items = _silver_job("silver_order_items")
silver_customers = _silver_job("silver_customers")
silver_products = _silver_job("silver_products")
silver_payments = _silver_job("silver_payments")
silver_sellers = _silver_job("silver_sellers")


def _first_raw_layer(wh: Warehouse, export: RetailExport, run_time: dt.datetime) -> int:
    """Load a raw layer holding every source row (orders appended with no mark)."""
    run_id, started = wh.log.start("bronze_orders")
    batch = bronze.raw_orders_batch(export.read("src_orders"), None, run_time)
    rows = wh.store.write("bronze_orders", batch, run_id)["rows"]
    wh.log.finish(run_id, "bronze_orders", started, "success", rows, None)
    for name, table in bronze.RAW_TABLES.items():
        if name != "src_orders":
            wh.replace_table(table, lambda n=name: bronze.raw_snapshot(export.read(n, keep_position=True), run_time))
    return run_id


def silver_refresh(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Rebuild the whole cleaned layer from a raw layer holding every source row."""
    run_time = resolve_run_time(run_time)
    wh, export = new_warehouse(spark, source_dir, "silver-refresh")
    orders_run = _first_raw_layer(wh, export, run_time)
    return report(spark, wh.silver_refresh(run_time, [orders_run]))


def silver_checks(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                  raise_on_failure: bool = True) -> DataFrame:
    """The eight cleaned-layer checks; raises naming every failure."""
    cleaned = cleaned_layer(RetailExport(spark, source_dir), resolve_run_time(run_time))
    return run_checks(spark, checks.SILVER_CHECKS, checks.silver_inputs(cleaned), raise_on_failure)


# ------------------------------------------------------------------ star layer
def _dimension_job(table: str):
    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        wh, export = new_warehouse(spark, source_dir, table)
        cleaned = cleaned_layer(export, resolve_run_time(run_time))
        silver_table = {"dim_customers": "silver_customers", "dim_products": "silver_products",
                        "dim_sellers": "silver_sellers"}[table]
        res = wh.replace_table(table, lambda: gold.load_dimension(table, cleaned[silver_table]))
        return wh.table(table, res.run_id)

    job.__name__ = table
    job.__doc__ = f"First load of ``{table}`` with stable surrogate keys, logged and returned as stored."
    return job


dim_customers = _dimension_job("dim_customers")
dim_products = _dimension_job("dim_products")
dim_sellers = _dimension_job("dim_sellers")


def fact_order_items(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """First load of the fact; every cleaned order row joins, so repeated orders fail it."""
    return _stored_fact(spark, source_dir, run_time, "plain")


def fact_order_items_latest(spark: SparkSession, source_dir: str,
                            run_time: dt.datetime | None = None) -> DataFrame:
    """First load of the fact with each order in its latest source row."""
    return _stored_fact(spark, source_dir, run_time, "latest")


def _stored_fact(spark: SparkSession, source_dir: str, run_time: dt.datetime | None, rule: str) -> DataFrame:
    """Write the fact by year, publish it once the gold checks pass, and read it back."""
    star = first_load(spark, source_dir, run_time, rule=rule)
    wh, _ = new_warehouse(spark, source_dir, "fact")
    res = wh.load_fact(star.silver, star.dims, rule)
    fact = wh.read_fact(res.run_id)
    run_checks(spark, checks.GOLD_CHECKS, {"fact": fact, "dim_customers": star.dim_customers,
                                           "dim_products": star.dim_products, "dim_date": star.dim_date}, True)
    wh.publish({res.table_name: res.run_id})
    return wh.table(res.table_name)


def fact_resolved_customers(spark: SparkSession, source_dir: str,
                            run_time: dt.datetime | None = None) -> DataFrame:
    """The latest-row fact keeping orders under a person's other customer ids."""
    return first_load(spark, source_dir, run_time, rule="latest", resolve_customers=True).fact


def gold_refresh(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                 rule: str = "plain") -> DataFrame:
    """Calendar, dimensions and fact into an empty gold layer; one line per gold table."""
    run_time = resolve_run_time(run_time)
    wh, export = new_warehouse(spark, source_dir, "gold-refresh")
    orders_run = _first_raw_layer(wh, export, run_time)
    wh.silver_refresh(run_time, [orders_run])
    results, _ = wh.gold_refresh(run_time, rule)
    return report(spark, results)


def published_star(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> Warehouse:
    """A new warehouse with every source row loaded, each order in its latest row, and the star published."""
    run_time = resolve_run_time(run_time)
    wh, export = new_warehouse(spark, source_dir, "star")
    _first_raw_layer(wh, export, run_time)
    wh.silver_refresh(run_time)
    _, versions = wh.gold_refresh(run_time, "latest")
    wh.gold_checks(versions)
    wh.publish(versions)
    return wh


def gold_checks(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                raise_on_failure: bool = True) -> DataFrame:
    """The seven gold checks on a first load (latest-row fact)."""
    star = first_load(spark, source_dir, run_time, rule="latest")
    tables = {"fact": star.fact, "dim_customers": star.dim_customers, "dim_products": star.dim_products,
              "dim_date": star.dim_date}
    return run_checks(spark, checks.GOLD_CHECKS, tables, raise_on_failure)


def warehouse_refresh(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                      rule: str = "plain") -> DataFrame:
    """The whole daily refresh with gates between layers; one line per table written."""
    wh, export = new_warehouse(spark, source_dir, "warehouse")
    return report(spark, wh.refresh(export, resolve_run_time(run_time), rule))


def first_refresh_with_quarantine(spark: SparkSession, source_dir: str,
                                  run_time: dt.datetime | None = None) -> tuple[Warehouse, list[LoadResult]]:
    """A new warehouse after the first refresh of a dirty export, faulty rows set aside."""
    wh = Warehouse.create(spark, scratch_dir(spark, "quarantine"))
    return wh, wh.refresh(RetailExport(spark, source_dir), resolve_run_time(run_time), "latest", set_aside=True)


def warehouse_refresh_quarantine(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The whole refresh of a dirty export, faulty rows set aside; one line per table with the rows moved."""
    return quarantine_report(spark, first_refresh_with_quarantine(spark, source_dir, run_time)[1])



def dim_date(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The calendar dimension covering every purchase day of the export.

    The range is the standard calendar, widened to the first and last purchase
    day when the export's orders fall outside it.
    """
    from stratum.plans.schemas import CALENDAR_END, CALENDAR_START

    orders = cleaned_layer(RetailExport(spark, source_dir), resolve_run_time(run_time))["silver_orders"]
    span = orders.agg(F.min(F.to_date("order_purchase_timestamp")), F.max(F.to_date("order_purchase_timestamp"))).first()
    start = min(CALENDAR_START, span[0]) if span[0] else CALENDAR_START
    end = max(CALENDAR_END, span[1]) if span[1] else CALENDAR_END
    return gold.build_dim_date(spark, start, end)


# ------------------------------------------------------------ custom checks
def custom_quality_gate(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                        user_checks: list | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Evaluate user-supplied scalar checks over warehouse tables; fail naming every failure.

    ``user_checks`` holds :class:`~stratum.operators.quality.Check` objects whose
    measure is SQL aggregate text or a Column over one of the tables below, with
    ``eq`` or ``gt`` thresholds.  Without it, a data team's standing checks on the
    star schema are used.
    """
    from stratum.operators.quality import Check

    star = first_load(spark, source_dir, run_time, rule="latest")
    tables = {"fact_order_items": star.fact, "dim_customers": star.dim_customers,
              "dim_products": star.dim_products, "dim_sellers": star.dim_sellers, "dim_date": star.dim_date}
    checks = user_checks or [
        Check("fact_has_rows", "custom", "fact_order_items", "count(*)", "gt", 0),
        Check("fact_no_negative_price", "custom", "fact_order_items", "count_if(price < 0)", "eq", 0),
        Check("fact_keys_unique", "custom", "fact_order_items",
              "count(*) - count(DISTINCT order_item_key)", "eq", 0),
        Check("fact_years_in_calendar", "custom", "fact_order_items",
              "count_if(order_year NOT BETWEEN 2000 AND 2030)", "eq", 0),
        Check("products_have_rows", "custom", "dim_products", "count(*)", "gt", 0),
        Check("calendar_days", "custom", "dim_date", "count(*)", "eq", 11323),
    ]
    return run_checks(spark, checks, tables, raise_on_failure)


# ------------------------------------------------------------ look-ups
LOOKUPS = ["order_date_key", "customer_key", "product_key", "seller_key", "order_status", "order_date_key,product_key"]


def find_in_fact(fact: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fact rows found by each of :data:`LOOKUPS`, which names its columns; null equals null.

    The stored fact is laid out so that a look-up by day, product, customer or
    seller reads only the row groups whose range holds the value.
    """
    found = []
    for lookup in LOOKUPS:
        hit = reduce(and_, [F.col(c).isNull() if values[c] is None else F.col(c) == F.lit(values[c]) for c in lookup.split(",")])
        found.append(fact.where(hit).select(F.lit(lookup).alias("lookup"), "*"))
    return reduce(DataFrame.unionAll, found)


def fact_lookups(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                 values: Mapping[str, object] | None = None) -> DataFrame:
    """Look-ups in the fact of a first refresh, by default for the values of its newest row."""
    fact = first_refresh_with_quarantine(spark, source_dir, run_time)[0].table("fact_order_items")
    if values is None:
        newest = fact.agg(F.max_by(F.struct(*gold.CLUSTER_KEYS, "order_status"), "order_item_key")).first()[0]
        values = newest.asDict() if newest else dict.fromkeys([*gold.CLUSTER_KEYS, "order_status"])
    return find_in_fact(fact, values)
