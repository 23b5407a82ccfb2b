"""A first load of the warehouse computed as one set of lazy plans, without writes.

Reports and diagnostics read the star schema; this module builds it straight from an
export for a first load (every source row, an empty target), which is what a new
environment or a backfill runs.  Only the surrogate-key steps materialise data (to
the shared checkpoint folder).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratum.plans import bronze, gold, quarantine, silver
from stratum.plans.exports import RetailExport
from stratum.runtime import ensure_checkpoint_dir, resolve_run_time


class LazyTables(Mapping):
    """Named DataFrames built on first access (plans are only built when used)."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def raw_layer(export: RetailExport, run_time: dt.datetime) -> LazyTables:
    """Raw tables of a first load: every source row, missing tokens null, stamped."""
    builders = {"bronze_orders": lambda: bronze.raw_orders_batch(export.read("src_orders"), None, run_time)}
    for name, table in bronze.RAW_TABLES.items():
        if name != "src_orders":
            builders[table] = lambda n=name: bronze.raw_snapshot(export.read(n), run_time)
    return LazyTables(builders)


def cleaned_layer(export: RetailExport, run_time: dt.datetime, raw: Mapping | None = None) -> LazyTables:
    """The six cleaned tables of a first load (``_source_pos`` kept where present)."""
    raw = raw if raw is not None else raw_layer(export, run_time)
    return LazyTables({
        "silver_orders": lambda: silver.clean_orders(raw["bronze_orders"], run_time),
        "silver_order_items": lambda: silver.clean_order_items(raw["bronze_order_items"], run_time),
        "silver_customers": lambda: silver.clean_customers(raw["bronze_customers"], run_time),
        "silver_products": lambda: silver.clean_products(raw["bronze_products"],
                                                         raw["bronze_category_translation"], run_time),
        "silver_payments": lambda: silver.clean_payments(raw["bronze_payments"], run_time),
        "silver_sellers": lambda: silver.clean_sellers(raw["bronze_sellers"], run_time),
    })


def dimensions_of_single_customers(spark: SparkSession, export: RetailExport, run_time: dt.datetime) -> gold.Dimensions:
    """The dimensions of a first load, without customer ids that several persons share."""
    cleaned = dict(cleaned_layer(export, run_time))
    ensure_checkpoint_dir(spark)
    customers = cleaned["silver_customers"].checkpoint()  # read for the repeated ids and for the dimension
    cleaned["silver_customers"] = quarantine.without_faults(customers, quarantine.repeated_customers(customers))
    return gold.dims_from_silver(spark, cleaned)


@dataclass
class Star:
    """Cleaned tables, dimensions and fact of one load."""

    silver: Mapping[str, DataFrame]
    dims: gold.Dimensions
    build_fact: Callable[[], DataFrame]
    raw: Mapping[str, DataFrame]
    _fact: DataFrame | None = None

    @property
    def fact(self) -> DataFrame:
        """The fact, built (checked and numbered) on first use."""
        if self._fact is None:
            self._fact = self.build_fact()
        return self._fact

    @property
    def dim_date(self) -> DataFrame:
        return self.dims.dim_date

    @property
    def dim_customers(self) -> DataFrame:
        return self.dims.dim_customers

    @property
    def dim_products(self) -> DataFrame:
        return self.dims.dim_products

    @property
    def dim_sellers(self) -> DataFrame:
        return self.dims.dim_sellers


def first_load(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
               rule: str = "latest", resolve_customers: bool = False) -> Star:
    """Build the star schema of a first load from the export in ``source_dir``.

    ``rule`` is ``'plain'`` (every cleaned order row joins) or ``'latest'`` (each
    order in its latest source row, repeated lines once).  With
    ``resolve_customers`` orders under a person's other customer ids are kept.
    """
    ensure_checkpoint_dir(spark)
    run_time = resolve_run_time(run_time)
    export = RetailExport(spark, source_dir)
    raw = raw_layer(export, run_time)
    sv = cleaned_layer(export, run_time, raw)
    dims = gold.dims_from_silver(spark, sv)
    person_map = None
    if resolve_customers:
        from stratum.plans.silver import customer_rows

        person_map = gold.customer_person_map(customer_rows(raw["bronze_customers"]))

    def build_fact() -> DataFrame:
        candidates = gold.fact_candidates(sv["silver_order_items"], sv["silver_orders"], sv["silver_payments"],
                                          dims, rule, person_map)
        return gold.load_fact(candidates, None, rule)

    return Star(sv, dims, build_fact, raw)
