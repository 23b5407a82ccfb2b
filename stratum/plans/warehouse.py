"""The warehouse refresh: raw, cleaned and star layers written as versioned Parquet,
every load recorded in the run log, with quality gates between the layers.

Layout under the warehouse root::

    <table>/run_id=<id>/...      one folder per load (append tables: one per batch)
    silver_rejects/run_id=<id>/  raw rows the cleaning rules dropped, with the rule
    <cleaned table>_quarantine/  cleaned rows set aside by a refresh, with the reason
    _runs/                       the run log (append-only records)
    _published/                  gold versions that passed the gold checks
    _fact_parts/run-<id>/        year partitions making up fact version <id>
    fact_findings/run_id=<id>/   what the yearly checks found in fact version <id>

A load logs ``success`` only after its folder is completely written, so readers of
a table take the newest version whose run this warehouse logged as successful (runs
seeded from an earlier system's history have no folders and are skipped); gold
readers take the newest *published* version, so a failed gate leaves the previous
gold tables readable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.incremental import incremental_load
from stratum.operators.merge import CHANGE, insert_if_absent
from stratum.operators.quality import run_checks
from stratum.operators.runlog import RunLog
from stratum.operators.storage import TableStore
from stratum.plans import bronze, checks, gold, quarantine, silver, year_checks
from stratum.plans.exports import RetailExport
from stratum.plans.schemas import GOLD_TABLES, RAW_TABLES, SILVER_TABLES
from stratum.runtime import join_path, run_concurrently, scratch_dir
from stratum.sources.files import SOURCE_POS, path_exists

FACT = "fact_order_items"
FINDINGS = "fact_findings"

# Cleaned tables that the fact joins on the order id.
ORDER_TABLES = ("silver_orders", "silver_order_items", "silver_payments")

# Raw rows dropped by cleaning, written beside the cleaned tables on every refresh.
REJECTS_TABLE = "silver_rejects"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


@dataclass
class LoadResult:
    table_name: str
    status: str
    rows_loaded: int
    run_id: int
    rows_quarantined: int = 0


class Warehouse:
    """A retail order warehouse stored under ``root``.

    With ``order_buckets`` the cleaned orders, lines and payments are stored in so many
    buckets of their order id, and the fact joins them without a shuffle.  Choose it so
    that a bucket of lines holds a few hundred megabytes.  All rows of an order then pass
    through one task, so leave it unset where one order may hold a large share of them.
    """

    def __init__(self, spark: SparkSession, root: str, order_buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.order_buckets = order_buckets
        self.store = TableStore(spark, self.root)
        self.log = RunLog(spark, join_path(self.root, "_runs"))

    # ----------------------------------------------------------------- set-up
    @classmethod
    def create(cls, spark: SparkSession, root: str, earlier_runs: DataFrame | None = None,
               order_buckets: int | None = None) -> "Warehouse":
        """Create an empty warehouse; ``earlier_runs`` seeds the run log (e.g. the
        history of loads done before, which carries the orders' high-water mark)."""
        wh = cls(spark, root, order_buckets)
        RunLog.create(spark, wh.log.path, earlier_runs)
        schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("run_id", T.LongType())])
        spark.createDataFrame([], schema).coalesce(1).write.parquet(join_path(wh.root, "_published", "none"))
        return wh

    # ---------------------------------------------------------------- readers
    def _visible_ids(self, table: str, published: bool = False) -> list[int]:
        ids = set(self.log.own_successful_run_ids(table))
        if published:
            ids &= {int(r[0]) for r in self.spark.read.option("recursiveFileLookup", "true")
                    .parquet(join_path(self.root, "_published"))
                    .where(F.col("table_name") == table).select("run_id").collect()}
        return sorted(ids)

    def current_run(self, table: str) -> int | None:
        ids = self._visible_ids(table, published=table in GOLD_TABLES)
        return ids[-1] if ids else None

    def table(self, table: str, run_id: int | None = None) -> DataFrame:
        """The newest readable version of ``table`` (or a given version)."""
        if table == "bronze_orders" and run_id is None:
            return self.raw_orders()
        rid = run_id if run_id is not None else self.current_run(table)
        if rid is None:
            raise LookupError(f"no readable version of {table}")
        return self._read(table, rid)

    def _read(self, table: str, run_id: int) -> DataFrame:
        if table == FACT:
            return self.read_fact(run_id)
        return self.store.read(table, run_id).drop("run_id")

    # ---------------------------------------------------- the fact's partitions
    def _parts_dir(self, run_id: int) -> str:
        return join_path(self.root, "_fact_parts", f"run-{run_id:012d}")

    def fact_parts(self, run_id: int) -> tuple[dict[int, int], int]:
        """Year partitions of fact version ``run_id`` (year -> run that wrote it) and its largest key."""
        rows = self.spark.read.parquet(self._parts_dir(run_id)).collect()
        return {int(r["order_year"]): int(r["run_id"]) for r in rows}, max((int(r["max_key"]) for r in rows), default=0)

    def read_fact(self, run_id: int) -> DataFrame:
        """A fact version: each year partition read from the load that last rewrote it."""
        parts, _ = self.fact_parts(run_id)
        if not parts:
            return self.spark.createDataFrame([], gold.FACT_SCHEMA)
        base = self.store.table_dir(FACT)
        paths = [join_path(base, f"run_id={r}", f"order_year={y}") for y, r in sorted(parts.items())]
        df = self.spark.read.option("basePath", base).parquet(*paths)
        return df.select(*gold.FACT_SCHEMA.fieldNames())

    def fact_increment(self, run_id: int | None = None) -> DataFrame:
        """The fact rows that one load (the newest published one) inserted or updated.

        Every load stores with each row what it did to it, so a later reader can
        follow the fact load by load; row groups without changes are skipped.
        """
        rid = self.current_run(FACT) if run_id is None else run_id
        if rid is None:
            raise LookupError(f"no readable version of {FACT}")
        schema = T.StructType([*gold.FACT_CHANGES, *gold.FACT_SCHEMA])
        rows = self.spark.read.schema(schema).parquet(self.store.version_dir(FACT, rid))
        return rows.where(F.col(CHANGE).isNotNull()).select(*schema.fieldNames())

    def load_fact(self, silver_tables: dict, dims: gold.Dimensions, rule: str) -> LoadResult:
        """Upsert the fact, rewriting only the year partitions in which a row is new or changes.

        Untouched years stay where an earlier load wrote them; the new version's
        partition list (written before the run is logged successful) points at
        them, so a daily load costs the size of its years, not of the whole fact.
        """
        prev = self.current_run(FACT)

        def load(run_id: int) -> dict:
            cands = gold.fact_candidates(silver_tables["silver_order_items"], silver_tables["silver_orders"],
                                         silver_tables["silver_payments"], dims, rule)
            submitted = Observation(f"fact_candidates_{run_id}")
            cands = cands.observe(submitted, F.count(F.lit(1)).alias("rows"))
            if prev is None:
                parts, max_key, new = {}, 0, gold.load_fact(cands, None, rule, track_changes=True)
            else:
                parts, max_key = self.fact_parts(prev)
                current = self.read_fact(prev)
                cands = cands.checkpoint()
                gold.check_fact_candidates(cands, gold.build_dim_date(self.spark), rule)
                changed = gold.changed_candidates(cands, current).checkpoint()
                years = [r[0] for r in changed.select("stored_year").distinct().collect()]
                new = gold.load_fact(changed.drop("stored_year"), current.where(F.col("order_year").isin(years)), rule,
                                     start_after=max_key, track_changes=True)
            metrics = self.store.write(FACT, gold.clustered_fact(new, dims.largest_keys()), run_id, ("order_year",), observe={
                "years": F.array_sort(F.collect_set("order_year")), "max_key": F.max("order_item_key")})
            parts.update({int(y): run_id for y in metrics["years"] or []})
            top = max(max_key, int(metrics["max_key"] or 0))
            listing = F.inline(F.array(*[
                F.struct(F.lit(y).alias("order_year"), F.lit(r).cast("long").alias("run_id"),
                         F.lit(top).cast("long").alias("max_key")) for y, r in sorted(parts.items())]
                or [F.struct(F.lit(None).cast("int").alias("order_year"), F.lit(None).cast("long").alias("run_id"),
                             F.lit(top).cast("long").alias("max_key"))]))
            self.spark.range(1).select(listing).where(F.col("order_year").isNotNull() | F.lit(not parts)) \
                .coalesce(1).write.parquet(self._parts_dir(run_id))
            counted = submitted.get.get("rows")
            return {"rows": int(counted if counted is not None else metrics["rows"])}

        out = self.log.audited(FACT, load)
        return LoadResult(FACT, "success", int(out["rows"]), out["run_id"])

    def check_fact_years(self, run_id: int, dims: gold.Dimensions, raise_on_failure: bool = True) -> DataFrame:
        """Check a new fact version before it is published; report each check by year.

        Only the years that its load rewrote are checked anew if the published
        version's findings are stored.
        """
        fact, before = self.read_fact(run_id), self.current_run(FACT)
        if before is None or not path_exists(self.spark, self.store.version_dir(FINDINGS, before)):
            findings = year_checks.check_all_years(fact, dims.dim_customers, dims.dim_products)
        else:
            years = [y for y, writer in self.fact_parts(run_id)[0].items() if writer == run_id]
            findings = year_checks.recheck_years(fact, dims.dim_customers, dims.dim_products, years,
                                                 self.read_fact(before), self.store.read(FINDINGS, before))
        self.store.write(FINDINGS, findings, run_id)
        report = year_checks.year_report(self.store.read(FINDINGS, run_id))
        if raise_on_failure:
            year_checks.reject_faults(report)
        return report

    def raw_orders(self, run_ids: list[int] | None = None) -> DataFrame:
        """Appended raw orders: every batch of a successful run, or the given batches."""
        ids = self._visible_ids("bronze_orders") if run_ids is None else run_ids
        return self.store.read_batches("bronze_orders", ids, bronze.raw_table_schema("src_orders"))

    def publish(self, tables: dict[str, int]) -> None:
        """Make the given gold versions the ones readers see."""
        rows = F.inline(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(int(r)).cast("long").alias("run_id"))
                                  for t, r in tables.items()]))
        first = min(int(r) for r in tables.values())
        self.spark.range(1).select(rows).coalesce(1).write.parquet(
            join_path(self.root, "_published", f"runs-from-{first:012d}"))

    # ------------------------------------------------------------------ loads
    def replace_table(self, table: str, build, partition_by=(), submitted: DataFrame | None = None) -> LoadResult:
        """Write a new version; the run counts the rows of ``submitted``, or all written."""
        buckets = ("order_id", self.order_buckets) if self.order_buckets and table in ORDER_TABLES else None

        def load(run_id: int) -> dict:
            written = self.store.write(table, build(), run_id, partition_by, buckets=buckets)["rows"]
            return {"rows": written if submitted is None else submitted.count()}

        out = self.log.audited(table, load)
        return LoadResult(table, "success", int(out["rows"]), out["run_id"])

    def load_raw_orders(self, export: RetailExport, run_time: dt.datetime) -> LoadResult:
        source = bronze.null_missing_text(export.read("src_orders"))
        out = incremental_load(self.store, self.log, "bronze_orders", source,
                               bronze.purchase_time(source), run_time, bronze.INGESTED_AT)
        return LoadResult("bronze_orders", "success", int(out["rows"]), out["run_id"])

    def bronze_refresh(self, export: RetailExport, run_time: dt.datetime) -> list[LoadResult]:
        """The incremental orders append and the six snapshots."""
        results = [self.load_raw_orders(export, run_time)]
        snapshots = [
            (lambda n=name, t=table: self.replace_table(
                t, lambda: bronze.raw_snapshot(export.read(n, keep_position=True), run_time)))
            for name, table in RAW_TABLES.items() if name != "src_orders"
        ]
        return results + run_concurrently(snapshots)

    def _raw_orders_in_arrival_order(self, run_ids: list[int] | None) -> DataFrame:
        """Appended raw orders whose source position starts with their batch, so that later batches follow."""
        raw = self.raw_orders(run_ids)
        if "run_id" not in raw.columns:  # nothing appended yet
            return raw
        file = F.concat_ws(" ", F.format_string("%012d", F.col("run_id").cast("long")), F.col(f"{SOURCE_POS}.file"))
        return raw.withColumn(SOURCE_POS, F.col(SOURCE_POS).withField("file", file)).drop("run_id")

    def silver_refresh(self, run_time: dt.datetime, orders_runs: list[int] | None = None,
                       set_aside: bool = False) -> list[LoadResult]:
        """Rebuild the six cleaned tables from the raw layer.

        All appended orders are cleaned, or only those of the batches
        ``orders_runs``.  With ``set_aside``, rows that would fail a later check or
        load go to ``<table>_quarantine`` with the reason instead.
        """
        raw = self.table
        builders = {
            "silver_orders": lambda: silver.clean_orders(self._raw_orders_in_arrival_order(orders_runs), run_time),
            "silver_order_items": lambda: silver.clean_order_items(raw("bronze_order_items"), run_time),
            "silver_customers": lambda: silver.clean_customers(raw("bronze_customers"), run_time),
            "silver_products": lambda: silver.clean_products(
                raw("bronze_products"), raw("bronze_category_translation"), run_time),
            "silver_payments": lambda: silver.clean_payments(raw("bronze_payments"), run_time),
            "silver_sellers": lambda: silver.clean_sellers(raw("bronze_sellers"), run_time),
        }
        if set_aside:  # these two need a shuffle, and the faults, the table and its quarantine all read them
            folder = scratch_dir(self.spark, "cleaned")
            for t in ("silver_customers", "silver_payments"):
                builders[t]().write.option("compression", "zstd").parquet(join_path(folder, t))
                builders[t] = lambda t=t: self.spark.read.parquet(join_path(folder, t))
        faults = quarantine.find_faults(builders) if set_aside else {}
        tasks = [lambda t=t: self.replace_table(t, lambda: quarantine.without_faults(builders[t](), faults.get(t)))
                 for t in SILVER_TABLES]
        tasks.append(lambda: self.replace_table(REJECTS_TABLE, lambda: self._rejects(orders_runs)))
        tasks += [lambda t=t: self.replace_table(f"{t}_quarantine", lambda: quarantine.faulty_rows(builders[t](), faults[t]))
                  for t in faults]
        results = run_concurrently(tasks)
        moved = {r.table_name: r.rows_loaded for r in results[len(SILVER_TABLES) + 1:]}
        return [replace(r, rows_quarantined=moved.get(f"{r.table_name}_quarantine", 0))
                for r in results[:len(SILVER_TABLES)]]

    def _rejects(self, orders_runs: list[int] | None) -> DataFrame:
        """Raw rows the cleaning rules drop, with the rule, for the rows this refresh cleaned."""
        from stratum.plans.diagnostics import cleaning_rejects

        raw = {t: self.table(t) for t in RAW_TABLES.values() if t != "bronze_orders"}
        raw["bronze_orders"] = self.raw_orders(orders_runs).drop("run_id")
        return cleaning_rejects(raw)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in SILVER_TABLES}

    def silver_checks(self, raise_on_failure: bool = True) -> DataFrame:
        return run_checks(self.spark, checks.SILVER_CHECKS, checks.silver_inputs(self.silver_tables()),
                          raise_on_failure)

    def gold_refresh(self, run_time: dt.datetime, rule: str = "plain") -> tuple[list[LoadResult], dict]:
        """Calendar, dimensions (upserted into their current versions), then the fact.

        Returns the load results and the new (not yet published) versions.
        """
        sv = self.silver_tables()
        results, versions = [], {}

        def current(t):
            rid = self.current_run(t)
            return self._read(t, rid) if rid is not None else None

        def remember(res: LoadResult):
            results.append(res)
            versions[res.table_name] = res.run_id

        calendar = gold.build_dim_date(self.spark)
        prev_calendar = current("dim_date")
        steps = [lambda: self.replace_table("dim_date", lambda: calendar if prev_calendar is None
                                       else insert_if_absent(prev_calendar, calendar, ["date_key"]))]
        dims = (("dim_customers", "silver_customers"), ("dim_products", "silver_products"),
                ("dim_sellers", "silver_sellers"))
        steps += [lambda t=t, s=silver_t: self.replace_table(t, lambda: gold.load_dimension(t, sv[s], current(t)), submitted=sv[s])
                  for t, silver_t in dims]
        for res in run_concurrently(steps):
            remember(res)
        new_dims = {t: self.store.read(t, versions[t]).drop("run_id") for t, _ in dims}
        dims = gold.Dimensions(
            self.store.read("dim_date", versions["dim_date"]).drop("run_id"),
            new_dims["dim_customers"], new_dims["dim_products"], new_dims["dim_sellers"],
            {t: df.count() for t, df in new_dims.items()},
        )
        remember(self.load_fact(sv, dims, rule))
        return results, versions

    def gold_tables(self, versions: dict | None = None) -> dict[str, DataFrame]:
        if versions:
            return {t: self._read(t, r) for t, r in versions.items()}
        return {t: self.table(t) for t in GOLD_TABLES}

    def gold_checks(self, versions: dict | None = None, raise_on_failure: bool = True) -> DataFrame:
        return run_checks(self.spark, checks.GOLD_CHECKS, checks.gold_inputs(self.gold_tables(versions)),
                          raise_on_failure)

    # ------------------------------------------------------------- the refresh
    def refresh(self, export: RetailExport, run_time: dt.datetime, rule: str = "plain",
                set_aside: bool = False) -> list[LoadResult]:
        """Raw, cleaned, cleaned checks, dimensions, fact, gold checks, publish.

        Every order appended so far is cleaned again, so that a payment that
        changes later still reaches the fact.  With ``set_aside``, rows that would
        fail a check or load are quarantined and the refresh goes on without them.

        A failed load or check stops the refresh with an error; each gate is
        recorded in the run log (``silver_checks`` / ``gold_checks``, failed with
        the names of the failing checks), and gold versions are published only
        after the gold checks pass.
        """
        results = self.bronze_refresh(export, run_time)
        results += self.silver_refresh(run_time, set_aside=set_aside)
        self.log.audited("silver_checks", lambda _: {"rows": self.silver_checks().count()})
        gold_results, versions = self.gold_refresh(run_time, rule)
        results += gold_results
        self.log.audited("gold_checks", lambda _: {"rows": self.gold_checks(versions).count()})
        self.publish(versions)
        return results


def report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per table loaded: name, status and rows submitted."""
    return spark.createDataFrame([(r.table_name, r.status, r.rows_loaded) for r in results], REPORT_SCHEMA)


def quarantine_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """As :func:`report`, with the rows moved out of each table."""
    schema = T.StructType([*REPORT_SCHEMA, T.StructField("rows_quarantined", T.LongType())])
    return spark.createDataFrame([(r.table_name, r.status, r.rows_loaded, r.rows_quarantined) for r in results], schema)
