"""Checks of the fact whose results are kept per order year, so that a load re-checks only the years it rewrote.

The findings hold, per year, the rows without a customer or product, and every line
that the fact holds more than once with the years it lies in.  A line can be
repeated across years; a rewritten year is therefore compared with the others too,
but only by the lines that are new to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.joins import sized_broadcast
from stratum.operators.quality import QualityGateError
from stratum.runtime import ensure_checkpoint_dir

CUSTOMER_FK, PRODUCT_FK, UNIQUE_LINE = "gold_fact_customer_fk", "gold_fact_product_fk", "gold_fact_unique_line"
CHECKS = [CUSTOMER_FK, PRODUCT_FK, UNIQUE_LINE]
LINE = ["order_id", "order_item_id"]


def check_all_years(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The findings of every year of ``fact``: ``check, order_year, order_id, order_item_id, rows``.

    A row without line tells how many rows of the year have no dimension row; one
    with a line that the line is repeated, and how often it stands in that year.
    """
    return _orphans(fact, customers, products).unionByName(_repeated(_single_lines(fact)))


def recheck_years(fact: DataFrame, customers: DataFrame, products: DataFrame, years: Sequence[int],
                  before: DataFrame, findings: DataFrame) -> DataFrame:
    """As :func:`check_all_years`, for a load that rewrote only ``years``.

    ``before`` is the fact before that load and ``findings`` are its findings.  The
    other years must be as they were, and no dimension row may have been deleted.
    Of these years only the line columns are read, to look up lines that are new to
    the rewritten ones.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    rewritten = F.col("order_year").isin(list(years))
    fresh, kept = fact.where(rewritten), findings.where(~rewritten)
    new_lines = fresh.select(*LINE).distinct().join(before.where(rewritten).select(*LINE), LINE, "left_anti").checkpoint()
    elsewhere = fact.where(~rewritten).select("order_year", *LINE).join(sized_broadcast(new_lines), LINE, "left_semi")
    known = kept.where((F.col("check") == UNIQUE_LINE) & (F.col("rows") > 0)).select("order_year", *LINE, "rows")
    # a line found both ways has the same count in both
    counts = _single_lines(fresh).unionByName(_line_counts(elsewhere).unionByName(known).distinct())
    unchanged = kept.where((F.col("check") != UNIQUE_LINE) | (F.col("rows") == 0))
    return _orphans(fresh, customers, products).unionByName(unchanged).unionByName(_repeated(counts))


def year_report(findings: DataFrame) -> DataFrame:
    """One row per check and year, and one per check for the whole fact, whose year is null."""
    lines = F.count_distinct(F.when(F.col("rows") > 0, F.struct(*LINE)))
    observed = F.when(F.col("check") == UNIQUE_LINE, lines).otherwise(F.sum("rows")).alias("observed")
    no_rows = findings.sparkSession.createDataFrame([(c, 0) for c in CHECKS], "check string, rows bigint")
    whole = findings.unionByName(no_rows, allowMissingColumns=True).groupBy("check").agg(observed)
    every = findings.groupBy("check", "order_year").agg(observed).unionByName(whole, allowMissingColumns=True)
    return every.withColumn("passed", F.col("observed") == 0)


def reject_faults(report: DataFrame) -> None:
    """Raise one error that names every failed check and year."""
    failed = report.where("NOT passed").orderBy("check", F.col("order_year").asc_nulls_last()).collect()  # checks x years
    if failed:
        raise QualityGateError("gold", [(f"{r.check} in {r.order_year or 'all years'}", r.observed, "eq", 0) for r in failed])


def _single_lines(rows: DataFrame) -> DataFrame:
    return rows.select("order_year", *LINE, F.lit(1).cast("long").alias("rows"))


def _line_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_year", *LINE).agg(F.count(F.lit(1)).alias("rows"))


def _repeated(counts: DataFrame) -> DataFrame:
    """Lines with more than one row over all years, one row per year that holds them.

    Few lines are repeated, so they are found first and only their rows counted by year.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    again = counts.groupBy(*LINE).agg(F.sum("rows").alias("_all")).where("_all > 1")
    again = again.select(*[F.col(c).alias(f"_{c}") for c in LINE]).checkpoint()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE])
    spread = counts.join(sized_broadcast(again), same, "left_semi").groupBy("order_year", *LINE).agg(F.sum("rows").alias("rows"))
    return spread.select(F.lit(UNIQUE_LINE).alias("check"), "order_year", *LINE, "rows")


def _orphans(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per year the rows without customer and without product, and a zero for the repeated lines."""
    rows = fact.select("order_year", "customer_key", "product_key")
    for key, dimension in (("customer_key", customers), ("product_key", products)):
        known = dimension.select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
        rows = rows.join(sized_broadcast(known), key, "left")
    counts = rows.groupBy("order_year").agg(F.count_if(F.col("_has_customer_key").isNull()).alias(CUSTOMER_FK),
                                            F.count_if(F.col("_has_product_key").isNull()).alias(PRODUCT_FK),
                                            F.lit(0).cast("long").alias(UNIQUE_LINE))
    long = counts.unpivot("order_year", CHECKS, "check", "rows")
    return long.select("check", "order_year", F.lit(None).cast("string").alias("order_id"),
                       F.lit(None).cast("int").alias("order_item_id"), "rows")
