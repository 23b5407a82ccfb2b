"""Data-quality checks and gates.

A check is a named scalar measure of a table compared with a threshold by ``eq``
or ``gt``.  Row-level measures of one table are evaluated together in a single
aggregation (one scan per table, however many checks), measures that need a join
(orphan rows) are one anti join each.  Every check is evaluated before any is
judged; only the small report reaches the driver, and a gate raises one error
naming every failure with its observed value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

Measure = Column | str | Callable[[Mapping[str, DataFrame]], DataFrame]


@dataclass(frozen=True)
class Check:
    """One rule: ``measure`` of ``table`` compared with ``threshold`` by ``op``.

    ``measure`` is an aggregate Column (or SQL aggregate text such as
    ``"count_if(price < 0)"``) over the table, or a function of all the tables
    returning a one-row DataFrame whose first column is the value.
    """

    name: str
    layer: str
    table: str
    measure: Measure
    op: str = "eq"
    threshold: float = 0


class QualityGateError(ValueError):
    """One or more checks failed; the message names each with its observed value."""

    def __init__(self, layer: str, failures: Sequence[tuple[str, object, str, object]]):
        self.failures = list(failures)
        parts = [f"{name} observed {obs} (expected {op} {thr})" for name, obs, op, thr in failures]
        super().__init__(f"{layer} checks failed: " + "; ".join(parts))


def check_not_null(layer: str, table: str, column: str, name: str | None = None) -> Check:
    """Count of nulls in ``column``; expect 0."""
    return Check(name or f"{layer}_{table}_{column}_not_null", layer, table, f"count_if(`{column}` IS NULL)")


def check_non_negative(layer: str, table: str, column: str, name: str | None = None) -> Check:
    """Count of values below zero; nulls pass; expect 0."""
    return Check(name or f"{layer}_{table}_{column}_non_negative", layer, table, f"count_if(`{column}` < 0)")


def check_unique(layer: str, table: str, keys: Sequence[str], name: str | None = None) -> Check:
    """Number of key values held by more than one row (not surplus rows); expect 0."""
    keys = list(keys)

    def measure(tables: Mapping[str, DataFrame]) -> DataFrame:
        grouped = tables[table].groupBy(*keys).count()
        return grouped.agg(F.count_if(F.col("count") > 1).alias("observed"))

    return Check(name or f"{layer}_{table}_{'_'.join(keys)}_unique", layer, table, measure)


def check_has_rows(layer: str, table: str, name: str | None = None) -> Check:
    """Row count; expect more than 0."""
    return Check(name or f"{layer}_{table}_has_rows", layer, table, "count(1)", "gt", 0)


def check_foreign_key(layer: str, child: str, parent: str, key: str, parent_key: str | None = None,
                      name: str | None = None) -> Check:
    """Child rows whose key has no parent row, a null key counting; expect 0."""
    pkey = parent_key or key

    def measure(tables: Mapping[str, DataFrame]) -> DataFrame:
        parents = tables[parent].select(F.col(pkey).alias("_k")).distinct()
        kids = tables[child].select(F.col(key).alias("_k"))
        return kids.join(parents, "_k", "left_anti").agg(F.count(F.lit(1)).alias("observed"))

    return Check(name or f"{layer}_{child}_{key}_fk", layer, child, measure)


def _judge(op: str, observed, threshold) -> bool:
    if observed is None:
        return False
    if op == "eq":
        return observed == threshold
    if op == "gt":
        return observed > threshold
    return False


def evaluate_checks(spark: SparkSession, checks: Sequence[Check],
                    tables: Mapping[str, DataFrame]) -> list[tuple[Check, object, bool]]:
    """Evaluate every check; return (check, observed, passed) in check order."""
    observed: dict[str, object] = {}
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        if isinstance(chk.measure, (Column, str)):
            by_table.setdefault(chk.table, []).append(chk)
    for table, group in by_table.items():
        measures = [F.expr(c.measure) if isinstance(c.measure, str) else c.measure for c in group]
        row = tables[table].agg(*[m.alias(f"m{i}") for i, m in enumerate(measures)]).first()
        for i, chk in enumerate(group):
            observed[chk.name] = row[f"m{i}"]
    for chk in checks:
        if not isinstance(chk.measure, (Column, str)):
            observed[chk.name] = chk.measure(tables).first()[0]
    out = []
    for chk in checks:
        value = observed[chk.name]
        value = int(value) if value is not None else None
        out.append((chk, value, _judge(chk.op, value, chk.threshold)))
    return out


def report_frame(spark: SparkSession, results: Sequence[tuple[Check, object, bool]]) -> DataFrame:
    """The check report as a DataFrame: layer, check, observed, passed."""
    rows = [(c.layer, c.name, v, p) for c, v, p in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def quality_gate(results: Sequence[tuple[Check, object, bool]], layer: str = "") -> None:
    """Raise one :class:`QualityGateError` naming every failed check, or return."""
    failures = [(c.name, v, c.op, c.threshold) for c, v, p in results if not p]
    if failures:
        raise QualityGateError(layer or results[0][0].layer, failures)


def run_checks(spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame],
               raise_on_failure: bool = True) -> DataFrame:
    """Evaluate all checks, build the report, then gate on it."""
    results = evaluate_checks(spark, checks, tables)
    report = report_frame(spark, results)
    if raise_on_failure:
        quality_gate(results)
    return report
