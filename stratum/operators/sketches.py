"""Bounded-memory summaries that merge across partitions.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), mergeable with
  ``hll_union_agg`` so the estimate for any union of groups comes from the stored
  group sketches;
* heavy hitters: a Misra-Gries summary per partition (at most ``capacity`` counters
  in memory), merged by summing counters; each estimate undercounts by at most
  N / (capacity + 1) for N rows in total;
* sampling: a Bernoulli sample decided by a seeded hash of a key, so a rerun (or
  another job) selects exactly the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.runtime import ensure_checkpoint_dir

_HASH_BITS = 53


def distinct_sketch(column: Column | str, lg_k: int = 14) -> Column:
    """Aggregate: an HLL sketch of the distinct values (relative error about 1.04/sqrt(2^lg_k))."""
    return F.hll_sketch_agg(column, lg_k)


def sketch_estimate(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(sketch)


def merged_estimate(sketches: Column | str) -> Column:
    """Aggregate: the distinct-count estimate of the union of several sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def key_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key alone."""
    h = F.xxhash64(F.lit(seed), key if isinstance(key, Column) else F.col(key))
    return F.pmod(h, F.lit(1 << _HASH_BITS)).cast("double") / float(1 << _HASH_BITS)


def key_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key is selected with probability ``fraction`` (all rows of a key together)."""
    return df.where(key_uniform(key, seed) < F.lit(fraction))


_MG_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _misra_gries(column: str, capacity: int):
    """Per-partition summariser; self-contained so executors need only pandas."""

    def summarize(batches):
        import pandas as pd

        counters: dict = {}
        rows = 0
        for batch in batches:
            rows += len(batch)
            for item, n in batch[column].value_counts(dropna=True).items():
                counters[item] = counters.get(item, 0) + int(n)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        items = list(counters.items())
        yield pd.DataFrame(
            {
                "item": [k for k, _ in items] + [None],
                "count": [v for _, v in items] + [0],
                "rows": [0] * len(items) + [rows],
            }
        )

    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float, capacity: int = 1999) -> DataFrame:
    """Items in at least ``support`` of the rows, with estimated counts, in one pass.

    Every item at or above the support is returned; an item is returned only if
    its estimate reaches ``support - 1/(capacity+1)`` of the rows, so nothing below
    that share appears.  Estimates are never above the true count and at most
    N/(capacity+1) below it.  Columns: item, count_estimate.
    """
    ensure_checkpoint_dir(df.sparkSession)
    partials = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(column, capacity), _MG_SCHEMA
    )
    merged = partials.groupBy("item").agg(F.sum("count").alias("count_estimate"), F.sum("rows").alias("rows"))
    merged = merged.checkpoint(eager=True)
    total = merged.where(F.col("item").isNull()).select("rows").first()
    n_rows = int(total["rows"]) if total is not None and total["rows"] is not None else 0
    bar = (support - 1.0 / (capacity + 1)) * n_rows
    return merged.where(F.col("item").isNotNull() & (F.col("count_estimate") >= F.lit(bar))).select(
        "item", F.col("count_estimate").cast("long").alias("count_estimate")
    )
