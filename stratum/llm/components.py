"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored


def components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """Smallest reachable node of each linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self links do not matter, and rows with a null end are ignored.
    Returns ``node, component`` for every node with a link to another.  Each
    round hangs larger neighbours, then smaller ones, on the smallest
    neighbour, so long chains shorten by half and more; it ends when a round
    changes nothing.  ``store`` keeps each round's links.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = store(ordered.distinct(), "components")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = larger.where("a <> b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = store(smaller.where("a <> b").distinct(), "components")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
