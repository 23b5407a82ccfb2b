"""Near-duplicate documents: a set similarity join on word shingles along chosen paths.

Each document is a set of word shingles.  Several independent trees send every
set down a path of its minwise tokens, so that similar sets tend to end in the
same small node; within a node all sets are compared by a short sketch.  The
families found this way are then compared exactly, on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import components
from stratum.llm.shingles import shingle_set, text_slices_hashed
from stratum.llm.tables import by_groups, passing_tables, runs, stored

_SKETCH = 96
_FACTORS = np.random.default_rng(7).integers(1, 2**63, _SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
Store = Callable[[DataFrame, str], DataFrame]
LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    trees: int = 10,
    node_rows: int = 4096,
) -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id, kept``, one row per input row.

    Two documents are linked if their sets of distinct ``words``-word shingles
    have 100 * intersection >= ``percent`` * union, decided on the full sets.
    ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks that document.  A text of fewer words is one shingle; null
    and empty texts have none and are linked with nothing.  Rows that repeat a
    ``doc_id`` belong together; rows with a null ``doc_id`` are linked with
    nothing and kept.  Other columns are ignored.

    A pair at the bound itself is missed by one tree with probability
    1 - ``percent``/100 and by all with that power ``trees``; its sketches, which
    decide which families are compared in full, hide about three in a million.  ``node_rows``
    bounds the sets compared at once: a node above it branches on further tokens,
    two at a time, so that at 80 percent a tree's misses rise from 0.2 to 0.25 at
    most, however deep it goes.  A node that tokens hardly split, and a family
    above the bound, are compared block by block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(docs.mapInArrow(_sketcher(words, trees), "doc_id long, n_shingles long, set_id binary, path array<long>, sketch binary"), "sketches")
    known = sketched.where("doc_id is not null and n_shingles > 0")
    # every id of a set links to its smallest id, so repeated ids join their sets as well
    sets = known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first(F.struct("path", "sketch")).alias("of"))
    sets = sets.select("doc_id", "set_id", "of.path", "of.sketch")
    with passing_tables(docs.sparkSession) as passing:
        similar = passing(_similar_in_nodes(sets, percent, node_rows, passing), "similar")
        links = stored(_confirmed(docs, known, components(similar, passing), words, percent, node_rows), "links")
    repeated = known.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b")
    others = known.join(repeated.select("doc_id", "a"), "doc_id").select("a", F.col("set_id").alias("b"))
    grouped = components(links.unionByName(others)).withColumnRenamed("node", "set_id")
    smallest = known.groupBy("set_id").agg(F.min("doc_id").alias("low"))
    labelled = smallest.join(grouped, "set_id", "left").select("set_id", "low", F.coalesce("component", "set_id").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    of_set = labelled.join(lowest, "component").select("set_id", "component_id")
    joined = sketched.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(component, F.col("doc_id")))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _sketcher(words: int, trees: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, paths, sketches = [], [], [], []
            for hashes in text_slices_hashed(batch, "text"):
                shingles = shingle_set(hashes, words)
                sizes.append(len(shingles))
                ids.append(set_id(shingles))
                low = _minima(shingles)
                paths.append(low[:trees].view(np.int64))
                sketches.append((low >> np.uint64(40)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(paths, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "path", "sketch"],
            )

    return run


def set_id(shingles: np.ndarray) -> bytes:
    from hashlib import blake2b

    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the sketch's orders."""
    low = np.full(_SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(low, (shingles[start:start + 512, None] * _FACTORS).min(0), out=low)
    return low


def _similar_in_nodes(sets: DataFrame, percent: int, node_rows: int, passing: Store) -> DataFrame:
    """Links that join what looks similar within each tree's nodes; at most one per set and node."""
    placed = sets.select("set_id", "sketch", F.posexplode("path").alias("tree", "first"))
    placed = _small_nodes(placed.select(F.xxhash64("tree", "first").alias("node"), "tree", "set_id", "sketch"), node_rows, passing)
    # five standard errors below the bound: three pairs in a million at the bound look too different
    share = percent / 100
    least = share - 5 * (share * (1 - share) / _SKETCH) ** 0.5

    def solve(nodes: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = nodes.column("set_id").to_pylist()
        sketches = np.frombuffer(b"".join(nodes.column("sketch").to_pylist()), np.uint8).reshape(-1, _SKETCH)
        for start, end in zip(*runs(nodes.column("node").to_numpy())):
            if end - start > 1:
                own = sketches[start:end]
                yield from _links(ids[start:end], spanning(end - start, lambda i, rest: (own[rest] == own[i]).mean(1) >= least))

    return by_groups(placed.select("node", "set_id", "sketch"), "node", solve, "a binary, b binary").distinct()


def _small_nodes(placed: DataFrame, node_rows: int, passing: Store) -> DataFrame:
    """``node, set_id, sketch`` with at most about ``node_rows`` sets a node.

    A larger node sends each set to two children as long as that halves the pairs
    to compare; otherwise its blocks meet pair by pair, which loses no pair.
    """
    done: list[DataFrame] = []
    columns = ["node", "set_id", "sketch"]
    for step in range(1, _SKETCH - 2, 2):
        large = passing(placed.groupBy("node").count().where(F.col("count") > node_rows), "large-nodes")
        if large.isEmpty():
            break
        done.append(placed.join(large, "node", "left_anti").select(columns))
        placed = passing(placed.join(large, "node"), "large-sets")
        # the tree's own order is the one that no step comes to
        tokens = [F.expr(f"substring(sketch, (tree + {step + k}) % {_SKETCH} + 1, 1)") for k in (0, 1)]
        children = placed.withColumn("child", F.explode(F.array(*(F.xxhash64("node", F.lit(k), token) for k, token in enumerate(tokens)))))
        sizes = children.groupBy("node", "count", "child").agg(F.count("*").cast("double").alias("own"))
        halved = F.sum(F.col("own") * F.col("own")) * 2 <= F.col("count").cast("double") * F.col("count")
        split = passing(sizes.groupBy("node", "count").agg(halved.alias("halved")).where("halved").select("node"), "split-nodes")
        done.append(_in_blocks(placed.join(split, "node", "left_anti"), node_rows).select(columns))
        placed = children.join(split, "node").select(F.col("child").alias("node"), "tree", "set_id", "sketch")
    else:
        sizes = placed.groupBy("node").count()
        placed = _in_blocks(placed.join(sizes, "node"), node_rows)
    return reduce(DataFrame.unionByName, done, placed.select(columns))


def _in_blocks(placed: DataFrame, node_rows: int) -> DataFrame:
    """Nodes cut into blocks of half of ``node_rows``, with a node for every two of them."""
    blocks = F.ceil(F.col("count") * 2 / node_rows)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: F.xxhash64("node", F.least(own, b), F.greatest(own, b)))
    return placed.select(F.explode(pairs).alias("node"), "set_id", "sketch")


def spanning(count: int, similar) -> list[tuple[int, int]]:
    """Links of a spanning forest: ``similar(i, rest)`` tells which of ``rest`` are linked with ``i``.

    A member is compared only with those that no one has reached yet, so a
    dense group of n costs about n comparisons and not n squared.
    """
    rest, found = np.arange(count), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = similar(i, rest)
            found += [(i, j) for j in rest[hit]]
            queue += list(rest[hit])
            rest = rest[~hit]
    return found


def _links(ids: list[bytes], pairs: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    if pairs:
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in pairs], pa.binary()), pa.array([ids[j] for _, j in pairs], pa.binary())], schema=LINKS)


def _confirmed(docs: DataFrame, known: DataFrame, families: DataFrame, words: int, percent: int, node_rows: int) -> DataFrame:
    """Links between the sets of each family that hold on the full sets."""
    members = known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(families.withColumnRenamed("node", "set_id"), "set_id")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / node_rows).alias("blocks"))
    members = members.join(sizes, "component")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    # a family of several blocks meets pair by pair of them
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(F.least(own, b).alias("i"), F.greatest(own, b).alias("j")))
    placed = members.select("doc_id", "set_id", "component", F.inline(pairs)).join(docs, "doc_id").drop("doc_id")

    def solve(groups: pa.Table) -> Iterator[pa.RecordBatch]:
        for start, end in zip(*runs(groups.column("family").to_numpy())):
            group, sets = groups.slice(start, end - start), {}
            for batch in group.to_batches():
                for hashes in text_slices_hashed(batch, "text"):
                    shingles = shingle_set(hashes, words)
                    sets[set_id(shingles)] = shingles
            ids = sorted(set(group.column("set_id").to_pylist()) & set(sets))
            if len(ids) > 1:
                yield from _links(ids, spanning(len(ids), _overlap([sets[i] for i in ids], percent)))

    placed = placed.select(F.xxhash64("component", "i", "j").alias("family"), "set_id", "text")
    return by_groups(placed, "family", solve, "a binary, b binary")


def _overlap(sets: list[np.ndarray], percent: int):
    """Which of some sets are similar to one of them, from exact intersections."""
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    members = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(numbers.max() + 1, bool)
    held: dict[str, np.ndarray] = {}

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        if len(held.get("rest", ())) != len(rest):
            held["rest"], held["all"] = rest, np.concatenate([members[j] for j in rest])
            held["at"] = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        marked[members[i]] = True
        shared = np.add.reduceat(marked[held["all"]], held["at"], dtype=np.int64)
        marked[members[i]] = False
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    return similar
