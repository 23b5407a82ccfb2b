"""Exact top-k search by inner product with sorted lists and a stopping bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import by_groups, runs, stored


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, block_vectors: int = 16_384, block_queries: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; a
    shorter vector counts as filled up with zeros.  Ties go to the smaller
    ``vec_id``, a query's own id is left out, and fewer than ``k`` others give
    fewer rows.  Rows with a null id or vector, or a null component, take no
    part; repeated rows of one id count once.  Other columns are ignored.

    Blocks of queries meet blocks of vectors.  In each block every dimension has
    a sorted list; a query reads the lists from its better ends, scores what it
    meets, and stops when the bound on all unread vectors is below its kth score.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    pick = lambda df: df.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    vectors, queries = stored(pick(vectors), "vectors"), stored(pick(queries), "queries")
    of_vectors, of_queries = (max(1, -(-df.count() // n)) for df, n in ((vectors, block_vectors), (queries, block_queries)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda df, n: df.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
    rows = block(vectors, of_vectors).withColumn("other", numbers(of_queries)).select((F.col("own") * of_queries + F.col("other")).alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = block(queries, of_queries).withColumn("other", numbers(of_vectors)).select((F.col("other") * of_queries + F.col("own")).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")

    def solve(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        for start, end in zip(*runs(blocks.column("block").to_numpy())):
            yield from _search_block(blocks.slice(start, end - start).combine_chunks(), k)

    found = by_groups(rows.unionByName(asked), "block", solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(block: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    asks = block.column("asks").to_numpy(zero_copy_only=False)
    ids = block.column("vec_id").to_numpy()
    listed = block.column("vector").combine_chunks()
    sizes = np.diff(listed.offsets.to_numpy())
    matrix = np.zeros((len(ids), max(1, sizes.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = listed.flatten().to_numpy()
    if float(np.abs(matrix).max()) ** 2 * matrix.shape[1] < 2**53:
        matrix = matrix.astype(np.float64)  # still exact, and faster to multiply
    by_id = np.argsort(ids[~asks])
    vec_ids, vectors = ids[~asks][by_id], matrix[~asks][by_id]
    if not len(vec_ids) or not asks.any():
        return
    ascending = np.argsort(vectors, axis=0, kind="stable")
    out = []
    for query_id, query in zip(ids[asks], matrix[asks]):
        chosen, scores = _read_lists(query, vectors, ascending, np.flatnonzero(vec_ids == query_id), k)
        out.append((np.full(len(chosen), query_id), vec_ids[chosen], scores.astype(np.int64)))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def _read_lists(query: np.ndarray, vectors: np.ndarray, ascending: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the best ``k``; rows are in order of their ids."""
    count, used = len(vectors), np.flatnonzero(query)
    up = query[used] < 0
    seen = np.zeros(count, bool)
    seen[own] = True
    best, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    depth, read = max(16, k), 0
    while True:
        if depth * len(used) >= count or not len(used):
            depth = count  # the lists' next stretch holds about all rows: take them at once
            new = np.flatnonzero(~seen)
        else:
            fresh = np.zeros(count, bool)
            fresh[ascending[read:depth, used[up]]] = True
            fresh[ascending[count - depth:count - read, used[~up]]] = True
            new = np.flatnonzero(fresh & ~seen)
        seen[new] = True
        rows, values = np.concatenate([best, new]), np.concatenate([scores, vectors[new] @ query])
        order = np.lexsort((rows, -values))[:k]
        best, scores = rows[order], values[order]
        if depth >= count:
            return best, scores
        edge = np.where(up, ascending[depth - 1, used], ascending[count - depth, used])
        if len(best) == k and scores[-1] > vectors[edge, used] @ query[used]:
            return best, scores
        read, depth = depth, 2 * depth
