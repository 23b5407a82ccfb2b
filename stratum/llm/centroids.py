"""Exact integer k-means over dictionary-encoded vectors.

Neighbouring dimensions are taken as blocks.  Within a run of vectors each block
has few distinct subvectors, so a vector is kept as one code per block.  A round
works out the distance from every distinct subvector to every centroid once; a
vector's distance is the sum of what its codes point to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored

WIDTH = 2  # dimensions per block
RUN = 16_384  # vectors that share their dictionaries
LARGEST = 1 << 26  # of a component, so that distances and sums of a run fit 64 bits

_ENCODED = "vec_ids array<bigint>, blocks array<struct<subvectors: array<bigint>, codes: array<int>>>"


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Group ``vec_id, vector`` (whole numbers) around ``clusters`` centroids.

    Centroids start as the vectors whose ``<seed>:<vec_id>`` has the smallest
    SHA-256.  Each round puts every vector with its nearest centroid (squared
    Euclidean distance, ties to the smaller number) and moves the centroid to the
    floor of its vectors' mean; one without vectors stays.  Returns the members,
    ``vec_id, cluster, distance``, and the clusters, ``cluster, centroid, size,
    inertia``.

    Vectors that are null, hold a null or have another number of dimensions take
    no part; with fewer vectors than ``clusters``, each starts one.  Repeated rows
    count each, also as starts; rows without ``vec_id`` start nothing unless there
    are too few others.  Components beyond ``LARGEST`` are an error.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
    whole = whole.where((F.size("vector") == dimensions) & ~F.exists("vector", lambda x: x.isNull()))
    encoded = stored(whole.mapInArrow(_encode, _ENCODED), "subvectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        for cluster, size, total, _ in _summed(encoded, centroids):
            centroids[cluster] = [int(t) // size for t in total]
    found = {cluster: (size, inertia) for cluster, size, _, inertia in _summed(encoded, centroids)}
    rows = [(i, c.tolist(), *found.get(i, (0, 0))) for i, c in enumerate(centroids)]
    described = vectors.sparkSession.createDataFrame(rows, "cluster int, centroid array<bigint>, size bigint, inertia bigint")
    return _members(encoded, centroids), described


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, count = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, RUN):
            part = batch.slice(at, RUN)
            if count + part.num_rows > RUN:
                yield _encoded_run(held)
                held, count = [], 0
            held.append(part)
            count += part.num_rows
    if count:
        yield _encoded_run(held)


def _encoded_run(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    run = pa.Table.from_batches(batches).combine_chunks()
    matrix = run["vector"].combine_chunks().flatten().to_numpy().reshape(run.num_rows, -1)
    if max(matrix.max(), -matrix.min()) > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST}")
    blocks = []
    for at in range(0, matrix.shape[1], WIDTH):
        subvectors, codes = np.unique(matrix[:, at:at + WIDTH], axis=0, return_inverse=True)
        blocks.append({"subvectors": subvectors.ravel(), "codes": codes.ravel().astype(np.int32)})
    kind = pa.list_(pa.struct([("subvectors", pa.list_(pa.int64())), ("codes", pa.list_(pa.int32()))]))
    return pa.RecordBatch.from_arrays([pa.array([run["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([blocks], kind)], ["vec_ids", "blocks"])


def _nearest(run: dict[str, pa.Array], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each vector's cluster and distance, and the run's blocks as (subvectors, codes)."""
    blocks, distance, at = [], 0, 0
    for block in run["blocks"].values:
        codes = block["codes"].values.to_numpy()
        width = min(WIDTH, centroids.shape[1] - at)
        subvectors = block["subvectors"].values.to_numpy().reshape(-1, width)
        apart = subvectors[:, None, :] - centroids[None, :, at:at + width]
        distance = distance + (apart * apart).sum(axis=2)[codes]
        blocks.append((subvectors, codes))
        at += width
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(cluster)), cluster], blocks


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _summed(encoded: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, list[int], int]]:
    """Per cluster with vectors: its number, their count, their sum by dimension, their summed distance."""
    k = len(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            cluster, distance, blocks = _nearest(run, centroids)
            sums = []
            for subvectors, codes in blocks:
                uses = np.bincount(cluster * len(subvectors) + codes, minlength=k * len(subvectors))
                sums.append(uses.reshape(k, -1) @ subvectors)
            inertia = np.zeros(k, np.int64)
            np.add.at(inertia, cluster, distance)
            table = np.column_stack([np.bincount(cluster, minlength=k), inertia, *sums])
            yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(table.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = encoded.mapInArrow(add_up, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums").alias("place", "part"))
    # as decimals, since sums over all vectors may outgrow 64 bits
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total"))
    by_cluster: dict[int, dict[int, int]] = {}
    for cluster, place, total in totals.collect():  # clusters x dimensions rows
        by_cluster.setdefault(cluster, {})[place] = int(total)
    return [(c, t[0], [t[i] for i in range(2, len(t))], t[1]) for c, t in sorted(by_cluster.items()) if t[0]]


def _members(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            cluster, distance, _ = _nearest(run, centroids)
            yield pa.RecordBatch.from_arrays([run["vec_ids"].values, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return encoded.mapInArrow(place, "vec_id bigint, cluster int, distance bigint")
