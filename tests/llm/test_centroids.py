"""Vector clusters against plain integer k-means."""

import hashlib
import math
import random

from stratum.llm import queries
from stratum.llm.centroids import cluster_vectors


def plain_clusters(vectors, clusters, rounds):
    """``vectors`` as (id, components); the same k-means row by row."""
    named = sorted((i is None, hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in vectors)
    centroids = [list(v) for _, _, v in named[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = {}
        for _, v in vectors:
            held.setdefault(nearest(v)[1], []).append(v)
        for n, members in held.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return centroids, [(i, nearest(v)[1], nearest(v)[0]) for i, v in vectors]


def order(row):
    return (row[0] is None, row)


def test_clusters_match_plain_ones(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.randint(-4, 4) for _ in range(5)]) for i in range(300)]
    vectors += [(7, vectors[7][1]), (7, [0] * 5), (None, [1] * 5)]  # repeated and nameless rows
    unfit = [(900, None), (901, [1, None, 2, 3, 4]), (902, [1, 2]), (903, [])]
    table = spark.createDataFrame([(i, v, 5.0) for i, v in vectors + unfit], "vec_id long, vector array<long>, distance double").repartition(3)
    members, described = cluster_vectors(table, 6, 3, 5)
    centroids, expected = plain_clusters(vectors, 6, 3)
    assert sorted(map(tuple, members.collect()), key=order) == sorted(expected, key=order)
    found = {r.cluster: r for r in described.collect()}
    assert [found[n].centroid for n in range(6)] == centroids
    assert {n: (r.size, r.inertia) for n, r in found.items()} == {
        n: (sum(c == n for _, c, _ in expected), sum(d for _, c, d in expected if c == n)) for n in range(6)}


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0, 0, 0]), (2, [9, 9, 9])], "vec_id long, vector array<long>")
    members, clusters = cluster_vectors(two, 16, 3, 3)
    assert clusters.count() == 2 and {r.distance for r in members.collect()} == {0}
    members, clusters = cluster_vectors(two.where("vec_id > 5"), 16, 3, 3)
    assert (members.count(), clusters.count()) == (0, 0)


def test_query_floors_components_and_adds_digests(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(64)]) for i in range(60)]
    odd = [(70, None), (71, [math.nan] * 64), (72, [math.inf] + [0.0] * 63), (73, [0.5] * 63), (74, [None] * 64)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    centroids, expected = plain_clusters([(i, [math.floor(64 * x) for x in v]) for i, v in rows], 16, 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for _, c, d in expected if c == n) for n in range(16)]
    found = queries.vector_clusters(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in expected)
