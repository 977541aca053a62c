"""Clusters against plain k-means that measures every distance."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm import clustering


def plain(values: np.ndarray, centroids: np.ndarray, rounds: int):
    def nearest():
        apart = ((values[:, None] - centroids) ** 2).sum(axis=-1)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        cluster = nearest()[0]
        centroids = np.array([values[cluster == i].sum(axis=0) // max(1, (cluster == i).sum()) if (cluster == i).any() else c for i, c in enumerate(centroids)])
    return *nearest(), centroids


def test_search_equals_measuring_all_distances(spark):
    draw = np.random.default_rng(1)
    for size, n, k, top in ((4, 600, 12, 5), (16, 400, 20, 300), (2, 50, 1, 9), (3, 40, 2, 2)):  # small numbers make many ties
        values = draw.integers(-top, top + 1, (n, size))
        values = np.r_[values, values[: n // 3]]  # repeated rows
        starts = np.unique(values, axis=0)[:k]
        rows = [(i, "kept", v) for i, v in enumerate(values.tolist())]
        table = spark.createDataFrame(rows, "id int, cluster string, vector array<bigint>").repartition(3)
        found, centroids = clustering.cluster(table, starts)
        cluster, distance, expected = plain(values, starts, clustering.ROUNDS)
        assert (centroids == expected).all() and found.columns == ["id", "cluster", "distance"]
        assert {r.id: (r["cluster"], r.distance) for r in found.collect()} == {
            i: (int(c), int(d)) for i, (c, d) in enumerate(zip(cluster, distance))
        }


def test_most_vectors_are_settled_by_their_bounds():
    draw = np.random.default_rng(2)
    centres = draw.integers(-1000, 1000, (10, 8))
    values = np.repeat(centres, 50, axis=0) + draw.integers(-9, 10, (500, 8))
    first = clustering.Shallot(centres, centres)
    nothing = {"cluster": np.zeros(500, np.int32), "distance": np.zeros(500, np.int64), "second": np.ones(500, np.int32)}
    state = first.assign(values, nothing | {"upper": np.zeros(500), "lower": np.zeros(500)})
    later = clustering.Shallot(centres + 3, centres).assign(values, state)
    assert (later["distance"] == -1).all() and (later["cluster"] == state["cluster"]).all()


def test_stored_embeddings(spark, odd_tables):
    found = {r.vec_id: r for r in clustering.clusters_from_tables(spark, odd_tables).collect()}
    rows = spark.read.parquet(f"{odd_tables}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and len(r.embedding) == 64 and None not in r.embedding and np.isfinite(r.embedding).all()]
    values = np.floor(256 * np.array([r.embedding for r in rows], np.float64)).astype(np.int64)
    digests = [hashlib.sha256(f"2:{r.vec_id}".encode()).hexdigest() for r in rows]
    cluster, distance, centroids = plain(values, values[np.argsort(digests)[:40]], 5)
    sums = np.bincount(cluster, weights=distance).astype(int)
    assert {i: (r["cluster"], r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for i, r in found.items()} == {
        r.vec_id: (c, d, sums[c], distance.sum(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for r, c, d in zip(rows, cluster.tolist(), distance.tolist())
    }


def test_vectors_that_are_not_whole_belong_nowhere(spark):
    rows = [([1.0, -0.001],), ([1.0],), ([1.0, None],), ([1.0, float("nan")],), ([float("inf"), 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(clustering.to_integers(F.col("v"), 2).alias("v")).collect()
    assert [r.v for r in found] == [[256, -1], None, None, None, None, None]
