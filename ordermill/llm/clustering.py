"""Exact k-means clusters of integer vectors by Shallot search.

Every vector remembers its nearest and second-nearest centroid with an upper bound of
the distance to the first and a lower bound of the distance to all others.  When the
centroids have moved, the bounds give way by as much; a vector whose bounds still don't
meet keeps its cluster unseen.  Any other vector measures its two remembered centroids,
starts from the closer one, and scans that centroid's neighbours from near to far.  The
search ends where a neighbour is farther from the starting centroid than the vector's
distances to it and to the second-best centroid together, a ball that shrinks as better
centroids turn up.  What survives is compared in integers, so ties go to the smaller number.

Each round stores the vectors with their bounds in the shared checkpoint folder, and
only sums by cluster reach the driver.  Vectors with another number of components, or
with null or non-finite ones or with integers of ``MOST`` or more, belong to no cluster
and are left out.  Equal vectors share a cluster, and with fewer vectors than clusters
there are fewer clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.components import saved, stored
from ordermill.llm.texts import release_memory

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
MOST = 1 << 27  # components from this on could overflow a squared distance
STATE = {"cluster": "int", "distance": "bigint", "second": "int", "upper": "double", "lower": "double"}


def to_integers(vector: Column, components: int = COMPONENTS, scale: int = SCALE) -> Column:
    """The vector as ``floor(scale * x)`` for each component x, or null if it isn't whole and finite."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("int"))
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < MOST)
    return F.when((F.size(vector) == components) & F.forall(vector, fits), whole)


def spread(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to one centroid each, in integers."""
    apart = values - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Shallot:
    """Searches for the nearest of some centroids, given where these were when vectors were last assigned."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray):
        self.centroids = centroids
        self.moved = np.sqrt(spread(centroids, before)) * (1 + 1e-12)
        apart = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(axis=-1))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def assign(self, values: np.ndarray, state: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """The state of each vector under the new centroids; ``distance`` is only set where it was measured."""
        state = {name: column.copy() for name, column in state.items()}
        state["upper"] += self.moved[state["cluster"]]
        state["lower"] -= self.moved.max(initial=0)
        state["distance"][:] = -1
        open_ = np.flatnonzero(state["upper"] * (1 + 1e-9) >= state["lower"])
        found = self.search(values[open_], state["cluster"][open_], state["second"][open_])
        for name, column in zip(("cluster", "distance", "second", "upper", "lower"), found):
            state[name][open_] = column
        return state

    def search(self, values: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroids, given two different ones to begin with."""
        near, far = spread(values, self.centroids[first]), spread(values, self.centroids[second])
        swap = (far < near) | ((far == near) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        start, radius = first.copy(), np.sqrt(near)
        left = np.arange(len(values))
        for place in range(len(self.centroids)):
            # Beyond the ball every centroid is farther away than the second-best one.
            left = left[self.apart[start[left], place] <= (radius[left] + np.sqrt(far[left])) * (1 + 1e-9)]
            if not len(left):
                break
            other = self.neighbours[start[left], place]
            new = (other != first[left]) & (other != second[left])
            rows, other = left[new], other[new]
            found = spread(values[rows], self.centroids[other])
            best = (found < near[rows]) | ((found == near[rows]) & (other < first[rows]))
            next_best = ~best & ((found < far[rows]) | ((found == far[rows]) & (other < second[rows])))
            at = rows[best]
            second[at], far[at] = first[at], near[at]
            first[at], near[at] = other[best], found[best]
            at = rows[next_best]
            second[at], far[at] = other[next_best], found[next_best]
        return first, near, second, np.sqrt(near), np.sqrt(far)


def vectors_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().astype(np.int64).reshape(-1, size)


def assigned(rows: DataFrame, centroids: np.ndarray, before: np.ndarray, measure: bool = False) -> DataFrame:
    """The stored vectors with their state under ``centroids``; ``measure`` asks for all distances."""
    names = [f"_{name}" for name in STATE]
    others = [c for c in rows.columns if c not in ("_vector", *names)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shallot = Shallot(centroids, before)
        for batch in batches:
            values = vectors_of(batch, centroids.shape[1])
            state = {name: batch.column(i).to_numpy() for i, name in enumerate(STATE, 1)}
            state = shallot.assign(values, state)
            if measure:
                state["distance"] = spread(values, centroids[state["cluster"]])
            columns = [batch.column(0), *map(pa.array, state.values()), *batch.columns[1 + len(STATE) :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
        release_memory()

    rows = rows.select("_vector", *names, *others)
    return rows.mapInArrow(search, ", ".join(f"`{c}` {k}" for c, k in rows.dtypes))


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            values = vectors_of(batch, centroids.shape[1])
            cluster = batch.column(1).to_numpy()
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            if len(present):
                totals[present, :-1] += np.add.reduceat(values[order], first, axis=0)
                totals[present, -1] += np.bincount(cluster)[present]
        there = np.flatnonzero(totals[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(totals[there].tolist(), pa.list_(pa.int64()))], ["cluster", "totals"])

    parts = rows.select("_vector", "_cluster").mapInArrow(add, "cluster int, totals array<bigint>")
    sums = parts.select("cluster", F.posexplode("totals").alias("place", "value")).groupBy("cluster", "place")
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cluster, place, value in sums.agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():  # clusters times components
        totals[cluster, place] = int(value)
    centroids = centroids.copy()
    for cluster, (*total, n) in enumerate(totals.tolist()):
        if n:
            centroids[cluster] = [value // n for value in total]
    return centroids


def cluster(vectors: DataFrame, starts: np.ndarray, vector: str = "vector", rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """All columns with ``cluster`` and ``distance`` (squared) after some rounds from ``starts``, and the centroids.

    ``vector`` holds integers; every row must have as many as the centroids.  A result
    replaces a column of the same name.
    """
    names = {c: f"_c{i}" for i, c in enumerate(vectors.columns)}
    kept = {c: n for c, n in names.items() if c not in (vector, "cluster", "distance")}
    # At first nothing is known: bounds that meet make every vector search.
    state = {"cluster": 0, "distance": -1, "second": min(1, len(starts) - 1), "upper": 0.0, "lower": 0.0}
    rows = vectors.select(
        F.col(f"`{vector}`").alias("_vector"),
        *[F.lit(state[name]).cast(kind).alias(f"_{name}") for name, kind in STATE.items()],
        *[F.col(f"`{c}`").alias(n) for c, n in kept.items()],
    )
    centroids = before = starts
    for _ in range(rounds):
        rows = stored(assigned(rows, centroids, before), "clusters")
        before, centroids = centroids, moved(rows, centroids)
    rows = assigned(rows, centroids, before, measure=True)
    results = [F.col("_cluster").alias("cluster"), F.col("_distance").alias("distance")]
    return rows.select(*[F.col(n).alias(c) for c, n in kept.items()], *results), centroids


def clusters_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every whole embedding, its squared distance, and the sums of these by cluster and over all.

    The first centroids are the vectors whose ids have the smallest salted digests.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = rows.select("vec_id", to_integers(F.col("embedding")).alias("vector")).where("vector is not null")
    digest = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    starts = np.array([r.vector for r in rows.orderBy(digest, "vector").limit(CLUSTERS).collect()], np.int64)
    if not len(starts):
        starts = np.zeros((1, COMPONENTS), np.int64)
    found, centroids = cluster(rows, starts)
    found = saved(found)
    inertia = {r["cluster"]: int(r.total) for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = [
        (i, inertia[i], sum(inertia.values()), ",".join(map(str, centroid)))
        for i, centroid in enumerate(centroids.tolist())
        if i in inertia
    ]
    table = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
