"""Cluster vectors around centroids, with bounds that spare most distance computations.

Each vector keeps the distance to its own centroid and to the nearest other one,
and the round in which each was last measured. All centroids of earlier rounds
are kept as well. So a bound is loosened by how far a centroid lies from where
it was in that round, which is less than the sum of its steps since then. Where
the loosened bounds leave a doubt, all distances are measured again.

Vectors, centroids and sums are integers and the results exact: they do not
depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.vectors import finite_rows, scaled_integers
from shopflow.session import new_run_dir

_ROWS = 8192
_SLACK = 1e-9
_LIMIT = 1 << 26
_STATE = "vec_id long, x array<int>, cluster int, own double, own_round int, other double, other_round int"
COLUMNS = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to each centroid."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * x.shape[1] * int(largest) ** 2 < 1 << 53:  # doubles hold every sum exactly
        a, b = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((x - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


class Bounds:
    """How far centroids have moved since each earlier round, to the latest one."""

    def __init__(self, history: list[np.ndarray]):
        self.centroids, self.round = history[-1], len(history) - 1
        self.own = np.stack([np.sqrt(((self.centroids - old) ** 2).sum(axis=1)) for old in history])
        # The farthest move among all centroids but one.
        ranked = np.sort(self.own, axis=1)
        second = ranked[:, -2] if ranked.shape[1] > 1 else np.zeros(len(ranked))
        self.others = np.where(self.own == ranked[:, -1:], second[:, None], ranked[:, -1:])

    def assign(self, x: np.ndarray, cluster: np.ndarray, own: np.ndarray, own_round: np.ndarray, other: np.ndarray,
               other_round: np.ndarray) -> int:
        """Bring the assignment of each vector up to date, in place; returns how many needed all distances."""
        least = other - self.others[other_round, cluster]

        def doubtful(rows: np.ndarray, most: np.ndarray) -> np.ndarray:
            return rows[~(most * (1 + _SLACK) + _SLACK < least[rows])]

        rows = doubtful(np.arange(len(x)), own + self.own[own_round, cluster])
        own[rows] = np.sqrt(((x[rows] - self.centroids[cluster[rows]]) ** 2).sum(axis=1))
        own_round[rows] = self.round
        rows = doubtful(rows, own[rows])
        distances = squared_distances(x[rows], self.centroids)
        nearest = distances.argmin(axis=1)
        cluster[rows] = nearest
        own[rows] = np.sqrt(distances[np.arange(len(rows)), nearest])
        if len(self.centroids) > 1:
            other[rows] = np.sqrt(np.partition(distances, 1, axis=1)[:, 1])
        else:
            other[rows] = np.inf
        other_round[rows] = own_round[rows] = self.round
        return len(rows)


def _unmeasured(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """Integer vectors whose bounds leave everything open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = finite_rows(batch, width)
            x = scaled_integers(values, scale, _LIMIT).astype(np.int32)
            ids = batch.column("vec_id").take(pa.array(rows)).cast(pa.int64())
            zeros, endless = pa.array(np.zeros(len(rows), np.int32)), pa.array(np.full(len(rows), np.inf))
            yield pa.record_batch([ids, _lists(x), zeros, endless, zeros, pa.array(np.zeros(len(rows))), zeros], _names(_STATE))

    return vectors.select("vec_id", "embedding").mapInArrow(run, _STATE)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, width).astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Vectors become integers floor(scale * component). Those with the smallest
    SHA-256 of ``<seed>:<vec_id>`` are the first centroids. In each round every
    vector goes to its nearest centroid, of equally near ones the first, and each
    centroid moves to the floored mean of its vectors; one without vectors stays.
    Columns: vec_id, cluster (from 0), distance (squared), cluster_inertia and
    inertia (the sum of distances over the cluster and over all vectors) and
    centroid_sha256 of the centroid's components as text.

    Vectors that are null, hold a null or non-finite component or have another
    number of components than ``width`` are left out. Repeated rows count each; a
    null vec_id is never a first centroid while others are left. Fewer vectors
    than clusters give fewer clusters, an empty table an empty result. Other
    columns are not read. Components of 2 ** 26 / scale or more raise an error.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    state = _unmeasured(vectors, width, scale)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.select("x", place.alias("place")).orderBy(F.asc_nulls_last("place"), "x").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], COLUMNS)
    history = [np.array([row["x"] for row in first], np.int64)]

    def assigned(state: DataFrame) -> DataFrame:
        bounds = Bounds(history)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS):
                    part = batch.slice(start, _ROWS)
                    held = [part.column(name).to_numpy().copy() for name in _names(_STATE)[2:]]
                    bounds.assign(_matrix(part, width), *held)
                    yield pa.record_batch([part.column("vec_id"), part.column("x"), *map(pa.array, held)], _names(_STATE))

        return state.mapInArrow(run, _STATE)

    for number in range(rounds + 1):
        assigned(state).write.parquet(f"{path}/round={number}")
        state = spark.read.schema(_STATE).parquet(f"{path}/round={number}")
        if number < rounds:
            sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(width)]
            moved = history[-1].copy()
            for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
                moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
            history.append(moved)
    return _described(state, history[-1])


def _described(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The assignment with exact distances and what is known of each cluster."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            distance = ((_matrix(batch, width) - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.record_batch([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = state.select("vec_id", "x", "cluster").mapInArrow(run, "vec_id long, cluster int, distance long")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    rows = [(cluster, own, sum(inertia.values()), names[cluster]) for cluster, own in inertia.items()]
    about = state.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*_names(COLUMNS))
