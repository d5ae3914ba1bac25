import hashlib
import math
import random

import numpy as np

from shopflow.llm.clustering import Bounds, cluster_vectors, squared_distances
from shopflow.llm.spectral import eigenvectors
from shopflow.llm.whitening import whiten

WIDTH = 5
VECTORS = "vec_id long, embedding array<float>, cluster string"


def odd_vectors(spark, count=600):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 3, 0.4) * (c + 1) for c in range(WIDTH)]) for i in range(count)]
    rows += [(i, [0.5, 0.5, 0.25, 0.0, -0.5]) for i in range(count, count + 60)]  # repeated vectors
    rows += [rows[3], rows[3], (None, rows[5][1]), (900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 1.0, 1.0, 1.0]),
             (904, [math.nan] * WIDTH), (905, [math.inf] * WIDTH)]
    table = spark.createDataFrame([(*row, "own") for row in rows], VECTORS)
    whole = [(r.vec_id, r.embedding) for r in table.collect()]
    return table, [(i, v) for i, v in whole if v and len(v) == WIDTH and all(x is not None and math.isfinite(x) for x in v)]


def plain_clusters(rows, k, rounds):
    """Every distance, in plain integers."""
    x = [[math.floor(256 * c) for c in v] for _, v in rows]
    order = sorted((i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for (i, _), v in zip(rows, x))
    centroids = [v for _, _, v in order[:k]]
    for number in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in x]
        cluster = [d.index(min(d)) for d in distances]
        if number < rounds:
            for c in set(cluster):
                held = [v for v, own in zip(x, cluster) if own == c]
                centroids[c] = [sum(column) // len(held) for column in zip(*held)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = [d[c] for d, c in zip(distances, cluster)]
    inertia = [sum(d for d, c in zip(own, cluster) if c == j) for j in range(len(centroids))]
    return [(i, c, d, inertia[c], sum(own), names[c]) for (i, _), c, d in zip(rows, cluster, own)]


def by_id(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


def test_clusters_equal_plain_rounds(spark):
    table, rows = odd_vectors(spark)
    for clusters in (7, 1):
        found = cluster_vectors(table.repartition(3), clusters=clusters, rounds=4, width=WIDTH)
        assert by_id(found.collect()) == by_id(plain_clusters(rows, clusters, 4))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.1] * WIDTH, "a"), (2, [0.9] * WIDTH, "a")], VECTORS)
    assert {row.distance for row in cluster_vectors(table, clusters=40, width=WIDTH).collect()} == {0}
    empty = cluster_vectors(table.limit(0), width=WIDTH)
    assert empty.count() == 0 and empty.columns == cluster_vectors(table, width=WIDTH).columns


def test_bounds_spare_distances_and_stay_exact():
    rng = np.random.default_rng(3)
    centres = rng.integers(-500, 500, (20, 8))
    x = centres[rng.integers(0, 20, 4000)] + rng.integers(-20, 20, (4000, 8))
    zeros = [np.zeros(len(x), np.int32) for _ in range(3)]
    state = [zeros[0], np.full(len(x), np.inf), zeros[1], np.zeros(len(x)), zeros[2]]
    history, measured = [centres + rng.integers(-30, 30, centres.shape)], []
    for _ in range(6):
        measured.append(Bounds(history).assign(x, *state))
        assert (state[0] == squared_distances(x, history[-1]).argmin(axis=1)).all()
        history.append(history[-1] + rng.integers(-3, 4, centres.shape))
    assert measured[0] == len(x) and max(measured[1:]) < len(x) // 10


def test_eigenvectors_of_plain_equal_and_missing_variances():
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    for values in (rng.random(40) * 100, np.repeat([9.0, 4.0, 1.0, 0.0], 10), np.full(40, 3.0), np.zeros(40)):
        matrix = (q * values) @ q.T
        found, vectors = eigenvectors((matrix + matrix.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-12 * 100)
        assert np.allclose(vectors.T @ vectors, np.eye(40), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_whitened_vectors_equal_a_direct_computation(spark):
    table, rows = odd_vectors(spark)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows], np.int64)
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors / np.sqrt(values)
    found = whiten(table.repartition(3), components=4).collect()
    assert len(found) == 4 * n and {row.n for row in found} == {n} and max(row.identity_error for row in found) < 1e-9
    deviation = sorted(((n * x - total).astype(object) ** 2).sum(axis=1))
    for component in range(1, 5):
        mine = [row for row in found if row.component == component]
        assert sorted(row.deviation for row in mine) == deviation
        assert math.isclose(mine[0].explained, values[component - 1] / np.trace(covariance), rel_tol=1e-9)
        signed = {row.vec_id: row.whitened for row in mine}
        sign = np.sign(signed[0] * expected[0, component - 1])
        for (vec_id, _), value in zip(rows, expected[:, component - 1]):
            assert math.isclose(signed[vec_id], sign * value, abs_tol=1e-8)


def test_vectors_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "a"), (2, [0.5, 1.0], "a")], VECTORS)
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [0.5, 1.0], "a"), (2, [0.5, 2.0], "a")], VECTORS)
    assert sorted(round(row.whitened, 9) for row in whiten(line).collect()) == [-1.0, 1.0]
