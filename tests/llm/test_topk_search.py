import math
import random

from shopflow.llm.topk_search import MetricTree, top_products

import numpy as np


def expected(rows, every, k):
    whole = [(i, v, [math.floor(64 * x) for x in e]) for i, (v, e) in enumerate(rows)
             if v is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for i, query_id, q in whole:
        if query_id % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, x)), v) for j, v, x in whole if j != i and len(x) == len(q))
            out += [(query_id, rank, v, -s) for rank, (s, v) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_results_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(900)]
    rows += [(i, [0.5, 0.5, 0.0, 0.0, 0.0, 0.1]) for i in range(900, 1300)]  # ties
    rows += [(40, rows[7][1]), (40, rows[7][1]), (None, rows[3][1]), (60, None), (80, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (100, [math.nan] * 6),
             (120, [math.inf] * 6), (140, [1.0, 2.0]), (141, [1.0, 2.0]), (160, [])]
    table = spark.createDataFrame([(v, e, 1) for v, e in rows], "vec_id long, embedding array<float>, score int")
    read = [(r.vec_id, r.embedding) for r in table.collect()]
    assert sorted(map(tuple, top_products(table, 20, 20).collect())) == expected(read, 20, 20)
    assert top_products(table.limit(0), 20, 20).count() == 0


def test_trees_skip_pages_and_stay_exact():
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (40, 8))
    vectors = centres[rng.integers(0, 40, 5000)] + rng.integers(-3, 4, (5000, 8))
    tree = MetricTree(vectors, np.arange(5000))
    queries = np.arange(0, 5000, 50)
    best = tree.search(vectors[queries], 10, queries)
    for i, query in enumerate(queries):
        scores = vectors @ vectors[query]
        scores[query] = -(1 << 60)
        expected = np.lexsort((np.arange(5000), -scores))[:10]
        assert tree.order[best.rows[i]].tolist() == expected.tolist() and best.scores[i].tolist() == scores[expected].tolist()
