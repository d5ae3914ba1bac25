"""Exact top-k search by inner product with paged metric trees.

Vectors get one more component that gives all the same length, so that the
largest inner product is the nearest neighbour, and distances obey the triangle
inequality. Vectors are dealt into blocks and each block is indexed by a tree:
an entry holds a routing vector, the radius that covers all below it, and its
distance to the routing vector above. A search opens the most promising entry
first. It skips an entry if the stored distances alone show that nothing below
can reach the k-th best score so far, and ends when no entry can. Many queries
go through a tree together, so that a page meets them in one matrix product.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import new_run_dir

_BLOCK_ROWS = 16_384
_QUERY_ROWS = 1024
_PAGE = 256
_FANOUT = 16
_SLACK = 1e-6


class Node(NamedTuple):
    """A page. Inner pages hold routing vectors with radii and children, leaves a run of the tree's vectors."""

    to_parent: np.ndarray
    points: np.ndarray | None
    radii: np.ndarray | None
    children: list | None
    rows: slice | None


class MetricTree:
    """An index over integer vectors; ``keys`` settle ties, the smaller first.

    The tree keeps its vectors page by page: ``order`` tells which given row each one is.
    """

    def __init__(self, vectors: np.ndarray, keys: np.ndarray):
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.reach = squares.max(initial=0.0)
        points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        order: list[np.ndarray] = []
        self.root = self._build(points, np.arange(len(vectors)), None, order)
        self.order = np.concatenate(order) if order else np.empty(0, np.int64)
        small = np.abs(vectors).max(initial=0) < 1 << 24
        self.vectors, self.keys = vectors[self.order].astype(np.int32 if small else np.int64), keys[self.order]

    def _leaf(self, rows: np.ndarray, above: np.ndarray, order: list[np.ndarray]) -> Node:
        start = sum(map(len, order))
        ranked = np.argsort(above, kind="stable")
        order.append(rows[ranked])
        return Node(above[ranked], None, None, None, slice(start, start + len(rows)))

    def _build(self, points: np.ndarray, rows: np.ndarray, parent: np.ndarray | None, order: list[np.ndarray]) -> Node:
        own = points[rows]
        above = np.zeros(len(rows)) if parent is None else np.linalg.norm(own - parent, axis=1)
        if len(rows) <= _PAGE:
            return self._leaf(rows, above, order)
        # Routing vectors far from each other: each next one is the farthest from those chosen.
        chosen, nearest = [int(above.argmax())], np.full(len(rows), np.inf)
        owner = np.zeros(len(rows), np.int64)
        for n in range(_FANOUT):
            distance = np.linalg.norm(own - own[chosen[n]], axis=1)
            owner[distance < nearest] = n
            nearest = np.minimum(nearest, distance)
            chosen.append(int(nearest.argmax()))
        used = np.unique(owner)
        if len(used) == 1:  # all the same: pages of any rows do
            cuts = np.array_split(np.arange(len(rows)), -(-len(rows) // _PAGE))
            leaves = [self._leaf(rows[cut], np.linalg.norm(own[cut] - own[cut[0]], axis=1), order) for cut in cuts]
            firsts = np.array([cut[0] for cut in cuts])
            return Node(above[firsts], own[firsts], np.array([leaf.to_parent.max() for leaf in leaves]), leaves, None)
        routing = np.array(chosen)[used]
        children = [self._build(points, rows[owner == n], own[chosen[n]], order) for n in used]
        radii = np.array([nearest[owner == n].max() for n in used])
        return Node(above[routing], own[routing], radii, children, None)

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> Best:
        """The ``k`` largest inner products with each query, without the given row ``own`` (-1 for none).

        All queries go through the tree together, a page being opened for those that it can still serve.
        """
        best = Best(len(queries), k, self.keys)
        places = np.full(len(self.order) + 1, -1)
        places[self.order] = np.arange(len(self.order))
        own = places[own]
        squares = (queries.astype(np.float64) ** 2).sum(axis=1)
        # Doubles hold every product of small integers exactly, and multiply faster.
        exact = max(np.abs(queries).max(initial=0), np.abs(self.vectors).max(initial=0)) ** 2 * max(queries.shape[1], 1) < 1 << 53
        asked = queries.astype(np.float64 if exact else np.int64)
        limits = np.full(len(queries), np.inf)  # distances beyond which no row can reach the k-th best score
        everyone = np.arange(len(queries))
        queue = [(0.0, 0, self.root, everyone, np.zeros(len(queries)), None)]
        opened = 0
        while queue:
            _, _, node, who, closest, up = heapq.heappop(queue)
            served = closest <= limits[who]
            who = who[served]
            if not len(who):
                continue
            reach = 0.0 if node.radii is None else node.radii
            near = np.ones(len(node.to_parent), bool)
            if up is not None:  # stored distances to the routing vector above rule entries out without a computation
                up = up[served]
                near = (node.to_parent + reach >= (up - limits[who]).min()) & (node.to_parent - reach <= (up + limits[who]).max())
            if node.rows is not None:
                rows = np.arange(node.rows.start, node.rows.stop)[near]
                scores = (asked[who] @ self.vectors[rows].T.astype(asked.dtype)).astype(np.int64)
                changed = best.add(who, rows, scores, own)
                least = best.scores[changed, -1].astype(np.float64)
                reachable = np.sqrt(np.maximum(squares[changed] + self.reach - 2.0 * least, 0.0)) * (1 + _SLACK) + _SLACK
                limits[changed] = np.where(best.rows[changed, -1] >= 0, reachable, np.inf)
                continue
            entries = np.flatnonzero(near)
            points = node.points[entries]
            products = queries[who].astype(np.float64) @ points[:, :-1].T
            distances = np.sqrt(np.maximum(squares[who][:, None] + (points * points).sum(axis=1) - 2 * products, 0.0))
            bounds = np.maximum(distances - node.radii[entries] - _SLACK * (1 + distances), 0.0)
            for i, entry in enumerate(entries):
                possible = bounds[:, i] <= limits[who]
                if possible.any():
                    opened += 1
                    part = bounds[possible, i]
                    heapq.heappush(queue, (float(part.mean()), opened, node.children[entry], who[possible], part, distances[possible, i]))
        return best


class Best:
    """The ``k`` best rows of each query so far, best first; -1 where there are fewer."""

    def __init__(self, queries: int, k: int, keys: np.ndarray):
        self.keys = keys
        self.rows = np.full((queries, k), -1)
        self.scores = np.full((queries, k), np.iinfo(np.int64).min)

    def add(self, who: np.ndarray, rows: np.ndarray, scores: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Take in the scores of some queries with some rows; returns the queries whose best rows may have changed."""
        k = self.rows.shape[1]
        least = self.scores[who, -1]
        if len(rows) > k:
            least = np.maximum(least, np.partition(scores, len(rows) - k - 1, axis=1)[:, len(rows) - k - 1])
        query, found = np.nonzero(scores >= least[:, None])
        score, query, found = scores[query, found], who[query], rows[found]
        other = found != own[query]
        score, query, found = score[other], query[other], found[other]
        changed = np.unique(query)
        query = np.concatenate([np.repeat(changed, k), query])
        score, found = np.concatenate([self.scores[changed].ravel(), score]), np.concatenate([self.rows[changed].ravel(), found])
        order = np.lexsort((np.where(found < 0, np.iinfo(np.int64).max, self.keys[found]), ~score, query))
        first = np.searchsorted(query[order], changed)
        kept = order[first[:, None] + np.arange(k)]
        self.scores[changed], self.rows[changed] = score[kept], found[kept]
        return changed


def _usable(scaled: str) -> F.Column:
    sound = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(scaled).isNotNull() & sound


def top_products(vectors: DataFrame, every: int, k: int, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the largest inner products, for each row whose vec_id is divisible by ``every``.

    Components are scaled and floored to integers first. Columns: query_id, rank
    from 1, vec_id and score; ties go to the smaller vec_id. A row is no match of
    its own, but another row that repeats its vec_id is. Vectors that are null or
    hold a null or non-finite component take no part, nor do rows without a
    vec_id; vectors are compared with those of as many components only. Other
    columns are not read, and an empty table gives an empty result.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    scaled = vectors.where("vec_id IS NOT NULL").select("vec_id", F.transform("embedding", lambda x: x.cast("double") * scale).alias("x"))
    whole = scaled.where(_usable("x")).select("vec_id", F.transform("x", lambda x: F.floor(x).cast("long")).alias("x"), F.size("x").alias("width"))
    whole.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    blocks = 1 + rows.count() // _BLOCK_ROWS

    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["vec_id", "row"])
        tree = MetricTree(np.array(block["x"].tolist(), np.int64).reshape(len(block), -1), block["vec_id"].to_numpy())
        packed = pickle.dumps((tree, block["row"].to_numpy()))
        return pd.DataFrame({"width": block["width"].iloc[:1], "block": block["block"].iloc[:1], "tree": [packed]})

    trees = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    trees.groupBy("width", "block").applyInPandas(build, "width int, block int, tree binary").write.parquet(f"{path}/trees")

    asked = rows.where(F.col("vec_id") % every == 0).select("width", F.struct("row", "vec_id", "x").alias("query"))
    share = F.pmod(F.xxhash64("query.row"), F.lit(1 + asked.count() // _QUERY_ROWS))
    asked = asked.groupBy("width", share.alias("share")).agg(F.collect_list("query").alias("queries"))
    pairs = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(spark.read.parquet(f"{path}/trees"), ["width", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, packed in zip(batch.column("queries"), batch.column("tree")):
                tree, numbers = pickle.loads(packed.as_py())
                place = {number: i for i, number in enumerate(numbers.tolist())}
                asked = queries.values
                own = np.array([place.get(row, -1) for row in asked.field("row").to_pylist()])
                best = tree.search(asked.field("x").flatten().to_numpy().reshape(len(asked), -1), k, own)
                query, rank = np.nonzero(best.rows >= 0)
                found = best.rows[query, rank]
                ids = [asked.field(name).take(pa.array(query)) for name in ("row", "vec_id")]
                yield pa.record_batch([*ids, pa.array(tree.keys[found]), pa.array(best.scores[query, rank])], ["row", "query_id", "vec_id", "score"])

    found = pairs.select("queries", "tree").mapInArrow(search, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
