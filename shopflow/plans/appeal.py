"""Estimate how much a product draws clicks by itself, apart from where lists showed it.

A product at the top of a list is clicked more often whatever it is. The expected
clicks of product i at position p are taken as shown(i, p) * appeal(i) * pull(p),
and every product starts with one click on N / C impressions at average pull, so
that rarely shown products don't get extreme estimates. The estimates are the
only ones for which the expected clicks of each product and of each position
equal the clicks they got.

They are found in rounds: each product's appeal from the pull of the positions,
in the tasks that hold the products, then each position's pull from the appeal.
Only the pull moves between rounds, one number for each position in a list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import new_run_dir

# Stands for a missing position; positions are 32-bit numbers.
_NO_POSITION = -(1 << 40)
_TOLERANCE = 1e-10
_MAX_ROUNDS = 500
_REMEMBERED = 8


def list_impressions_and_clicks(rows: DataFrame) -> DataFrame:
    """Per product and position: how often lists showed it, and how often the session then opened it.

    ``rows`` are item facts with their events. An impression counts as clicked if the
    same session opens the product's page at the same time or later.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "appeal")
    opened = F.col("event_name") == "view_item"
    shown = (F.col("event_name") == "view_item_list") & F.col("item_list_name").isNotNull()
    position = F.coalesce(F.col("position_in_list").cast("long"), F.lit(_NO_POSITION)).alias("position")
    used = rows.where(F.col("item_id").isNotNull() & (opened | shown))
    used.select("session_id", "item_id", position, F.unix_micros("event_timestamp").alias("at"), opened.alias("opened")).write.parquet(path)
    stored = spark.read.parquet(path)
    last = stored.where("opened").groupBy("session_id", "item_id").agg(F.max("at").alias("last_opened"))
    joined = stored.where("NOT opened").join(last, ["session_id", "item_id"], "left")
    return joined.groupBy("item_id", "position").agg(F.count("*").alias("shown"), F.count_if(F.col("last_opened") >= F.col("at")).alias("clicked"))


def settle(step: Callable[[np.ndarray], np.ndarray], x: np.ndarray) -> np.ndarray:
    """The point that ``step`` leaves in place, from steps extrapolated by the last few changes (Anderson's method).

    Where an extrapolation leads away from the point, plain steps go on from there.
    """
    points, changes, best = [], [], np.inf
    for _ in range(_MAX_ROUNDS):
        after = step(x)
        change = after - x
        size = np.abs(change).max(initial=0.0)
        if size < _TOLERANCE:
            return after
        if size > 2 * best:
            points, changes = [], []
        best = min(best, size) if changes else size
        points, changes = [*points[-_REMEMBERED:], after], [*changes[-_REMEMBERED:], change]
        x = after
        if len(points) > 1:
            weights = np.linalg.lstsq(np.diff(changes, axis=0).T, change, rcond=None)[0]
            x = after - np.diff(points, axis=0).T @ weights
    raise ArithmeticError(f"the pull of positions still changes by {size} after {_MAX_ROUNDS} rounds")


def _appeal(products: pd.DataFrame, places: np.ndarray, pull: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each product's appeal for a given pull; and for each of its positions the product, place in ``places`` and impressions."""
    owner = np.repeat(np.arange(len(products)), products["positions"].map(len))
    at = np.searchsorted(places, np.concatenate(products["positions"].to_list()))
    shown = np.concatenate(products["shown"].to_list()).astype(float)
    expected = np.bincount(owner, shown * pull[at], len(products))
    return (products["clicked"].to_numpy() + 1) / (prior + expected), owner, at, shown


def product_appeal(rows: DataFrame) -> DataFrame:
    """One row per product that a list has shown: item_id, impressions, clicked and appeal (null if nothing was clicked)."""
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "appeal")
    list_impressions_and_clicks(rows).write.parquet(f"{path}/places")
    counts = spark.read.parquet(f"{path}/places")
    places = counts.groupBy("position").agg(F.sum("shown").alias("shown"), F.sum("clicked").alias("clicked")).orderBy("position").toPandas()
    together = F.collect_list(F.struct("position", "shown"))
    products = counts.groupBy("item_id").agg(together.alias("at"), F.sum("shown").alias("impressions"), F.sum("clicked").alias("clicked"))
    products = products.select("item_id", "impressions", "clicked", F.col("at.position").alias("positions"), F.col("at.shown").alias("shown"))
    if not places["clicked"].sum():
        return products.select("item_id", "impressions", "clicked", F.lit(None).cast("double").alias("appeal"))
    products.write.parquet(f"{path}/products")
    products = spark.read.parquet(f"{path}/products")

    position, clicks = places["position"].to_numpy(), places["clicked"].to_numpy(float)
    prior, total, pulling = places["shown"].sum() / clicks.sum(), products.count(), clicks > 0

    def pull_of(logs: np.ndarray) -> np.ndarray:
        pull = np.zeros(len(clicks))
        pull[pulling] = np.exp(logs)
        return pull

    def step(logs: np.ndarray) -> np.ndarray:
        pull = pull_of(logs)

        def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weight, appeal_sum = np.zeros(len(position)), 0.0
            for batch in batches:
                if len(batch):
                    appeal, owner, at, shown = _appeal(batch, position, pull, prior)
                    weight += np.bincount(at, shown * appeal[owner], len(position))
                    appeal_sum += appeal.sum()
            yield pd.DataFrame({"place": np.arange(-1, len(position)), "weight": np.append(appeal_sum, weight)})

        sums = products.select("clicked", "positions", "shown").mapInPandas(weigh, "place int, weight double")
        found = sums.groupBy("place").agg(F.sum("weight").alias("weight")).toPandas().sort_values("place")["weight"].to_numpy()
        # Summed over all products and positions, the conditions fix the sum of the appeal; meeting it in each round saves many.
        scale = total / prior / found[0]
        return np.log(clicks[pulling] / (scale * found[1:][pulling]))

    pull = pull_of(settle(step, np.zeros(int(pulling.sum()))))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["item_id", "impressions", "clicked"]].assign(appeal=_appeal(batch, position, pull, prior)[0])

    return products.mapInPandas(rate, "item_id string, impressions long, clicked long, appeal double")
