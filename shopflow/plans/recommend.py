"""Learn from browsing which products to show each shopper next.

Shoppers are grouped by the category they view most. A product's score in a group
is its share of the group's views, mixed with its share of all views, which counts
as much as ``PRIOR_VIEWS`` views: small groups follow the general taste, large ones
their own. A shopper gets the products with the highest scores that they have not
viewed yet.

The fitted model is two ranked lists, of all products and of each group's viewed
ones. Someone who has viewed m products finds their best ten among the first
10 + m of both, so no shopper is ever compared with all products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.ranking import number_rows
from shopflow.session import new_run_dir
from shopflow.sources.tables import write_and_read

PRIOR_VIEWS = 10_000
TEST_DAYS = 7


def browsing(rows: DataFrame) -> DataFrame:
    """What the model reads of item facts, stored once: user_id, item_id, category, event_date and viewed."""
    used = rows.where("item_id IS NOT NULL").select(
        "user_id", "item_id", F.coalesce("item_category", F.lit("")).alias("category"), "event_date",
        (F.col("event_name") == "view_item").alias("viewed"))
    return write_and_read(rows.sparkSession, used, new_run_dir(rows.sparkSession, "browsing"), used.schema)


def before_test_days(seen: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """The rows before the last ``days`` calendar days, which are left for judging the model."""
    latest = seen.agg(F.max("event_date")).first()[0]
    if latest is None:
        return seen
    return seen.where(F.col("event_date") < str(dt.date.fromisoformat(str(latest)) - dt.timedelta(days=days - 1)))


def shopper_groups(seen: DataFrame) -> DataFrame:
    """Each user with a view: user_id, their group (the category viewed most), and how many products they have viewed."""
    views = seen.where("viewed").groupBy("user_id", "category").agg(F.count("*").alias("views"))
    favourite = views.groupBy("user_id").agg(F.max(F.struct("views", "category"))["category"].alias("group"))
    known = seen.where("viewed").select("user_id", "item_id").distinct().groupBy("user_id").agg(F.count("*").alias("known"))
    return favourite.join(known, "user_id")


def fit(seen: DataFrame, shoppers: DataFrame, path: str, prior_views: int = PRIOR_VIEWS) -> tuple[DataFrame, DataFrame]:
    """Fit and save the two lists under ``path``: (place, item_id, share) of all products, (group, place, item_id, score) of groups.

    Places count from 0, the best first; products that tie are in the order of their ids.
    """
    spark, best_first = seen.sparkSession, lambda score: [F.col(score).desc(), F.col("item_id").asc()]
    total = max(1, seen.where("viewed").count())
    shares = seen.groupBy("item_id").agg((F.count_if("viewed") / total).alias("share"))
    overall = number_rows(shares, best_first("share"), "place")
    overall = write_and_read(spark, overall, f"{path}/all", overall.schema)

    views = seen.where("viewed").join(shoppers, "user_id").groupBy("group", "item_id").agg(F.count("*").alias("views"))
    scored = views.join(overall, "item_id").select("group", "item_id", (F.col("views") + prior_views * F.col("share")).alias("score"))
    placed = number_rows(scored, [F.col("group").asc(), *best_first("score")], "row")
    starts = placed.groupBy("group").agg(F.min("row").alias("start"))
    groups = placed.join(starts, "group").select("group", (F.col("row") - F.col("start")).alias("place"), "item_id", "score")
    return overall, write_and_read(spark, groups, f"{path}/groups", groups.schema)


def recommend(seen: DataFrame, shoppers: DataFrame, overall: DataFrame, groups: DataFrame, n: int = 10,
              prior_views: int = PRIOR_VIEWS) -> DataFrame:
    """The ``n`` best products for each shopper that they have not viewed: user_id, rank, item_id; fewer if no more exist."""
    places: Column = F.explode(F.sequence(F.lit(0).cast("long"), F.col("known") + n - 1)).alias("place")
    asked = shoppers.select("user_id", "group", places)
    of_group = asked.join(groups, ["group", "place"]).select("user_id", "item_id", "score")
    # A product of the group's list may come again from the general one, with a lower score that gives way.
    of_all = asked.join(overall, "place").select("user_id", "item_id", (prior_views * F.col("share")).alias("score"))
    offered = of_group.union(of_all).groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    new = offered.join(seen.where("viewed").select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= n).select("user_id", "rank", "item_id")
