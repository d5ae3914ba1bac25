"""Connected components of a graph of any size, as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import new_run_dir


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join the neighbours of each node to the smallest one: those above the node, or the node and those below it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.where("b < a")
    smallest = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = (near.where("b > a") if larger_only else near).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.union(smallest.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of long ids: each node, and component, the smallest node it is connected with.

    Neighbours are moved to the smallest of them, in turn for larger and smaller
    ones, until nothing changes; then every node is joined to its smallest.
    Nodes without an edge to another are not listed.
    """
    spark, path = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{path}/0")
    mark = F.bit_xor(F.xxhash64("a", "b"))
    step, before, current = 0, None, spark.read.parquet(f"{path}/0")
    while (state := tuple(current.agg(F.count("*"), mark).first())) != before:
        step, before = step + 1, state
        _towards_smallest(_towards_smallest(current, True), False).write.parquet(f"{path}/{step}")
        current = spark.read.parquet(f"{path}/{step}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
