"""Ranks of lists and scans of stored files. All rows are made up for the tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopflow.operators.ranking import dense_rank
from shopflow.plans import metrics


def shown(spark, rows):
    """rows: (item_list_name, event_name, times)."""
    data = [(name, event) for name, event, times in rows for _ in range(times)]
    return spark.createDataFrame(data, "item_list_name string, event_name string")


def test_lists_are_ranked_by_click_rate(spark):
    view = shown(spark, [("half", "view_item_list", 4), ("half", "view_item", 2), ("also half", "view_item_list", 2), ("also half", "view_item", 1),
                         ("none", "view_item_list", 3), ("clicks only", "view_item", 2), ("other", "purchase", 1), ("best", "view_item_list", 1), ("best", "view_item", 3),
                         ("none", "VIEW_ITEM", 5)])
    rows = {r.item_list_name: tuple(r)[1:] for r in metrics.list_ctr(view).collect()}
    assert rows == {"best": (1, 3, 3.0, 1), "half": (4, 2, 0.5, 2), "also half": (2, 1, 0.5, 2), "none": (3, 0, 0.0, 3),
                    "clicks only": (0, 2, None, 4), "other": (0, 0, None, 4)}
    assert metrics.list_ctr(view.limit(0)).count() == 0


def test_dense_rank_equals_a_sorted_list(spark):
    values = [None if i % 11 == 0 else i * i % 37 for i in range(500)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(7)
    ranked = dense_rank(df, "v", F.desc_nulls_last("v"), "rank")
    order = sorted({v for v in values if v is not None}, reverse=True) + [None]
    assert {r.id: r["rank"] for r in ranked.collect()} == {i: order.index(v) + 1 for i, v in enumerate(values)}
    # No window takes all rows into one task: the only one runs over a row for each partition.
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "dense_rank" not in plan


def store(root, place, content):
    path = Path(root, place)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
