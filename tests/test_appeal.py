"""Products' appeal apart from their positions. All sessions here are made up for the tests."""

import random
from collections import Counter

import pytest

from shopflow.plans.appeal import product_appeal


def rows(spark, data):
    """data: (session, item, position, list name, event name, second)."""
    df = spark.createDataFrame([(s, i, p, n, e, t) for s, i, p, n, e, t in data],
                               "session_id string, item_id string, position_in_list int, item_list_name string, event_name string, second long")
    return df.selectExpr("* except (second)", "timestamp_seconds(second) AS event_timestamp")


def browsing(seed):
    draw = random.Random(seed)
    for session in range(400):
        for place in [*range(1, 7), None]:
            item = f"p{draw.randrange(place or 1, 12 + (place or 0))}"
            yield str(session), item, place, "Deals", "view_item_list", 10
            if draw.random() < 0.5 / (place or 9):
                yield str(session), item, None, None, "view_item", draw.choice([9, 10, 30])
    yield "x", "never clicked", 77, "Deals", "view_item_list", 10
    yield "x", None, 1, "Deals", "view_item_list", 10
    yield "x", "no list", 1, None, "view_item_list", 10


def test_estimates_meet_their_conditions(spark):
    data = list(browsing(1))
    opened = {}
    for s, i, _, _, event, at in data:
        if event == "view_item":
            opened[s, i] = max(at, opened.get((s, i), 0))
    shown, by_item, by_place = Counter(), Counter(), Counter()
    for s, i, p, name, event, at in data:
        if event == "view_item_list" and i and name:
            shown[i, p] += 1
            hit = opened.get((s, i), -1) >= at
            by_item[i] += hit
            by_place[p] += hit
    found = {r.item_id: r for r in product_appeal(rows(spark, data)).collect()}
    assert {i: r.clicked for i, r in found.items()} == dict(by_item)
    assert all(r.impressions == sum(n for (i, _), n in shown.items() if i == r.item_id) for r in found.values())
    pull = {p: c / sum(n * found[i].appeal for (i, q), n in shown.items() if q == p) for p, c in by_place.items()}
    prior = sum(shown.values()) / sum(by_item.values())
    for i, r in found.items():
        expected = r.appeal * (prior + sum(n * pull[p] for (j, p), n in shown.items() if j == i))
        assert expected == pytest.approx(r.clicked + 1, rel=1e-8)


def test_without_clicks_or_rows(spark):
    data = [("1", "a", 1, "Deals", "view_item_list", 5), ("1", "a", None, None, "view_item", 4), ("1", "b", None, None, "view_item", 9)]
    assert [tuple(r) for r in product_appeal(rows(spark, data)).collect()] == [("a", 1, 0, None)]
    assert product_appeal(rows(spark, data).limit(0)).count() == 0
