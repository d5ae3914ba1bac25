"""Products recommended to shoppers. All users and views here are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from shopflow.plans import recommend

SEEN = "user_id string, item_id string, category string, event_date string, viewed boolean"


def expected(rows, n, prior):
    """Score every product for every user."""
    views, total = defaultdict(Counter), Counter()
    known, items = defaultdict(set), {r[1] for r in rows}
    for user, item, category, _, viewed in rows:
        if viewed:
            views[user][category] += 1
            total[item] += 1
            known[user].add(item)
    group = {u: max((n, c) for c, n in of.items())[1] for u, of in views.items()}
    in_group = Counter((group[u], i) for u, i, _, _, viewed in rows if viewed)
    share = {i: total[i] / sum(total.values()) for i in items}
    return {u: [i for _, i in sorted((-(in_group[group[u], i] + prior * share[i]), i) for i in items - known[u])[:n]] for u in group}


@pytest.mark.parametrize("prior", [0.5, 40])
def test_lists_equal_scores_of_all_products(spark, tmp_path, prior):
    draw = random.Random(3)
    rows = [(f"u{draw.randrange(12)}", f"p{int(draw.random() ** 2 * 40)}", f"c{draw.randrange(3)}", "2024-03-01", draw.random() < 0.8) for _ in range(400)]
    rows += [("all", f"p{i}", "", "2024-03-01", True) for i in range(38)] + [("no view", "p1", "", "2024-03-01", False)]
    seen = spark.createDataFrame(rows, SEEN)
    shoppers = recommend.shopper_groups(seen)
    lists = recommend.fit(seen, shoppers, str(tmp_path), prior)
    found = defaultdict(dict)
    for r in recommend.recommend(seen, shoppers, *lists, n=5, prior_views=prior).collect():
        found[r.user_id][r["rank"]] = r.item_id
    wanted = expected(rows, 5, prior)
    assert {u: [of[k] for k in sorted(of)] for u, of in found.items()} == {u: items for u, items in wanted.items() if items}
    assert all(sorted(of) == list(range(1, len(of) + 1)) for of in found.values())


def test_the_last_days_are_left_out(spark):
    rows = [("u", "p", "", f"2024-03-{day:02d}", True) for day in range(1, 11)]
    seen = spark.createDataFrame(rows, SEEN)
    assert recommend.before_test_days(seen).count() == 3
    assert recommend.before_test_days(seen.limit(0)).count() == 0
