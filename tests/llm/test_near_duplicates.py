import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import documents, odd_documents
from shopflow.llm import jaccard_join
from shopflow.llm.components import connected_components
from shopflow.llm.jaccard_join import drop_near_duplicates, near_duplicates


def expected(rows):
    """Compare every pair of documents that share a shingle."""
    sets, holders = [], defaultdict(list)
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for n, shingles in enumerate(sets):
        shared = Counter(m for s in shingles for m in holders[s])
        for m, k in shared.items():
            if 100 * k >= 75 * (len(shingles) + len(sets[m]) - k):
                old, new = group[n], group[m]
                group = [new if g == old else g for g in group]
        for s in shingles:
            holders[s].append(n)
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((doc_id, len(s), least.get(g)) for (doc_id, _), s, g in zip(rows, sets, group)), key=repr)


def edited(rng, words, share):
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in words)


@pytest.mark.parametrize("cell_weight", [jaccard_join._CELL_WEIGHT, 5000])
def test_groups_equal_brute_force(spark, monkeypatch, cell_weight):
    monkeypatch.setattr(jaccard_join, "_CELL_WEIGHT", cell_weight)  # the smaller one deals groups into rings and blocks
    rng = random.Random(6)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 9, 40, 200]))]
        rows += [(rng.randrange(10**6), edited(rng, base, share)) for share in [0, 0, *(rng.random() / 12 for _ in range(12))]]
    base = [f"v{i}" for i in range(150)]
    rows += [(2_000_000 + i, edited(rng, base, 0.025)) for i in range(150)]
    passage = " ".join(f"p{i}" for i in range(30))
    rows += [(3_000_000 + i, f"{passage} {edited(rng, base[: i % 50], 1)}") for i in range(100)]
    docs = documents(spark, rows).union(odd_documents(spark))
    found = near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected([(r.doc_id, r.text) for r in docs.collect()])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    filled = [r.doc_id for r in left.collect() if (r.text or "").strip()]
    assert Counter(filled) == Counter(r.doc_id for r in found if r.kept and r.n_shingles)
    assert set(filled) - {None} == {r.component_id for r in found if r.n_shingles} - {None}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_other_columns_may_have_any_name(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a b c"), (3, "d")]).withColumn("first_id", F.lit(0))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_rings_dealt_several_times_lose_no_link(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jaccard_join, "_CELL_WEIGHT", 0)  # no cell is compared whole, so rings are dealt until nothing is left
    rng, sets = random.Random(4), []
    for region in range(400):
        base = range(100 * region, 100 * region + 14)
        sets += [(region, frozenset(rng.sample(base, rng.randrange(8, 13)))) for _ in range(5)]
    sets = list(dict.fromkeys(sets))
    group = list(range(len(sets)))
    for a, (region, left) in enumerate(sets):
        for b in range(a):
            if sets[b][0] == region and 4 * len(left & sets[b][1]) >= 3 * len(left | sets[b][1]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: n for n, g in reversed(list(enumerate(group)))}
    wanted = {n: least[g] for n, g in enumerate(group) if group.count(g) > 1}

    candidates = spark.createDataFrame([(n, 0, len(s), [r]) for n, (r, s) in enumerate(sets)], "node long, unique long, held long, regions array<long>")
    packed = [(n, np.array(sorted(s), np.uint64).tobytes()) for n, (_, s) in enumerate(sets)]
    found = jaccard_join._components(candidates, spark.createDataFrame(packed, "node long, shingles binary"), str(tmp_path))
    assert {r.node: r.component for r in found.collect()} == wanted


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    found = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (500, 500)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 130)]
