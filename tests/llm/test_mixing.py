import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from samples import documents, odd_documents
from shopflow.llm.mixing import extra_arcs, mix_documents, mix_plan, mix_report, source_targets


def expected_targets(sizes):
    """Raise targets by weight and cap them one round after the other."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        level = (total - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: 3 * sizes[s] for s in over}


def test_targets_stop_at_three_times_the_source(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 7, "Z": 400, "é": 90, None: 3}, {"a": 5}, {"a": 0, "b": 0}, {"a": 0, "b": 9, "c": 2}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        expected = expected_targets(sizes)
        assert len(rows) == len(sizes)
        assert all(math.isclose(r.target, expected[r.source], abs_tol=1e-9) for r in rows)


def test_taken_words_come_near_the_targets(spark):
    docs = documents(spark, [(i, "w " * (1 + i % 7), "abcd"[i % 4 if i % 2 else 0]) for i in range(6000)])
    rows = mix_report(docs).collect()
    target, taken = {r.source_size: r.target for r in rows}, Counter()
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
    assert all(abs(taken[s] - t) < 0.08 * t for s, t in target.items())
    assert sorted(rows) == sorted(mix_report(docs.repartition(3)).collect())


def test_small_uneven_sources_miss_their_targets_by_one_document_at_most(spark):
    docs = documents(spark, [(i, "w " * (1 + i * i % 97), s) for i, s in enumerate(["a", "b", "c", None, "e"] * 50)] + [(999, "w " * 800, "c"), (1000, None, "f")])
    for seed in range(3):
        rows = mix_plan(docs, seed=seed)[0].select("source", "mix.*").collect()
        by_source = defaultdict(list)
        for r in rows:
            by_source[r.source].append(r)
        assert len(rows) == 252
        for of in by_source.values():
            assert {r.copies - math.floor(r.target / max(1, r.source_size)) for r in of} <= {0, 1}
            assert abs(sum(r.size * r.copies for r in of) - of[0].target) <= max(r.size for r in of) + 1


def test_a_document_is_drawn_with_the_chance_of_its_source(spark):
    rows = spark.createDataFrame([("s", d, size) for d, size in ((-9, 5), (-3, 1), (0, 0), (4, 30), (1 << 60, 4))], "source string, draw long, size long")
    targets = spark.createDataFrame([("s", 40, 58.0)], "source string, source_size long, target double")
    begins = {-9: 0, -3: 5, 4: 6, 1 << 60: 36}
    for seed in range(12):
        arc = extra_arcs(rows, targets, seed).first()
        start = spark.range(1).select(F.pmod(F.xxhash64(F.lit(seed), F.lit("s")), F.lit(40))).first()[0]
        for draw, at in begins.items():
            after, before = draw >= arc.first_draw, draw < arc.stop_draw
            assert ((after or before) if arc.wraps else (after and before)) == ((at - start) % 40 < 18)


def test_mix_emits_each_document_as_often_as_planned(spark):
    docs = odd_documents(spark)
    plan = Counter()
    for r in mix_report(docs).collect():
        plan[r.doc_id] += r.taken
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.kept == "own"
    assert +words == +plan
    assert mix_documents(docs.limit(0)).count() == 0
