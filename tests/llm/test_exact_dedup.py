import hashlib
import re
from collections import defaultdict

from samples import documents, odd_documents
from shopflow.llm.exact_dedup import drop_duplicates, duplicate_report


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, len(text or "")))
    out = []
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (-m[1], m[0] is None, m[0] or 0))
        kept_once = False
        for m in members:
            kept, kept_once = m == keep and not kept_once, kept_once or m == keep
            out.append((m[0], keep[0], len(members), kept, hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_report_equals_brute_force(spark):
    docs = odd_documents(spark).union(documents(spark, [(100, "o ne"), (90, "on e"), (80, "one"), (70, "on  e"), (60, "onE")]))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, duplicate_report(docs).collect()), key=repr) == expected(rows)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = odd_documents(spark)
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    bare = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in rows]
    assert len(bare) == len(set(bare)) and all(r.kept == "own" for r in rows)
    assert drop_duplicates(docs.limit(0)).count() == 0


def test_copies_of_one_text_are_spread_over_tasks(spark):
    docs = documents(spark, [(i, "same text") for i in range(400)] + [(None, "no id")])
    left = drop_duplicates(docs)
    assert sorted((r.text, r.doc_id) for r in left.collect()) == [("no id", None), ("same text", 0)]
    # Whole documents are looked up by their own id, never joined to all copies of their text.
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join Inner" not in plan
