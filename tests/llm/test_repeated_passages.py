import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from samples import documents, odd_documents
from shopflow.llm import repeated_passages
from shopflow.llm.repeated_passages import maximal_repeats, repeat_report


def expected(rows):
    """Walk through all 100-byte strings in order, keeping those met before."""
    met, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in met:
                gone[i : i + 100] = [True] * 100
            met.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("pieces_level", [repeated_passages._PIECES_LEVEL, 2])
def test_report_equals_brute_force(spark, monkeypatch, pieces_level):
    monkeypatch.setattr(repeated_passages, "_PIECES_LEVEL", pieces_level)  # the smaller one deals out most repeats as windows
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [letters(n) for n in (80, 99, 100, 101, 160, 400)]
    rows = [(i, "".join(rng.choice([letters(rng.randrange(60)), rng.choice(passages)]) for _ in range(rng.randrange(9)))) for i in range(300)]
    rows += [(400, "ab" * 70), (401, "x" * 101), (402, "x" * 99), (403, "abc" * 300), (404, rows[3][1]), (405, rows[3][1])]
    docs = documents(spark, rows).union(odd_documents(spark))
    assert sorted(map(tuple, repeat_report(docs).collect()), key=repr) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert repeat_report(docs.limit(0)).count() == 0


def test_a_passage_in_most_documents_is_spread_over_buckets():
    rng = random.Random(1)
    passage, letters = rng.randbytes(300), [rng.randbytes(120) for _ in range(3000)]
    texts = [own + passage + own[::-1] for own in letters]
    row = {"chunk": b"chunk", "doc_ids": list(range(3000)), "sizes": [len(t) for t in texts], "texts": repeated_passages._pack(b"".join(texts))}
    counts = np.unique(repeated_passages._anchor_hashes(row), return_counts=True)[1]
    row["levels"] = np.frexp(counts)[1].astype(np.uint8).tobytes()
    dealt = repeated_passages._deal_pieces(50)([pa.RecordBatch.from_pylist([row])])
    sizes = Counter()
    for part in dealt:
        sizes[part["bucket"][0].as_py()] += len(part["ids"][0].as_py() or b"") // 8
    assert len(sizes) == 50 and max(sizes.values()) < 2 * sum(sizes.values()) / 50


def test_maximal_repeats_list_all_occurrences():
    rng = random.Random(2)
    for _ in range(80):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(3, 14))) for _ in range(4)]
        places = {}
        for t, text in enumerate(texts):
            for i in range(len(text)):
                for j in range(i + 3, len(text) + 1):
                    places.setdefault(text[i:j], []).append((t, i))
        wanted = set()
        for string, at in places.items():
            before = {texts[t][i - 1] if i else (t, i) for t, i in at}
            after = {texts[t][i + len(string)] if i + len(string) < len(texts[t]) else (t, i) for t, i in at}
            if len(at) > 1 and len(before) > 1 and len(after) > 1:
                wanted.add((len(string), tuple(sorted(at))))
        assert {(n, tuple(sorted(at))) for n, at in maximal_repeats(texts, 3)} == wanted
