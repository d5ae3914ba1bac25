"""All personal data in these tests is made up."""

import hashlib
import itertools
import random
import re

import numpy as np
from samples import documents, odd_documents

from shopflow.llm.personal_data import KINDS, base_spans, find_personal_data, fit_personal_data, passes_luhn, tagged_spans
from shopflow.llm.personal_data_examples import EXAMPLES, labelled_sentences, read_marks
from shopflow.llm.word_tagger import Tagger, contexts, fit_tagger, shape_words

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Each pattern as it stands, then its check."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def test_patterns_equal_their_plain_form():
    rng = random.Random(5)
    parts = ["a", "B-", ".", "@", "@b.c", "x@y", "1", "22", "255", "256", "0", "10.0.0.1", " ", "-", "+", "+1", "(212) 555-0187", "4111111111111111",
             "4111 1111-1111 1111", "%", "ü", "\n", ")", "007.1.2.3"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert base_spans(text) == plain_spans(text), text


def test_luhn():
    assert passes_luhn("4111111111111111") and passes_luhn("79927398713") and not passes_luhn("4111111111111112")


def test_long_runs_take_no_longer():
    for run in ("a" * 3_000_000, "1" * 3_000_000, "1 " * 1_500_000, "a@" * 1_500_000, "1." * 1_500_000, "+1" * 1_500_000, "+1" + " " * 3_000_000):
        base_spans(run)


def test_search_equals_all_taggings():
    rng = np.random.default_rng(6)
    text = "ab 12 Cd, x\n9 (zz) 7"
    words = shape_words(text)
    assert [text[a:b] for a, b in zip(words.starts, words.ends)] == ["ab", "12", "Cd", ",", "x", "9", "(", "zz", ")", "7"]
    for scale in (0.3, 1.0, 3.0):
        weights = fit_tagger([("a", [("one", 0, 1), ("two", 0, 0)])], steps=1)
        tagger = Tagger(weights.kinds, rng.normal(0, scale, weights.by_shape.shape), np.array([2 * scale, 0, 0]), rng.normal(0, scale, (3, 3)))
        scores = tagger.scores(contexts(words))
        expected = []
        for line in (scores[:5], scores[5:]):
            def total(tags):
                chain = [0, *tags, 0]
                return sum(s[t] for s, t in zip(line, tags)) + sum(tagger.moves[a, b] for a, b in zip(chain, chain[1:]))

            expected += max(itertools.product(range(3), repeat=len(line)), key=total)
        assert tagger.tags(words).tolist() == expected


def test_tagger_learns_its_sentences_and_new_ones(spark):
    tagger = fit_personal_data(labelled_sentences(spark))
    marked = [read_marks(line) for line in EXAMPLES]
    found = tagged_spans([text for text, _ in marked], tagger)
    right = sum([(kind, a, b) for a, b, kind in spans] == expected for spans, (_, expected) in zip(found, marked))
    assert right >= 0.95 * len(marked)
    new = ['so the token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" was', "It rained on 17 days in 2021, he said.", ""]
    assert [[(a, b, kind) for a, b, kind in spans] for spans in tagged_spans(new, tagger)] == [[(16, 56, "secret")], [], []]


def test_long_texts_are_tagged_whole(spark):
    tagger = fit_personal_data(labelled_sentences(spark))
    key = 'the token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" was'
    text = "\n".join(["plain words only"] * 80_000 + [key] + ["more of them"] * 80_000 + [key, "é" * 1_200_000, key])
    spans = tagged_spans(["x", text, key], tagger)
    expected = [(match.start(), match.end(), "secret") for match in re.finditer("0a1b[0-9a-f]*", text)]
    assert spans == [[], expected, [(13, 53, "secret")]]


def test_documents_with_odd_rows(spark):
    tagger = fit_personal_data(labelled_sentences(spark))
    docs = odd_documents(spark).unionByName(documents(spark, [(50, "é ann@example.org, 10.0.0.1"), (51, 'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"')]))
    found = find_personal_data(docs, tagger)
    rows = found.collect()
    assert len(rows) == docs.count()
    by_id = {row.doc_id: row for row in rows}
    base = "email:2:17,ip:19:27"
    assert by_id[50][1:] == (1, 1, 0, 0, hashlib.sha256(base.encode()).hexdigest(), base)
    assert by_id[51].spans == "secret:9:49" and by_id[51].base_sha256 == by_id[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_personal_data(docs.limit(0), tagger).count() == 0
    none = fit_personal_data(labelled_sentences(spark).limit(0))
    assert {row.spans for row in find_personal_data(docs, none).collect()} == {"", base}
