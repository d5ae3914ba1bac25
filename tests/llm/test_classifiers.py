import random
import zlib

from samples import documents, odd_documents
from shopflow.llm.quality import classify_quality
from shopflow.llm.toxicity import classify_toxicity, drop_toxic, fit_toxicity

WORDS = "the sun rose over quiet hills while people went to work and birds sang near old stone walls".split()


def text(rng, n):
    words = [rng.choice(WORDS) for _ in range(n)]
    return " ".join(w + "." * (i % 7 == 6) for i, w in enumerate(words))


def corpus(spark, spoil):
    """Made-up documents; every fourth one is spoiled and labelled so."""
    rng = random.Random(8)
    rows = [(i, spoil(rng, text(rng, 60)) if i % 4 == 0 else text(rng, 60)) for i in range(800)]
    return documents(spark, rows), {i: i % 4 == 0 for i in range(800)}


def check(rows, spoiled, good):
    tested = [r for r in rows if r.held_out]
    assert {r.doc_id for r in tested} == {i for i in spoiled if zlib.crc32(str(i).encode()) % 4 == 2}
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.predicted == good) != spoiled[r.doc_id] for r in tested) > 0.95 * len(tested)  # a spoiled text isn't good


def test_quality_on_the_held_out_fold(spark):
    docs, spoiled = corpus(spark, lambda rng, t: " ".join(w.upper() + "!!" for w in t.split()))
    labels = spark.createDataFrame([(i, int(not bad)) for i, bad in spoiled.items()] + [(None, 1), (3, None), (4, 0)], "doc_id long, quality int")
    check(classify_quality(docs, labels).collect(), spoiled, good=1)
    odd = classify_quality(odd_documents(spark), labels).collect()
    assert len(odd) == odd_documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    assert classify_quality(docs.limit(0), labels).count() == 0


def spoil_sentence(rng, t):
    """One made-up rude word in the middle of the text."""
    words = t.split()
    words.insert(30, rng.choice(["grobbled", "grobbler", "snarfish"]))
    return " ".join(words)


def test_toxic_documents_and_their_sentences(spark):
    docs, spoiled = corpus(spark, spoil_sentence)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in spoiled.items()] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = classify_toxicity(docs, labels).collect()
    check(rows, spoiled, good=0)
    found = [r for r in rows if spoiled[r.doc_id] and r.predicted]
    assert sum(len(r.sentences) == 1 and ("grobbl" in r.sentences[0] or "snarf" in r.sentences[0]) for r in found) > 0.95 * len(found)
    weights = fit_toxicity(docs, labels)
    left = drop_toxic(docs, weights)
    assert left.columns == docs.columns and 590 <= left.count() <= 620
    odd = drop_toxic(odd_documents(spark), weights)
    assert odd.count() == odd_documents(spark).count() and {r.kept for r in odd.collect()} == {"own"}
    assert drop_toxic(docs.limit(0), weights).count() == 0
