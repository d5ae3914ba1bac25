"""A text quality classifier: logistic regression over hashed word n-grams.

A document's features are its words, pairs of neighbouring words, and the same
for the words' shapes (``Aa,`` for ``Hello,``), each counted as a share of the
document. A pair that repeats one word is one feature, whatever the word. The
weights are trained with follow-the-regularised-leader updates, which keep a
weight at zero until its gradients add up to more than chance. A score is the
sparse dot product of features and weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.training import MAX_TRAINING_ROWS, feature_ids, fit, held_out
from shopflow.llm.words import Words, hash_strings, mix, split_words, text_slices

_BITS = 18
_REPEATED = 1
THRESHOLD = 0.7


def _pairs(left: np.ndarray, right: np.ndarray, kind: int) -> np.ndarray:
    joined = mix(left * np.uint64(0x9E3779B97F4A7C15) + right + np.uint64(kind))
    return (joined >> np.uint64(64 - _BITS)).astype(np.int64)


def word_ngrams(words: Words) -> list[np.ndarray]:
    """For every word of the texts, the ids of the n-grams that end there; id 0 stands for none, 1 for a repeated word."""
    shape = words.vocabulary
    for letters, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shape = pc.replace_substring_regex(shape, letters, sign)
    names, shapes = hash_strings(words.vocabulary), hash_strings(shape)
    singles = [feature_ids(words.vocabulary, 1, _BITS)[words.codes], feature_ids(shape, 2, _BITS)[words.codes]]
    pairs = []
    for kind, hashes in ((3, names[words.codes]), (4, shapes[words.codes])):
        ids = np.zeros(len(hashes), np.int64)
        ids[1:] = _pairs(hashes[:-1], hashes[1:], kind)
        pairs.append(ids)
    pairs[0][1:][words.codes[1:] == words.codes[:-1]] = _REPEATED
    first = words.starts[:-1][np.diff(words.starts) > 0]
    for ids in pairs:
        ids[first] = 0
    return [*singles, *pairs]


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of the n-grams; the one at 0 is the bias. Without both labels the bias alone says which there is."""
    z, n = np.zeros(1 << _BITS), np.zeros(1 << _BITS)
    rows = []
    words = split_words(texts)
    grams = np.stack(word_ngrams(words)) if len(words.codes) else np.empty((4, 0), np.int64)
    for start, stop in zip(words.starts[:-1], words.starts[1:]):
        ids, counts = np.unique(grams[:, start:stop], return_counts=True)
        values = counts / max(1, stop - start)
        used = ids > 0
        rows.append((np.append(ids[used], 0), np.append(values[used], 1.0)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for (ids, values), label in zip(rows, labels):
            w = weights(z[ids], n[ids])
            gradient = (1 / (1 + np.exp(-(w @ values))) - label) * values
            grown = n[ids] + gradient**2
            z[ids] += gradient - (np.sqrt(grown) - np.sqrt(n[ids])) / rate * w
            n[ids] = grown
    return weights(z, n)


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    words = split_words(texts)
    sums = np.zeros(len(words.codes) + 1)
    if len(words.codes):
        bias, table = weights[0], np.concatenate([[0.0], weights[1:]])
        np.cumsum(sum(table[ids] for ids in word_ngrams(words)), out=sums[1:])
    else:
        bias = weights[0]
    totals = sums[words.starts[1:]] - sums[words.starts[:-1]]
    return 1 / (1 + np.exp(-(bias + totals / np.maximum(1, np.diff(words.starts)))))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1, and predicted, 1 from a score of 0.7.

    Null and empty texts get the score of a text without n-grams. Repeated rows
    score alike, an empty table gives an empty result, and columns other than
    doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.record_batch([part.column("doc_id"), pa.array(score_texts(part.column("text"), weights), pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def classify_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Learn from the labelled documents outside the held-out fold, then score all."""
    return score_quality(docs, fit(docs, labels, "quality", train, max_training_rows))
