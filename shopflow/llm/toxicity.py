"""Find toxic documents and the sentences that make them so.

Labels are known for documents only. Each sentence gets a probability from its
words and their beginnings, and a document is toxic unless all its sentences are
harmless: 1 - (1 - p1)(1 - p2)... Training on that product moves the weight of a
toxic document onto the few sentences that explain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import free_name
from shopflow.llm.training import MAX_TRAINING_ROWS, feature_ids, fit, held_out
from shopflow.llm.words import Words, split_words, text_slices

_BITS = 18
_BEGINNINGS = (3, 4, 5, 6)
_BATCH = 64
THRESHOLD = 0.3


class Sentences(NamedTuple):
    """Words in sentences: sentence ``i`` starts at word ``starts[i]``; text ``t`` holds sentences ``texts[t]:texts[t + 1]``."""

    words: Words
    starts: np.ndarray
    texts: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """A sentence ends with a word that ends in a full stop, question or exclamation mark, or with the text."""
    words = split_words(texts)
    ends = pc.match_substring_regex(words.vocabulary, r"[.!?]$").to_numpy(zero_copy_only=False)[words.codes]
    opens = np.concatenate([[True], ends[:-1]]) if len(ends) else ends
    opens[words.starts[:-1][np.diff(words.starts) > 0]] = True
    starts = np.flatnonzero(opens)
    return Sentences(words, starts, np.searchsorted(starts, words.starts))


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """For each word, the ids of its letters in lower case and of their first 3 to 6; 0 where it has no more letters."""
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", "")
    ids = np.empty((len(vocabulary), 1 + len(_BEGINNINGS)), np.int64)
    size = pc.utf8_length(letters).to_numpy(zero_copy_only=False)
    ids[:, 0] = np.where(size > 0, feature_ids(letters, 1, _BITS), 0)
    for column, n in enumerate(_BEGINNINGS, 1):
        ids[:, column] = np.where(size >= n, feature_ids(pc.utf8_slice_codeunits(letters, 0, n), 1 + n, _BITS), 0)
    return ids


def _sentence_odds(sentences: Sentences, values: np.ndarray, bias: float) -> np.ndarray:
    if not len(sentences.starts):
        return np.empty(0)
    return bias + np.add.reduceat(values[sentences.words.codes], sentences.starts)


def _harmless(sentences: Sentences, odds: np.ndarray) -> np.ndarray:
    """The log of the probability that all sentences of a text are harmless."""
    sums = np.concatenate([[0.0], np.cumsum(-np.logaddexp(0, odds))])
    return np.minimum(sums[sentences.texts[1:]] - sums[sentences.texts[:-1]], 0.0)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 12, rate: float = 0.3, l1: float = 2e-4) -> np.ndarray:
    """Weights of the words' features; the one at 0 is the bias of a sentence. Small samples get up to five times the epochs."""
    epochs = max(epochs, min(5 * epochs, 20_000 // max(1, len(labels))))
    weights, squares = np.zeros(1 << _BITS), np.full(1 << _BITS, 1e-2)
    weights[0] = -7.0
    batches = [(split_sentences(texts.slice(i, _BATCH)), labels[i : i + _BATCH]) for i in range(0, len(labels), _BATCH)]
    features = [word_features(sentences.words.vocabulary) for sentences, _ in batches]
    for _ in range(epochs):
        for (sentences, label), ids in zip(batches, features):
            if not len(sentences.starts):
                continue
            table = np.concatenate([[0.0], weights[1:]])
            odds = _sentence_odds(sentences, table[ids].sum(axis=1), weights[0])
            safe = np.exp(_harmless(sentences, odds))
            # Of the log-likelihood, by each sentence's odds: -p in a harmless text, p * safe / (1 - safe) in a toxic one.
            pull = np.where(label == 1, safe / np.maximum(1 - safe, 1e-9), -1.0)
            slope = np.repeat(pull, np.diff(sentences.texts)) * np.exp(-np.logaddexp(0, -odds))
            lengths = np.diff(np.append(sentences.starts, len(sentences.words.codes)))
            by_word = np.bincount(sentences.words.codes, np.repeat(slope, lengths), len(ids))
            gradient = np.bincount(ids.ravel(), np.repeat(by_word, ids.shape[1]), 1 << _BITS)
            gradient[0] = slope.sum()
            squares += gradient**2
            step = rate / np.sqrt(squares)
            weights += step * gradient
            shrunk = np.sign(weights) * np.maximum(np.abs(weights) - step * l1 * len(label), 0)
            weights[1:] = shrunk[1:]
    return weights


def score_texts(texts: pa.Array, weights: np.ndarray) -> tuple[Sentences, np.ndarray, np.ndarray]:
    """The texts' sentences, the probability of each, and that of each text."""
    sentences = split_sentences(texts)
    table = np.concatenate([[0.0], weights[1:]])
    odds = _sentence_odds(sentences, table[word_features(sentences.words.vocabulary)].sum(axis=1), float(weights[0]))
    return sentences, np.exp(-np.logaddexp(0, -odds)), -np.expm1(_harmless(sentences, odds))


def mark_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> tuple[DataFrame, str]:
    """The documents with one more column, and its name: a struct of score and sentences, those that reach ``threshold``.

    Sentences are given with single spaces between words. Null and empty texts
    have no sentences and score 0. The input's own columns are left as they are.
    """
    name = free_name(docs, "toxic")
    schema = docs.withColumn(name, F.lit(None).cast("struct<score:double,sentences:array<string>>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sentences, odds, scores = score_texts(part.column("text"), weights)
                found: list[list[str]] = [[] for _ in range(len(part))]
                owner = np.searchsorted(sentences.texts, np.flatnonzero(odds >= threshold), side="right") - 1
                stops = np.append(sentences.starts[1:], len(sentences.words.codes))
                for text, i in zip(owner, np.flatnonzero(odds >= threshold)):
                    codes = sentences.words.codes[sentences.starts[i] : stops[i]]
                    found[text].append(" ".join(sentences.words.vocabulary.take(pa.array(codes)).to_pylist()))
                mark = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))], ["score", "sentences"])
                yield pa.RecordBatch.from_arrays([*part.columns, mark], [*part.schema.names, name])

    return docs.mapInArrow(run, schema), name


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    return fit(docs, labels, "toxic", train, max_training_rows)


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    marked, name = mark_toxic(docs, weights, threshold)
    return marked.where(F.col(name)["score"] < threshold).select(*docs.columns)


def classify_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from a score of 0.3), and the offending sentences.

    The model learns from labelled documents outside the held-out fold. Repeated
    rows score alike, an empty table gives an empty result, and columns other
    than doc_id and text are not read.
    """
    marked, name = mark_toxic(docs.select("doc_id", "text"), fit_toxicity(docs, labels, max_training_rows))
    score = F.col(name)["score"]
    return marked.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                         (score >= THRESHOLD).cast("int").alias("predicted"), F.col(name)["sentences"].alias("sentences"))
