"""What the text classifiers share: the held-out fold, the training sample, and the task that fits a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import hash_strings, mix

MAX_TRAINING_ROWS = 8192


def held_out() -> Column:
    """True for the quarter of documents, by a checksum of the id, that no model learns from; a null id is in no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str, train: Callable[[pa.Array, np.ndarray], np.ndarray],
        max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit a model to at most ``max_rows`` labelled documents outside the held-out fold; returns its weights.

    The sample is drawn by a hash of the id. Its texts are read in one task, in
    the order of that hash, so a rerun gives the same model. Rows without an id
    or label are not used, nor is a document's second label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    drawn = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.xxhash64("doc_id").alias("order"), "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        weights = train(pc.fill_null(rows["text"], "").combine_chunks(), rows["label"].to_numpy())
        yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])

    ordered = texts.repartition(1).sortWithinPartitions("order", "text")
    found = ordered.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else train(pa.array([], pa.string()), np.empty(0, np.int32))


def feature_ids(strings: pa.Array, kind: int, bits: int) -> np.ndarray:
    """Where a model with 2 ** bits weights keeps those of these strings; ``kind`` tells features of the same spelling apart."""
    return (mix(hash_strings(strings) + np.uint64(kind)) >> np.uint64(64 - bits)).astype(np.int64)
