"""Embedding vectors as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(vectors: DataFrame, column: str = "embedding") -> int:
    """The number of components that most vectors have (of equally frequent ones the larger), or 0 if none has any."""
    widths = vectors.groupBy(F.size(column).alias("width")).count().where("width > 0")
    found = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return found["width"] if found else 0


def finite_rows(batch: pa.RecordBatch, width: int, column: str = "embedding") -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``width`` components, all of them finite numbers, and these rows as a matrix of doubles."""
    lists = batch.column(column)
    fits = pc.fill_null(pc.equal(pc.list_value_length(lists), width), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    flat = lists.take(pa.array(rows)).flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(len(rows), width)  # a null component becomes NaN
    sound = np.isfinite(values).all(axis=1)
    return rows[sound], values[sound]


def scaled_integers(values: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """``floor(scale * value)`` of each component; an error if one reaches ``limit``, beyond which sums would overflow."""
    floors = np.floor(scale * values)
    if np.abs(floors).max(initial=0.0) >= limit:
        raise OverflowError(f"a vector component is too large: {scale} times it must stay below {limit}")
    return floors.astype(np.int64)
