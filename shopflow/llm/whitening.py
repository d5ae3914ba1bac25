"""Whiten embedding vectors: uncorrelated components of unit variance, along the directions of largest variance.

Tasks sum the vectors and then the products of the centred vectors; only these
sums, a matrix of one row and column per component, reach the driver. There the
eigenvectors are found, and they go back to the tasks that project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.spectral import eigenvectors
from shopflow.llm.vectors import common_width, finite_rows, scaled_integers

_ROWS = 4096
_LIMIT = 1 << 40
_NO_VARIANCE = 1e-12
COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _blocks(batches: Iterator[pa.RecordBatch], width: int, scale: int, offset: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with the integer vectors of those that take part."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            rows, values = finite_rows(part, width)
            if len(rows):
                yield part, rows, scaled_integers(values, scale, _LIMIT) + offset


def _summed(vectors: DataFrame, width: int, scale: int, offset: int, value: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of the array that ``value`` makes of each; tasks add up their own blocks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(value(x).ravel() for _, _, x in _blocks(batches, width, scale, offset))
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    parts = vectors.select("embedding").mapInArrow(run, f"place long, total {kind}")
    return np.array([row["total"] for row in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()])


def _deviations(centred: np.ndarray) -> list[int | None]:
    """The squared length of each integer row, exactly; null if it doesn't fit a long."""
    if np.abs(centred).max(initial=0) < (1 << 31) / np.sqrt(centred.shape[1]):
        return (centred * centred).sum(axis=1).tolist()
    exact = (centred.astype(object) ** 2).sum(axis=1)
    return [total if total < 1 << 63 else None for total in exact]


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row for each vector and each of the first ``components`` directions of variance.

    Vectors become integers x = floor(scale * component) + offset first. Columns:
    vec_id; component, from 1 by falling variance; n, the number of vectors;
    deviation, the squared length of n * x less the sum of all x (null if it
    doesn't fit a long); whitened, the centred vector along that direction over
    its standard deviation; explained, the direction's share of all variance; and
    identity_error, how far the covariance of the whitened vectors is from the
    identity at most.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do those of another length than most have. Repeated rows count each.
    Directions without variance are left out, so that equal vectors, a single one
    or an empty table give no rows. A vec_id may be null; other columns are not
    read. Components of 2 ** 40 / scale or more raise an error.
    """
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    width = common_width(vectors)
    sums = _summed(vectors, width, scale, offset, lambda x: np.append(x.sum(axis=0), len(x)), "long") if width else np.empty(0)
    if not len(sums):
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    total, n = sums[:-1], int(sums[-1])

    def products(project: np.ndarray | None = None) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            centred = (n * x - total) / n
            centred = centred if project is None else centred @ project
            return centred.T @ centred

        found = _summed(vectors, width, scale, offset, of, "double")
        return found.reshape(int(np.sqrt(len(found))), -1) / n

    covariance = products()
    values, directions = eigenvectors((covariance + covariance.T) / 2)
    kept = min(components, int((values > _NO_VARIANCE * max(values[0], 1e-300)).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    project = directions[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / np.trace(covariance)
    error = float(np.abs(products(project) - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows, x in _blocks(batches, width, scale, offset):
            centred = n * x - total
            each = np.repeat(np.arange(len(rows)), kept)
            ids = part.column("vec_id").take(pa.array(rows[each])).cast(pa.int64())
            order = np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))
            deviation = pa.array(_deviations(centred), pa.int64()).take(pa.array(each))
            whitened = (centred / n @ project).ravel()
            fixed = [pa.array(np.full(len(each), n)), deviation, pa.array(whitened), pa.array(np.tile(explained, len(rows)))]
            yield pa.record_batch([ids, pa.array(order), *fixed, pa.array(np.full(len(each), error))], names)

    return vectors.select("vec_id", "embedding").mapInArrow(run, COLUMNS)
