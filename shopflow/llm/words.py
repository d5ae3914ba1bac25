"""Vectorised splitting and hashing of words, shared by the text operators.

Everything here works on Arrow string arrays inside a task. A word is a run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """The words of several texts: text ``i`` holds ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one longer row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> Words:
    """The words of each text as codes into their vocabulary; null counts as empty."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    encoded = flat.filter(filled).dictionary_encode()
    return Words(encoded.indices.to_numpy(), encoded.dictionary, kept[lists.offsets.to_numpy()])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = 6364136223846793005
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def hash_strings(strings: pa.Array, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each string's bytes; ``fold_case`` reads A-Z as a-z.

    Each hash is a polynomial in the bytes, taken for all strings at once from
    one running sum over the array's buffer.
    """
    if not len(strings):
        return np.empty(0, np.uint64)
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    first, ends = ends[0], ends - ends[0]
    raw = np.frombuffer(data, np.uint8)[first : first + ends[-1]] if data else np.empty(0, np.uint8)
    powers = np.cumprod(np.full(len(raw) + 1, _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_FOLDED if fold_case else _BYTES)[raw] * powers[:-1])])
    inverse = np.cumprod(np.full(len(raw) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    lengths = np.diff(ends).astype(np.uint64)
    return mix((sums[ends[1:]] - sums[ends[:-1]]) * inverse[ends[:-1]] + lengths * np.uint64(0x9E3779B97F4A7C15))


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(total)]
