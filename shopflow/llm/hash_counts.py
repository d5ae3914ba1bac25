"""Tell, for many billions of hashes, which of them occur more than once.

No row is made for a hash. Each chunk of the corpus sends its distinct hashes to
buckets as packed numbers, and gets back how common each one is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_HASHES = 1 << 20
_MOST = (1 << 64) - 1


def _packed(row: dict) -> np.ndarray:
    return np.frombuffer(row["hashes"], np.uint64)


def hash_levels(chunks: DataFrame, total: int, limit: int = _MOST, hashes_of: Callable[[dict], np.ndarray] = _packed) -> DataFrame:
    """For chunks of 64-bit hashes, in a binary column ``hashes`` or as ``hashes_of`` makes them of a row: chunk and levels.

    ``levels`` has a byte for each distinct hash below ``limit``, in rising order:
    1 if the hash occurs once in all chunks, and one more for each doubling. Of
    hashes in one bucket only the lower half is compared, so a rare hash can seem
    common, but never the other way round. ``total`` is about how many there are.
    """
    buckets = 1 + total // _BUCKET_HASHES
    width, top = np.uint64(min(limit // buckets + 1, _MOST)), np.uint64(limit)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                hashes, counts = np.unique(hashes_of(row), return_counts=True)
                counts = counts[hashes < top]
                hashes = hashes[: len(counts)]
                cuts = np.searchsorted(hashes // width, np.arange(buckets + 1))
                levels = np.frexp(counts)[1].astype(np.uint8)
                rows = [(b, (hashes[i:j] % width).astype(np.uint32).tobytes(), levels[i:j].tobytes())
                        for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
                if rows:
                    bucket, low, level = zip(*rows)
                    yield pa.record_batch([pa.array([row["chunk"]] * len(rows), pa.binary()), pa.array(bucket, pa.int32()),
                                           pa.array(low, pa.binary()), pa.array(level, pa.binary())], ["chunk", "bucket", "hashes", "levels"])

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.frombuffer(h, np.uint32) for h in bucket["hashes"]]
        held = np.frombuffer(b"".join(bucket["levels"]), np.uint8).astype(np.float64)
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        levels = np.frexp(np.bincount(place, 2 ** (held - 1))[place])[1].astype(np.uint8)
        parts = np.split(levels, np.cumsum([len(h) for h in hashes])[:-1])
        return pd.DataFrame({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "levels": [p.tobytes() for p in parts]})

    dealt = chunks.mapInArrow(deal, "chunk binary, bucket int, hashes binary, levels binary")
    counted = dealt.groupBy("bucket").applyInPandas(count, "chunk binary, bucket int, levels binary")
    joined = F.transform(F.sort_array(F.collect_list(F.struct("bucket", "levels"))), lambda part: F.hex(part["levels"]))
    return counted.groupBy("chunk").agg(F.unhex(F.array_join(joined, "")).alias("levels"))


def level_of(hashes: np.ndarray, levels: bytes | None) -> np.ndarray:
    """The level of each of a chunk's hashes, which may repeat; all must lie below the limit."""
    return np.frombuffer(levels or b"", np.uint8)[np.unique(hashes, return_inverse=True)[1]]
