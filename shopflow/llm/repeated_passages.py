"""Remove passages that occur earlier in the corpus, by the intervals of an enhanced suffix array.

A passage counts from 100 bytes. Suffixes of the whole corpus need not be sorted
together: of the 50-byte strings in a 100-byte window, the one with the smallest
hash is the window's anchor, and equal windows have equal anchors. So

1. documents are stored in chunks, and the anchors that occur once are dropped;
2. the text around each other anchor, 100 to 150 bytes, goes to the bucket of its
   anchor. Pieces that repeat a whole earlier piece are removed at once;
3. the pieces left in a bucket are sorted by suffix. A scan with a stack over the
   common prefixes of neighbours gives the tree of prefix intervals, and those
   whose occurrences have different bytes before them are the maximal repeats.
   All occurrences of a repeat but the earliest are removed.

Text around an anchor with very many pieces goes as single windows instead, each to
the bucket of its own hash, and only the earliest of equal windows in a chunk. So a
passage that most documents share is spread over all buckets.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.hash_counts import hash_levels, level_of
from shopflow.llm.words import mix, text_slices
from shopflow.session import new_run_dir

LEAST_BYTES = 100
_ANCHOR_BYTES = 50
_CHUNK_BYTES = 2 << 20
_BUCKET_PIECES = 32_768
# Anchors above this level, so with some 1,024 pieces or more, are dealt out as windows.
_PIECES_LEVEL = 10
_BASE = 6364136223846793005
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_OTHER_BYTES = mix(_BYTES)
_BLOCK_WINDOWS = 1 << 16
_POWERS = np.cumprod(np.full(_BLOCK_WINDOWS + LEAST_BYTES, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_BLOCK_WINDOWS + LEAST_BYTES, pow(_BASE, -1, 1 << 64), np.uint64))


def _hash_strings(data: np.ndarray, length: int, values: np.ndarray = _BYTES) -> np.ndarray:
    """A hash of every string of ``length`` bytes in a block."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * _POWERS[: len(data)])])
    return mix((sums[length:] - sums[:-length]) * _INVERSE[: len(data) - length + 1])


def _window_keys(data: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """128 bits that name the bytes of each window; ``windows`` are their starts in rising order."""
    keys = np.empty((len(windows), 2), np.uint64)
    for start in range(0, len(data), _BLOCK_WINDOWS):
        a, b = np.searchsorted(windows, [start, start + _BLOCK_WINDOWS])
        if b > a:
            block = data[start : start + _BLOCK_WINDOWS + LEAST_BYTES - 1]
            for i, values in enumerate((_BYTES, _OTHER_BYTES)):
                keys[a:b, i] = _hash_strings(block, LEAST_BYTES, values)[windows[a:b] - start]
    return keys


def _window_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of a block: the place of its anchor, and the anchor's hash."""
    hashes = _hash_strings(data, _ANCHOR_BYTES)
    # The lower half of a hash gives way to its place, so the first of equal strings is the smallest.
    least = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, LEAST_BYTES - _ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places, hashes[places]


def anchored_pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, of which the n-th stops at ``ends[n]``, into runs of windows with the same anchor.

    Returns the hash of each run's anchor, where its first window starts and
    where its last one stops. No window crosses the end of a text. Windows are
    read in blocks, so that memory does not grow with the length of the texts.
    """
    runs = [np.empty((4, 0), np.int64)]
    for start in range(0, len(data) - LEAST_BYTES + 1, _BLOCK_WINDOWS):
        places, hashes = _window_anchors(data[start : start + _BLOCK_WINDOWS + LEAST_BYTES - 1])
        windows = np.arange(start, start + len(places))
        inside = np.flatnonzero(ends[np.searchsorted(ends, windows, side="right")] - windows >= LEAST_BYTES)
        if len(inside):
            own = places[inside]
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            last = np.append(first[1:], len(inside)) - 1
            runs.append(np.stack([hashes[inside[first]].view(np.int64), own[first] + start, windows[inside[first]], windows[inside[last]]]))
    hashes, places, first, last = np.concatenate(runs, axis=1)
    # A run may go on in the next block.
    new = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])[: len(places)])
    return hashes[new].view(np.uint64), first[new], last[np.append(new[1:], len(last))[: len(new)] - 1] + LEAST_BYTES


def maximal_repeats(texts: list[bytes], least: int = LEAST_BYTES) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every string of at least ``least`` bytes that occurs twice or more and can't be extended: length, and (text, offset) of all occurrences."""
    places = [(t, i) for t, text in enumerate(texts) for i in range(len(text) - least + 1)]
    suffixes = [texts[t][i:] for t, i in places]
    order = sorted(range(len(places)), key=suffixes.__getitem__)
    stack: list[list] = []  # open intervals: length of the common prefix, first suffix, byte before all occurrences or None if they differ

    def before(rank: int) -> int | None:
        text, i = places[order[rank]]
        return texts[text][i - 1] if i else None

    last_before = before(0) if order else None
    for rank in range(1, len(order) + 1):
        common = _common_prefix(suffixes[order[rank - 1]], suffixes[order[rank]], least) if rank < len(order) else 0
        start, byte = rank - 1, last_before
        while stack and stack[-1][0] > common:
            length, start, seen = stack.pop()
            byte = seen if seen == byte else None
            if byte is None:
                yield length, [places[order[r]] for r in range(start, rank)]
        if common:
            if stack and stack[-1][0] == common:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else None
            else:
                stack.append([common, start, byte])
        last_before = before(rank) if rank < len(order) else None


def _common_prefix(a: bytes, b: bytes, least: int) -> int:
    """The length of the common prefix, or 0 if it is shorter than ``least``."""
    if a[:least] != b[:least]:
        return 0
    low, high = least, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _pack(data: bytes) -> bytes:
    """Compress text that is written and shuffled several times, so well rather than fast."""
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, limit=_CHUNK_BYTES):
            texts = pc.fill_null(part.column("text"), "").cast(pa.binary())
            data = b"".join(texts.to_pylist())
            sizes = pc.binary_length(texts).cast(pa.int64()).to_pylist()
            yield pa.record_batch([pa.array([uuid.uuid4().bytes], pa.binary()), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                                   pa.array([sizes], pa.list_(pa.int64())), pa.array([_pack(data)], pa.binary())],
                                  ["chunk", "doc_ids", "sizes", "texts"])


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(np.array(row["sizes"], np.int64))
    return np.frombuffer(pa.decompress(row["texts"], int(ends[-1]), "zstd", asbytes=True), np.uint8), ends


def _anchor_hashes(row: dict) -> np.ndarray:
    return anchored_pieces(*_unpack(row))[0]


_PIECES = "chunk binary, bucket int, anchors binary, ids binary, rows binary, starts binary, sizes binary, bytes long, texts binary"
_WINDOWS = "windows binary, spans binary"


def _repeated(keys: np.ndarray, *places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are the earliest with their key, and which repeat an earlier one; the last of ``places`` counts most."""
    order = np.lexsort((*places, keys[:, 1], keys[:, 0]))
    again = np.zeros(len(order), bool)
    again[1:] = (keys[order[1:]] == keys[order[:-1]]).all(axis=1)
    return order[~again], order[again]


def _deal_windows(row: dict, data: np.ndarray, ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, buckets: int) -> Iterator[dict]:
    """The windows of these pieces by bucket, without those that repeat another of the chunk, whose spans come first."""
    counts = stops - starts - LEAST_BYTES + 1
    windows = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    keys, text = _window_keys(data, windows), np.searchsorted(ends, windows, side="right")
    ids, offsets = _ids(row)[text], windows - np.concatenate([[0], ends])[text]
    first, again = _repeated(keys, offsets, text, ids)
    if len(again):
        spans = np.column_stack(_merge(np.column_stack([text[again], offsets[again], offsets[again] + LEAST_BYTES])))
        yield {"bucket": int.from_bytes(row["chunk"][:4], "little") % buckets, "spans": spans.tobytes()}
    bucket = (mix(keys[first, 0]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        own = first[part]
        yield {"bucket": int(bucket[part[0]]), "windows": keys[own].tobytes(), "ids": ids[own].tobytes(),
               "rows": text[own].astype(np.int32).tobytes(), "starts": offsets[own].tobytes()}


def _ids(row: dict) -> np.ndarray:
    """The doc_ids of a chunk, with the largest number for null."""
    return np.array([np.iinfo(np.int64).max if i is None else i for i in row["doc_ids"]], np.int64)


def _deal_pieces(buckets: int):
    names = [c.split()[0] for c in f"{_PIECES}, {_WINDOWS}".split(", ")]
    schema = pa.schema([(n, {"bucket": pa.int32(), "bytes": pa.int64()}.get(n, pa.binary())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, ends = _unpack(row)
                anchors, starts, stops = anchored_pieces(data, ends)
                level = level_of(anchors, row["levels"])
                common, shared = level > _PIECES_LEVEL, (level > 1) & (level <= _PIECES_LEVEL)
                if common.any():
                    for part in _deal_windows(row, data, ends, starts[common], stops[common], buckets):
                        yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], **part}], schema)
                anchors, starts, stops = anchors[shared], starts[shared], stops[shared]
                text = np.searchsorted(ends, starts, side="right")
                ids = _ids(row)[text]
                offsets = starts - np.concatenate([[0], ends])[text]
                bucket = (mix(anchors) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(own):
                        held = b"".join(data[a:b].tobytes() for a, b in zip(starts[own].tolist(), stops[own].tolist()))
                        part = {"anchors": anchors[own], "ids": ids[own], "rows": text[own].astype(np.int32), "starts": offsets[own], "sizes": (stops - starts)[own].astype(np.int32)}
                        part = {name: column.tobytes() for name, column in part.items()} | {"bytes": len(held), "texts": _pack(held)}
                        yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "bucket": int(bucket[own[0]]), **part}], schema)

    return run


def _pack_spans(bucket: pd.DataFrame, chunk: np.ndarray, spans: np.ndarray) -> pd.DataFrame:
    """Spans (row, start, stop) packed for each chunk; ``chunk`` has the place of each one's chunk in the bucket."""
    order = np.argsort(chunk, kind="stable")
    own, first = np.unique(chunk[order], return_index=True)
    return pd.DataFrame({"chunk": bucket["chunk"].to_numpy()[own], "spans": [part.tobytes() for part in np.split(spans[order], first[1:])]})


def _find_repeats(bucket: pd.DataFrame) -> pd.DataFrame:
    """The spans to remove that one bucket shows, packed for each chunk, and those that its chunks showed before."""
    found = [bucket.loc[bucket["spans"].notna(), ["chunk", "spans"]]]
    for column, find in (("windows", _repeats_of_windows), ("texts", _repeats_of_pieces)):
        own = bucket[bucket[column].notna()]
        if len(own):
            found.append(find(own.sort_values("chunk", ignore_index=True)))
    return pd.concat([part for part in found if len(part)] or found[:1])


def _repeats_of_windows(bucket: pd.DataFrame) -> pd.DataFrame:
    keys = np.frombuffer(b"".join(bucket["windows"]), np.uint64).reshape(-1, 2)
    ids, starts = (np.frombuffer(b"".join(bucket[c]), np.int64) for c in ("ids", "starts"))
    rows = np.frombuffer(b"".join(bucket["rows"]), np.int32).astype(np.int64)
    chunk = np.repeat(np.arange(len(bucket)), [len(i) // 8 for i in bucket["ids"]])
    _, again = _repeated(keys, starts, rows, chunk, ids)
    return _pack_spans(bucket, chunk[again], np.column_stack([rows[again], starts[again], starts[again] + LEAST_BYTES]))


def _repeats_of_pieces(bucket: pd.DataFrame) -> pd.DataFrame:
    anchors, ids, starts = (np.frombuffer(b"".join(bucket[c]), kind) for c, kind in (("anchors", np.uint64), ("ids", np.int64), ("starts", np.int64)))
    rows, sizes = (np.frombuffer(b"".join(bucket[c]), np.int32).astype(np.int64) for c in ("rows", "sizes"))
    chunk = np.repeat(np.arange(len(bucket)), [len(a) // 8 for a in bucket["anchors"]])
    data = b"".join(pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(bucket["texts"], bucket["bytes"].astype(int).tolist()))
    ends = np.cumsum(sizes)
    cuts = np.concatenate([[0], ends]).tolist()

    removed: list[tuple[int, int, int]] = []  # piece, and the bytes of it that go
    variants: dict[int, dict[bytes, int]] = defaultdict(dict)
    for piece in np.lexsort((starts, rows, chunk, ids)).tolist():  # earliest first
        text = data[cuts[piece] : cuts[piece + 1]]
        if variants[anchors[piece]].setdefault(text, piece) != piece:
            removed.append((piece, 0, len(text)))
    for same in variants.values():
        if len(same) > 1:
            texts, pieces = list(same), list(same.values())
            for length, places in maximal_repeats(texts):
                first = min(places)
                removed += [(pieces[t], i, i + length) for t, i in places if (t, i) != first]
    if not removed:
        return pd.DataFrame({"chunk": [], "spans": []})
    piece, low, high = np.array(removed, np.int64).T
    spans = np.column_stack([rows[piece], starts[piece] + low, starts[piece] + high])
    return _pack_spans(bucket, chunk[piece], spans)


def _merge(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans (row, start, stop) that touch or overlap in the same row."""
    if not len(spans):
        return (np.empty(0, np.int64),) * 3
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    offset = spans[:, 0] << 40
    reach = np.maximum.accumulate(spans[:, 2] + offset)
    first = np.flatnonzero(np.concatenate([[True], (spans[1:, 1] + offset[1:]) > reach[:-1]]))
    return spans[first, 0], spans[first, 1], reach[np.append(first[1:], len(spans)) - 1] - offset[first]


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data, ends = _unpack(row)
            text, starts, stops = _merge(np.frombuffer(b"".join(row["spans"] or []), np.int64).reshape(-1, 3))
            begins = ends - np.array(row["sizes"], np.int64)
            found: list[list[dict]] = [[] for _ in row["sizes"]]
            for t, a, b in zip(text.tolist(), starts.tolist(), stops.tolist()):
                found[t].append({"start": a, "stop": b})
            kept = []
            for begin, end, spans in zip(begins.tolist(), ends.tolist(), found):
                edges = [0, *(x for s in spans for x in (s["start"], s["stop"])), end - begin]
                kept.append(b"".join(data[begin + a : begin + b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["sizes"], pa.int64()),
                                   pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (its spans of bytes) and kept, the bytes left.

    A byte goes if a 100-byte string over it also starts earlier in the input: in
    a document with a smaller doc_id, null last, or before it in the same one. Of
    rows that repeat an id, either may count as the earlier. Null counts as empty,
    an empty table gives an empty result, and other columns are not read.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.mapInArrow(_chunks, "chunk binary, doc_ids array<long>, sizes array<long>, texts binary").write.parquet(path)
    chunks = spark.read.parquet(path)
    total = int(chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0)
    anchors = total // ((LEAST_BYTES - _ANCHOR_BYTES) // 2)
    levels = hash_levels(chunks, anchors, hashes_of=_anchor_hashes)
    pieces = chunks.join(levels, "chunk").mapInArrow(_deal_pieces(1 + anchors // _BUCKET_PIECES // 4), f"{_PIECES}, {_WINDOWS}")
    spans = pieces.groupBy("bucket").applyInPandas(_find_repeats, "chunk binary, spans binary")
    spans = spans.groupBy("chunk").agg(F.collect_list("spans").alias("spans"))
    return chunks.join(spans, "chunk", "left").mapInArrow(_cut_texts, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256, of the bytes left."""
    left = F.octet_length("kept")
    return remove_repeats(docs).select("doc_id", "n_bytes", (F.col("n_bytes") - left).alias("n_removed"),
                                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
