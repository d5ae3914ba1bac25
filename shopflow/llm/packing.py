"""Pack documents into training sequences of a fixed capacity with little padding.

A document is cut into full sequences and a remainder. Remainders are dealt by
hash into groups of about 256 sequences, and each group is divided by multiway
differencing: two partial divisions at a time are merged so that the fullest
windows of one meet the emptiest of the other, until one division is left with
nearly equal windows. If a window is over capacity, the group gets more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.encoding import word_encoder
from shopflow.llm.words import text_slices
from shopflow.session import new_run_dir

CAPACITY = 4096
_GROUP_WINDOWS = 256
_GROUP_PIECES = 8192
_SLICE_BYTES = 1 << 20
_PIECE = ["offset", "length", "start", "doc_tokens", "doc_id"]


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal items into windows of nearly equal sums; returns each item's window."""
    bins = np.full((len(sizes), windows), -1)
    bins[:, 0] = np.arange(len(sizes))
    loads = np.zeros((len(sizes), windows), np.int64)
    loads[:, 0] = sizes
    into = np.arange(len(sizes))  # a bin is named by one of its items; merged bins point to the other's name
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        first, second = bins[a], bins[b][::-1]
        both = (first >= 0) & (second >= 0)
        into[second[both]] = first[both]
        load = loads[a] + loads[b][::-1]
        order = np.argsort(-load, kind="stable")
        bins[a], loads[a] = np.maximum(first, np.where(both, -1, second))[order], load[order] - load[order[-1]]
        heapq.heappush(heap, (-int(loads[a][0]), a))
    while not np.array_equal(into, into[into]):
        into = into[into]
    window = np.zeros(len(sizes), np.int64)
    last = bins[heap[0][1]]
    window[last[last >= 0]] = np.flatnonzero(last >= 0)
    return window[into]


def fill_windows(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Deal items of at most ``capacity`` into as few windows as differencing can hold under it."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        excess = int(np.bincount(window, sizes).max()) - capacity
        if excess <= 0:
            return window
        windows += max(1, windows * excess // (2 * capacity))


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` and a remainder.

    Columns: doc_id, start, length, doc_tokens and ids, which are little-endian
    unsigned numbers of 16 bits, or of 32 if the vocabulary needs them. A null or
    empty text is one piece that holds the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4")
        for batch in batches:
            for texts in text_slices(batch, limit=_SLICE_BYTES):
                ids, starts = encoder.encode(texts.column("text"))
                data, end, rows = memoryview(ids.astype(kind).tobytes()), np.array([end_id], kind).tobytes(), []
                starts = starts.tolist()
                for row, (a, b) in enumerate(zip(starts, starts[1:])):
                    total = b - a + 1
                    for start in range(0, total, capacity):
                        stop = min(start + capacity, total)
                        piece = data[kind.itemsize * (a + start) : kind.itemsize * min(a + stop, b)]
                        rows.append((row, start, stop - start, total, bytes(piece) + end if stop == total else bytes(piece)))
                row, *columns, held = zip(*rows)
                arrays = [texts.column("doc_id").take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns), pa.array(held, pa.binary())]
                yield pa.record_batch(arrays, ["doc_id", "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def _sequences(pieces: pa.Table, window: np.ndarray, names: np.ndarray, capacity: int, pad_id: int) -> pa.Table:
    """Lay pieces into their windows in the order they come; ``names`` are the sequence ids of the windows."""
    order = np.argsort(window, kind="stable")
    pieces, window = pieces.take(pa.array(order)).combine_chunks(), window[order]
    sizes = pieces["length"].to_numpy()
    ends = np.cumsum(sizes)
    firsts = np.flatnonzero(np.diff(window, prepend=-1))
    begins = (ends - sizes)[firsts]
    lengths = np.diff(np.append(begins, ends[-1:]))
    offsets = ends - sizes - np.repeat(begins, np.diff(np.append(firsts, len(window))))
    held = b"".join(pieces["ids"].to_pylist())
    ids = np.frombuffer(held, f"<u{len(held) // int(ends[-1])}").astype("<u4")
    padding = np.full(capacity, pad_id, "<u4").tobytes()
    filled = [ids[a : a + n].tobytes() + (padding[4 * n :] if n & (n - 1) else b"") for a, n in zip(begins.tolist(), lengths.tolist())]
    columns = [pa.array(offsets), *(pieces[name].combine_chunks() for name in _PIECE[1:])]
    parts = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(window)), pa.int32()), pa.StructArray.from_arrays(columns, _PIECE))
    return pa.table([pa.array(names[window[firsts]]), pa.array(filled, pa.binary()), pa.array(lengths), parts], ["sequence_id", "ids", "length", "pieces"])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """The packed training sequences: sequence_id, ids, length (the number of ids before padding) and pieces.

    Ids are little-endian unsigned 32-bit numbers. Sequences are padded to
    ``capacity``, but for those that hold a power of two. ``pieces`` lists in order
    which part of which document lies where: offset, length, start, doc_tokens and
    doc_id. Repeated rows are each packed, an empty table gives an empty result,
    and columns other than doc_id and text are not read.
    """
    path = new_run_dir(docs.sparkSession, "pieces")
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity)
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    pieces = docs.sparkSession.read.parquet(path)
    full, rest = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    tokens, count = rest.agg(F.sum("length"), F.count("*")).first()
    groups = 1 + max((tokens or 0) // (_GROUP_WINDOWS * capacity), count // _GROUP_PIECES)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full pieces are sequences of their own, with even ids."""
        for batch in batches:
            for start in range(0, batch.num_rows, _GROUP_WINDOWS):
                part = pa.Table.from_batches([batch.slice(start, _GROUP_WINDOWS)])
                yield from _sequences(part, np.arange(len(part)), 2 * part["piece"].to_numpy(), capacity, pad_id).to_batches()

    def together(group: pa.Table) -> pa.Table:
        """Remainders share sequences with odd ids."""
        group = group.sort_by("piece")
        window = fill_windows(group["length"].to_numpy(), capacity)
        names = (group["bucket"][0].as_py() << 32) + np.arange(window.max() + 1)
        return _sequences(group, window, 2 * names + 1, capacity, pad_id)

    fields = ", ".join(f"{name}: {docs.schema['doc_id'].dataType.simpleString() if name == 'doc_id' else 'long'}" for name in _PIECE)
    schema = f"sequence_id long, ids binary, length long, pieces array<struct<{fields}>>"
    bucket = F.pmod(F.xxhash64("piece"), F.lit(groups)).cast("int")
    shared = rest.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(together, schema)
    return full.mapInArrow(alone, schema).unionByName(shared)


def placements(packed: DataFrame) -> DataFrame:
    """Where each piece lies in the result of ``pack_documents``, with the checksum of the ids found there."""
    pieces = packed.select("sequence_id", "ids", F.explode("pieces").alias("piece")).select("sequence_id", "ids", "piece.*")
    found = F.expr("crc32(substring(ids, cast(4 * offset + 1 as int), cast(4 * length as int)))")
    return pieces.select("doc_id", "start", "length", found.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
