"""Write token ids as length-delimited binary records, and read them back in any order.

A shard is a file of frames, one for each document:

    payload length, 8 bytes | masked checksum of those 8 bytes, 4 bytes
    payload                 | masked checksum of the payload, 4 bytes

A payload is one byte for the width of an id in bytes, then the ids. All numbers
are little-endian. Shards are ordered: shard n holds smaller doc_ids than shard
n + 1. A separate Parquet index says where each record lies, so that a reader
can take records in any order without scanning shards.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.encoding import word_encoder
from shopflow.llm.words import text_slices
from shopflow.operators.ranking import running_total

_LENGTH, _CHECK = struct.Struct("<Q"), struct.Struct("<I")


def masked_checksum(data: bytes) -> int:
    """The CRC-32 of ``data``, rotated and shifted, so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join((length, _CHECK.pack(masked_checksum(length)), payload, _CHECK.pack(masked_checksum(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole frame; ValueError if a length or checksum doesn't fit."""
    length, payload = record[:8], record[12:-4]
    sound = len(record) >= 16 and _LENGTH.unpack(length)[0] == len(payload)
    if not sound or record[8:12] != _CHECK.pack(masked_checksum(length)) or record[-4:] != _CHECK.pack(masked_checksum(payload)):
        raise ValueError("damaged token record")
    return payload


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme and host: one without them lies on the cluster's default file system, not on a task's own disk."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def locate(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and inner path of any full path that pyarrow reaches: local or shared disks, HDFS, object stores."""
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return pa.fs.FileSystem.from_uri(path)


def write_token_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every document, add ``end_id``, and store the records under ``path``; returns the index.

    Records are in ascending order of doc_id, null first; rows that repeat an id
    follow each other. A null or empty text is a record that holds the end id
    only. An empty table gives an empty index. A task that runs again writes a
    new shard, and the index names the shard of the attempt that counted.
    """
    path = full_path(docs.sparkSession, path)
    store = f"{path}/shards"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (files, folder) = word_encoder(tokenizer_file), locate(store)
        part, out = TaskContext.get().partitionId(), None
        name, position, before = f"{part:06d}-{uuid.uuid4().hex}", 0, 0
        for batch in batches:
            for texts in text_slices(batch):
                if out is None:
                    files.create_dir(folder, recursive=True)
                    out = files.open_output_stream(f"{folder}/{name}")
                ids, starts = encoder.encode(texts.column("text"))
                starts = starts.tolist()
                width = 2 if max(end_id, int(ids.max(initial=0))) < 1 << 16 else 4
                data, end = ids.astype(f"<u{width}").tobytes(), end_id.to_bytes(width, "little")
                rows = []
                for a, b in zip(starts, starts[1:]):
                    record = frame(bytes([width]) + data[a * width : b * width] + end)
                    out.write(record)
                    rows.append((position, len(record), before, b - a + 1))
                    position, before = position + len(record), before + b - a + 1
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                shard = [pa.array([part] * len(rows), pa.int32()), pa.array([name] * len(rows))]
                yield pa.record_batch([texts.column("doc_id"), *shard, *columns],
                                      ["doc_id", "part", "shard", "position", "length", "before", "n_tokens"])
        if out:
            out.close()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, shard string, position long, length long, before long, n_tokens long"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: doc_id, shard, position and length in bytes, and start, the ids in all records before."""
    path = full_path(spark, path)
    index = spark.read.parquet(f"{path}/index")
    shards = running_total(index.groupBy("part").agg(F.sum("n_tokens").alias("ids")), "part", "ids", "earlier")
    located = index.join(shards, "part")
    shard = F.concat(F.lit(f"{path}/shards/"), F.col("shard")).alias("shard")
    return located.select("doc_id", shard, "position", "length", (F.col("earlier") + F.col("before")).alias("start"))


def read_token_records(index: DataFrame) -> DataFrame:
    """Read the records of some or all rows of an index: doc_id, start, and ids as little-endian unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            shards, positions, lengths = (batch.column(c).to_pylist() for c in ("shard", "position", "length"))
            done, held, ids = 0, 0, []
            for i, (shard, position, length) in enumerate(zip(shards, positions, lengths)):
                if shard != name:
                    files, place = locate(shard)
                    name, source = shard, files.open_input_file(place)
                payload = unframe(source.read_at(length, position))
                ids.append(np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4").tobytes())
                held += len(ids[-1])
                if held > 16 << 20 or i == len(shards) - 1:
                    rows = batch.slice(done, len(ids))
                    yield pa.record_batch([rows.column("doc_id"), rows.column("start"), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
                    done, held, ids = i + 1, 0, []

    id_type = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def record_digests(index: DataFrame) -> DataFrame:
    """Read every record back: doc_id, start, n_tokens and ids_crc32, the CRC-32 of its ids as 32-bit numbers."""
    return read_token_records(index).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
