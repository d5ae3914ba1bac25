"""Exact near-duplicate join of documents by the Jaccard distance of their word shingles.

Jaccard distance is a metric, but most documents are at distance 1 from nearly
all others, so pivots drawn at random would say nothing. The join therefore
starts with regions in which links can lie at all, and uses pivots inside them:

1. Documents with the same shingles become one set. Shingles are ordered by how
   many sets hold them, rarest first. Two sets within the distance share one of
   the first quarter of either's shingles (plus one), so each such shingle that
   is not unique makes a region. Sets with unique shingles only are alone.
2. In each region the set with the smallest share of unique shingles is the
   pivot, and regions with the same pivot make one cell. Sets within the distance
   of a pivot are linked through it, and need no comparison with each other.
3. In large cells the others are dealt into rings by their distance to the pivot.
   By the triangle inequality a link spans at most one ring, so every set is
   copied to the ring above its own, and each ring is joined again as a region
   with a pivot of its own, until its sets are all connected. Small cells are
   compared within a task, which returns only links that connect something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import free_name
from shopflow.llm.components import connected_components
from shopflow.llm.hash_counts import hash_levels, level_of
from shopflow.llm.words import hash_strings, mix, split_words, text_slices
from shopflow.session import new_run_dir

SHINGLE_WORDS = 5
# Two sets link from three quarters of their union in common.
_SHARE_TOP, _SHARE_ALL = 3, 4
# Shingles with a hash in the lowest five sixteenths are counted over the corpus: more than the
# quarter that has to be unique for a set to be alone.
_COUNTED, _ALL = 5 << 60, (1 << 64) - 1
_UNCOUNTED = 64
# What the sets of a cell may weigh to be compared in one task: their shingles, and a share for each set.
# Cells of up to twice this are compared after the first round of pivots, and so on.
_CELL_WEIGHT, _SET_WEIGHT = 1 << 20, 256
_FIRST_REGIONS = 4


def _shingles(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle."""
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary, fold_case=True)[words.codes]
    factors = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(hashes) - SHINGLE_WORDS + 1)
    joined = np.zeros(count, np.uint64)
    for i, factor in enumerate(factors):
        joined += hashes[i : i + count] * factor
    joined, sets = mix(joined), []
    for start, stop in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if stop - start >= SHINGLE_WORDS:
            sets.append(np.unique(joined[start : stop - SHINGLE_WORDS + 1]))
        else:
            short = (hashes[start:stop] * factors[: stop - start]).sum(dtype=np.uint64) + np.uint64(stop - start)
            sets.append(mix(np.array([short] * (stop > start), np.uint64)))
    return sets


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(_COUNTED)).sum(dtype=np.uint64)]).tobytes()


def shingle_sets(docs: DataFrame, whole: bool) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, set_id, and its shingles or only the lowest hashes that regions need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = _shingles(part.column("text"))
                kept = sets if whole else [s[: max(len(s) // _SHARE_ALL + 1, int(np.searchsorted(s, np.uint64(_COUNTED))))] for s in sets]
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.binary()),
                     pa.array([s.tobytes() for s in kept], pa.binary())], ["doc_id", "text_hash", "n_shingles", "set_id", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, f"doc_id {id_type}, text_hash long, n_shingles long, set_id binary, shingles binary")


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A batch of sets as one row."""
    for batch in batches:
        if batch.num_rows:
            ids, first = batch.column("set_id").to_pylist(), batch.column("first_id")
            shingles = batch.column("shingles").to_pylist()
            row = [ids[0], b"".join(ids), first.to_pylist(), batch.column("n_shingles").to_pylist(), [len(s) // 8 for s in shingles], b"".join(shingles)]
            types = [pa.binary(), pa.binary(), pa.list_(first.type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.record_batch([pa.array([value], kind) for value, kind in zip(row, types)], ["chunk", "ids", "first_ids", "sizes", "kept", "shingles"])


def shared_shingles(sets: DataFrame, total: int, limit: int, path: str) -> DataFrame:
    """The regions of every set that has any: set_id, first_id, unique and held (its numbers of
    unique and other shingles) and regions.

    Shingles with hashes below ``limit`` are counted, and the others come last in the order.
    """
    spark, id_type = sets.sparkSession, sets.schema["first_id"].dataType.simpleString()
    schema = f"chunk binary, ids binary, first_ids array<{id_type}>, sizes array<long>, kept array<long>, shingles binary"
    sets.mapInArrow(_in_chunks, schema).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    levels = hash_levels(chunks.select("chunk", F.col("shingles").alias("hashes")), total, limit)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.frombuffer(row["shingles"], np.uint64)
                level = np.full(len(hashes), _UNCOUNTED, np.uint8)
                counted = hashes < np.uint64(limit)
                level[counted] = level_of(hashes[counted], row["levels"])
                sizes, ends = np.array(row["sizes"]), np.cumsum(row["kept"])
                starts = ends - row["kept"]
                unique = np.add.reduceat(level == 1, starts)
                rows = []
                for i in np.flatnonzero(unique <= sizes // _SHARE_ALL):
                    own, mine = hashes[starts[i] : ends[i]], level[starts[i] : ends[i]]
                    first = np.lexsort((own, mine))[: sizes[i] // _SHARE_ALL + 1]
                    regions = own[first][mine[first] > 1].view(np.int64)
                    rows.append((row["ids"][16 * i : 16 * i + 16], row["first_ids"][i], int(unique[i]), int(sizes[i] - unique[i]), regions))
                if rows:
                    ids, first_ids, alone, held, regions = zip(*rows)
                    yield pa.record_batch([pa.array(ids, pa.binary()), pa.array(first_ids, batch.schema.field("first_ids").type.value_type),
                                           pa.array(alone, pa.int64()), pa.array(held, pa.int64()), pa.array(regions, pa.list_(pa.int64()))],
                                          ["set_id", "first_id", "unique", "held", "regions"])

    return chunks.join(levels, "chunk", "left").mapInArrow(choose, f"set_id binary, first_id {id_type}, unique long, held long, regions array<long>")


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For pairs (node, pivot), how many shingles both have, and how many either has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, union = [], []
            for left, right in zip(batch.column("shingles"), batch.column("others")):
                a, b = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                place = np.minimum(np.searchsorted(b, a), len(b) - 1)
                common.append(int((b[place] == a).sum()))
                union.append(len(a) + len(b) - common[-1])
            yield pa.record_batch([batch.column("node"), batch.column("pivot"), pa.array(common, pa.int64()), pa.array(union, pa.int64())],
                                  ["node", "pivot", "common", "either"])

    others = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("others"))
    joined = pairs.join(others, "pivot").join(sets.select("node", "shingles"), "node")
    return joined.select("node", "pivot", "shingles", "others").mapInArrow(run, "node long, pivot long, common long, either long")


def _cells(members: DataFrame) -> DataFrame:
    """The sets of all regions that aren't connected yet, with regions of the same pivot as one cell; ``guest`` marks sets copied from the ring below."""
    least_unique = F.struct(F.col("unique") / (F.col("unique") + F.col("held")), "node")
    regions = members.groupBy("region").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.min(F.when(~F.col("guest"), least_unique))["node"].alias("pivot"))
    kept = members.join(regions.where("first < last AND pivot IS NOT NULL").select("region", "pivot"), "region")
    same = [F.first(name).alias(name) for name in ("unique", "held", "component")]
    return kept.groupBy("pivot", "node").agg(F.min("guest").alias("guest"), *same)


def _missing_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Links that connect sets of one cell which aren't connected yet: at most one for each set."""
    nodes, sizes = cell["node"].to_numpy(), cell["shingles"].str.len().to_numpy() // 8
    vocabulary, codes = np.unique(np.frombuffer(b"".join(cell["shingles"]), np.uint64), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    groups = np.unique(cell["component"], return_inverse=True)[1]
    own, links = np.zeros(len(vocabulary), np.int32), []
    for x in np.flatnonzero(groups != np.bincount(groups).argmax()):
        shingles = codes[starts[x] : starts[x] + sizes[x]]
        own[shingles] = 1
        common = np.add.reduceat(own[codes], starts)
        own[shingles] = 0
        linked = common * _SHARE_ALL >= (sizes + sizes[x] - common) * _SHARE_TOP
        for y in np.flatnonzero(linked):
            if groups[y] != groups[x]:
                links.append((nodes[x], nodes[y]))
                groups[groups == groups[y]] = groups[x]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _compare(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) within cells. The sets of a cell too large for one task are dealt into blocks, and each two blocks meet in a task."""
    blocks = F.ceil(F.col("weight") / _CELL_WEIGHT)
    block = F.pmod(F.xxhash64("node"), blocks)
    dealt = cells.select("pivot", "node", "component", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    dealt = dealt.select("pivot", "node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return dealt.join(sets.select("node", "shingles"), "node").groupBy("pivot", "low", "high").applyInPandas(_missing_links, "a long, b long")


def _components(candidates: DataFrame, sets: DataFrame, path: str) -> DataFrame:
    """Groups of sets, (node, component), that links connect."""

    def members(regions: F.Column) -> DataFrame:
        return candidates.select(F.explode(regions).alias("region"), "node", "unique", "held", F.lit(False).alias("guest"))

    # First a few regions of each set, the same ones for most copies, connect large groups at little cost.
    spark, components, step = candidates.sparkSession, None, 0
    current = members(F.slice(F.array_sort("regions"), 1, _FIRST_REGIONS)).withColumn("component", F.col("node"))
    while True:
        _cells(current).write.parquet(f"{path}/cells-{step}")
        cells = spark.read.parquet(f"{path}/cells-{step}")
        if step and cells.isEmpty():
            return components
        weights = cells.groupBy("pivot").agg(F.sum(F.col("unique") + F.col("held") + _SET_WEIGHT).alias("weight"))
        cells = cells.join(weights, "pivot")
        small = F.lit(step > 0) & (F.col("weight") <= _CELL_WEIGHT << step)
        large = cells.where(~small & (F.col("node") != F.col("pivot")))
        _measure(large.select("node", "pivot"), sets).write.parquet(f"{path}/distances-{step}")
        distances = spark.read.parquet(f"{path}/distances-{step}")
        linked = F.col("common") * _SHARE_ALL >= F.col("either") * _SHARE_TOP
        links = distances.where(linked).select(F.col("node").alias("a"), F.col("pivot").alias("b"))
        if step:
            links = links.union(_compare(cells.where(small), sets)).union(components.select("node", "component"))
        components = connected_components(links)

        step += 1
        if step == 1:
            current = members(F.col("regions")).join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
            continue
        # Rings are a quarter wide and hold their outer edge, as the longest link is a quarter: linked sets are ring 0.
        ring = F.ceil((F.col("either") - F.col("common")) * _SHARE_ALL / F.col("either")) - 1
        dealt = large.drop("component").join(distances, ["node", "pivot"]).withColumn("ring", ring.cast("int"))
        guests = dealt.withColumn("ring", F.col("ring") + 1).withColumn("guest", F.lit(True))
        # In its own ring every set is at home, also if it was a guest before: it can meet the copies from below nowhere else.
        homes = dealt.where("ring > 0").withColumn("guest", F.lit(False))
        current = homes.union(guests).join(components, "node", "left").select(
            F.xxhash64("pivot", "ring").alias("region"), "node", "unique", "held", "guest", F.coalesce("component", "node").alias("component"))


def _stored_shingles(sets: DataFrame) -> int:
    return int(sets.agg(F.sum(F.octet_length("shingles") / 8)).first()[0] or 0)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, text_hash and kept, true for the first document of a group.

    Words are lower-cased by A-Z. Documents link when they share at least three
    quarters of their distinct five-word shingles. component_id is the smallest
    doc_id that a document reaches by links, itself included. A text of fewer
    words is one shingle; null, empty and blank texts have none and link with
    nothing. Repeated rows link like other copies, an empty table gives an empty
    result, and columns other than doc_id and text are not read.
    """
    spark, path, docs = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates"), docs.select("doc_id", "text")
    shingle_sets(docs, whole=False).write.parquet(f"{path}/documents")
    rows = spark.read.parquet(f"{path}/documents")
    filled = rows.where("n_shingles > 0")
    distinct = filled.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.first("shingles").alias("shingles"))
    shared_shingles(distinct, _stored_shingles(filled), _COUNTED, f"{path}/all").write.parquet(f"{path}/sharing")
    sharing = spark.read.parquet(f"{path}/sharing").select("set_id", "first_id")

    # Few documents are left, so all their shingles can be counted: common passages no longer make regions.
    read = docs.join(sharing.select("first_id"), docs["doc_id"].eqNullSafe(F.col("first_id")), "left_semi")
    whole = shingle_sets(read, whole=True).join(sharing, "set_id").groupBy("set_id", "n_shingles", "first_id")
    whole.agg(F.first("shingles").alias("shingles")).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    regions = shared_shingles(sets.drop("node"), _stored_shingles(sets), _ALL, f"{path}/sharing-all")
    regions.join(sets.select("set_id", "node"), "set_id").write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")
    components = _components(candidates, sets, path)

    grouped = filled.select("doc_id", "text_hash", "n_shingles", "set_id")
    joined = components.join(sets.select("node", "set_id"), "node")
    named = joined.groupBy("component").agg(F.min("set_id").alias("group"))
    grouped = grouped.join(joined.join(named, "component").select("set_id", "group"), "set_id", "left")
    grouped = grouped.withColumn("set_id", F.coalesce("group", "set_id"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("best")
    grouped = grouped.join(grouped.groupBy("set_id").agg(best), "set_id")
    kept = F.col("best.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("best.text_hash") == F.col("text_hash"))
    found = grouped.select("doc_id", "n_shingles", F.col("best.doc_id").alias("component_id"), "text_hash", kept.alias("kept"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash", F.lit(True).alias("kept"))
    return found.union(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents of which one stays in each group, that with the smallest doc_id, with the columns of ``docs``.

    Rows that repeat both an id and its text are one document, and stay or go together.
    """
    kept = near_duplicates(docs).where("kept").select(F.struct("doc_id", "text_hash").alias("document"))
    name = free_name(docs, "document")
    keyed = docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return keyed.join(kept.withColumnRenamed("document", f"{name}_kept"), F.col(name).eqNullSafe(F.col(f"{name}_kept")), "left_semi").select(*docs.columns)
