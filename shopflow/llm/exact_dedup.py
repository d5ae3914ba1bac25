"""Exact deduplication of texts that differ in white space at most.

Texts are grouped by a 128-bit hash of what is left without white space. Inside
a hash bucket the aggregate compares whole texts byte by byte, so a collision
gives two groups. Copies meet before the shuffle, and afterwards only digests
and ids move: a text with millions of copies is no larger a group than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.columns import WHITE_SPACE, free_name

# The rows of one text are dealt over at most this many tasks by their ids.
_SHARES = 1024


def _groups(docs: DataFrame) -> DataFrame:
    """One row per group of equal texts: hash, digest, keep_id and keep_length of the row that stays, and group_size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    same_bytes = (
        docs.select(F.md5(bare).alias("hash"), bare.alias("bare"), F.char_length(text).alias("length"), "doc_id")
        .groupBy("hash", "bare", "length").agg(F.count("*").alias("rows"), F.min("doc_id").alias("first_id"))
        .select("hash", F.sha2("bare", 256).alias("digest"), "length", "rows", "first_id")
    )
    best = F.max_by("first_id", "length")
    return same_bytes.groupBy("hash", "digest").agg(best.alias("keep_id"), F.max("length").alias("keep_length"), F.sum("rows").alias("group_size"))


def mark_duplicates(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with one more column, and its name: a struct of keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the most characters stays, then the smallest
    doc_id, null last. Null counts as empty, and empty texts equal each other.
    If rows repeat that id and length, one of them stays. An empty table stays
    empty, and the input's own columns are left as they are.
    """
    name = free_name(docs, "copies")
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    length = F.char_length(text)

    share = F.pmod(F.hash("doc_id"), F.lit(_SHARES))
    key = F.struct(F.md5(bare).alias("hash"), F.sha2(bare, 256).alias("digest"))
    keyed = docs.withColumn(name, key).withColumn(f"{name}_share", share).withColumn(f"{name}_length", length)

    # A text's group is looked up once for each share of its rows, then the rows of each share meet it by themselves.
    groups = _groups(docs).select(F.struct("hash", "digest").alias("of"), F.struct("keep_id", "keep_length", "group_size").alias(f"{name}_group"))
    shares = docs.select(key.alias(f"{name}_key"), share.alias(f"{name}_key_share")).distinct()
    shares = shares.join(groups, F.col(f"{name}_key") == F.col("of")).drop("of")
    joined = keyed.join(shares, (F.col(name) == F.col(f"{name}_key")) & (F.col(f"{name}_share") == F.col(f"{name}_key_share")))
    group = F.col(f"{name}_group")
    best_row = group["keep_id"].eqNullSafe(F.col("doc_id")) & (group["keep_length"] == F.col(f"{name}_length"))
    # Rows that repeat the id, length and text of the best row are told apart by their other columns only.
    repeats = Window.partitionBy(name, f"{name}_share", "doc_id", f"{name}_length").orderBy(F.xxhash64(*(c for c in docs.columns if c != "text")))
    mark = F.struct(group["keep_id"].alias("keep_id"), group["group_size"].alias("group_size"),
                    (best_row & (F.row_number().over(repeats) == 1)).alias("kept"), F.col(name)["digest"].alias("text_sha256"))
    return joined.select(*docs.columns, mark.alias(name)), name


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``: the one that ``mark_duplicates`` keeps.

    Documents meet by text, length and id together, so the copies of one text are spread over tasks.
    """
    text, name = F.coalesce(F.col("text"), F.lit("")), free_name(docs, "row")
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    keyed = docs.withColumn(name, F.struct(F.md5(bare).alias("hash"), F.sha2(bare, 256).alias("digest"), F.char_length(text).alias("length"), "doc_id"))
    best = free_name(keyed, "best")
    kept = _groups(docs).select(F.struct("hash", "digest", F.col("keep_length").alias("length"), F.col("keep_id").alias("doc_id")).alias(best))
    # Rows that repeat the id, length and text of the best row are told apart by their other columns only.
    repeats = Window.partitionBy(name).orderBy(F.xxhash64(*(c for c in docs.columns if c != "text")))
    found = keyed.join(kept, F.col(name) == F.col(best), "left_semi").withColumn(best, F.row_number().over(repeats))
    return found.where(F.col(best) == 1).select(*docs.columns)


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document, dropped ones too: doc_id, keep_id, group_size, kept and text_sha256."""
    marked, name = mark_duplicates(docs.select("doc_id", "text"))
    return marked.select("doc_id", f"{name}.*")
