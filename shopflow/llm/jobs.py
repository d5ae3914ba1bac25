"""Runnable jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import (
    clustering,
    exact_dedup,
    jaccard_join,
    mixing,
    packing,
    personal_data,
    personal_data_examples,
    quality,
    repeated_passages,
    token_counts,
    token_records,
    topk_search,
    toxicity,
    whitening,
)
from shopflow.session import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good training text."""
    return quality.classify_quality(documents(spark, data_dir), labels(spark, data_dir))


def toxic_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and by which sentences."""
    return toxicity.classify_toxicity(documents(spark, data_dir), labels(spark, data_dir))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    tagger = personal_data.fit_personal_data(personal_data_examples.labelled_sentences(spark))
    return personal_data.find_personal_data(documents(spark, data_dir), tagger)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document, in words."""
    return mixing.mix_report(documents(spark, data_dir))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_report(documents(spark, data_dir))


def token_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, read them back, and list what each document's record holds."""
    path = new_run_dir(spark, "token-records")
    return token_records.record_digests(token_records.write_token_records(documents(spark, data_dir), path, tokenizer_file(), end_id=1))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of each document."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file())


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector with all others."""
    return topk_search.top_products(embeddings(spark, data_dir), every=20, k=20)


def vector_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of forty centroids each vector belongs to."""
    return clustering.cluster_vectors(embeddings(spark, data_dir), clusters=40, rounds=5)


def whitened_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector along the thirty-two directions of largest variance."""
    return whitening.whiten(embeddings(spark, data_dir), components=32)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the packed training sequences, read them back, and list where each piece of each document lies."""
    path = new_run_dir(spark, "sequences")
    packing.pack_documents(documents(spark, data_dir), tokenizer_file(), end_id=2).write.parquet(path, compression="zstd")
    return packing.placements(spark.read.parquet(path))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return jaccard_join.near_duplicates(documents(spark, data_dir))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    return repeated_passages.repeat_report(documents(spark, data_dir))
