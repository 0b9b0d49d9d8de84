"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run`` writes every
stage's result as Parquet in the session's shared folder and reads it as the next one's
documents.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import jobs, leaks, near, packing, quality, secrets
from larder.llm.staging import rows_by_id, saved
from larder.llm.tokens import vocabulary_file
from larder.sources.tables import read_source


def drop_poor_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs the labelled ones set."""
    judged = quality.assess(docs, read_source(spark, source_dir, "labels"))
    return rows_by_id(docs, judged.filter("not kept").select("doc_id"), keep=False).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    others = near.near_duplicates(docs).filter("not kept").select("doc_id")
    return rows_by_id(docs, others, keep=False).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = leaks.find_leaks(docs, read_source(spark, source_dir, "benchmark"))
    return rows_by_id(docs, found.select("doc_id"), keep=False).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a marker."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack(packing.cut_pieces(docs, vocabulary_file(), jobs.CAPACITY), jobs.CAPACITY)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns what the last one makes."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
