"""The corpus operators with their usual parameters, each over one source folder.

Every function takes a session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet, and returns the operator's whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import classes, idfiles, leaks, lines, near, packing, passages, quality, secrets, warc
from larder.llm.tokens import vocabulary_file
from larder.session import run_folder
from larder.sources.tables import read_source

CAPACITY = 2048


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shingle count, near-duplicate group, and whether it stands for the group."""
    return near.near_duplicates(read_source(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and the verdict of the quality rules."""
    docs, labels = (read_source(spark, source_dir, t) for t in ("documents", "labels"))
    return quality.assess(docs, labels)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    docs, benchmark = (read_source(spark, source_dir, t) for t in ("documents", "benchmark"))
    return leaks.find_leaks(docs, benchmark)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each document by kind, and the places of all of them."""
    return secrets.find_secrets(read_source(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sequence and offset of each piece of each document, in sequences of 2,048 tokens."""
    pieces = packing.cut_pieces(read_source(spark, source_dir, "documents"), vocabulary_file(), CAPACITY)
    return packing.pack(pieces, CAPACITY)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives, index them, look every capture up, and read its record."""
    pages = read_source(spark, source_dir, "pages")
    folder = run_folder(spark, "archives")
    index = warc.build_index(warc.write_archives(pages, folder), folder)
    wanted = pages.select(warc.capture_key(F.col("url"), F.col("page_id").cast("long")).alias("key"))
    return warc.read_records(warc.find_captures(index, wanted), with_payload=False)


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all documents to compressed files and read them back."""
    docs = read_source(spark, source_dir, "documents")
    files = idfiles.write_ids(docs, vocabulary_file(), 1, run_folder(spark, "token-ids"))
    return idfiles.read_ids(spark, files)


def class_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability under a class-based word model learned from four fifths of them."""
    return classes.score_texts(read_source(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stretch of 50 or more words of a document that also stands in another one."""
    return passages.repeated_passages(read_source(spark, source_dir, "documents"))


def documents_without_common_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's lines, how many of them ten documents or more hold, and a digest of the rest."""
    kept = lines.drop_common_lines(read_source(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
