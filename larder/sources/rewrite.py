"""Stored datasets rewritten in place, by jobs that can stop at any point.

New content is first written beside the dataset, in a folder that readers pass over.  Only
when that copy is complete does it replace what is stored.  If the job stops before, the
dataset is as it was; if it stops while replacing, the copy is still whole, and ``resume``,
which every later rewrite begins with, replaces again.  At the end the copy is emptied, so
no earlier content is kept.

While a dataset is rewritten, no other job may write to it, and readers may miss partitions
for a moment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import csv_snapshot
from larder.sources.paths import is_complete, list_folders, path_exists

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Dataset:
    """A stored folder: Parquet, whole or in partitions of one column, or CSV text."""

    path: str
    partition_by: str | None = None
    fmt: str = "parquet"

    @property
    def copy(self) -> str:
        """Where new content waits; names with a leading underscore are no data to Spark."""
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}/_rewrite/{name}"

    def read(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "csv":
            return csv_snapshot.read_csv_text(spark, self.path)
        return spark.read.parquet(self.path)


def spread(rows: DataFrame, *columns: str, count: int = 0) -> DataFrame:
    """Deal rows out by ``columns`` before a partitioned write, so that equal ones share a file.

    The number of tasks is fixed, as each may have many small files to write.  It is that of
    shuffles, or more where ``count`` tells that so many rows would make tasks too large.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, -(-count // ROWS_PER_TASK)), *columns)


def _switch(spark: SparkSession, dataset: Dataset) -> None:
    """Put the complete copy in the dataset's place, then empty the copy."""
    if dataset.partition_by and not list_folders(spark, dataset.copy, f"{dataset.partition_by}="):
        return  # no partition is to be replaced
    rows = spark.read.parquet(dataset.copy)
    if dataset.fmt == "csv":
        csv_snapshot.write_csv(rows, dataset.path)
    elif dataset.partition_by:
        # Each file of the copy becomes one file of the dataset.
        named = rows.withColumn("_file", F.substring_index(F.input_file_name(), "/", -1))
        (
            spread(named, dataset.partition_by, "_file", count=rows.count())
            .drop("_file")
            .write.mode("overwrite")
            .option("compression", "zstd")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(dataset.partition_by)
            .parquet(dataset.path)
        )
    else:
        rows.write.mode("overwrite").option("compression", "zstd").parquet(dataset.path)
    no_mark = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.createDataFrame([], rows.schema).write.mode("overwrite").options(**no_mark).parquet(dataset.copy)


def resume(spark: SparkSession, dataset: Dataset) -> bool:
    """Finish a rewrite that stopped while it replaced stored content; false if there is none."""
    if not is_complete(spark, dataset.copy):
        return False
    _switch(spark, dataset)
    return True


def replace(rows: DataFrame, dataset: Dataset) -> None:
    """Make ``rows``, which may be read from the dataset itself, its content.

    In a partitioned dataset, only the partitions that ``rows`` holds are replaced.
    """
    writer = rows.write.mode("overwrite").option("compression", "zstd")
    if dataset.partition_by:
        writer = writer.partitionBy(dataset.partition_by)
    writer.parquet(dataset.copy)
    _switch(rows.sparkSession, dataset)


def clear_partitions(spark: SparkSession, dataset: Dataset, values: Sequence) -> None:
    """Leave the named partitions without rows."""
    schema = dataset.read(spark).drop(dataset.partition_by).schema
    for value in values:
        folder = f"{dataset.path}/{dataset.partition_by}={NULL_PARTITION if value is None else value}"
        if path_exists(spark, folder):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def stored_files(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """path and length in bytes of every data file, with its partition's value."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(dataset.path)
    return files.select("path", "length", *([dataset.partition_by] if dataset.partition_by else []))
