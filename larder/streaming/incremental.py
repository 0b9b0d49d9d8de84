"""Exactly-once appends from micro-batches into partitioned Parquet tables.

Streaming dedup with ``dropDuplicates`` would keep every row ever seen in state
memory.  Here the target table itself is the state: each micro-batch is reduced to
its distinct rows, rows already stored by *earlier* batches are removed with an
anti-join, and the rest is written into the partition folders of this batch id.

* Only the table partitions of the days present in the batch are read (their list
  is bounded by the calendar), so the work per batch does not grow with history.
* Rows are tagged with the batch id and written with dynamic partition overwrite.
  A batch replayed after a failure rewrites exactly its own folders and compares
  only against earlier batches, so it neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.relational import dedup_rows
from larder.sources.paths import path_exists

BATCH_COLUMN = "batch_id"


def table_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows without the batch tag."""
    return spark.read.schema(table_schema(schema)).parquet(path).drop(BATCH_COLUMN)


def _partition_filter(values: Sequence, column: str):
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def new_rows(
    batch: DataFrame, batch_id: int, path: str, schema: T.StructType, partition_by: str
) -> DataFrame:
    """Distinct rows of ``batch`` that no earlier batch stored (NULL equals NULL)."""
    spark = batch.sparkSession
    rows = dedup_rows(batch.select(*schema.fieldNames()))
    if not path_exists(spark, path):
        return rows
    days = [r[0] for r in rows.select(partition_by).distinct().collect()]
    earlier = (
        spark.read.schema(table_schema(schema))
        .parquet(path)
        .filter((F.col(BATCH_COLUMN) < batch_id) & _partition_filter(days, partition_by))
        .drop(BATCH_COLUMN)
    )
    cond = [rows[c].eqNullSafe(earlier[c]) for c in schema.fieldNames()]
    return rows.join(earlier, cond, "left_anti")


def write_batch(rows: DataFrame, batch_id: int, path: str, partition_by: Sequence[str]) -> None:
    """Write rows as this batch's partitions, replacing only those partitions.

    Rows are first rebalanced by the partition columns: a table partition of usual size
    is written as one file, and adaptive execution splits a large one over several tasks.
    """
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .hint("rebalance", *partition_by, BATCH_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def append_new(
    batch: DataFrame, batch_id: int, path: str, schema: T.StructType, partition_by: str
) -> DataFrame:
    """Append the batch's unseen distinct rows to the table; returns those rows (persisted)."""
    fresh = new_rows(batch, batch_id, path, schema, partition_by).persist()
    write_batch(fresh, batch_id, path, [partition_by])
    return fresh
