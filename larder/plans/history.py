"""Incremental maintenance of the warehouse: snapshot diffs, history, upserts, day refresh.

Stored tables are Parquet folders with one subfolder per version.  A merge reads the
newest complete version, combines it with the new snapshot and writes the next version
beside it, so a merge that stops part-way loses nothing and can be run again.  Every merge
is idempotent: applying the same snapshot or batch again leaves the rows unchanged.

Comparisons use whole rows with NULL equal to NULL, done by grouping rather than by
joins on nullable columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.relational import dedup_rows
from larder.plans.warehouse import orders_fact
from larder.schemas import ORDERS_FACT
from larder.sources.paths import is_complete, list_folders, path_exists


def snapshot_changes(day1: DataFrame, day2: DataFrame, key: str = "client_id") -> DataFrame:
    """Classify each key as 'inserted', 'deleted' or 'changed' between two snapshots.

    A key is changed when its set of distinct rows differs between the days;
    unchanged keys are left out.
    """
    cols = day1.columns
    tagged = (
        dedup_rows(day1).select(*cols, F.lit(1).alias("in1"), F.lit(0).alias("in2"))
        .unionByName(dedup_rows(day2.select(*cols)).select(*cols, F.lit(0).alias("in1"), F.lit(1).alias("in2")))
    )
    rows = tagged.groupBy(*cols).agg(F.max("in1").alias("in1"), F.max("in2").alias("in2"))
    per_key = rows.groupBy(key).agg(
        F.max("in1").alias("any1"), F.max("in2").alias("any2"), F.min(F.col("in1") * F.col("in2")).alias("all_both")
    )
    change = (
        F.when(F.col("any1") == 0, "inserted")
        .when(F.col("any2") == 0, "deleted")
        .when(F.col("all_both") == 0, "changed")
    )
    return per_key.select(key, change.alias("change")).filter(F.col("change").isNotNull())


def _next_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's next version; earlier ones stay as they are."""
    spark = df.sparkSession
    done = [int(v) for v in list_folders(spark, path, "version=")]
    target = f"{path.rstrip('/')}/version={max(done, default=0) + 1}"
    df.write.parquet(target)
    return spark.read.parquet(target)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version that was written to the end; a table that has none yet is empty.

    Versions whose write stopped part-way are passed over.  One that was finished and has
    lost its completion mark since is damage, and raises.
    """
    versions = sorted((int(v) for v in list_folders(spark, path, "version=")), reverse=True)
    for v in versions:
        folder = f"{path.rstrip('/')}/version={v}"
        if is_complete(spark, folder):
            return spark.read.parquet(folder)
        if not path_exists(spark, f"{folder}/_temporary"):
            raise FileNotFoundError(f"the stored table is damaged: {folder}")
    return spark.createDataFrame([], schema)


def merge_history(
    spark: SparkSession, path: str, snapshot: DataFrame, load_date: str
) -> DataFrame:
    """Merge one day's snapshot into a dated version history stored at ``path``.

    Versions present in the snapshot stay or become current (valid_from = the day
    they first appear); current versions absent from it are closed with
    valid_to = the day.  Closed versions are kept as they are.  Days are merged in order:
    one before the latest change on record was merged already, and changes nothing.
    """
    cols = snapshot.columns
    day = F.to_date(F.lit(load_date))
    schema = T.StructType(
        snapshot.schema.fields
        + [
            T.StructField("valid_from", T.DateType()),
            T.StructField("valid_to", T.DateType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    )
    stored = _stored(spark, path, schema)
    latest = stored.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and str(latest) > load_date:
        return stored
    closed = stored.filter(~F.col("is_current"))
    current = stored.filter(F.col("is_current")).select(
        *cols, "valid_from", F.lit(1).alias("in_h"), F.lit(0).alias("in_s")
    )
    snap = dedup_rows(snapshot).select(
        *cols, F.lit(None).cast("date").alias("valid_from"), F.lit(0).alias("in_h"), F.lit(1).alias("in_s")
    )
    combined = current.unionByName(snap).groupBy(*cols).agg(
        F.max("valid_from").alias("valid_from"), F.max("in_h").alias("in_h"), F.max("in_s").alias("in_s")
    )
    merged = combined.select(
        *cols,
        F.when(F.col("in_h") == 1, F.col("valid_from")).otherwise(day).alias("valid_from"),
        F.when(F.col("in_s") == 0, day).cast("date").alias("valid_to"),
        (F.col("in_s") == 1).alias("is_current"),
    )
    return _next_version(closed.unionByName(merged), path)


def upsert_dimension(
    spark: SparkSession, path: str, snapshot: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge a snapshot into a stored dimension: its keys take exactly its rows.

    Keys in the snapshot are replaced by the snapshot's distinct rows (inserted when
    new); keys absent from it keep their stored rows.  Nothing is deleted.
    """
    snap = dedup_rows(snapshot)
    stored = _stored(spark, path, snap.schema)
    kept = stored.join(snap.select(*key).distinct(), list(key), "left_anti")
    return _next_version(kept.unionByName(snap.select(*stored.columns)), path)


def fact_schema() -> T.StructType:
    types = {"int": T.IntegerType(), "bigint": T.LongType()}
    return T.StructType([T.StructField(f.name, types[f.sql_type]) for f in ORDERS_FACT.fields])


def replace_fact_days(fact: DataFrame, path: str) -> None:
    """Write order-fact rows partitioned by day, replacing exactly the days they hold.

    Dynamic partition overwrite rewrites only the ``time_id`` folders present in
    ``fact``; all other days, and rows without a day, stay as stored.  Rows are
    rebalanced by day first: one file per day folder, more for a day that is very large.
    """
    (
        fact.select(*ORDERS_FACT.columns)
        .hint("rebalance", "time_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("time_id")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(fact_schema()).parquet(path).select(*ORDERS_FACT.columns)


def refresh_orders_fact(spark: SparkSession, path: str, batch_lines: DataFrame) -> DataFrame:
    """Replace the stored order fact for every day present in a batch of order lines."""
    replace_fact_days(orders_fact(dedup_rows(batch_lines)), path)
    return read_fact(spark, path)
