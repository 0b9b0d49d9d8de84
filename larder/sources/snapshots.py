"""Dated snapshots: one stored copy of a table per load day.

Layout: ``<root>/<table>/load_date=<YYYY-MM-DD>/``.  The day is a partition
directory, not a stored column, so reading one day is a plain directory read and
reading all days yields ``load_date`` through partition discovery.

Writing a day overwrites exactly that day's directory.  That is deliberate: dynamic
partition overwrite would keep the old rows when the new snapshot is empty, whereas
overwriting the directory leaves an empty day empty and other days untouched.  A
day counts as present only once its writer finished (``_SUCCESS`` marker), so a
stopped write is never read as a finished snapshot and a rerun simply replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources import csv_snapshot
from larder.sources.paths import require_complete

FORMATS = ("parquet", "csv")


def day_text(load_date: str | dt.date) -> str:
    """Normalise a load day to ``YYYY-MM-DD``; anything else is refused."""
    if isinstance(load_date, dt.datetime):
        load_date = load_date.date()
    if isinstance(load_date, dt.date):
        return load_date.isoformat()
    return dt.date.fromisoformat(str(load_date)).isoformat()


def table_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def day_path(root: str, table: str, load_date: str | dt.date) -> str:
    return f"{table_root(root, table)}/load_date={day_text(load_date)}"


def snapshot_write(
    df: DataFrame, root: str, table: str, load_date: str | dt.date, fmt: str = "parquet"
) -> str:
    """Store ``df`` as the table's snapshot for one day, replacing only that day."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown snapshot format {fmt!r}")
    path = day_path(root, table, load_date)
    if fmt == "csv":
        csv_snapshot.write_csv(df, path)
    else:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def snapshot_read(
    spark: SparkSession,
    root: str,
    table: str,
    load_date: str | dt.date,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read exactly one stored day, without a date column; a missing day raises."""
    path = day_path(root, table, load_date)
    require_complete(spark, path, f"snapshot {table} for {day_text(load_date)}")
    if fmt == "csv":
        if schema is None:
            return csv_snapshot.read_csv_inferred(spark, path)
        return csv_snapshot.read_csv_typed(spark, path, schema)
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def snapshot_read_all(
    spark: SparkSession,
    root: str,
    table: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read every stored day of a table, with the day as a ``load_date`` column."""
    base = table_root(root, table)
    if fmt == "csv":
        df = (
            spark.read.options(**csv_snapshot.READ_OPTIONS)
            .option("basePath", base)
            .csv(base)
        )
    else:
        df = spark.read.option("basePath", base).parquet(base)
    cols = [f.name for f in schema.fields] if schema is not None else [
        c for c in df.columns if c != "load_date"
    ]
    typed = [
        F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields
    ] if schema is not None else [F.col(f"`{c}`") for c in cols]
    return df.select(*typed, F.col("load_date").cast("date").alias("load_date"))
