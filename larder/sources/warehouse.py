"""Warehouse sinks: where the star schema is published.

* ``FolderWarehouse`` keeps each table as a Parquet folder (the default target).
* ``JdbcWarehouse`` replaces tables in a relational warehouse over JDBC.
* ``publish_declared`` creates catalog tables in columnar ORC storage with zlib
  compression, hash-bucketed by key, and overwrites their content by position.

Every sink replaces a table's content fully on each load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import TableSpec
from larder.sources.jdbc import check_identifier, jdbc_overwrite, jdbc_table_extract


class FolderWarehouse:
    """Tables as Parquet folders below one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{check_identifier(table)}"

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


class JdbcWarehouse:
    """Tables in a relational warehouse reached over JDBC."""

    def __init__(self, url: str, properties: dict[str, str] | None = None, keep_ddl: bool = False):
        self.url = url
        self.properties = dict(properties or {})
        self.keep_ddl = keep_ddl

    def overwrite(self, table: str, df: DataFrame) -> None:
        jdbc_overwrite(df, self.url, table, self.properties, keep_ddl=self.keep_ddl)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return jdbc_table_extract(spark, self.url, table, self.properties)


def create_declared_table(
    spark: SparkSession, database: str, spec: TableSpec, buckets: int
) -> str:
    """Create the table if absent: declared columns, zlib ORC, bucketed by its key."""
    name = f"{check_identifier(database)}.{check_identifier(spec.name)}"
    clustered = ""
    if spec.bucket_by:
        cols = ", ".join(check_identifier(c) for c in spec.bucket_by)
        clustered = f" CLUSTERED BY ({cols}) INTO {int(buckets)} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl_columns}) "
        f"USING orc OPTIONS (compression 'zlib'){clustered}"
    )
    return name


def publish_declared(
    spark: SparkSession,
    database: str,
    tables: Sequence[tuple[TableSpec, DataFrame]],
    buckets: int,
    location: str | None = None,
) -> DataFrame:
    """Create (if absent) and overwrite each declared table; rows read back per table.

    Columns are selected in declared order first, because inserts match by position.
    """
    db = check_identifier(database)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    counts = None
    for spec, df in tables:
        name = create_declared_table(spark, db, spec, buckets)
        rows = df.select(*spec.columns)
        if spec.bucket_by:  # each bucket then comes from one task, as one file
            rows = rows.repartition(buckets, *spec.bucket_by)
        rows.write.insertInto(name, overwrite=True)
        part = spark.table(name).agg(
            F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
