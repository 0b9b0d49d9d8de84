"""Scans of the operational source tables, raw or from one day of the silver layer.

A source is a folder holding one Parquet dataset per table (``<table>.parquet``, the
raw export), a ``Database`` reached over JDBC, or a ``SilverDay``: the typed, deduplicated
tables a daily ingestion wrote.  Jobs accept all three.  Reading silver lets reports
skip the full-table dedup that raw rows need, and the out-of-stock feed is then
read as its already extracted (product, day) pairs.  Scans are lazy; Catalyst
prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from larder.sources import snapshots
from larder.sources.jdbc import RangeSplit, jdbc_table_extract


@dataclass(frozen=True)
class SilverDay:
    """The silver layer of one load day below a lake root."""

    lake: str
    load_date: str

    @property
    def root(self) -> str:
        return f"{self.lake.rstrip('/')}/silver"


@dataclass(frozen=True)
class Database:
    """Tables of a database; those named in ``splits`` are read in parallel key ranges."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    splits: dict[str, RangeSplit] = field(default_factory=dict)


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source, table: str) -> DataFrame:
    """One source table: a raw Parquet scan, a database table, or the day's silver snapshot."""
    if isinstance(source, Database):
        return jdbc_table_extract(spark, source.url, table, source.properties, source.splits.get(table))
    if isinstance(source, SilverDay):
        return snapshots.snapshot_read(spark, source.root, table, source.load_date)
    return spark.read.parquet(source_path(source, table))


def is_deduplicated(source) -> bool:
    """True when the source's tables hold no exact repeated rows."""
    return isinstance(source, SilverDay)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet dataset as it is stored."""
    return spark.read.parquet(path)
