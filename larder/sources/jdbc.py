"""JDBC source and sink for the order database and the warehouse.

Table names are checked to be plain identifiers before anything reaches the
database, since Spark passes ``dbtable`` into SQL text unchanged.

Extracts can read in parallel key ranges.  Spark's range split keeps every row:
the first range also takes keys below the lower bound and NULL keys, the last one
takes keys above the upper bound.  Parallel ranges use separate transactions, so a
split read of a table that changes meanwhile is not one consistent snapshot; that
is why splitting is opt-in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def check_identifier(name: str) -> str:
    """Return ``name`` if it is a plain (optionally schema-qualified) identifier."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


@dataclass(frozen=True)
class RangeSplit:
    """Read a table in ``parts`` ranges of a numeric column between two bounds."""

    column: str
    lower: int
    upper: int
    parts: int


def jdbc_table_extract(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split: RangeSplit | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Every row and column of a database table, optionally read in parallel ranges."""
    check_identifier(table)
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if split is None:
        return spark.read.jdbc(url, table, properties=props)
    check_identifier(split.column)
    return spark.read.jdbc(
        url,
        table,
        column=split.column,
        lowerBound=split.lower,
        upperBound=split.upper,
        numPartitions=split.parts,
        properties=props,
    )


def jdbc_overwrite(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    keep_ddl: bool = False,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Replace a table's content with ``df``; no earlier rows remain.

    By default the table is dropped and recreated from the frame's columns.  With
    ``keep_ddl`` it is truncated instead, keeping its declared columns and storage
    options.  Inserts are batched, one connection per partition, at most
    ``max_connections`` at a time when given.
    """
    check_identifier(table)
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if keep_ddl:
        props["truncate"] = "true"
    if max_connections:
        props["numPartitions"] = str(max_connections)
    df.write.jdbc(url, table, mode="overwrite", properties=props)
