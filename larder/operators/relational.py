"""Relational building blocks: projection, renaming, dedup and lookup joins.

Lookup joins carry no hint.  Spark broadcasts a side whose size in bytes, known from its
files or measured while the query runs, is below ``spark.sql.autoBroadcastJoinThreshold``;
any other join shuffles, and adaptive execution splits partitions made large by a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; repeated rows stay."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Give source columns their warehouse names."""
    return df.withColumnsRenamed(mapping)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL, text compared exactly).

    Planned as a partial aggregate before the shuffle and a final one after it, so
    many copies of one row collapse inside each map task before any data moves.
    """
    return df.distinct()


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
) -> DataFrame:
    """Left outer equi-join on shared key columns, which appear once and first.

    A missing or NULL key gives NULL lookup columns; NULL never matches NULL; a key
    repeated in the lookup multiplies the row.
    """
    return df.join(lookup, on=key, how="left")


def left_lookup_chain(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, str | list[str]]],
) -> DataFrame:
    """Apply several left lookups in turn; each may miss independently."""
    for lookup, key in lookups:
        df = left_lookup(df, lookup, key)
    return df
