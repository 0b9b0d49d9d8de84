"""Data-quality operators: named rules, schema conformance, orphans, conflicts, reconciliation.

Each check is one pass of column expressions over its input; rejected rows carry
every failed rule or column, so accepted plus rejected rows always equal the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.relational import dedup_rows
from larder.schemas import TableSpec

REASONS = "reasons"


@dataclass(frozen=True)
class Rule:
    """A named row predicate; a NULL outcome counts as a failure."""

    name: str
    predicate: Column


def with_reasons(df: DataFrame, rules: Sequence[Rule], column: str = REASONS) -> DataFrame:
    """Add the comma-joined names of failed rules, in rule order ('' when all pass)."""
    failures = [
        F.when(~F.coalesce(rule.predicate, F.lit(False)), F.lit(rule.name)) for rule in rules
    ]
    return df.withColumn(column, F.concat_ws(",", *failures))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows keep every failed rule name."""
    tagged = with_reasons(df, rules)
    accepted = tagged.filter(F.col(REASONS) == "").drop(REASONS)
    rejected = tagged.filter(F.col(REASONS) != "")
    return accepted, rejected


def conformance_reasons(df: DataFrame, spec: TableSpec) -> tuple[list[Column], Column]:
    """Converted columns of ``spec`` and the comma-joined names of failing columns.

    A value fails when it is not NULL but does not convert to its declared type (for
    integers: a whole number within range), or when text is longer than its declared
    length in Unicode characters.  Values are never trimmed or truncated.
    """
    converted, failures = [], []
    for f in spec.fields:
        src = F.col(f"`{f.name}`")
        value = src.cast("string") if f.length is not None else src.try_cast(f.sql_type)
        bad = src.isNotNull() & value.isNull()
        if f.length is not None:
            bad = bad | (F.length(value) > f.length)
        converted.append(value.alias(f.name))
        failures.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f.name)))
    return converted, F.concat_ws(",", *failures)


def conform_schema(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Hold rows to a declared layout: (accepted rows typed in declared order, rejected rows).

    Rejected rows keep their original values plus ``reasons``, the failing columns.
    """
    converted, reasons = conformance_reasons(df, spec)
    tagged = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_raw"),
        *converted,
        reasons.alias(REASONS),
    )
    accepted = tagged.filter(F.col(REASONS) == "").select(*spec.columns)
    rejected = tagged.filter(F.col(REASONS) != "").select("_raw.*", REASONS)
    return accepted, rejected


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-NULL key matches no ``parent`` row."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).distinct()
    return child.filter(F.col(key).isNotNull()).join(
        parent_keys, on=key, how="left_anti"
    ).select(*[F.col(f"`{c}`") for c in child.columns])


def key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that still have two or more versions after exact repeats are removed."""
    return (
        dedup_rows(df)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows whose count differs between two layers; ``delta`` = target count - source count.

    Rows are compared in all columns with NULL equal to NULL.  Both sides are
    weighted and summed in one aggregation, so nothing is joined.
    """
    cols = source.columns
    weighted = source.select(*cols, F.lit(-1).alias("_w")).unionByName(
        target.select(*cols, F.lit(1).alias("_w"))
    )
    return (
        weighted.groupBy(*cols)
        .agg(F.sum("_w").cast("bigint").alias("delta"))
        .filter(F.col("delta") != 0)
    )
