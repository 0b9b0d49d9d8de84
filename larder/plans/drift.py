"""Raw snapshots of many days read as one table, though their columns changed over time.

Each day's files have their own header, so columns are matched by name.  A column's type on
a day is the narrowest that writes all its values exactly as they stand in the file; over all
days it is the narrowest that holds every day's type.  Types are ordered from narrow to wide:
no values at all, whole number or date, text.  Columns that a day lacks are NULL there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import csv_snapshot, snapshots
from larder.sources.paths import list_folders

NUMBER, DATE, TEXT = "bigint", "date", "string"


def _type_of(column: str) -> Column:
    """The narrowest type that gives back every value of the group as it is written; NULL if it has none."""
    value = F.col(f"`{column}`")

    def exact(kind: str) -> Column:
        return F.coalesce(F.bool_and(value.try_cast(kind).cast("string").eqNullSafe(value)), F.lit(True))

    return F.when(F.count(value) > 0, F.when(exact(NUMBER), NUMBER).when(exact(DATE), DATE).otherwise(TEXT))


def wider(a: str | None, b: str | None) -> str | None:
    """The narrowest type that holds both; None is the type of a column without values."""
    if a is None or b is None or a == b:
        return a or b
    return TEXT


def read_all_snapshots(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, DataFrame]:
    """All raw snapshots of a table as one, and a report of what changed between them.

    The table has load_date, then every column that any day has.  The report has load_date,
    column, change ('added', 'lost' or 'type'), old_type and new_type, comparing each day with
    the one before it; a column without values on a day has no type there.
    """
    days = sorted(list_folders(spark, snapshots.table_root(root, table), "load_date="))
    if not days:
        raise FileNotFoundError(f"no snapshot of {table} below {root}")
    read = {d: csv_snapshot.read_csv_text(spark, snapshots.day_path(root, table, d)) for d in days}
    parts = [df.withColumn("load_date", F.lit(d).cast("date")) for d, df in read.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = [c for c in rows.columns if c != "load_date"]
    typed = rows.groupBy("load_date").agg(*[_type_of(c).alias(c) for c in columns]).collect()  # one row a day
    types = {str(r.load_date): r for r in typed}

    def type_on(day: str, column: str) -> str | None:
        return types[day][column] if day in types else None

    changes = []
    for before, day in zip(days, days[1:]):
        for c in columns:
            had, has = c in read[before].columns, c in read[day].columns
            old, new = type_on(before, c), type_on(day, c)
            if had != has:
                changes.append((day, c, "added" if has else "lost", old, new))
            elif old and new and old != new:
                changes.append((day, c, "type", old, new))
    report = spark.createDataFrame(
        changes, "load_date string, column string, change string, old_type string, new_type string"
    ).withColumn("load_date", F.col("load_date").cast("date"))
    final = {c: reduce(wider, [type_on(d, c) for d in days]) or TEXT for c in columns}
    return rows.select("load_date", *[F.col(f"`{c}`").cast(final[c]).alias(c) for c in columns]), report
