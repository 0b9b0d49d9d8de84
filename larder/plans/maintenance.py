"""Upkeep of stored tables: merging small files, erasing clients, repairing a drifted copy.

Every job rewrites only the folders or partitions that need it, and can be stopped at any
point and run again (``larder.sources.rewrite``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.layers import bronze_root, silver_root
from larder.session import shared_root
from larder.sources import rewrite, snapshots
from larder.sources.paths import list_folders
from larder.sources.rewrite import Dataset
from larder.sources.warehouse import FolderWarehouse

TARGET_BYTES = 128 << 20


# ---------------------------------------------------------------- small files

def _file_counts(spark: SparkSession, table: Dataset, name: str) -> DataFrame:
    files = rewrite.stored_files(spark, table)
    return files.groupBy(table.partition_by).agg(
        F.count("*").alias(name), F.sum("length").alias(f"{name}_bytes")
    )


def compact_table(spark: SparkSession, table: Dataset, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of every partition that has more than its size needs.

    A partition needs one file for each ``target_bytes`` begun.  Rows stay as they are, each as
    often.  Returns the partition's value, ``files_before`` and ``files_after``.
    """
    day = table.partition_by
    rewrite.resume(spark, table)
    before = _file_counts(spark, table, "files_before").withColumn(
        "needed", F.greatest(F.lit(1), F.ceil(F.col("files_before_bytes") / target_bytes)).cast("int")
    )
    # One row for each partition of the table, held here while the files change.
    plan = spark.createDataFrame(before.collect(), before.schema)
    crowded = plan.filter(F.col("files_before") > F.col("needed")).select(F.col(day).alias("_day"), "needed")
    if not crowded.isEmpty():
        rows = table.read(spark).withColumn("_row", F.col("_metadata.row_index"))
        chosen = rows.join(F.broadcast(crowded), F.col(day).eqNullSafe(F.col("_day")))
        pieces = chosen.withColumn("_piece", F.pmod("_row", "needed"))
        pieces = rewrite.spread(pieces, day, "_piece", count=table.read(spark).count())
        rewrite.replace(pieces.drop("_row", "_day", "needed", "_piece"), table)
    after = _file_counts(spark, table, "files_after").withColumnRenamed(day, "_day")
    return plan.join(after, F.col(day).eqNullSafe(F.col("_day"))).select(day, "files_before", "files_after")


def compact_orders(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of order lines stored by order_date; lines, units and files per day."""
    table = Dataset(path, "order_date")
    files = compact_table(spark, table, target_bytes).withColumnRenamed("order_date", "_day")
    days = table.read(spark).groupBy("order_date").agg(
        F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("quantity")
    )
    return days.join(files, F.col("order_date").eqNullSafe(F.col("_day"))).drop("_day")


COMPACT_ORDERS_SQL = """
SELECT order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1
"""


# ---------------------------------------------------------------- erasure

def _erase(spark: SparkSession, dataset: Dataset, ids: DataFrame, keep_rows: bool) -> tuple[int, int]:
    """Rows left in a dataset and rows erased; it is rewritten only if it names a listed client."""
    rewrite.resume(spark, dataset)
    listed = F.broadcast(ids) if ids.count() <= 1_000_000 else ids  # 8 MB at most
    rows = dataset.read(spark)
    marked = rows.join(listed, rows["client_id"].cast("long") == listed["_erased"], "left")
    found = F.col("_erased").isNotNull()
    total, erased = marked.agg(F.count("*"), F.count("_erased")).first()
    if erased and keep_rows:
        nobody = F.when(~found, F.col("client_id")).alias("client_id")
        rewrite.replace(marked.select(*[nobody if c == "client_id" else c for c in rows.columns]), dataset)
    elif erased:
        rewrite.replace(marked.filter(~found).drop("_erased"), dataset)
    return (total if keep_rows else total - erased), erased


def erase_clients(spark: SparkSession, lake: str, warehouse: FolderWarehouse, ids: DataFrame) -> DataFrame:
    """Take the clients in ``ids`` (a column client_id) out of every stored layer.

    Their rows leave the client tables.  Their order lines stay, without a client, so all
    totals do.  Every stored load day is searched.  Returns layer, table_name, rows (left) and
    erased (rows removed or emptied); a second run erases nothing.
    """
    listed = ids.select(F.col("client_id").cast("long").alias("_erased")).dropna().distinct()
    result = []
    for layer, root, fmt in (("bronze", bronze_root(lake), "csv"), ("silver", silver_root(lake), "parquet")):
        for table in ("shoppers", "order_lines"):
            folder = snapshots.table_root(root, table)
            days = [f"{folder}/load_date={d}" for d in list_folders(spark, folder, "load_date=")]
            done = [_erase(spark, Dataset(d, fmt=fmt), listed, table == "order_lines") for d in days]
            result.append((layer, table, sum(r for r, _ in done), sum(e for _, e in done)))
    for table in ("dim_clients", "orders_fact"):
        done = _erase(spark, Dataset(warehouse.path(table)), listed, table == "orders_fact")
        result.append(("warehouse", table, *done))
    return spark.createDataFrame(result, "layer string, table_name string, rows long, erased long")


# ---------------------------------------------------------------- repair of a copy

RANGES = 64  # parts of a day that have a digest of their own


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """Rows and the sum of their hashes per day and part of a day; equal rows count each time."""
    return rows.groupBy("order_date", _range().alias("part")).agg(
        F.struct(
            F.count("*"), *[F.sum(F.xxhash64(F.lit(s), *rows.columns).cast("decimal(38,0)")) for s in (1, 2)]
        ).alias(side)
    )


def _range() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(RANGES)).cast("int")


def repair_copy(spark: SparkSession, source: DataFrame, copy: Dataset) -> DataFrame:
    """Make a stored copy of order lines, partitioned by order_date, equal to its source.

    Both sides are first reduced to a digest for each part of each day.  Rows are compared one
    by one only where digests differ, and only days with a difference are written again, from
    the source.  Returns those days with ``missing`` and ``surplus``: occurrences of rows that
    the copy lacked or had too many.
    """
    shared_root(spark)
    rewrite.resume(spark, copy)
    columns = source.columns
    stored = copy.read(spark).select(*columns)
    ours, theirs = _digests(source, "ours"), _digests(stored, "theirs")
    both = ours.join(
        theirs.withColumnsRenamed({"order_date": "_day", "part": "_part"}),
        F.col("order_date").eqNullSafe(F.col("_day")) & (F.col("part") == F.col("_part")),
        "full",
    )
    drifted = both.filter(~F.col("ours").eqNullSafe(F.col("theirs"))).select(
        F.when(F.col("ours").isNull(), F.col("_day")).otherwise(F.col("order_date")).alias("_day"),
        F.coalesce("part", "_part").alias("_part"),
    )
    drifted = drifted.checkpoint()

    def suspects(rows: DataFrame) -> DataFrame:
        same = F.col("order_date").eqNullSafe(F.col("_day")) & (_range() == F.col("_part"))
        return rows.join(drifted, same, "left_semi")

    counted = (
        suspects(source).withColumn("_n", F.lit(1)).unionByName(suspects(stored).withColumn("_n", F.lit(-1)))
        .groupBy(*columns).agg(F.sum("_n").alias("_n"))
    )
    report = (
        counted.filter(F.col("_n") != 0)
        .groupBy("order_date")
        .agg(
            F.sum(F.greatest(F.col("_n"), F.lit(0))).cast("long").alias("missing"),
            F.sum(F.greatest(-F.col("_n"), F.lit(0))).cast("long").alias("surplus"),
        )
        .checkpoint()
    )
    days = report.select(F.col("order_date").alias("_day"))
    same_day = F.col("order_date").eqNullSafe(F.col("_day"))
    if not days.isEmpty():
        right = rewrite.spread(source.join(days, same_day, "left_semi"), "order_date", count=source.count())
        gone = days.join(source.select("order_date").distinct(), same_day, "left_anti").collect()
        rewrite.replace(right, copy)
        rewrite.clear_partitions(spark, copy, [r[0] for r in gone])
    return report
