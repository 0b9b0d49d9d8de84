"""The order fact stored so that a report on one product, store or day reads few of its files.

Spark skips a Parquet file when a filter's value lies outside the range that the file holds in
that column.  Sorted by one key, a table gives narrow ranges in that key alone.  Here each key
is cut into levels of about equally many rows, and the bits of the three levels are
interleaved: rows close together in that order are close in all three keys.  The order is
then cut into files of equal size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ranking import with_rank
from larder.plans import common
from larder.plans.warehouse import orders_fact
from larder.session import run_folder

KEYS = ("product_id", "store_id", "time_id")
LEVEL_BITS = 4


def _level(column: str, bounds: list[float]) -> Column:
    """How many of the bounds lie below the value, equal ones each counted; 0 for NULL."""
    return sum((F.when(F.col(column) > b, 1).otherwise(0) for b in bounds), F.lit(0))


def curve(rows: DataFrame, keys=KEYS) -> Column:
    """The place of a row on a curve through all keys."""
    levels = 1 << LEVEL_BITS
    cuts = rows.select([F.percentile_approx(k, [i / levels for i in range(1, levels)], 1000).alias(k) for k in keys])
    bounds = cuts.first()
    place = F.lit(0)
    for k, key in enumerate(keys):
        level = _level(key, bounds[key] or [])
        for bit in range(LEVEL_BITS):
            place += F.shiftleft(F.shiftright(level, bit).bitwiseAND(1), bit * len(keys) + k)
    return place


def write_clustered(rows: DataFrame, path: str, files: int = 64, keys=KEYS) -> None:
    """Store ``rows`` in ``files`` files of equal size, each with a narrow range in every key.

    Rows are stored once as they come, since they are read several times.  Most places on the
    curve lie within one file, which follows from the number of rows before them; only the rows
    of places that two or more files share are sorted.
    """
    spark = rows.sparkSession
    plain = f"{run_folder(spark, 'unclustered')}/rows"
    rows.write.parquet(plain)
    rows = spark.read.parquet(plain)
    total = max(rows.count(), 1)
    placed = rows.withColumn("_curve", curve(rows, keys))

    def file(position: Column) -> Column:
        return F.floor(position * files / total).cast("int")

    earlier = Window.orderBy("_curve").rowsBetween(Window.unboundedPreceding, -1)
    places = (  # one row for each place, 4,096 at most with three keys
        placed.groupBy("_curve").agg(F.count("*").alias("_held"))
        .withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
        .withColumn("_file", file(F.col("_before")))
        .withColumn("_shared", F.col("_file") < file(F.col("_before") + F.col("_held") - 1))
        .withColumn("_sorted", F.coalesce(F.sum(F.when(F.col("_shared"), F.col("_held"))).over(earlier), F.lit(0)))
    )
    located = placed.join(F.broadcast(places), "_curve")
    ranked = with_rank(located.filter("_shared"), F.col("_curve"), *[F.col(k) for k in keys], name="_rank")
    cut = ranked.withColumn("_file", file(F.col("_before") + F.col("_rank") - 1 - F.col("_sorted")))
    dealt = located.filter("NOT _shared").select(*rows.columns, "_file").union(cut.select(*rows.columns, "_file"))
    dealt.repartitionById(files, F.col("_file")).drop("_file").write.mode("overwrite").parquet(path)


def files_to_read(spark: SparkSession, path: str, keys=KEYS) -> DataFrame:
    """key_column, value, lines and file_share: the share of files that a filter on the value reads."""
    rows = spark.read.parquet(path)
    ranges = (
        rows.groupBy(F.col("_metadata.file_path").alias("path"))
        .agg(*[f(k).alias(f"{n}_{k}") for k in keys for n, f in (("low", F.min), ("high", F.max))])
        .collect()  # one row for each file
    )
    result = None
    for key in keys:
        held = [(r[f"low_{key}"], r[f"high_{key}"]) for r in ranges if r[f"low_{key}"] is not None]
        spans = F.array(*[F.struct(F.lit(a).alias("low"), F.lit(b).alias("high")) for a, b in held])
        value = F.col(key)
        needed = F.size(F.filter(spans, lambda s: (s["low"] <= value) & (value <= s["high"]))) if held else F.lit(0)
        part = (
            rows.filter(value.isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("lines"))
            .select(
                F.lit(key).alias("key_column"),
                value.cast("long").alias("value"),
                "lines",
                (needed / F.lit(max(len(ranges), 1))).alias("file_share"),
            )
        )
        result = part if result is None else result.unionByName(part)
    return result


def cluster_orders_fact(spark: SparkSession, source_dir, files: int = 64) -> DataFrame:
    """Write the order fact along the curve, and tell how many files each key's values need."""
    path = f"{run_folder(spark, 'clustered')}/orders_fact"
    write_clustered(orders_fact(common.order_lines(spark, source_dir)), path, files)
    return files_to_read(spark, path)
