"""Different buyers of each store over any period, from stored daily summaries.

A day's buyers are kept as a sketch (HyperLogLog) of a few kilobytes at most.  Sketches of
several days merge into one for all of them, in which a client of many days counts once, so
any period is answered without its order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import common
from larder.session import run_folder
from larder.sources.paths import path_exists
from larder.sources.rewrite import Dataset, replace, resume, spread

PRECISION = 12  # 4,096 registers: a standard error of 1.6 %
PERIODS = (28, 91, 364)


def add_buyers(lines: DataFrame, path: str) -> None:
    """Add sales lines to the summaries stored by day; only the days they hold are rewritten.

    Lines that were added before change nothing, so a load can be repeated.
    """
    spark, table = lines.sparkSession, Dataset(path, "order_date")
    fresh = lines.groupBy("order_date", "store_id").agg(F.hll_sketch_agg("client_id", PRECISION).alias("buyers"))
    resume(spark, table)
    stored = path_exists(spark, path)
    if stored:
        days = lines.select("order_date").distinct()
        fresh = fresh.unionByName(table.read(spark).join(days, "order_date", "left_semi"))
        fresh = fresh.groupBy("order_date", "store_id").agg(F.hll_union_agg("buyers").alias("buyers"))
    fresh = spread(fresh, "order_date")
    if stored:
        replace(fresh, table)
    else:  # one that stops part-way is made good when the same lines are added again
        fresh.write.partitionBy("order_date").parquet(path)


def month_ends(spark: SparkSession, path: str, lengths: Sequence[int] = PERIODS) -> DataFrame:
    """last_day and days of the periods that end with each month in which anything was sold."""
    sold = Dataset(path, "order_date").read(spark).agg(F.min("order_date").alias("low"), F.max("order_date").alias("high"))
    months = F.explode(F.sequence(F.trunc("low", "month"), F.trunc("high", "month"), F.expr("INTERVAL 1 MONTH")))
    ends = sold.dropna().select(months.alias("month")).select(F.last_day("month").alias("last_day"))
    return ends.select("last_day", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days"))


def buyers_in(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """store_id, last_day, days and buyers: each store's estimated buyers in each period.

    ``periods`` has last_day and days, the length.  A store without sales in a period has no
    row.  The order lines are not read.
    """
    first = F.date_sub("last_day", F.col("days") - 1)
    covered = periods.select("last_day", "days", F.explode(F.sequence(first, F.col("last_day"))).alias("order_date"))
    merged = (
        Dataset(path, "order_date").read(spark)
        .join(covered, "order_date")
        .groupBy("store_id", "last_day", "days")
        .agg(F.hll_union_agg("buyers").alias("buyers"))
    )
    return merged.select("store_id", "last_day", "days", F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias("buyers"))


def store_buyers_any_period(spark: SparkSession, source_dir) -> DataFrame:
    """Buyers of every store in the 28, 91 and 364 days up to the end of each month."""
    path = f"{run_folder(spark, 'buyers')}/store_days"
    add_buyers(common.sales_lines(spark, source_dir), path)
    return buyers_in(spark, path, month_ends(spark, path))
