"""Derived inputs shared by many jobs: sales lines, product departments, feed pairs.

Definitions used throughout the reports:

* order lines are the distinct rows of ``order_lines`` (exact copies count once);
* sales lines are order lines with a quantity above 0 and a known order day;
* a product's department is the smallest non-NULL ``department_id`` among its
  catalogue rows (the catalogue may hold conflicting versions of a product);
* out-of-stock pairs are the distinct (product, day) items of accepted feed calls.

Filters are applied before the dedup so that they reach the Parquet scan and less
data is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions import feed
from larder.operators.relational import dedup_rows
from larder.sources.tables import SilverDay, is_deduplicated, read_source

# Silver table holding the feed's distinct (product_id, stock_date) pairs.
OUT_OF_STOCK_PAIRS = "out_of_stock"

# Order lines that one task groups in memory; each takes up to about 500 bytes there.
LINES_PER_TASK = 1_000_000

ORDER_COLUMNS = ["order_id", "product_id", "client_id", "store_id", "quantity", "order_date"]


def distinct_source(spark: SparkSession, source_dir, table: str) -> DataFrame:
    """A source table without exact repeats (silver tables are already distinct)."""
    df = read_source(spark, source_dir, table)
    return df if is_deduplicated(source_dir) else dedup_rows(df)


def order_lines(spark: SparkSession, source_dir) -> DataFrame:
    return distinct_source(spark, source_dir, "order_lines")


def sales_lines_of(lines: DataFrame, buyers_only: bool = False, distinct: bool = False) -> DataFrame:
    cond = (F.col("quantity") > 0) & F.col("order_date").isNotNull()
    if buyers_only:
        cond = cond & F.col("client_id").isNotNull()
    filtered = lines.filter(cond)
    return filtered if distinct else dedup_rows(filtered)


def sales_day_bounds(spark: SparkSession, source_dir, buyers_only: bool = False):
    """(first, last) day with sales lines; repeats cannot change them, so no dedup runs."""
    cond = (F.col("quantity") > 0) & F.col("order_date").isNotNull()
    if buyers_only:
        cond = cond & F.col("client_id").isNotNull()
    lines = read_source(spark, source_dir, "order_lines").filter(cond)
    first, last = lines.agg(F.min("order_date"), F.max("order_date")).first()
    return first, last


def line_tasks(lines: DataFrame) -> int:
    """How many tasks order lines need, so that each groups a bounded number of them."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def deal_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Order lines dealt out by ``keys`` to as many tasks as their number needs.

    Groups that have all ``keys`` among their columns are then formed without moving a line
    again, and no task holds more of them in memory as the table grows.
    """
    return lines.repartition(line_tasks(lines), *keys)


def sales_lines(
    spark: SparkSession, source_dir, buyers_only: bool = False, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Distinct order lines with quantity above 0 and a known day (and client)."""
    lines = read_source(spark, source_dir, "order_lines")
    if dealt_by:
        lines = deal_lines(lines, *dealt_by)
    return sales_lines_of(lines, buyers_only, is_deduplicated(source_dir))


def product_departments_of(products: DataFrame) -> DataFrame:
    """One row per catalogue product: its smallest non-NULL department_id (or NULL)."""
    return products.groupBy("product_id").agg(F.min("department_id").alias("department_id"))


def product_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_departments_of(
        read_source(spark, source_dir, "products").select("product_id", "department_id")
    )


def department_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """department_id to name; ids are unique in the source."""
    return read_source(spark, source_dir, "departments").select("department_id", "department")


def distinct_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per store id; rows sharing a store id are exact copies."""
    return read_source(spark, source_dir, "stores").dropDuplicates(["store_id"])


def checked_calls(payloads: DataFrame) -> DataFrame:
    """Feed calls with their parsed items and a rejection reason (NULL when accepted)."""
    return payloads.withColumn("items", feed.parsed_items("body")).withColumn(
        "reason", feed.rejection_reason("http_status", "body")
    )


def stock_day(text: Column) -> Column:
    """The day an item names, or NULL when it is not an ISO day."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text))


def feed_items(calls: DataFrame) -> DataFrame:
    """Every usable item of accepted calls, repeats included, with the call's columns."""
    accepted = checked_calls(calls).filter(F.col("reason").isNull())
    return (
        accepted.select("fetch_id", "feed_date", F.explode("items").alias("item"))
        .select(
            "fetch_id",
            "feed_date",
            F.col("item.product_id").alias("product_id"),
            stock_day(F.col("item.date")).alias("stock_date"),
        )
        .filter(F.col("product_id").isNotNull() & F.col("stock_date").isNotNull())
    )


def feed_pairs_of(payloads: DataFrame) -> DataFrame:
    """Distinct (product_id, stock_date) pairs reported out of stock by accepted calls."""
    return feed_items(payloads).select("product_id", "stock_date").distinct()


def feed_pairs(spark: SparkSession, source_dir) -> DataFrame:
    """Out-of-stock pairs: extracted from the logged calls, or read from silver."""
    if isinstance(source_dir, SilverDay):
        return read_source(spark, source_dir, OUT_OF_STOCK_PAIRS)
    return feed_pairs_of(read_source(spark, source_dir, "oos_payloads"))


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the number of rows it wrote, counted while writing."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def run_concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = 4) -> list:
    """Run independent Spark actions from several threads; results in task order.

    Spark schedules jobs submitted from different threads side by side, so small
    table loads fill the cores that a single large load leaves idle.
    """
    if len(tasks) <= 1 or max_workers <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
