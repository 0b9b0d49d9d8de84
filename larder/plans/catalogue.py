"""The product catalogue over time, from its dated full copies (``product_snapshots``).

The copies change from day to day: products appear, vanish, return, and move between
departments.  A history keeps every version with its days, and sales can be counted under
the department that a product had when it was sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.common import sales_lines
from larder.plans.history import merge_history
from larder.session import run_folder
from larder.sources.tables import read_source

VERSION = ["product_id", "product_name", "aisle_id", "department_id"]


def load_product_history(spark: SparkSession, snapshots: DataFrame, path: str) -> DataFrame:
    """Merge each dated copy, oldest first, into the history stored at ``path``; returns the history.

    Only the list of days is read by the driver.  Days without a copy end nothing.
    """
    days = [r[0] for r in snapshots.select("snapshot_date").dropna().distinct().orderBy("snapshot_date").collect()]
    merged = None
    for day in days:
        copy = snapshots.filter(F.col("snapshot_date") == F.lit(day)).select(*VERSION)
        merged = merge_history(spark, path, copy, day.isoformat())
    if merged is None:
        return merge_history(spark, path, snapshots.select(*VERSION).limit(0), "1970-01-01")
    return merged


def dim_products_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue version with the days on which it came and went, and whether it is current."""
    snapshots = read_source(spark, source_dir, "product_snapshots")
    return load_product_history(spark, snapshots, f"{run_folder(spark, 'history')}/dim_products_history")


def department_periods(snapshots: DataFrame) -> DataFrame:
    """product_id, department_id, first_day, end_day: the department of each product at any time.

    A period ends where the next one begins (exclusive).  A product's first period has no
    first_day and its last one no end_day, so every day lies in exactly one.
    """
    daily = (
        snapshots.filter("product_id is not null and snapshot_date is not null")
        .groupBy("product_id", "snapshot_date")
        .agg(F.min("department_id").alias("department_id"))
    )
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    before = F.lag("snapshot_date").over(w)
    moved = before.isNull() | ~F.col("department_id").eqNullSafe(F.lag("department_id").over(w))
    starts = daily.select("*", moved.alias("moved")).filter("moved")
    return starts.select(
        "product_id",
        "department_id",
        F.when(F.lag("snapshot_date").over(w).isNotNull(), F.col("snapshot_date")).alias("first_day"),
        F.lead("snapshot_date").over(w).alias("end_day"),
    )


def department_sales_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units per day and department, by the department that each product had that day.

    Sales before a product's first copy take the department of that copy.  Lines are summed
    per product and day first, so a product with very many lines is joined as a few rows.
    """
    daily = (
        sales_lines(spark, source_dir)
        .groupBy("product_id", "order_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    )
    periods = department_periods(read_source(spark, source_dir, "product_snapshots"))
    within = (
        (daily["product_id"] == periods["product_id"])
        & (periods["first_day"].isNull() | (periods["first_day"] <= daily["order_date"]))
        & (periods["end_day"].isNull() | (periods["end_day"] > daily["order_date"]))
    )
    return (
        daily.join(periods, within, "left")
        .groupBy("department_id", "order_date")
        .agg(F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_PRODUCTS_HISTORY_SQL = """
WITH days AS (
  SELECT snapshot_date AS day, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM product_snapshots WHERE snapshot_date IS NOT NULL) d),
held AS (
  SELECT DISTINCT product_id, product_name, aisle_id, department_id, n
  FROM product_snapshots JOIN days ON day = snapshot_date),
marked AS (
  SELECT *, n - row_number() OVER (
    PARTITION BY product_id, product_name, aisle_id, department_id ORDER BY n) AS run
  FROM held),
runs AS (
  SELECT product_id, product_name, aisle_id, department_id, min(n) AS a, max(n) AS b
  FROM marked GROUP BY product_id, product_name, aisle_id, department_id, run)
SELECT product_id, product_name, aisle_id, department_id,
       s.day AS valid_from, e.day AS valid_to, e.day IS NULL AS is_current
FROM runs JOIN days s ON s.n = a LEFT JOIN days e ON e.n = b + 1
"""

DEPARTMENT_SALES_AS_OF_SQL = """
WITH sales AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0 AND order_date IS NOT NULL),
daily AS (SELECT product_id, order_date, count(*) AS lines, sum(quantity) AS quantity FROM sales GROUP BY 1, 2),
copies AS (SELECT product_id, snapshot_date, min(department_id) AS department_id
           FROM product_snapshots WHERE snapshot_date IS NOT NULL GROUP BY 1, 2),
chosen AS (
  SELECT s.product_id, s.order_date, s.lines, s.quantity,
         coalesce(max(CASE WHEN c.snapshot_date <= s.order_date THEN c.snapshot_date END),
                  min(c.snapshot_date)) AS snapshot_date
  FROM daily s LEFT JOIN copies c ON c.product_id = s.product_id
  GROUP BY 1, 2, 3, 4)
SELECT c.department_id, s.order_date, CAST(sum(s.lines) AS BIGINT) AS lines,
       CAST(sum(s.quantity) AS BIGINT) AS quantity
FROM chosen s LEFT JOIN copies c ON c.product_id = s.product_id AND c.snapshot_date = s.snapshot_date
GROUP BY 1, 2
"""
