"""Approximate aggregates with stated error bounds, for very large order tables.

* Distinct buyers use HyperLogLog++ (``approx_count_distinct``) with a 1% relative
  standard deviation, whatever the size of a group.
* Quantiles use mergeable quantile summaries (``percentile_approx``) whose rank
  error is at most ``1 / accuracy`` of the group's rows; results are values that
  occur in the data.
* Top products by line count are found from per-product counts, which Spark
  combines inside every task before the shuffle, so the counts are exact at the
  cost of one small aggregate per product.

Quantiles and product counts aggregate partially per task, and of a store's lines only its
distinct clients per month meet in one task, so no hot key gathers its lines in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import month_start
from larder.operators.relational import left_lookup
from larder.plans import common
from larder.sources.rewrite import spread
from larder.sources.tables import read_source


def approx_distinct_clients_by_store_month(
    spark: SparkSession, source_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct buying clients per store and month.

    A group's sketch takes 13 KB at 1%, more than most groups' clients do.  So the clients are
    brought together first, and each sketch is held by one task only.
    """
    buyers = (
        common.sales_lines(spark, source_dir)
        .select("store_id", month_start("order_date").alias("month"), "client_id")
        .distinct()
    )
    return (
        spread(buyers, "store_id", "month")
        .groupBy("store_id", "month")
        .agg(F.approx_count_distinct("client_id", rsd).alias("clients"))
    )


def approx_quantity_percentiles(
    spark: SparkSession, source_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of units per sales line, per department."""
    products = read_source(spark, source_dir, "products")
    lines = left_lookup(
        common.sales_lines(spark, source_dir).select("product_id", "quantity"),
        common.product_departments_of(products),
        "product_id",
    )
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "department_id",
            "lines",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_products(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` products on the most sales lines, most frequent first."""
    counts = common.sales_lines(spark, source_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counts.orderBy(F.desc("lines"), "product_id").limit(top)


# Exact answers these estimates are checked against.

EXACT_DISTINCT_CLIENTS_SQL = """
WITH sales AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0 AND order_date IS NOT NULL)
SELECT store_id, date_trunc('month', order_date)::DATE AS month,
       count(DISTINCT client_id) AS clients
FROM sales GROUP BY 1, 2
"""

EXACT_PRODUCT_LINES_SQL = """
WITH sales AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0 AND order_date IS NOT NULL)
SELECT product_id, count(*) AS lines FROM sales GROUP BY 1
"""

DEPARTMENT_QUANTITIES_SQL = """
WITH sales AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0 AND order_date IS NOT NULL),
pd AS (SELECT product_id, min(department_id) AS department_id FROM products GROUP BY 1)
SELECT pd.department_id, s.quantity
FROM sales s LEFT JOIN pd ON s.product_id = pd.product_id
"""
