"""Out-of-stock feed jobs: extraction into bronze and silver, call health and stock reports.

The feed arrives as logged calls to the out-of-stock service (``oos_payloads``):
one row per call with the requested day, page, HTTP status and raw JSON body.
``feed_extract`` lands those bodies in bronze first, so a retried task never
re-fetches anything, sets rejected calls aside with a reason and writes the
distinct (product, day) pairs to silver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import month_start, utc_day
from larder.functions.feed import REASON_BODY
from larder.plans import common
from larder.schemas import FEED_TABLE, SOURCE_SCHEMAS
from larder.session import run_folder
from larder.sources import snapshots
from larder.sources.paths import require_complete
from larder.sources.tables import read_source

PAIRS_TABLE = common.OUT_OF_STOCK_PAIRS


def land_feed_bronze(payloads: DataFrame, lake: str, load_date) -> int:
    """Store raw calls as JSON lines for the load day, one folder per requested day.

    Rows are range-partitioned by requested day and call first, so a day's calls are
    written by one task, or by a few if the day has a large share of all calls.  The
    partition count is the cluster's parallelism (given explicitly, so adaptive
    execution does not merge the ranges into one writing task).  Returns the number
    of calls written, counted after the range sampling so it counts each row once.
    """
    path = snapshots.day_path(f"{lake}/bronze", FEED_TABLE, load_date)
    tasks = payloads.sparkSession.sparkContext.defaultParallelism
    ranged = payloads.repartitionByRange(tasks, "feed_date", "fetch_id")
    return common.write_counted(
        ranged, lambda d: d.write.mode("overwrite").partitionBy("feed_date").json(path)
    )


def read_feed_bronze(spark: SparkSession, lake: str, load_date) -> DataFrame:
    path = snapshots.day_path(f"{lake}/bronze", FEED_TABLE, load_date)
    require_complete(spark, path, f"bronze feed for {snapshots.day_text(load_date)}")
    schema = SOURCE_SCHEMAS[FEED_TABLE]
    body = T.StructType([f for f in schema.fields if f.name != "feed_date"])
    return (
        spark.read.schema(body.add("feed_date", T.DateType()))
        .option("basePath", path)
        .json(path)
        .select(*schema.fieldNames())
    )


def feed_extract_job(
    spark: SparkSession, payloads: DataFrame, lake: str, load_date: str | dt.date
) -> tuple[int, int]:
    """Bronze landing, quarantine of rejected calls and silver pairs for one load day.

    The quarantine and the silver pairs are computed from the rows landed in bronze, so
    the service is called once, whatever is lost or tried again later.
    Returns (calls landed in bronze, distinct pairs written to silver).
    """
    calls_landed = land_feed_bronze(payloads, lake, load_date)
    landed = read_feed_bronze(spark, lake, load_date)
    rejected = common.checked_calls(landed).filter(F.col("reason").isNotNull()).select(
        "fetch_id", "feed_date", "page", "http_status", "reason", "body"
    )
    snapshots.snapshot_write(rejected.distinct(), f"{lake}/quarantine", FEED_TABLE, load_date)
    written = common.write_counted(
        common.feed_pairs_of(landed),
        lambda d: snapshots.snapshot_write(d, f"{lake}/silver", PAIRS_TABLE, load_date),
    )
    return calls_landed, written


def feed_extract(spark: SparkSession, source_dir: str, load_date: str = "2024-01-01") -> DataFrame:
    """Run the feed extraction for one day and return the silver pairs read back."""
    lake = run_folder(spark, "feed")
    feed_extract_job(spark, read_source(spark, source_dir, FEED_TABLE), lake, load_date)
    return snapshots.snapshot_read(spark, f"{lake}/silver", PAIRS_TABLE, load_date)


def feed_fetch_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requested day: calls, failures, broken bodies, late calls, items and pairs."""
    calls = read_source(spark, source_dir, FEED_TABLE).dropDuplicates(["fetch_id"])
    checked = common.checked_calls(calls)
    failed = F.col("http_status") != 200
    malformed = (F.col("http_status") == 200) & (F.col("reason") == REASON_BODY)
    late = F.datediff(utc_day("fetched_at"), F.col("feed_date")) > 1
    per_day = checked.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.count(F.when(malformed, 1)).alias("malformed"),
        F.count(F.when(late, 1)).alias("late"),
    )
    items = (
        common.feed_items(calls)
        .groupBy("feed_date")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.countDistinct("product_id", "stock_date").alias("pairs"),
        )
    )
    return per_day.join(items, "feed_date", "left").select(
        "feed_date", "calls", "failed", "malformed", "late",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
    )


def out_of_stock_days_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and month: days out of stock and the longest run of consecutive days."""
    pairs = common.feed_pairs(spark, source_dir).withColumn("month", month_start("stock_date"))
    w = Window.partitionBy("product_id", "month").orderBy("stock_date")
    islands = pairs.withColumn(
        "island", F.date_sub(F.col("stock_date"), F.row_number().over(w))
    )
    runs = islands.groupBy("product_id", "month", "island").agg(F.count(F.lit(1)).alias("run"))
    return runs.groupBy("product_id", "month").agg(
        F.sum("run").cast("bigint").alias("days"), F.max("run").cast("bigint").alias("longest_run")
    )


def out_of_stock_rate_by_department(
    spark: SparkSession,
    source_dir: str,
    first_month: str = "2021-01-01",
    last_month: str = "2022-12-01",
) -> DataFrame:
    """Share of product-days out of stock per department and month of the reporting range."""
    products = read_source(spark, source_dir, "products")
    named = (
        common.product_departments_of(products)
        .filter(F.col("department_id").isNotNull())
        .join(common.department_names(spark, source_dir), "department_id")
        .select("product_id", "department")
    )
    months = (
        named.groupBy("department")
        .agg(F.countDistinct("product_id").alias("products"))
        .withColumn(
            "month",
            F.explode(
                F.sequence(
                    F.to_date(F.lit(first_month)),
                    F.to_date(F.lit(last_month)),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ),
        )
    )
    oos = (
        common.feed_pairs(spark, source_dir)
        .join(named, "product_id")
        .groupBy("department", month_start("stock_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("oos_product_days"))
    )
    days_in_month = F.dayofmonth(F.last_day("month"))
    return (
        months.join(oos, ["department", "month"], "left")
        .withColumn("oos_product_days", F.coalesce("oos_product_days", F.lit(0)).cast("bigint"))
        .select(
            "department",
            "month",
            "products",
            "oos_product_days",
            (F.col("oos_product_days") / (F.col("products") * days_in_month)).alias("oos_rate"),
        )
    )


def sales_during_out_of_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines recorded for a product on a day the feed lists it out of stock."""
    pairs = common.feed_pairs(spark, source_dir).withColumnRenamed("stock_date", "order_date")
    lines = common.order_lines(spark, source_dir)
    matched = lines.join(pairs, ["product_id", "order_date"])
    return matched.groupBy(
        "product_id", F.col("order_date").alias("stock_date")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def lost_sales_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units lost per product while out of stock, from its mean in-stock daily units.

    The calendar runs from the first to the last day with sales; days without sales
    count as zero.  Out-of-stock days are removed from the sales before averaging.
    """
    sales = common.sales_lines(spark, source_dir, dealt_by=["product_id", "order_date", "order_id"])
    lo, hi = common.sales_day_bounds(spark, source_dir)
    pairs = common.feed_pairs(spark, source_dir)
    if lo is None:
        pairs = pairs.filter(F.lit(False))
    else:
        pairs = pairs.filter(F.col("stock_date").between(F.lit(lo), F.lit(hi)))
    calendar_days = 0 if lo is None else (hi - lo).days + 1
    oos_days = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("oos_days"))
    daily = sales.groupBy("product_id", F.col("order_date").alias("stock_date")).agg(
        F.sum("quantity").alias("quantity")
    )
    in_stock = (
        daily.join(pairs, ["product_id", "stock_date"], "left_anti")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("in_stock_quantity"))
    )
    in_stock_days = F.lit(calendar_days) - F.col("oos_days")
    daily_quantity = F.when(
        in_stock_days > 0, F.coalesce("in_stock_quantity", F.lit(0)) / in_stock_days
    )
    return (
        oos_days.join(in_stock, "product_id", "left")
        .select(
            "product_id",
            F.col("oos_days").cast("bigint").alias("oos_days"),
            in_stock_days.cast("bigint").alias("in_stock_days"),
            daily_quantity.cast("double").alias("daily_quantity"),
        )
        .withColumn("lost_quantity", F.col("daily_quantity") * F.col("oos_days"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_CTE = """
accepted_calls AS (
  SELECT * FROM oos_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
feed_items AS (
  SELECT fetch_id, feed_date,
         unnest(from_json(body::JSON, '[{"product_id":"BIGINT","date":"VARCHAR"}]')) AS it
  FROM accepted_calls),
feed_pairs AS (
  SELECT DISTINCT it.product_id AS product_id, try_cast(it.date AS DATE) AS stock_date
  FROM feed_items
  WHERE it.product_id IS NOT NULL AND try_cast(it.date AS DATE) IS NOT NULL),
sales AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0 AND order_date IS NOT NULL),
product_dept AS (SELECT product_id, min(department_id) AS department_id FROM products
                 GROUP BY product_id)
"""

FEED_EXTRACT_SQL = f"WITH {FEED_CTE} SELECT product_id, stock_date FROM feed_pairs"

FEED_FETCH_HEALTH_SQL = """
WITH calls AS (SELECT DISTINCT * FROM oos_payloads),
chk AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
                       THEN json_type(body) = 'ARRAY' ELSE FALSE END AS ok FROM calls),
it AS (SELECT feed_date,
              unnest(from_json(body::JSON, '[{"product_id":"BIGINT","date":"VARCHAR"}]')) AS it
       FROM chk WHERE ok),
items AS (SELECT feed_date, count(*) AS items,
                 count(DISTINCT (it.product_id, try_cast(it.date AS DATE))) AS pairs
          FROM it WHERE it.product_id IS NOT NULL AND try_cast(it.date AS DATE) IS NOT NULL
          GROUP BY 1),
per_day AS (SELECT feed_date, count(*) AS calls,
                   count(*) FILTER (WHERE http_status <> 200) AS failed,
                   count(*) FILTER (WHERE http_status = 200 AND NOT ok) AS malformed,
                   count(*) FILTER (WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)
                                          > feed_date + 1) AS late
            FROM chk GROUP BY 1)
SELECT p.feed_date, p.calls, p.failed, p.malformed, p.late,
       coalesce(i.items, 0) AS items, coalesce(i.pairs, 0) AS pairs
FROM per_day p LEFT JOIN items i USING (feed_date)
"""

OUT_OF_STOCK_DAYS_BY_PRODUCT_SQL = f"""
WITH {FEED_CTE},
m AS (SELECT product_id, date_trunc('month', stock_date)::DATE AS month, stock_date,
             stock_date - CAST(row_number() OVER (PARTITION BY product_id,
                 date_trunc('month', stock_date) ORDER BY stock_date) AS INTEGER) AS island
      FROM feed_pairs),
r AS (SELECT product_id, month, island, count(*) AS run FROM m GROUP BY 1, 2, 3)
SELECT product_id, month, CAST(sum(run) AS BIGINT) AS days, max(run) AS longest_run
FROM r GROUP BY 1, 2
"""

OUT_OF_STOCK_RATE_BY_DEPARTMENT_SQL = f"""
WITH {FEED_CTE},
named AS (SELECT p.product_id, d.department FROM product_dept p
          JOIN departments d ON p.department_id = d.department_id),
dp AS (SELECT department, count(DISTINCT product_id) AS products FROM named GROUP BY 1),
months AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2022-12-01',
                                         INTERVAL 1 MONTH))::DATE AS month),
o AS (SELECT n.department, date_trunc('month', f.stock_date)::DATE AS month, count(*) AS c
      FROM feed_pairs f JOIN named n USING (product_id) GROUP BY 1, 2)
SELECT dp.department, months.month, dp.products, coalesce(o.c, 0) AS oos_product_days,
       coalesce(o.c, 0) / (dp.products * day(last_day(months.month))) AS oos_rate
FROM dp CROSS JOIN months LEFT JOIN o ON o.department = dp.department AND o.month = months.month
"""

SALES_DURING_OUT_OF_STOCK_SQL = f"""
WITH {FEED_CTE},
lines AS (SELECT DISTINCT * FROM order_lines)
SELECT f.product_id, f.stock_date, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM feed_pairs f JOIN lines l ON l.product_id = f.product_id AND l.order_date = f.stock_date
GROUP BY 1, 2
"""

LOST_SALES_ESTIMATE_SQL = f"""
WITH {FEED_CTE},
b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales),
oos AS (SELECT f.* FROM feed_pairs f, b WHERE f.stock_date BETWEEN b.lo AND b.hi),
od AS (SELECT product_id, count(*) AS oos_days FROM oos GROUP BY 1),
ins AS (SELECT s.product_id, sum(s.quantity) AS q FROM sales s
        WHERE NOT EXISTS (SELECT 1 FROM oos WHERE oos.product_id = s.product_id
                          AND oos.stock_date = s.order_date)
        GROUP BY 1),
x AS (SELECT od.product_id, od.oos_days, (b.hi - b.lo + 1) - od.oos_days AS in_stock_days,
             coalesce(ins.q, 0) AS q
      FROM od CROSS JOIN b LEFT JOIN ins USING (product_id))
SELECT product_id, oos_days, CAST(in_stock_days AS BIGINT) AS in_stock_days,
       CASE WHEN in_stock_days > 0 THEN q / in_stock_days END AS daily_quantity,
       CASE WHEN in_stock_days > 0 THEN q / in_stock_days * oos_days END AS lost_quantity
FROM x
"""
