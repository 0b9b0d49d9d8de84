"""Sales reports over the order lines and the star dimensions.

All reports start from sales lines (distinct order lines with quantity above 0 and a
known day; see ``larder.plans.common``).  Scale notes that apply throughout:

* Facts are aggregated down to the grain of a lookup key (product, store, client)
  before they are joined to dimensions, so joins see one row per key and day rather
  than one per order line.
* Sums and counts are planned as partial plus final aggregates, so a hot product or
  store is combined inside every map task before the shuffle.
* Windows run only over pre-aggregated rows whose partition size is bounded by the
  calendar (at most one row per day or month per key), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import iso_week, iso_week_year, month_start, months_between_starts
from larder.operators.relational import left_lookup
from larder.plans import common
from larder.session import shared_root
from larder.sources.tables import read_source


def _one() -> F.Column:
    return F.count(F.lit(1))


def _qty() -> F.Column:
    return F.sum("quantity").cast("bigint").alias("quantity")


def product_department_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """product_id, department_id (smallest non-NULL) and the department's name."""
    return left_lookup(
        common.product_departments(spark, source_dir),
        common.department_names(spark, source_dir),
        "department_id",
    )


def _with_department(df: DataFrame, spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each product's department name."""
    depts = product_department_names(spark, source_dir).select("product_id", "department")
    return left_lookup(df, depts, "product_id")


def store_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """store_id with its area and store type names (NULL where unknown)."""
    stores = common.distinct_stores(spark, source_dir)
    types = read_source(spark, source_dir, "store_types").select("store_type_id", "store_type")
    areas = read_source(spark, source_dir, "location_areas").select("location_area_id", "area")
    return (
        left_lookup(left_lookup(stores, types, "store_type_id"), areas, "location_area_id")
        .select("store_id", "location_area_id", "area", "store_type")
    )


# ---------------------------------------------------------------- department reports

def quantity_by_department_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and lines per department name and calendar year."""
    per_product = (
        common.sales_lines(spark, source_dir)
        .groupBy("product_id", F.year("order_date").cast("int").alias("action_year"))
        .agg(F.sum("quantity").alias("quantity"), _one().alias("lines"))
    )
    return (
        _with_department(per_product, spark, source_dir)
        .groupBy("department", "action_year")
        .agg(_qty(), F.sum("lines").cast("bigint").alias("lines"))
    )


def department_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's share of the month's units."""
    per_product = (
        common.sales_lines(spark, source_dir)
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    monthly = (
        _with_department(per_product, spark, source_dir)
        .groupBy("month", "department")
        .agg(_qty())
    )
    total = F.sum("quantity").over(Window.partitionBy("month"))
    return monthly.withColumn("share", F.col("quantity") / total)


def top_products_by_department(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by units in each department, ties to the smaller id.

    The rank filter lets Spark apply a per-group limit before the shuffle, so only
    ``top`` rows per department leave each task.
    """
    totals = common.sales_lines(spark, source_dir).groupBy("product_id").agg(_qty())
    products = read_source(spark, source_dir, "products")
    depts = common.product_departments_of(products).filter(F.col("department_id").isNotNull())
    ranked = totals.join(depts, "product_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("department_id").orderBy(F.desc("quantity"), "product_id")
        ),
    )
    return ranked.filter(F.col("rank") <= top).select(
        "department_id", F.col("rank").cast("int").alias("rank"), "product_id", "quantity"
    )


# ---------------------------------------------------------------- store reports

def daily_sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, units and distinct buyers per store and day (NULL store is a group).

    Lines are first reduced to one row per order and client, in the task that removes their
    repeats, so that orders and buyers are told apart among far fewer rows.
    """
    keys = ["store_id", "order_date", "order_id"]
    return (
        common.sales_lines(spark, source_dir, dealt_by=keys)
        .groupBy(*keys, "client_id")
        .agg(_one().alias("lines"), F.sum("quantity").alias("quantity"))
        .groupBy("store_id", "order_date")
        .agg(
            F.sum("lines").alias("lines"),
            F.countDistinct("order_id").alias("orders"),
            _qty(),
            F.countDistinct("client_id").alias("clients"),
        )
    )


def _lines_with_store_names(spark: SparkSession, source_dir: str, *keys: F.Column) -> DataFrame:
    """Sales lines reduced to (store_id, keys, order_id) with units, then named."""
    reduced = (
        common.sales_lines(spark, source_dir)
        .groupBy("store_id", *keys, "order_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return left_lookup(reduced, store_names(spark, source_dir), "store_id")


def weekly_sales_by_area_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and orders per area, store type and ISO week (year of the ISO week).

    Lines are first reduced to one row per store, week and order, so the store
    lookup joins far fewer rows than there are lines.
    """
    named = _lines_with_store_names(
        spark,
        source_dir,
        iso_week_year("order_date").alias("week_year"),
        iso_week("order_date").alias("week"),
    )
    return named.groupBy("area", "store_type", "week_year", "week").agg(
        _qty(), F.countDistinct("order_id").alias("orders")
    )


def store_type_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store type's units, orders and share of the month's units."""
    named = _lines_with_store_names(spark, source_dir, month_start("order_date").alias("month"))
    monthly = named.groupBy("month", "store_type").agg(
        _qty(), F.countDistinct("order_id").alias("orders")
    )
    total = F.sum("quantity").over(Window.partitionBy("month"))
    return monthly.withColumn("quantity_share", F.col("quantity") / total)


def quantity_rollup_area_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units by (area, store type), area subtotals and a grand total, told apart by level."""
    per_store = common.sales_lines(spark, source_dir).groupBy("store_id").agg(
        F.sum("quantity").alias("quantity")
    )
    named = left_lookup(per_store, store_names(spark, source_dir), "store_id")
    rolled = named.rollup("area", "store_type").agg(_qty(), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "area", "store_type", "quantity")


def store_rank_in_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores ranked by units within their area; equal units share a rank, no gaps."""
    per_store = (
        common.sales_lines(spark, source_dir)
        .filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(_qty())
    )
    stores = common.distinct_stores(spark, source_dir).select("store_id", "location_area_id")
    ranked = per_store.join(stores, "store_id").withColumn(
        "area_rank",
        F.dense_rank().over(Window.partitionBy("location_area_id").orderBy(F.desc("quantity"))),
    )
    return ranked.select(
        "location_area_id", "store_id", "quantity", F.col("area_rank").cast("int").alias("area_rank")
    )


# ---------------------------------------------------------------- client reports

def client_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buying client: orders, lines, units, distinct products, first and last day."""
    return (
        common.sales_lines(spark, source_dir, buyers_only=True)
        .groupBy("client_id")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            _one().alias("lines"),
            _qty(),
            F.countDistinct("product_id").alias("products"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def _client_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (client_id, order_date) shopping days of known clients."""
    return (
        common.sales_lines(spark, source_dir, buyers_only=True)
        .select("client_id", "order_date")
        .distinct()
    )


def client_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spacing in days between a client's consecutive shopping days."""
    days = _client_days(spark, source_dir)
    w = Window.partitionBy("client_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("client_id")
        .agg(
            _one().alias("shopping_days"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").cast("int").alias("max_gap"),
            F.min("gap").cast("int").alias("min_gap"),
        )
        .filter(F.col("shopping_days") >= 2)
    )


def new_vs_returning_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, buying clients on their first shopping day and those who bought before."""
    days = _client_days(spark, source_dir)
    first = F.min("order_date").over(Window.partitionBy("client_id"))
    tagged = days.withColumn("is_new", F.col("order_date") == first)
    return tagged.groupBy("order_date").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_clients"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_clients"),
    )


def client_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of clients first buying in a month, how many buy in each later month."""
    active = (
        common.sales_lines(spark, source_dir, buyers_only=True)
        .select("client_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("client_id"))
    tagged = active.withColumn("cohort_month", cohort).withColumn(
        "months_since", months_between_starts(F.col("month"), F.col("cohort_month"))
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(_one().alias("active_clients"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_clients",
        (F.col("active_clients") / F.col("cohort_size")).alias("retention"),
    )


def cross_area_shopping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per home area, the share of units bought in stores of another area."""
    per_pair = (
        common.sales_lines(spark, source_dir)
        .groupBy("client_id", "store_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    homes = (
        read_source(spark, source_dir, "shoppers")
        .groupBy("client_id")
        .agg(F.min("location_area_id").alias("home_area"))
        .filter(F.col("home_area").isNotNull())
    )
    store_areas = (
        common.distinct_stores(spark, source_dir)
        .select("store_id", F.col("location_area_id").alias("store_area"))
        .filter(F.col("store_area").isNotNull())
    )
    joined = per_pair.join(homes, "client_id").join(
        store_areas, "store_id"
    )
    away = F.when(F.col("store_area") != F.col("home_area"), F.col("quantity")).otherwise(0)
    return (
        joined.groupBy("home_area")
        .agg(_qty(), F.sum(away).cast("bigint").alias("away_quantity"))
        .withColumn("away_share", F.col("away_quantity") / F.col("quantity"))
    )


# ---------------------------------------------------------------- product reports

def running_quantity_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units per product and the running total since its first sale.

    The window runs over one row per product and sales day, never over raw lines.
    """
    daily = common.sales_lines(spark, source_dir).groupBy("product_id", "order_date").agg(_qty())
    w = (
        Window.partitionBy("product_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("cumulative_quantity", F.sum("quantity").over(w))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of each product and how many bought it in two or more separate orders."""
    per_buyer = (
        common.sales_lines(spark, source_dir, buyers_only=True)
        .groupBy("product_id", "client_id")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    return (
        per_buyer.groupBy("product_id")
        .agg(_one().alias("buyers"), F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders hold each number of distinct products."""
    sizes = (
        common.sales_lines(spark, source_dir, dealt_by=["order_id"])
        .groupBy("order_id")
        .agg(F.countDistinct("product_id").alias("basket_size"))
    )
    return sizes.groupBy("basket_size").agg(_one().alias("orders"))


def product_pair_cooccurrence(
    spark: SparkSession, source_dir: str, min_orders: int = 10
) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` baskets.

    Exact, without listing the pairs of the largest baskets:

    * Baskets (distinct order and product) are materialised once in the shared
      checkpoint folder, since every later step reads them.
    * Only products in at least ``min_orders`` baskets can form such a pair, so
      baskets are pruned to those products.
    * Let K be the size of the ``min_orders``-th largest pruned basket.  The baskets
      larger than K are fewer than ``min_orders``, so no pair reaches the threshold
      through them alone: every qualifying pair also occurs in a basket of at most K
      products.  Pairs are therefore listed only inside those bounded baskets (a
      self-join whose counts are combined per task before the shuffle), and the few
      large baskets add their share through a per-product bitmask of the large
      baskets holding it (the popcount of the two products' masks).
    """
    shared_root(spark)
    baskets = (
        common.sales_lines(spark, source_dir, dealt_by=["order_id"])
        .select("order_id", "product_id")
        .distinct()
        .checkpoint(eager=True)
    )
    product_baskets = baskets.groupBy("product_id").agg(_one().alias("baskets"))
    frequent = product_baskets.filter(F.col("baskets") >= min_orders)
    # A task lists the pairs of a bounded number of lines, however large the table is.
    items = baskets.join(
        frequent.select("product_id"), "product_id", "left_semi"
    ).repartition(common.line_tasks(baskets), "order_id")
    n_largest = min(min_orders, 63)  # the baskets set apart are bits of a 64-bit mask
    largest = (
        items.groupBy("order_id").agg(_one().alias("size"))
        .orderBy(F.desc("size"), "order_id")
        .limit(n_largest)
        .collect()
    )
    big = []
    if len(largest) == n_largest:
        cut = largest[-1]["size"]
        big = [r["order_id"] for r in largest if r["size"] > cut]
    is_big = F.col("order_id").isin(big) if big else F.lit(False)

    small = items.filter(~is_big)
    x, y = small.alias("x"), small.alias("y")
    pairs = (
        x.join(y, F.col("x.order_id") == F.col("y.order_id"))
        .filter(F.col("x.product_id") < F.col("y.product_id"))
        .groupBy(F.col("x.product_id").alias("product_a"), F.col("y.product_id").alias("product_b"))
        .agg(_one().alias("orders"))
    )
    if big:
        positions = F.create_map(*[v for i, o in enumerate(big) for v in (F.lit(o), F.lit(i))])
        bit = F.element_at(positions, F.col("order_id"))
        masks = (
            items.filter(is_big)
            .groupBy("product_id")
            .agg(F.bit_or(F.pow(F.lit(2), bit).cast("long")).alias("mask"))
        )
        ma = masks.select(F.col("product_id").alias("product_a"), F.col("mask").alias("mask_a"))
        mb = masks.select(F.col("product_id").alias("product_b"), F.col("mask").alias("mask_b"))
        shared = F.bit_count(
            F.coalesce(F.col("mask_a"), F.lit(0)).bitwiseAND(F.coalesce(F.col("mask_b"), F.lit(0)))
        )
        pairs = (
            pairs.join(ma, "product_a", "left")
            .join(mb, "product_b", "left")
            .select("product_a", "product_b", (F.col("orders") + shared).alias("orders"))
        )
    pairs = pairs.filter(F.col("orders") >= min_orders)
    n_baskets = baskets.select("order_id").distinct().count()
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b"))
    return (
        pairs.join(fa, "product_a")
        .join(fb, "product_b")
        .select(
            "product_a",
            "product_b",
            F.col("orders").cast("bigint").alias("orders"),
            (F.col("orders") / F.lit(float(n_baskets))).alias("support"),
            (F.col("orders") / F.col("baskets_a")).alias("confidence_ab"),
            (F.col("orders") / F.col("baskets_b")).alias("confidence_ba"),
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_CTE = """
sales AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0 AND order_date IS NOT NULL),
buyer_sales AS (SELECT * FROM sales WHERE client_id IS NOT NULL),
product_dept AS (SELECT product_id, min(department_id) AS department_id FROM products
                 GROUP BY product_id),
store_names AS (
  SELECT s.store_id, s.location_area_id, a.area, t.store_type
  FROM (SELECT DISTINCT * FROM stores) s
  LEFT JOIN store_types t ON s.store_type_id = t.store_type_id
  LEFT JOIN location_areas a ON s.location_area_id = a.location_area_id)
"""

QUANTITY_BY_DEPARTMENT_YEAR_SQL = f"""
WITH {SALES_CTE}
SELECT d.department, CAST(year(s.order_date) AS INTEGER) AS action_year,
       CAST(sum(s.quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM sales s LEFT JOIN product_dept p ON s.product_id = p.product_id
LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY 1, 2
"""

DEPARTMENT_SHARE_BY_MONTH_SQL = f"""
WITH {SALES_CTE},
m AS (SELECT date_trunc('month', s.order_date)::DATE AS month, d.department,
             CAST(sum(s.quantity) AS BIGINT) AS quantity
      FROM sales s LEFT JOIN product_dept p ON s.product_id = p.product_id
      LEFT JOIN departments d ON p.department_id = d.department_id
      GROUP BY 1, 2)
SELECT month, department, quantity,
       quantity / sum(quantity) OVER (PARTITION BY month) AS share
FROM m
"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = f"""
WITH {SALES_CTE},
t AS (SELECT p.department_id, s.product_id, CAST(sum(s.quantity) AS BIGINT) AS quantity
      FROM sales s JOIN product_dept p ON s.product_id = p.product_id
      WHERE p.department_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY department_id
                                   ORDER BY quantity DESC, product_id) AS rk FROM t)
SELECT department_id, CAST(rk AS INTEGER) AS rank, product_id, quantity FROM r WHERE rk <= 10
"""

DAILY_SALES_BY_STORE_SQL = f"""
WITH {SALES_CTE}
SELECT store_id, order_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT client_id) AS clients
FROM sales GROUP BY 1, 2
"""

WEEKLY_SALES_BY_AREA_STORE_TYPE_SQL = f"""
WITH {SALES_CTE}
SELECT n.area, n.store_type, CAST(isoyear(s.order_date) AS INTEGER) AS week_year,
       CAST(week(s.order_date) AS INTEGER) AS week,
       CAST(sum(s.quantity) AS BIGINT) AS quantity, count(DISTINCT s.order_id) AS orders
FROM sales s LEFT JOIN store_names n ON s.store_id = n.store_id
GROUP BY 1, 2, 3, 4
"""

STORE_TYPE_SALES_SHARE_SQL = f"""
WITH {SALES_CTE},
m AS (SELECT date_trunc('month', s.order_date)::DATE AS month, n.store_type,
             CAST(sum(s.quantity) AS BIGINT) AS quantity, count(DISTINCT s.order_id) AS orders
      FROM sales s LEFT JOIN store_names n ON s.store_id = n.store_id GROUP BY 1, 2)
SELECT month, store_type, quantity, orders,
       quantity / sum(quantity) OVER (PARTITION BY month) AS quantity_share
FROM m
"""

QUANTITY_ROLLUP_AREA_STORE_TYPE_SQL = f"""
WITH {SALES_CTE},
j AS (SELECT n.area, n.store_type, s.quantity FROM sales s
      LEFT JOIN store_names n ON s.store_id = n.store_id)
SELECT CAST(2 - grouping(area) - grouping(store_type) AS INTEGER) AS level, area, store_type,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM j GROUP BY ROLLUP (area, store_type)
"""

STORE_RANK_IN_AREA_SQL = f"""
WITH {SALES_CTE},
q AS (SELECT st.location_area_id, s.store_id, CAST(sum(s.quantity) AS BIGINT) AS quantity
      FROM sales s JOIN (SELECT DISTINCT * FROM stores) st ON s.store_id = st.store_id
      GROUP BY 1, 2)
SELECT location_area_id, store_id, quantity,
       CAST(dense_rank() OVER (PARTITION BY location_area_id ORDER BY quantity DESC) AS INTEGER)
         AS area_rank
FROM q
"""

CLIENT_PURCHASE_SUMMARY_SQL = f"""
WITH {SALES_CTE}
SELECT client_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT product_id) AS products,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM buyer_sales GROUP BY 1
"""

CLIENT_ORDER_GAPS_SQL = f"""
WITH {SALES_CTE},
d AS (SELECT DISTINCT client_id, order_date FROM buyer_sales),
g AS (SELECT client_id,
             order_date - lag(order_date) OVER (PARTITION BY client_id ORDER BY order_date) AS gap
      FROM d)
SELECT client_id, count(*) AS shopping_days, avg(gap) AS mean_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, CAST(min(gap) AS INTEGER) AS min_gap
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

NEW_VS_RETURNING_CLIENTS_SQL = f"""
WITH {SALES_CTE},
d AS (SELECT DISTINCT client_id, order_date FROM buyer_sales),
f AS (SELECT client_id, min(order_date) AS first_day FROM d GROUP BY 1)
SELECT d.order_date, count(*) FILTER (WHERE d.order_date = f.first_day) AS new_clients,
       count(*) FILTER (WHERE d.order_date > f.first_day) AS returning_clients
FROM d JOIN f USING (client_id) GROUP BY 1
"""

CLIENT_COHORT_RETENTION_SQL = f"""
WITH {SALES_CTE},
a AS (SELECT DISTINCT client_id, date_trunc('month', order_date)::DATE AS month FROM buyer_sales),
c AS (SELECT client_id, min(month) AS cohort_month FROM a GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
x AS (SELECT c.cohort_month,
             CAST((year(a.month) - year(c.cohort_month)) * 12
                  + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
             count(*) AS active_clients
      FROM a JOIN c USING (client_id) GROUP BY 1, 2)
SELECT x.cohort_month, x.months_since, sz.cohort_size, x.active_clients,
       x.active_clients / sz.cohort_size AS retention
FROM x JOIN sz USING (cohort_month)
"""

CROSS_AREA_SHOPPING_SQL = f"""
WITH {SALES_CTE},
h AS (SELECT client_id, min(location_area_id) AS home_area FROM shoppers GROUP BY 1),
j AS (SELECT h.home_area, st.location_area_id AS store_area, s.quantity
      FROM sales s JOIN h ON s.client_id = h.client_id
      JOIN (SELECT DISTINCT * FROM stores) st ON s.store_id = st.store_id
      WHERE h.home_area IS NOT NULL AND st.location_area_id IS NOT NULL)
SELECT home_area, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(CASE WHEN store_area <> home_area THEN quantity ELSE 0 END) AS BIGINT)
         AS away_quantity,
       sum(CASE WHEN store_area <> home_area THEN quantity ELSE 0 END) / sum(quantity)
         AS away_share
FROM j GROUP BY 1
"""

RUNNING_QUANTITY_BY_PRODUCT_SQL = f"""
WITH {SALES_CTE},
d AS (SELECT product_id, order_date, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM sales GROUP BY 1, 2)
SELECT product_id, order_date, quantity,
       CAST(sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date) AS BIGINT)
         AS cumulative_quantity
FROM d
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {SALES_CTE},
b AS (SELECT product_id, client_id, count(DISTINCT order_id) AS orders FROM buyer_sales
      GROUP BY 1, 2)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM b GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {SALES_CTE},
b AS (SELECT order_id, count(DISTINCT product_id) AS basket_size FROM sales GROUP BY 1)
SELECT basket_size, count(*) AS orders FROM b GROUP BY 1
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH {SALES_CTE},
b AS (SELECT DISTINCT order_id, product_id FROM sales),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b),
pc AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT p.product_a, p.product_b, p.orders, p.orders / n.baskets AS support,
       p.orders / pa.baskets AS confidence_ab, p.orders / pb.baskets AS confidence_ba
FROM p CROSS JOIN n JOIN pc pa ON pa.product_id = p.product_a
JOIN pc pb ON pb.product_id = p.product_b
"""
