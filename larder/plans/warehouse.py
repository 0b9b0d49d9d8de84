"""Dimension and fact builders of the star schema.

Builders take silver DataFrames (distinct rows of the sources) and return
DataFrames; writing is left to the warehouse sinks.  Declared tables are held to
their declared layout by ``conform_schema``: rows that do not fit go to a quarantine
output instead of being truncated or silently dropped.

The query functions at the bottom build each table straight from a source folder,
with silver taken as the distinct source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.dates import day_key, iso_week, iso_weekday
from larder.operators.checks import conform_schema
from larder.operators.relational import left_lookup_chain
from larder.plans import common
from larder.session import run_folder
from larder.sources.tables import read_source


# ---------------------------------------------------------------- builders

def dim_clients(clients: DataFrame) -> DataFrame:
    """Client dimension as loaded into the warehouse: id and name."""
    return clients.select("client_id", F.col("fullname").alias("client_name"))


def dim_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Flattened product dimension: every product with its aisle and department names."""
    return left_lookup_chain(
        products, [(aisles, "aisle_id"), (departments, "department_id")]
    ).select("product_id", "product_name", "aisle", "department")


def conformed(df: DataFrame, spec: schemas.TableSpec) -> tuple[DataFrame, DataFrame]:
    """Declared dimension: (rows that fit the declared layout, quarantined rows with reasons)."""
    return conform_schema(df.select(*spec.columns), spec)


def dim_dates(fact_days: DataFrame) -> DataFrame:
    """Calendar of every day from the first to the last fact day (column ``day``)."""
    bounds = fact_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("action_date")
    )
    return days.select(
        day_key("action_date").alias("time_id"),
        "action_date",
        iso_week("action_date").alias("action_week"),
        F.month("action_date").cast("int").alias("action_month"),
        F.year("action_date").cast("int").alias("action_year"),
        iso_weekday("action_date").alias("action_weekday"),
    )


def orders_fact(lines: DataFrame) -> DataFrame:
    """Order fact: one row per silver order line with a day key into the calendar.

    Keys and quantity are cast to the declared 32-bit integers; a value out of range
    raises instead of being dropped.
    """
    return lines.select(
        *[F.col(c).cast("int").alias(c) for c in
          ("order_id", "product_id", "client_id", "store_id", "quantity")],
        day_key("order_date").alias("time_id"),
    )


def dim_stores(stores: DataFrame, store_types: DataFrame, location_areas: DataFrame) -> DataFrame:
    """Store dimension: each store with its type and area names (NULL when unknown)."""
    return left_lookup_chain(
        stores, [(store_types, "store_type_id"), (location_areas, "location_area_id")]
    ).select("store_id", "store_type", "area")


def dim_store_types(store_types: DataFrame) -> DataFrame:
    """Store type dimension."""
    return store_types.select("store_type_id", "store_type")


def dim_location_areas(location_areas: DataFrame) -> DataFrame:
    """Location area dimension."""
    return location_areas.select("location_area_id", "area")


def out_of_stock_fact(pairs: DataFrame) -> DataFrame:
    """Second fact: one row per product and day the feed reports out of stock."""
    return pairs.select("product_id", day_key("stock_date").alias("time_id")).distinct()


def fact_days(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The days of both facts, as one column ``day``."""
    return lines.select(F.col("order_date").alias("day")).unionByName(
        pairs.select(F.col("stock_date").alias("day"))
    )


# ---------------------------------------------------------------- queries

def _silver(spark: SparkSession, source_dir, table: str) -> DataFrame:
    return common.distinct_source(spark, source_dir, table)


def accepted_rows(rows: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """The rows that fit the declared layout; the others are written, with reasons, to a quarantine."""
    accepted, rejected = conformed(rows, spec)
    rejected.write.parquet(run_folder(rows.sparkSession, f"quarantine-{spec.name}"))
    return accepted


def dim_clients_keyed_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared client dimension: silver shoppers that fit the declared types and lengths."""
    return accepted_rows(_silver(spark, source_dir, "shoppers"), schemas.DIM_CLIENTS_KEYED)


def dim_products_keyed_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared product dimension keeping aisle and department keys, length-checked."""
    return accepted_rows(_silver(spark, source_dir, "products"), schemas.DIM_PRODUCTS_KEYED)


def dim_aisles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared aisle dimension; an aisle id with two names gives two rows."""
    return accepted_rows(_silver(spark, source_dir, "aisles"), schemas.DIM_AISLES)


def dim_departments_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared department dimension, names as stored."""
    return accepted_rows(_silver(spark, source_dir, "departments"), schemas.DIM_DEPARTMENTS)


def dim_dates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar spanning every order day and every out-of-stock day."""
    lines = read_source(spark, source_dir, "order_lines")
    return dim_dates(fact_days(lines, common.feed_pairs(spark, source_dir)))


def orders_fact_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact over the distinct order lines."""
    return orders_fact(common.order_lines(spark, source_dir))


def dim_stores_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with their type and area names."""
    return dim_stores(
        _silver(spark, source_dir, "stores"),
        _silver(spark, source_dir, "store_types"),
        _silver(spark, source_dir, "location_areas"),
    )


def dim_store_types_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every store type, used or not."""
    return dim_store_types(_silver(spark, source_dir, "store_types"))


def dim_location_areas_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every location area, the target of client and store area keys."""
    return dim_location_areas(_silver(spark, source_dir, "location_areas"))


def out_of_stock_fact_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-stock fact from the accepted feed calls."""
    return out_of_stock_fact(common.feed_pairs(spark, source_dir))


def left_lookup_chain_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products flattened through aisles and departments exactly as given (no dedup)."""
    return left_lookup_chain(
        read_source(spark, source_dir, "products"),
        [
            (read_source(spark, source_dir, "aisles"), "aisle_id"),
            (read_source(spark, source_dir, "departments"), "department_id"),
        ],
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

INT_RANGE = "BETWEEN -2147483648 AND 2147483647"

DIM_CLIENTS_KEYED_SQL = f"""
SELECT CAST(client_id AS INTEGER) AS client_id, fullname,
       CAST(location_area_id AS INTEGER) AS location_area_id
FROM (SELECT DISTINCT * FROM shoppers) s
WHERE (client_id IS NULL OR client_id {INT_RANGE})
  AND (location_area_id IS NULL OR location_area_id {INT_RANGE})
  AND (fullname IS NULL OR length(fullname) <= 30)
"""

DIM_PRODUCTS_KEYED_SQL = f"""
SELECT CAST(product_id AS INTEGER) AS product_id, product_name,
       CAST(aisle_id AS INTEGER) AS aisle_id, CAST(department_id AS INTEGER) AS department_id
FROM (SELECT DISTINCT * FROM products) p
WHERE (product_id IS NULL OR product_id {INT_RANGE})
  AND (aisle_id IS NULL OR aisle_id {INT_RANGE})
  AND (department_id IS NULL OR department_id {INT_RANGE})
  AND (product_name IS NULL OR length(product_name) <= 130)
"""

DIM_AISLES_SQL = f"""
SELECT CAST(aisle_id AS INTEGER) AS aisle_id, aisle
FROM (SELECT DISTINCT * FROM aisles) a
WHERE (aisle_id IS NULL OR aisle_id {INT_RANGE}) AND (aisle IS NULL OR length(aisle) <= 30)
"""

DIM_DEPARTMENTS_SQL = f"""
SELECT CAST(department_id AS INTEGER) AS department_id, department
FROM (SELECT DISTINCT * FROM departments) d
WHERE (department_id IS NULL OR department_id {INT_RANGE})
  AND (department IS NULL OR length(department) <= 30)
"""

# Distinct (product_id, stock_date) items of accepted feed calls.
FEED_PAIRS_CTE = """
accepted_calls AS (
  SELECT body FROM oos_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
feed_items AS (
  SELECT unnest(from_json(body::JSON, '[{"product_id":"BIGINT","date":"VARCHAR"}]')) AS it
  FROM accepted_calls),
feed_pairs AS (
  SELECT DISTINCT it.product_id AS product_id, try_cast(it.date AS DATE) AS stock_date
  FROM feed_items
  WHERE it.product_id IS NOT NULL AND try_cast(it.date AS DATE) IS NOT NULL)
"""

DIM_DATES_SQL = f"""
WITH {FEED_PAIRS_CTE},
days AS (SELECT order_date AS d FROM order_lines WHERE order_date IS NOT NULL
         UNION ALL SELECT stock_date FROM feed_pairs),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM days
        HAVING min(d) IS NOT NULL)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS time_id,
       CAST(d AS DATE) AS action_date, CAST(week(d) AS INTEGER) AS action_week,
       CAST(month(d) AS INTEGER) AS action_month, CAST(year(d) AS INTEGER) AS action_year,
       CAST(isodow(d) AS INTEGER) AS action_weekday
FROM cal
"""

ORDERS_FACT_SQL = """
SELECT CAST(order_id AS INTEGER) AS order_id, CAST(product_id AS INTEGER) AS product_id,
       CAST(client_id AS INTEGER) AS client_id, CAST(store_id AS INTEGER) AS store_id,
       CAST(quantity AS INTEGER) AS quantity,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS BIGINT)
         AS time_id
FROM (SELECT DISTINCT * FROM order_lines) o
"""

DIM_STORES_SQL = """
SELECT s.store_id, t.store_type, a.area
FROM (SELECT DISTINCT * FROM stores) s
LEFT JOIN (SELECT DISTINCT * FROM store_types) t ON s.store_type_id = t.store_type_id
LEFT JOIN (SELECT DISTINCT * FROM location_areas) a ON s.location_area_id = a.location_area_id
"""

DIM_STORE_TYPES_SQL = "SELECT DISTINCT store_type_id, store_type FROM store_types"

DIM_LOCATION_AREAS_SQL = "SELECT DISTINCT location_area_id, area FROM location_areas"

OUT_OF_STOCK_FACT_SQL = f"""
WITH {FEED_PAIRS_CTE}
SELECT DISTINCT product_id,
       CAST(year(stock_date) * 10000 + month(stock_date) * 100 + day(stock_date) AS BIGINT)
         AS time_id
FROM feed_pairs
"""

LEFT_LOOKUP_CHAIN_SQL = """
SELECT p.department_id, p.aisle_id, p.product_id, p.product_name, a.aisle, d.department
FROM products p
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
"""


# ---------------------------------------------------------------- single-operator queries

def dim_clients_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client dimension as loaded (id and name) from silver shoppers, without a sink."""
    return dim_clients(_silver(spark, source_dir, "shoppers"))


def dim_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened product dimension from silver products, aisles and departments."""
    return dim_products(
        _silver(spark, source_dir, "products"),
        _silver(spark, source_dir, "aisles"),
        _silver(spark, source_dir, "departments"),
    )


def left_lookup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their aisle names through one left lookup, as given."""
    from larder.operators.relational import left_lookup

    return left_lookup(
        read_source(spark, source_dir, "products"), read_source(spark, source_dir, "aisles"), "aisle_id"
    )


def project_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids and names, repeats kept."""
    from larder.operators.relational import project_columns

    return project_columns(read_source(spark, source_dir, "products"), ["product_id", "product_name"])


def rename_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers with the client name under its warehouse column name."""
    from larder.operators.relational import rename_columns

    return rename_columns(read_source(spark, source_dir, "shoppers"), {"fullname": "client_name"})


DIM_CLIENTS_SQL = "SELECT client_id, fullname AS client_name FROM (SELECT DISTINCT * FROM shoppers) s"

DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, a.aisle, d.department
FROM (SELECT DISTINCT * FROM products) p
LEFT JOIN (SELECT DISTINCT * FROM aisles) a ON p.aisle_id = a.aisle_id
LEFT JOIN (SELECT DISTINCT * FROM departments) d ON p.department_id = d.department_id
"""

LEFT_LOOKUP_SQL = """
SELECT p.aisle_id, p.product_id, p.product_name, p.department_id, a.aisle
FROM products p LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
"""

PROJECT_COLUMNS_SQL = "SELECT product_id, product_name FROM products"

RENAME_COLUMNS_SQL = "SELECT client_id, fullname AS client_name, location_area_id FROM shoppers"
