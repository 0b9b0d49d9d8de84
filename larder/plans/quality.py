"""Data-quality jobs: rule checks, orphans, conflicting versions and table profiles.

The source tables are exported as they are, so repeated rows, conflicting versions
of a key and references to missing parents all reach bronze.  These jobs measure
them so that "no false data, no duplicates, nothing lost" can be checked rather
than assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import is_padded
from larder.operators.checks import Rule, key_conflicts, orphan_rows, with_reasons
from larder.operators.relational import dedup_rows
from larder.plans import common
from larder.schemas import DATABASE_TABLES, FEED_TABLE
from larder.sources.tables import read_source

# Rules checked on raw order lines, in reporting order.
ORDER_RULES = (
    ("client_id_required", lambda: F.col("client_id").isNotNull()),
    ("quantity_positive", lambda: F.col("quantity") > 0),
)

# References between source tables: (table, column, parent table, parent column).
REFERENCES = (
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "client_id", "shoppers", "client_id"),
    ("order_lines", "store_id", "stores", "store_id"),
    ("products", "aisle_id", "aisles", "aisle_id"),
    ("products", "department_id", "departments", "department_id"),
    ("shoppers", "location_area_id", "location_areas", "location_area_id"),
    ("stores", "location_area_id", "location_areas", "location_area_id"),
    ("stores", "store_type_id", "store_types", "store_type_id"),
)


def order_rules() -> list[Rule]:
    """The order-line rules, in reporting order."""
    return [Rule(name, make()) for name, make in ORDER_RULES]


def validate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines failing a rule, repeats kept, with every failed rule in order."""
    tagged = with_reasons(read_source(spark, source_dir, "order_lines"), order_rules())
    return tagged.filter(F.col("reasons") != "")


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose product is not in the catalogue (repeats kept)."""
    return orphan_rows(
        read_source(spark, source_dir, "order_lines"),
        read_source(spark, source_dir, "products"),
        "product_id",
    )


def key_conflicts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client ids with more than one distinct version."""
    return key_conflicts(read_source(spark, source_dir, "shoppers"), ["client_id"])


def product_catalog_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose distinct catalogue rows disagree, with distinct values of each field."""
    return (
        common.distinct_source(spark, source_dir, "products")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("product_name").alias("names"),
            F.countDistinct("aisle_id").alias("aisles"),
            F.countDistinct("department_id").alias("departments"),
        )
        .filter(F.col("versions") >= 2)
    )


def _flag_orphans(df: DataFrame, refs, spark: SparkSession, source_dir: str) -> DataFrame:
    """Add ``_orphan``: whether any reference is non-NULL and matches no parent row.

    Only distinct keys meet the parent tables.  What is left of them is few in sound data, so
    Spark can send it to the rows instead of shuffling the rows once for each reference.
    """
    orphan = F.lit(False)
    for i, (table, col, parent, parent_col) in enumerate(refs):
        used = read_source(spark, source_dir, table).select(F.col(col).alias(f"_k{i}")).dropna().distinct()
        known = read_source(spark, source_dir, parent).select(F.col(parent_col).alias(f"_k{i}"))
        lost = used.join(known, f"_k{i}", "left_anti")
        df = df.join(lost, df[col] == F.col(f"_k{i}"), "left")
        orphan = orphan | F.col(f"_k{i}").isNotNull()
    return df.withColumn("_orphan", orphan)


def table_quality(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """rows, distinct_rows, conflicting_keys and orphan_rows of one source table.

    The table is read once: each distinct row is counted with its multiplicity, and
    every measure is derived from those counted rows, so parent lookups run on
    distinct rows and repeats are weighted rather than joined again.
    """
    df = read_source(spark, source_dir, table)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    refs = [r for r in REFERENCES if r[0] == table]
    flagged = _flag_orphans(counted, refs, spark, source_dir) if refs else counted.withColumn(
        "_orphan", F.lit(False)
    )
    totals = flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.lit(0).cast("bigint").alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
    if table == "order_lines":  # its key may repeat
        return totals.select(F.lit(table).alias("table_name"), "*")
    versions = counted.groupBy(df.columns[0]).agg(F.count(F.lit(1)).alias("v"))
    conflicts = versions.agg(
        F.lit(0).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("v") >= 2, 1)).alias("conflicting_keys"),
        F.lit(0).cast("bigint").alias("orphan_rows"),
    )
    return totals.unionByName(conflicts).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("rows", "distinct_rows", "conflicting_keys", "orphan_rows")]
    ).select(F.lit(table).alias("table_name"), "*")


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per database table: rows, distinct rows, conflicting keys, orphan rows."""
    parts = [table_quality(spark, source_dir, t) for t in DATABASE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """NULL, empty and blank-padded counts for every column, in one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    rows = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count(F.when(F.length(c) == 0, 1)).alias(f"e{i}"))
            aggs.append(F.count(F.when(is_padded(c), 1)).alias(f"p{i}"))
            empties, padded = F.col(f"e{i}"), F.col(f"p{i}")
        else:
            empties = padded = F.lit(0).cast("bigint")
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                empties.alias("empties"),
                padded.alias("padded"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, empty and padded text counts for every column of the nine source tables."""
    out = None
    for table in DATABASE_TABLES + [FEED_TABLE]:
        part = column_profile(read_source(spark, source_dir, table), table)
        out = part if out is None else out.unionByName(part)
    return out


def fact_dimension_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose non-NULL dimension key has no dimension row, per fact and key.

    Each fact is read once and counted per key, so the join sees every key once however many
    rows have it.
    """
    dimensions = {"product_id": "products", "client_id": "shoppers", "store_id": "stores"}
    facts = {
        "orders_fact": (common.order_lines(spark, source_dir), list(dimensions)),
        "out_of_stock_fact": (common.feed_pairs(spark, source_dir), ["product_id"]),
    }

    def tagged(name: str, key: str):
        return F.struct(F.lit(name).alias("fact"), F.lit(key).alias("key_column"), F.col(key).cast("long").alias("key"))

    used = reduce(
        DataFrame.union, [df.select(F.inline(F.array(*[tagged(f, k) for k in keys]))) for f, (df, keys) in facts.items()]
    )
    known = reduce(
        DataFrame.union,
        [
            read_source(spark, source_dir, table).select(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("key"))
            for k, table in dimensions.items()
        ],
    )
    lost = used.dropna().groupBy("fact", "key_column", "key").agg(F.count("*").alias("n")).join(
        known, ["key_column", "key"], "left_anti"
    )
    # Keys without orphans are reported with zeros.
    checked = spark.createDataFrame([(f, k) for f, (_, keys) in facts.items() for k in keys], "fact string, key_column string")
    return (
        checked.join(lost, ["fact", "key_column"], "left")
        .groupBy("fact", "key_column")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"), F.count("key").alias("orphan_keys"))
    )


def implausible_quantities(spark: SparkSession, source_dir: str, factor: int = 50) -> DataFrame:
    """Sales lines with at least ``factor`` times the median quantity of their product.

    The median is exact and taken from counts per quantity, so a product with very many
    lines is combined in every task.  No median is below 1, hence only lines of at least
    ``factor`` units are joined to it.
    """
    lines = common.distinct_source(spark, source_dir, "order_lines").filter("quantity > 0")
    usual = (
        lines.groupBy("product_id", "quantity")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("product_id").alias("of_product"))
        .agg(F.percentile("quantity", F.lit(0.5), F.col("n")).alias("usual_quantity"))
    )
    return (
        lines.filter(F.col("quantity") >= factor)
        .join(usual, F.col("product_id").eqNullSafe(F.col("of_product")))
        .filter(F.col("quantity") >= factor * F.col("usual_quantity"))
        .drop("of_product")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_ORDERS_SQL = """
SELECT *, concat_ws(',',
         CASE WHEN client_id IS NULL THEN 'client_id_required' END,
         CASE WHEN coalesce(quantity > 0, FALSE) = FALSE THEN 'quantity_positive' END) AS reasons
FROM order_lines
WHERE client_id IS NULL OR coalesce(quantity > 0, FALSE) = FALSE
"""

ORPHAN_KEYS_SQL = """
SELECT * FROM order_lines o
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""

KEY_CONFLICTS_SQL = """
SELECT client_id, count(*) AS versions FROM (SELECT DISTINCT * FROM shoppers) t
GROUP BY client_id HAVING count(*) > 1
"""

PRODUCT_CATALOG_CONFLICTS_SQL = """
SELECT product_id, count(*) AS versions, count(DISTINCT product_name) AS names,
       count(DISTINCT aisle_id) AS aisles, count(DISTINCT department_id) AS departments
FROM (SELECT DISTINCT * FROM products) t GROUP BY product_id HAVING count(*) >= 2
"""


def _dq_sql(table: str, key: str, refs) -> str:
    orphan = " OR ".join(
        f"(t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} x "
        f"WHERE x.{pcol} = t.{col}))"
        for _, col, parent, pcol in refs
    ) or "FALSE"
    conflicts = "0" if table == "order_lines" else (
        f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) d "
        f"GROUP BY {key} HAVING count(*) >= 2) c)"
    )
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows, "
        f"CAST({conflicts} AS BIGINT) AS conflicting_keys, "
        f"count(*) FILTER (WHERE {orphan}) AS orphan_rows FROM {table} t"
    )


_FIRST_COLUMN = {
    "shoppers": "client_id", "products": "product_id", "aisles": "aisle_id",
    "departments": "department_id", "order_lines": "order_id", "stores": "store_id",
    "store_types": "store_type_id", "location_areas": "location_area_id",
}

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _dq_sql(t, _FIRST_COLUMN[t], [r for r in REFERENCES if r[0] == t]) for t in DATABASE_TABLES
)

FACT_DIMENSION_ORPHANS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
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
SELECT 'orders_fact' AS fact, 'product_id' AS key_column, count(*) AS orphan_rows,
       count(DISTINCT product_id) AS orphan_keys
FROM lines l WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL
SELECT 'orders_fact', 'client_id', count(*), count(DISTINCT client_id)
FROM lines l WHERE client_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.client_id = l.client_id)
UNION ALL
SELECT 'orders_fact', 'store_id', count(*), count(DISTINCT store_id)
FROM lines l WHERE store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = l.store_id)
UNION ALL
SELECT 'out_of_stock_fact', 'product_id', count(*), count(DISTINCT product_id)
FROM feed_pairs f WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
"""


def _profile_sql(table: str) -> str:
    from larder.schemas import SOURCE_SCHEMAS

    parts = []
    for f in SOURCE_SCHEMAS[table].fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            blanks = "(' ', chr(9), chr(10))"
            empties = f"count(*) FILTER (WHERE length({c}) = 0)"
            padded = f"count(*) FILTER (WHERE left({c}, 1) IN {blanks} OR right({c}, 1) IN {blanks})"
        else:
            empties = padded = "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({empties} AS BIGINT) AS empties, "
            f"CAST({padded} AS BIGINT) AS padded FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t) for t in DATABASE_TABLES + [FEED_TABLE]
)


def dedup_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with exact copies removed (all six columns, NULL equal to NULL)."""
    return dedup_rows(read_source(spark, source_dir, "order_lines"))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM order_lines"

IMPLAUSIBLE_QUANTITIES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0),
usual AS (SELECT product_id, median(quantity) AS usual_quantity FROM lines GROUP BY 1)
SELECT l.*, u.usual_quantity FROM lines l JOIN usual u ON l.product_id IS NOT DISTINCT FROM u.product_id
WHERE l.quantity >= 50 * u.usual_quantity
"""
