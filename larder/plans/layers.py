"""Lake layer jobs: bronze export, silver promotion and the daily ingestion of tables.

Layout under a lake root::

    <lake>/bronze/<table>/load_date=<day>/   raw CSV with a header, repeats kept
    <lake>/silver/<table>/load_date=<day>/   typed Parquet, exact repeats removed
    <lake>/quarantine/<table>/load_date=<day>/  rows set aside, with reasons

Every write replaces exactly one table and day, so rerunning a day after a stop
gives the same files and counts, and other days are never touched.  Row counts are
taken with ``DataFrame.observe`` while the data is written, so no table is read a
second time just to count it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.checks import Rule, reconcile, with_reasons
from larder.operators.relational import dedup_rows
from larder.plans.common import ORDER_COLUMNS, run_concurrently, write_counted
from larder.plans.quality import order_rules
from larder.schemas import DATABASE_TABLES, SOURCE_SCHEMAS
from larder.session import run_folder
from larder.sources import csv_snapshot, snapshots
from larder.sources.paths import require_complete
from larder.sources.tables import read_source

DEFAULT_DAY = "2024-01-01"


def bronze_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/bronze"


def silver_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/silver"


def quarantine_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/quarantine"


# ---------------------------------------------------------------- bronze

def export_table_to_bronze(df: DataFrame, lake: str, table: str, load_date) -> int:
    """Land one full table as that day's raw CSV snapshot; returns rows written."""
    return write_counted(
        df, lambda d: snapshots.snapshot_write(d, bronze_root(lake), table, load_date, fmt="csv")
    )


def export_bronze_job(
    spark: SparkSession,
    source_dir: str,
    lake: str,
    load_date,
    tables: Sequence[str] = DATABASE_TABLES,
) -> list[tuple[str, int]]:
    """Export each table in full, with no filter, to the day's bronze snapshot."""
    def export(t):
        return lambda: (t, export_table_to_bronze(read_source(spark, source_dir, t), lake, t, load_date))

    return run_concurrently([export(t) for t in tables])


def export_bronze_snapshot(
    spark: SparkSession, source_dir: str, load_date: str = DEFAULT_DAY
) -> DataFrame:
    """Export all eight source tables to bronze and report rows written per table."""
    counts = export_bronze_job(spark, source_dir, run_folder(spark, "lake"), load_date)
    return spark.createDataFrame(counts, "table_name string, bronze_rows long")


# ---------------------------------------------------------------- silver

def read_bronze(
    spark: SparkSession, lake: str, table: str, load_date, schema: T.StructType | None = None
) -> DataFrame:
    """One day's bronze snapshot, typed by ``schema`` (or inferred when None)."""
    return snapshots.snapshot_read(
        spark, bronze_root(lake), table, load_date, fmt="csv", schema=schema
    )


def bronze_to_silver_job(
    spark: SparkSession,
    lake: str,
    table: str,
    load_date,
    schema: T.StructType | None = None,
    rules: Sequence[Rule] | None = None,
) -> int:
    """Promote one day's bronze table to silver; returns silver rows written.

    Types come from ``schema`` (the table's known schema by default; with none,
    from inference over the values).  With a schema, malformed lines -- too few or
    too many fields, or a value that does not convert -- fail the rule
    ``well_formed`` instead of failing the job.  Rows failing a rule go to the
    quarantine layer with every failed rule, malformed ones also with their raw line, and
    only passing rows reach silver.
    Exact repeated rows are removed last.
    """
    schema = schema if schema is not None else SOURCE_SCHEMAS.get(table)
    if schema is None:
        raw = read_bronze(spark, lake, table, load_date, None)
    else:
        path = snapshots.day_path(bronze_root(lake), table, load_date)
        require_complete(spark, path, f"bronze {table} for {load_date}")
        raw = csv_snapshot.read_csv_checked(spark, path, schema)
        rules = [Rule("well_formed", F.col(csv_snapshot.MALFORMED).isNull())] + list(rules or [])
    if not rules:
        return write_counted(
            dedup_rows(raw),
            lambda d: snapshots.snapshot_write(d, silver_root(lake), table, load_date),
        )
    # Each output parses the bronze files anew, which is less work than to keep a copy of them.
    tagged = with_reasons(raw, rules)
    snapshots.snapshot_write(
        dedup_rows(tagged.filter(F.col("reasons") != "")),
        quarantine_root(lake), table, load_date,
    )
    accepted = tagged.filter(F.col("reasons") == "").drop("reasons", csv_snapshot.MALFORMED, csv_snapshot.RAW)
    return write_counted(
        dedup_rows(accepted),
        lambda d: snapshots.snapshot_write(d, silver_root(lake), table, load_date),
    )


def read_silver(spark: SparkSession, lake: str, table: str, load_date) -> DataFrame:
    return snapshots.snapshot_read(spark, silver_root(lake), table, load_date)


def ingest_tables_job(
    spark: SparkSession,
    source_dir: str,
    lake: str,
    load_date,
    tables: Sequence[str] = DATABASE_TABLES,
) -> list[tuple[str, int, int]]:
    """Bronze then silver for every listed table; (table, bronze rows, silver rows).

    Tables are independent, so they are processed concurrently; each table's own
    day folders are replaced as a whole, so a failure in one leaves the others'
    days complete.
    """
    def ingest(t):
        def run():
            bronze = export_table_to_bronze(read_source(spark, source_dir, t), lake, t, load_date)
            return t, bronze, bronze_to_silver_job(spark, lake, t, load_date)
        return run

    return run_concurrently([ingest(t) for t in tables], max_workers=8)


def ingest_tables(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] | None = None,
    load_date: str = DEFAULT_DAY,
) -> DataFrame:
    """Take the listed tables (default: all eight) through bronze and silver for one day.

    Returns per table the rows landed in bronze (repeats kept) and the distinct rows
    written to silver.
    """
    counts = ingest_tables_job(
        spark, source_dir, run_folder(spark, "lake"), load_date, tables or DATABASE_TABLES
    )
    return spark.createDataFrame(counts, "table_name string, bronze_rows long, silver_rows long")


def bronze_to_silver(
    spark: SparkSession, source_dir: str, table: str = "shoppers", load_date: str = DEFAULT_DAY
) -> DataFrame:
    """Export a table to bronze, promote it to silver and return the silver rows."""
    lake = run_folder(spark, "lake")
    export_table_to_bronze(read_source(spark, source_dir, table), lake, table, load_date)
    bronze_to_silver_job(spark, lake, table, load_date)
    return read_silver(spark, lake, table, load_date)


def reconcile_layers(spark: SparkSession, source_dir: str, table: str = "shoppers") -> DataFrame:
    """Rows lost or gained between a source table and the silver copy made from it."""
    source = read_source(spark, source_dir, table)
    silver = bronze_to_silver(spark, source_dir, table)
    return reconcile(source, silver.select(*source.columns))


# ---------------------------------------------------------------- CSV scans

def csv_scan_infer(spark: SparkSession, source_dir: str, table: str = "order_lines") -> DataFrame:
    """Write a table as one raw CSV snapshot, then read it inferring names and types."""
    path = f"{run_folder(spark, 'csv')}/{table}"
    csv_snapshot.write_csv(read_source(spark, source_dir, table), path)
    return csv_snapshot.read_csv_inferred(spark, path)


def bronze_csv_roundtrip(spark: SparkSession, source_dir: str, table: str = "products") -> DataFrame:
    """Write a table as CSV and read it back with its declared schema."""
    path = f"{run_folder(spark, 'csv')}/{table}"
    csv_snapshot.write_csv(read_source(spark, source_dir, table), path)
    return csv_snapshot.read_csv_typed(spark, path, SOURCE_SCHEMAS[table])


# ---------------------------------------------------------------- order promotion with quarantine

def tag_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with ``reasons``: failed rules in order, '' when all pass."""
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    flagged = dedup_rows(lines).join(known, "product_id", "left")
    rules = order_rules() + [Rule("product_known", F.col("_known"))]
    return with_reasons(flagged, rules).select(*ORDER_COLUMNS, "reasons")


def quarantine_orders_job(
    spark: SparkSession, lines: DataFrame, products: DataFrame, lake: str, load_date
) -> tuple[str, str]:
    """Write accepted order lines to silver and failing ones to quarantine with reasons."""
    path = f"{run_folder(spark, 'tagged')}/order_lines"
    tag_orders(lines, products).write.parquet(path)
    tagged = spark.read.parquet(path)
    accepted = snapshots.snapshot_write(
        tagged.filter(F.col("reasons") == "").drop("reasons"),
        silver_root(lake), "order_lines", load_date,
    )
    rejected = snapshots.snapshot_write(
        tagged.filter(F.col("reasons") != ""), quarantine_root(lake), "order_lines", load_date
    )
    return accepted, rejected


def quarantine_orders(spark: SparkSession, source_dir: str, load_date: str = DEFAULT_DAY) -> DataFrame:
    """Promote valid, known-product order lines to silver; return them read back.

    Every failing distinct line goes to the quarantine layer with all failed rules.
    """
    lake = run_folder(spark, "lake")
    quarantine_orders_job(
        spark,
        read_source(spark, source_dir, "order_lines"),
        read_source(spark, source_dir, "products"),
        lake,
        load_date,
    )
    return read_silver(spark, lake, "order_lines", load_date)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _ingest_sql(tables: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS silver_rows"
        for t in tables
    )


INGEST_TABLES_SQL = _ingest_sql(DATABASE_TABLES)

EXPORT_BRONZE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS bronze_rows FROM {t}" for t in DATABASE_TABLES
)

BRONZE_TO_SILVER_SQL = "SELECT DISTINCT * FROM shoppers"

RECONCILE_LAYERS_SQL = """
SELECT client_id, fullname, location_area_id, CAST(sum(w) AS BIGINT) AS delta
FROM (SELECT *, -1 AS w FROM shoppers
      UNION ALL SELECT *, 1 AS w FROM (SELECT DISTINCT * FROM shoppers) d) t
GROUP BY 1, 2, 3 HAVING sum(w) <> 0
"""

CSV_SCAN_INFER_SQL = """
SELECT CAST(order_id AS INTEGER) AS order_id, CAST(product_id AS INTEGER) AS product_id,
       CAST(client_id AS INTEGER) AS client_id, CAST(store_id AS INTEGER) AS store_id,
       quantity, order_date
FROM order_lines
"""

BRONZE_CSV_ROUNDTRIP_SQL = "SELECT * FROM products"

QUARANTINE_ORDERS_SQL = """
SELECT DISTINCT o.* FROM order_lines o
WHERE o.client_id IS NOT NULL AND o.quantity > 0
  AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""


# ---------------------------------------------------------------- single-sink queries

def parquet_scan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A source table read as stored."""
    from larder.sources.tables import parquet_scan, source_path

    return parquet_scan(spark, source_path(source_dir, "shoppers"))


def silver_parquet_sink(spark: SparkSession, source_dir: str, table: str = "products") -> DataFrame:
    """Write a table to one silver day twice and read it back: the second write replaces the first."""
    lake = run_folder(spark, "lake")
    df = read_source(spark, source_dir, table)
    snapshots.snapshot_write(df, silver_root(lake), table, DEFAULT_DAY)
    snapshots.snapshot_write(df, silver_root(lake), table, DEFAULT_DAY)
    return read_silver(spark, lake, table, DEFAULT_DAY)


def bronze_csv_sink(spark: SparkSession, source_dir: str, table: str = "shoppers") -> DataFrame:
    """Land a table in bronze twice and read it back with its schema; repeats survive."""
    lake = run_folder(spark, "lake")
    df = read_source(spark, source_dir, table)
    export_table_to_bronze(df, lake, table, DEFAULT_DAY)
    export_table_to_bronze(df, lake, table, DEFAULT_DAY)
    return read_bronze(spark, lake, table, DEFAULT_DAY, SOURCE_SCHEMAS[table])


PARQUET_SCAN_SQL = "SELECT * FROM shoppers"
SILVER_PARQUET_SINK_SQL = "SELECT * FROM products"
BRONZE_CSV_SINK_SQL = "SELECT * FROM shoppers"
