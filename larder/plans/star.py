"""Warehouse loads: dimensions and facts built from one day's silver layer.

``load_star_job`` checks that every silver input of the day is complete before any
table is written, then fully replaces the twelve warehouse tables.  Rows that break
a declared layout go to the lake's quarantine layer.  ``daily_refresh_job`` runs a
whole day: bronze and silver for every source and the feed, then the warehouse.
Each step replaces only its own table and day, so a day stopped part-way is simply
run again and ends with the same outputs as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.plans import warehouse as wh
from larder.plans.common import run_concurrently
from larder.plans.feed import PAIRS_TABLE, feed_extract_job
from larder.plans.layers import DEFAULT_DAY, ingest_tables_job, quarantine_root, read_silver
from larder.schemas import DATABASE_TABLES, FEED_TABLE
from larder.session import run_folder
from larder.sources import snapshots
from larder.sources.tables import Database, read_source
from larder.sources.warehouse import FolderWarehouse, publish_declared

SILVER_INPUTS = DATABASE_TABLES + [PAIRS_TABLE]

STAR_TABLES = [
    "dim_clients",
    "dim_products",
    "dim_clients_keyed",
    "dim_products_keyed",
    "dim_aisles",
    "dim_departments",
    "dim_dates",
    "dim_stores",
    "dim_store_types",
    "dim_location_areas",
    "orders_fact",
    "out_of_stock_fact",
]


def read_silver_inputs(
    spark: SparkSession, lake: str, load_date, tables: Sequence[str] = SILVER_INPUTS
) -> dict[str, DataFrame]:
    """The day's silver tables; raises unless every one of them was written completely."""
    return {t: read_silver(spark, lake, t, load_date) for t in tables}


def star_builders(silver: dict[str, DataFrame]):
    """Builders of the warehouse tables: name -> () -> (rows, quarantined rows or None)."""
    s = silver
    builders = {
        "dim_clients": lambda: (wh.dim_clients(s["shoppers"]), None),
        "dim_products": lambda: (
            wh.dim_products(s["products"], s["aisles"], s["departments"]), None
        ),
        "dim_clients_keyed": lambda: wh.conformed(s["shoppers"], schemas.DIM_CLIENTS_KEYED),
        "dim_products_keyed": lambda: wh.conformed(s["products"], schemas.DIM_PRODUCTS_KEYED),
        "dim_aisles": lambda: wh.conformed(s["aisles"], schemas.DIM_AISLES),
        "dim_departments": lambda: wh.conformed(s["departments"], schemas.DIM_DEPARTMENTS),
        "dim_dates": lambda: (
            wh.dim_dates(wh.fact_days(s["order_lines"], s[PAIRS_TABLE])), None
        ),
        "dim_stores": lambda: (
            wh.dim_stores(s["stores"], s["store_types"], s["location_areas"]), None
        ),
        "dim_store_types": lambda: (wh.dim_store_types(s["store_types"]), None),
        "dim_location_areas": lambda: (wh.dim_location_areas(s["location_areas"]), None),
        "orders_fact": lambda: (wh.orders_fact(s["order_lines"]), None),
        "out_of_stock_fact": lambda: (wh.out_of_stock_fact(s[PAIRS_TABLE]), None),
    }
    return builders


def build_star(silver: dict[str, DataFrame], names: Sequence[str] = STAR_TABLES):
    """Warehouse tables from silver: name -> (rows, quarantined rows or None)."""
    builders = star_builders(silver)
    return {name: builders[name]() for name in names}


def table_counts(spark: SparkSession, warehouse, names: Sequence[str]) -> DataFrame:
    """Row count of each named warehouse table, read back."""
    out = None
    for name in names:
        part = warehouse.read(spark, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def load_tables_job(
    spark: SparkSession,
    lake: str,
    load_date,
    warehouse,
    names: Sequence[str],
    inputs: Sequence[str],
) -> DataFrame:
    """Write the named warehouse tables from the day's silver; row counts read back."""
    builders = star_builders(read_silver_inputs(spark, lake, load_date, inputs))

    def load(name):
        def run():
            rows, rejected = builders[name]()
            warehouse.overwrite(name, rows)
            if rejected is not None:
                snapshots.snapshot_write(rejected, quarantine_root(lake), name, load_date)
        return run

    run_concurrently([load(n) for n in names], max_workers=8)
    return table_counts(spark, warehouse, names)


def load_star_job(spark: SparkSession, lake: str, load_date, warehouse) -> DataFrame:
    """Rebuild all twelve warehouse tables from one day's silver layer."""
    return load_tables_job(spark, lake, load_date, warehouse, STAR_TABLES, SILVER_INPUTS)


def ingest_day(spark: SparkSession, source_dir: str, lake: str, load_date, tables=DATABASE_TABLES):
    """Bronze and silver for the listed tables and the feed; layer row counts.

    The database tables and the feed are independent, so they are ingested side by
    side.
    """
    tables_done, feed_done = run_concurrently(
        [
            lambda: ingest_tables_job(spark, source_dir, lake, load_date, tables),
            lambda: feed_extract_job(
                spark, read_source(spark, source_dir, FEED_TABLE), lake, load_date
            ),
        ],
        max_workers=2,
    )
    rows = []
    for table, bronze, silver in tables_done:
        rows += [("bronze", table, bronze), ("silver", table, silver)]
    calls, pairs = feed_done
    rows += [("bronze", FEED_TABLE, calls), ("silver", FEED_TABLE, pairs)]
    return rows


def daily_refresh_job(spark: SparkSession, source_dir: str, lake: str, load_date, warehouse) -> DataFrame:
    """One day end to end: raw snapshots, silver, then the whole warehouse."""
    layer_rows = ingest_day(spark, source_dir, lake, load_date)
    star = load_star_job(spark, lake, load_date, warehouse)
    layers = spark.createDataFrame(layer_rows, "layer string, table_name string, rows long")
    return layers.unionByName(star.select(F.lit("warehouse").alias("layer"), "table_name", "rows"))


def refresh_from_database_job(
    spark: SparkSession,
    database: Database | str,
    payloads: DataFrame,
    lake: str,
    load_date,
    warehouse,
    tables: Sequence[str] = DATABASE_TABLES,
) -> DataFrame:
    """One day from a source database (or a folder of tables) through both layers to the warehouse.

    ``payloads`` holds the logged calls to the out-of-stock service.  Returns ``stage``,
    ``table_name`` and ``rows``: what the database held, both layers, and the warehouse
    tables counted where they now are.  A name in ``tables`` that is not a plain identifier
    is refused before anything is written.
    """
    sources = {t: read_source(spark, database, t) for t in tables}
    rows = run_concurrently([lambda t=t, df=df: ("source", t, df.count()) for t, df in sources.items()])
    for table, bronze, silver in ingest_tables_job(spark, database, lake, load_date, tables):
        rows += [("bronze", table, bronze), ("silver", table, silver)]
    feed_extract_job(spark, payloads, lake, load_date)
    star = load_star_job(spark, lake, load_date, warehouse)
    layers = spark.createDataFrame(rows, "stage string, table_name string, rows long")
    return layers.unionByName(star.select(F.lit("warehouse").alias("stage"), "table_name", "rows"))


# ---------------------------------------------------------------- queries

def _lake_and_warehouse(spark: SparkSession):
    lake = run_folder(spark, "lake")
    return lake, FolderWarehouse(f"{lake}/warehouse")


def load_dim_clients(spark: SparkSession, source_dir: str, load_date: str = DEFAULT_DAY) -> DataFrame:
    """Load dim_clients from the day's silver shoppers and read it back."""
    lake, warehouse = _lake_and_warehouse(spark)
    ingest_tables_job(spark, source_dir, lake, load_date, ["shoppers"])
    load_tables_job(spark, lake, load_date, warehouse, ["dim_clients"], ["shoppers"])
    return warehouse.read(spark, "dim_clients")


def load_dim_products(spark: SparkSession, source_dir: str, load_date: str = DEFAULT_DAY) -> DataFrame:
    """Load the flattened dim_products from the day's silver and read it back."""
    lake, warehouse = _lake_and_warehouse(spark)
    inputs = ["products", "aisles", "departments"]
    ingest_tables_job(spark, source_dir, lake, load_date, inputs)
    load_tables_job(spark, lake, load_date, warehouse, ["dim_products"], inputs)
    return warehouse.read(spark, "dim_products")


def load_star(spark: SparkSession, source_dir: str, load_date: str = DEFAULT_DAY) -> DataFrame:
    """Ingest a day, rebuild the star schema and report each table's rows."""
    lake, warehouse = _lake_and_warehouse(spark)
    ingest_day(spark, source_dir, lake, load_date)
    return load_star_job(spark, lake, load_date, warehouse)


def daily_refresh(spark: SparkSession, source_dir: str, load_date: str = DEFAULT_DAY) -> DataFrame:
    """Run one day end to end and report rows per layer and table."""
    lake, warehouse = _lake_and_warehouse(spark)
    return daily_refresh_job(spark, source_dir, lake, load_date, warehouse)


def publish_bucketed_star(
    spark: SparkSession,
    source_dir: str,
    load_date: str = DEFAULT_DAY,
    database: str = "larder_star",
    buckets: int | None = None,
) -> DataFrame:
    """Publish the six declared tables as bucketed, zlib-compressed ORC catalog tables."""
    lake = run_folder(spark, "lake")
    inputs = ["shoppers", "products", "aisles", "departments", "order_lines"]
    ingest_tables_job(spark, source_dir, lake, load_date, inputs)
    feed_extract_job(spark, read_source(spark, source_dir, FEED_TABLE), lake, load_date)
    names = [spec.name for spec in schemas.DECLARED_TABLES]
    built = build_star(read_silver_inputs(spark, lake, load_date, inputs + [PAIRS_TABLE]), names)
    for name in names:
        if built[name][1] is not None:
            built[name][1].write.parquet(f"{lake}/quarantine/{name}")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return publish_declared(
        spark,
        database,
        [(spec, built[spec.name][0]) for spec in schemas.DECLARED_TABLES],
        n,
        location=f"{lake}/catalog",
    )


def warehouse_table_write(
    spark: SparkSession, source_dir: str, database: str = "larder_tables", buckets: int | None = None
) -> DataFrame:
    """Write the declared product dimension as a bucketed zlib ORC table and read it back."""
    from larder.plans.common import distinct_source

    accepted = wh.accepted_rows(distinct_source(spark, source_dir, "products"), schemas.DIM_PRODUCTS_KEYED)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    publish_declared(
        spark, database, [(schemas.DIM_PRODUCTS_KEYED, accepted)], n,
        location=run_folder(spark, "catalog"),
    )
    return spark.table(f"{database}.{schemas.DIM_PRODUCTS_KEYED.name}")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_CLIENTS_SQL = "SELECT client_id, fullname AS client_name FROM (SELECT DISTINCT * FROM shoppers) s"

DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, a.aisle, d.department
FROM (SELECT DISTINCT * FROM products) p
LEFT JOIN (SELECT DISTINCT * FROM aisles) a ON p.aisle_id = a.aisle_id
LEFT JOIN (SELECT DISTINCT * FROM departments) d ON p.department_id = d.department_id
"""


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql}) t"


def _star_sql() -> dict[str, str]:
    return {
        "dim_clients": DIM_CLIENTS_SQL,
        "dim_products": DIM_PRODUCTS_SQL,
        "dim_clients_keyed": wh.DIM_CLIENTS_KEYED_SQL,
        "dim_products_keyed": wh.DIM_PRODUCTS_KEYED_SQL,
        "dim_aisles": wh.DIM_AISLES_SQL,
        "dim_departments": wh.DIM_DEPARTMENTS_SQL,
        "dim_dates": wh.DIM_DATES_SQL,
        "dim_stores": wh.DIM_STORES_SQL,
        "dim_store_types": wh.DIM_STORE_TYPES_SQL,
        "dim_location_areas": wh.DIM_LOCATION_AREAS_SQL,
        "orders_fact": wh.ORDERS_FACT_SQL,
        "out_of_stock_fact": wh.OUT_OF_STOCK_FACT_SQL,
    }


LOAD_DIM_CLIENTS_SQL = DIM_CLIENTS_SQL
LOAD_DIM_PRODUCTS_SQL = DIM_PRODUCTS_SQL

LOAD_STAR_SQL = "\nUNION ALL\n".join(_count_sql(n, q) for n, q in _star_sql().items())

PUBLISH_BUCKETED_STAR_SQL = "\nUNION ALL\n".join(
    _count_sql(spec.name, _star_sql()[spec.name]) for spec in schemas.DECLARED_TABLES
)

DAILY_REFRESH_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS rows FROM {t}\n"
        f"UNION ALL SELECT 'silver', '{t}', count(*) FROM (SELECT DISTINCT * FROM {t}) d"
        for t in DATABASE_TABLES
    ]
    + [
        f"SELECT 'bronze', '{FEED_TABLE}', count(*) FROM {FEED_TABLE}",
        f"SELECT 'silver', '{FEED_TABLE}', count(*) FROM ({wh.OUT_OF_STOCK_FACT_SQL}) f",
    ]
    + [
        f"SELECT 'warehouse', '{n}', count(*) FROM ({q}) t" for n, q in _star_sql().items()
    ]
)

WAREHOUSE_TABLE_WRITE_SQL = wh.DIM_PRODUCTS_KEYED_SQL

REFRESH_FROM_DATABASE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{stage}' AS stage, '{t}' AS table_name, count(*) AS rows FROM {rows}"
        for t in DATABASE_TABLES
        for stage, rows in (("source", t), ("bronze", t), ("silver", f"(SELECT DISTINCT * FROM {t}) d"))
    ]
    + [f"SELECT 'warehouse', table_name, rows FROM ({LOAD_STAR_SQL}) w"]
)
