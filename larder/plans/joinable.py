"""A star whose facts join to every dimension without losing or repeating a row.

Sources hold several versions of an id, facts name ids that no source knows, and some keys
are NULL.  An inner join of such tables loses sales or counts them twice.  Here each
dimension has exactly one row per key, and its column ``member`` tells what the row is:

* ``known``: a row of the source; of several versions of an id, the greatest by its columns
  in order, so that a rerun picks the same one and a NULL name only where there is no other;
* ``unknown``: an id that only a fact names, with NULL attributes;
* ``missing``: the one row that stands for NULL keys.  Its key is -1, or the first free
  number below all keys in use.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import common
from larder.plans import warehouse as wh
from larder.plans.feed import PAIRS_TABLE
from larder.session import run_folder
from larder.sources.tables import read_source
from larder.sources.warehouse import FolderWarehouse

#: Dimension -> its key, in the dimension and in the facts.
KEYS = {"clients": "client_id", "products": "product_id", "stores": "store_id", "dates": "time_id"}
FACTS = ("orders_fact", "out_of_stock_fact")
SOURCES = ("order_lines", "shoppers", "products", "aisles", "departments", "stores", "store_types", "location_areas")


def _free_keys(dimensions: Mapping[str, DataFrame], facts: Mapping[str, DataFrame]) -> dict[str, int]:
    """For each dimension, a key that neither it nor any fact uses."""
    free = dict.fromkeys(KEYS, 0)
    for df in (*dimensions.values(), *facts.values()):
        held = {d: k for d, k in KEYS.items() if k in df.columns}
        lowest = df.agg(*[F.min(k).alias(d) for d, k in held.items()]).first()
        free |= {d: min(free[d], lowest[d] or 0) for d in held}
    return {d: low - 1 for d, low in free.items()}


def _one_row_per_key(known: DataFrame, key: str, facts: list[DataFrame], missing: int) -> DataFrame:
    """The dimension with a row for every key of the written facts, and one for ``missing``."""
    rest = [c for c in known.columns if c != key]
    rows = (
        known.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("long").alias(key))
        .agg(F.max(F.struct(*rest)).alias("row"))
        .select(key, "row.*", F.lit("known").alias("member"))
    )
    used = reduce(DataFrame.union, [f.select(F.col(key).cast("long").alias(key)).distinct() for f in facts])
    member = F.when(F.col(key) == missing, "missing").otherwise("unknown").alias("member")
    # The row for missing keys is there even if no fact needs it yet.
    absent = used.union(used.sparkSession.createDataFrame([(missing,)], f"{key} long")).distinct()
    return rows.unionByName(absent.join(rows, key, "left_anti").select(key, member), allowMissingColumns=True)


def load_joinable_star_job(
    silver: Mapping[str, DataFrame], warehouse, raw_lines: DataFrame | None = None
) -> DataFrame:
    """Replace the four dimensions and both facts in ``warehouse``; returns how the facts join.

    ``silver`` has the distinct rows of ``SOURCES`` and of the feed's pairs.  Fact rows keep
    all their values but NULL keys.  The result has one row per fact, dimension and member:
    ``keys``, the distinct keys of the fact, and ``lines``, its rows after the join.

    ``raw_lines`` may give the order lines with their repeats.  The first and last day and the
    lowest keys are then taken from them, and the distinct rows are made only once.
    """
    spark = silver["order_lines"].sparkSession
    lines = silver["order_lines"] if raw_lines is None else raw_lines
    known = {
        "clients": wh.dim_clients(silver["shoppers"]),
        "products": wh.dim_products(silver["products"], silver["aisles"], silver["departments"]),
        "stores": wh.dim_stores(silver["stores"], silver["store_types"], silver["location_areas"]),
        "dates": wh.dim_dates(wh.fact_days(lines, silver[PAIRS_TABLE])),
    }
    facts = dict(zip(FACTS, (wh.orders_fact(silver["order_lines"]), wh.out_of_stock_fact(silver[PAIRS_TABLE]))))
    missing = _free_keys(known, facts | {"orders_fact": wh.orders_fact(lines)})
    for name, fact in facts.items():
        held = {k: missing[d] for d, k in KEYS.items() if k in fact.columns}
        warehouse.overwrite(name, fact.fillna(held))
    written = {name: warehouse.read(spark, name) for name in FACTS}
    for dimension, key in KEYS.items():
        users = [f for f in written.values() if key in f.columns]
        warehouse.overwrite(dimension, _one_row_per_key(known[dimension], key, users, missing[dimension]))
    return joined_lines(spark, warehouse)


def joined_lines(spark: SparkSession, warehouse) -> DataFrame:
    """fact, dimension, member, keys and lines of the written tables, joined on their keys.

    Facts are counted per key before the join, so a key with many rows costs no more than others.
    """
    parts = []
    for name in FACTS:
        fact = warehouse.read(spark, name)
        for dimension, key in KEYS.items():
            if key in fact.columns:
                per_key = fact.groupBy(key).agg(F.count("*").alias("n"))
                joined = per_key.join(warehouse.read(spark, dimension).select(key, "member"), key)
                parts.append(
                    joined.groupBy("member")
                    .agg(F.countDistinct(key).alias("keys"), F.sum("n").alias("lines"))
                    .select(F.lit(name).alias("fact"), F.lit(dimension).alias("dimension"), "member", "keys", "lines")
                )
    return reduce(DataFrame.union, parts)


def load_joinable_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the joinable star from a source folder and report how its facts join."""
    silver = {t: common.distinct_source(spark, source_dir, t) for t in SOURCES}
    silver[PAIRS_TABLE] = common.feed_pairs(spark, source_dir)
    raw = read_source(spark, source_dir, "order_lines")
    return load_joinable_star_job(silver, FolderWarehouse(run_folder(spark, "joinable-star")), raw)


def _joined_sql(fact: str, dimension: str, ids: str) -> str:
    key = KEYS[dimension]
    return f"""
SELECT '{fact}' AS fact, '{dimension}' AS dimension,
       CASE WHEN {key} IS NULL THEN 'missing' WHEN {key} IN ({ids}) THEN 'known' ELSE 'unknown' END AS member,
       count(DISTINCT coalesce({key}, -1)) AS keys, count(*) AS lines
FROM {fact} GROUP BY ALL"""


_CLIENT_IDS, _PRODUCT_IDS, _STORE_IDS = (
    f"SELECT {k} FROM {t} WHERE {k} IS NOT NULL"
    for k, t in (("client_id", "shoppers"), ("product_id", "products"), ("store_id", "stores"))
)
_DAY_IDS = f"SELECT time_id FROM ({wh.DIM_DATES_SQL}) d"

LOAD_JOINABLE_STAR_SQL = (
    f"WITH orders_fact AS ({wh.ORDERS_FACT_SQL}), out_of_stock_fact AS ({wh.OUT_OF_STOCK_FACT_SQL})"
    + " UNION ALL ".join(
        [
            _joined_sql("orders_fact", "clients", _CLIENT_IDS),
            _joined_sql("orders_fact", "products", _PRODUCT_IDS),
            _joined_sql("orders_fact", "stores", _STORE_IDS),
            _joined_sql("orders_fact", "dates", _DAY_IDS),
            _joined_sql("out_of_stock_fact", "products", _PRODUCT_IDS),
            _joined_sql("out_of_stock_fact", "dates", _DAY_IDS),
        ]
    )
)
