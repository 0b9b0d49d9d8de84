"""Join paths used beyond the broadcast bound, and results under a heavily skewed key."""

from __future__ import annotations

import os

import duckdb
import pytest

from larder.plans import feed, quality, sales
from larder.plans import warehouse as wh
from tests.oracle import SOURCE_TABLES, assert_same_rows

JOIN_HEAVY = [
    (sales.quantity_by_department_year, sales.QUANTITY_BY_DEPARTMENT_YEAR_SQL),
    (sales.weekly_sales_by_area_store_type, sales.WEEKLY_SALES_BY_AREA_STORE_TYPE_SQL),
    (sales.top_products_by_department, sales.TOP_PRODUCTS_BY_DEPARTMENT_SQL),
    (sales.cross_area_shopping, sales.CROSS_AREA_SHOPPING_SQL),
    (sales.product_pair_cooccurrence, sales.PRODUCT_PAIR_COOCCURRENCE_SQL),
    (feed.sales_during_out_of_stock, feed.SALES_DURING_OUT_OF_STOCK_SQL),
    (feed.out_of_stock_rate_by_department, feed.OUT_OF_STOCK_RATE_BY_DEPARTMENT_SQL),
    (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    (quality.orphan_keys, quality.ORPHAN_KEYS_SQL),
    (wh.dim_stores_query, wh.DIM_STORES_SQL),
]


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query,sql", JOIN_HEAVY, ids=[q.__name__ for q, _ in JOIN_HEAVY])
def test_shuffle_joins_give_the_same_rows(no_broadcast, sf_mid, query, sql):
    df = query(no_broadcast, sf_mid)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "AdaptiveSparkPlan" in plan
    assert_same_rows(df, sql, sf_mid)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """The sf0.01 tables with one product and one order made to hold a third of the lines."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path_factory.mktemp("skewed"))
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        if table != "order_lines":
            con.execute(
                f"COPY (SELECT * FROM '{src}/{table}.parquet') TO '{out}/{table}.parquet' (FORMAT parquet)"
            )
    con.execute(
        f"""COPY (
              SELECT CASE WHEN rn % 3 = 0 THEN 1 ELSE order_id END AS order_id,
                     CASE WHEN rn % 3 = 1 THEN 1 ELSE product_id END AS product_id,
                     client_id, store_id, quantity, order_date
              FROM (SELECT *, row_number() OVER () AS rn FROM '{src}/order_lines.parquet')
            ) TO '{out}/order_lines.parquet' (FORMAT parquet)"""
    )
    return out


SKEW_CHECKED = [
    (sales.daily_sales_by_store, sales.DAILY_SALES_BY_STORE_SQL),
    (sales.client_purchase_summary, sales.CLIENT_PURCHASE_SUMMARY_SQL),
    (sales.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    (sales.repeat_purchase_rate, sales.REPEAT_PURCHASE_RATE_SQL),
    (sales.running_quantity_by_product, sales.RUNNING_QUANTITY_BY_PRODUCT_SQL),
    (sales.quantity_by_department_year, sales.QUANTITY_BY_DEPARTMENT_YEAR_SQL),
    (sales.product_pair_cooccurrence, sales.PRODUCT_PAIR_COOCCURRENCE_SQL),
    (feed.sales_during_out_of_stock, feed.SALES_DURING_OUT_OF_STOCK_SQL),
    (quality.dedup_rows_query, quality.DEDUP_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", SKEW_CHECKED, ids=[q.__name__ for q, _ in SKEW_CHECKED])
def test_hot_keys_give_exact_results(no_broadcast, skewed_dir, query, sql):
    assert_same_rows(query(no_broadcast, skewed_dir), sql, skewed_dir)


@pytest.fixture(scope="module")
def silver_day(spark, tmp_path_factory):
    """One day of the silver layer ingested from sf0.01."""
    from larder.plans.star import ingest_day
    from larder.sources.tables import SilverDay

    lake = str(tmp_path_factory.mktemp("lake"))
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ingest_day(spark, src, lake, "2024-01-01")
    return SilverDay(lake, "2024-01-01")


OVER_SILVER = [
    (sales.daily_sales_by_store, sales.DAILY_SALES_BY_STORE_SQL),
    (sales.quantity_by_department_year, sales.QUANTITY_BY_DEPARTMENT_YEAR_SQL),
    (sales.client_cohort_retention, sales.CLIENT_COHORT_RETENTION_SQL),
    (sales.store_type_sales_share, sales.STORE_TYPE_SALES_SHARE_SQL),
    (feed.lost_sales_estimate, feed.LOST_SALES_ESTIMATE_SQL),
    (feed.out_of_stock_days_by_product, feed.OUT_OF_STOCK_DAYS_BY_PRODUCT_SQL),
    (wh.orders_fact_query, wh.ORDERS_FACT_SQL),
    (wh.dim_dates_query, wh.DIM_DATES_SQL),
    (wh.dim_stores_query, wh.DIM_STORES_SQL),
    (quality.product_catalog_conflicts, quality.PRODUCT_CATALOG_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", OVER_SILVER, ids=[q.__name__ for q, _ in OVER_SILVER])
def test_reports_over_silver_match_raw(spark, silver_day, sf_mid, query, sql):
    df = query(spark, silver_day)
    if query is not wh.dim_dates_query:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "order_lines.parquet" not in plan
    assert_same_rows(df, sql, sf_mid)


def test_pair_counts_include_the_largest_baskets(spark, scratch):
    """Products 1 and 2 share 9 small baskets and one basket holding every product."""
    import datetime as dt

    rows = []
    for order in range(1, 10):
        rows += [(order, 1), (order, 2)]
    for order in range(10, 40):
        rows += [(order, 3), (order, 4), (order, 1 + order % 2)]
    rows += [(99, p) for p in range(1, 200)]
    lines = spark.createDataFrame(
        [(o, p, 1, 1, 1, dt.date(2022, 1, 1)) for o, p in rows],
        "order_id long, product_id long, client_id long, store_id long, quantity int, order_date date",
    )
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    got = {(r.product_a, r.product_b): r.orders for r in sales.product_pair_cooccurrence(spark, scratch).collect()}
    assert got[(1, 2)] == 10
    assert got[(3, 4)] == 31
    assert got[(1, 3)] == 16 and got[(2, 4)] == 16
    assert all(v >= 10 for v in got.values())


@pytest.fixture()
def far_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


TIME_SENSITIVE = [
    (feed.feed_fetch_health, feed.FEED_FETCH_HEALTH_SQL),
    (feed.feed_extract, feed.FEED_EXTRACT_SQL),
    (wh.dim_dates_query, wh.DIM_DATES_SQL),
    (wh.out_of_stock_fact_query, wh.OUT_OF_STOCK_FACT_SQL),
]


@pytest.mark.parametrize("query,sql", TIME_SENSITIVE, ids=[q.__name__ for q, _ in TIME_SENSITIVE])
def test_results_do_not_depend_on_the_session_time_zone(far_time_zone, sf_mid, query, sql):
    assert_same_rows(query(far_time_zone, sf_mid), sql, sf_mid)


def test_bucketed_fact_and_product_dimension_join_without_a_shuffle(no_broadcast, sf_small):
    from larder.plans import star

    star.publish_bucketed_star(no_broadcast, sf_small, database="larder_bucket_check", buckets=4)
    fact = no_broadcast.table("larder_bucket_check.orders_fact")
    dim = no_broadcast.table("larder_bucket_check.dim_products_keyed")
    joined = fact.join(dim, "product_id")
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
