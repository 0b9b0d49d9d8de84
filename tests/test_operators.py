"""Hand-written edge cases for the operators, sinks and builders, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.operators.checks import Rule, apply_rules, conform_schema, key_conflicts, reconcile
from larder.operators.relational import dedup_rows, left_lookup, left_lookup_chain
from larder.plans import common, history, layers, warehouse
from larder.sources import csv_snapshot, snapshots
from larder.sources.jdbc import check_identifier, jdbc_overwrite, jdbc_table_extract
from larder.streaming.incremental import append_new, read_appended

D = dt.date


def rows(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x or 0) for x in t))


# ---------------------------------------------------------------- CSV dialect

TRICKY = [
    (1, 'a "b", c'),
    (2, "x\ny"),
    (3, None),
    (4, ""),
    (5, "back\\slash"),
    (6, " pad "),
    (7, "Иван"),
]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(TRICKY, "id long, name string")
    csv_snapshot.write_csv(df, f"{scratch}/t")
    back = csv_snapshot.read_csv_typed(
        spark, f"{scratch}/t", T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    )
    assert rows(back) == rows(df)


def test_csv_header_order_never_swaps_values(spark, scratch):
    df = spark.createDataFrame(TRICKY, "id long, name string").select("name", "id")
    csv_snapshot.write_csv(df, f"{scratch}/t")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    back = csv_snapshot.read_csv_typed(spark, f"{scratch}/t", schema)
    assert back.columns == ["id", "name"]
    assert rows(back) == sorted(TRICKY, key=lambda t: t[0])


def test_inference_merges_padded_ids_but_text_schema_does_not(spark, scratch):
    lake = f"{scratch}/lake"
    df = spark.createDataFrame([("007", "x"), ("7", "x")], "client_id string, fullname string")
    layers.export_table_to_bronze(df, lake, "clients", "2024-01-01")
    layers.bronze_to_silver_job(spark, lake, "clients", "2024-01-01", schema=None)
    assert layers.read_silver(spark, lake, "clients", "2024-01-01").count() == 1
    text = T.StructType([T.StructField("client_id", T.StringType()), T.StructField("fullname", T.StringType())])
    layers.bronze_to_silver_job(spark, lake, "clients", "2024-01-01", schema=text)
    assert layers.read_silver(spark, lake, "clients", "2024-01-01").count() == 2


# ---------------------------------------------------------------- dedup, then left lookups

@pytest.fixture()
def catalogue(spark):
    products = spark.createDataFrame(
        [(1, "tea", 10, 100), (1, "tea", 10, 100), (2, "salt", 99, 100), (3, "soap", None, 999), (4, "rice", 20, 100)],
        "product_id long, product_name string, aisle_id long, department_id long",
    )
    aisles = spark.createDataFrame(
        [(10, "drinks"), (20, "grains"), (20, "cereals"), (None, "unknown")], "aisle_id long, aisle string"
    )
    departments = spark.createDataFrame([(100, "grocery")], "department_id long, department string")
    return products, aisles, departments


def test_dim_products_after_dedup(catalogue):
    products, aisles, departments = catalogue
    dim = warehouse.dim_products(dedup_rows(products), aisles, departments)
    assert rows(dim) == [
        (1, "tea", "drinks", "grocery"),
        (2, "salt", None, "grocery"),
        (3, "soap", None, None),
        (4, "rice", "cereals", "grocery"),
        (4, "rice", "grains", "grocery"),
    ]


def test_key_conflicts_report_repeated_lookup_key(catalogue):
    _, aisles, _ = catalogue
    assert rows(key_conflicts(aisles, ["aisle_id"])) == [(20, 2)]


def test_left_lookup_puts_key_first_and_keeps_unmatched(catalogue):
    products, aisles, departments = catalogue
    out = left_lookup_chain(products, [(aisles, "aisle_id"), (departments, "department_id")])
    assert out.columns == ["department_id", "aisle_id", "product_id", "product_name", "aisle", "department"]
    assert out.count() == 6
    assert left_lookup(products, aisles, "aisle_id").filter(F.col("product_id") == 3).count() == 1


def test_dedup_is_idempotent_and_null_safe(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (1, "A")], "k long, v string")
    once = dedup_rows(df)
    assert rows(once) == rows(dedup_rows(once)) == [(1, "A"), (1, "a"), (1, None)]


# ---------------------------------------------------------------- rules and conformance

def test_rules_keep_every_reason_and_null_fails(spark):
    df = spark.createDataFrame([(1, 5), (None, 0), (2, None), (None, 3)], "client_id long, quantity int")
    rules = [Rule("client_id_required", F.col("client_id").isNotNull()), Rule("quantity_positive", F.col("quantity") > 0)]
    ok, bad = apply_rules(df, rules)
    assert rows(ok) == [(1, 5)]
    assert rows(bad) == [
        (2, None, "quantity_positive"),
        (None, 0, "client_id_required,quantity_positive"),
        (None, 3, "client_id_required"),
    ]
    assert ok.count() + bad.count() == df.count()


def test_conform_schema_lengths_ranges_and_nulls(spark):
    thirty, thirty_one = "n" * 30, "n" * 31
    df = spark.createDataFrame(
        [("1", thirty, "5"), ("2", thirty_one, "5"), ("3000000000", "a", "5"), ("4", None, None), ("7.0", "b", "1")],
        "client_id string, fullname string, location_area_id string",
    )
    ok, bad = conform_schema(df, schemas.DIM_CLIENTS_KEYED)
    assert rows(ok) == [(1, thirty, 5), (4, None, None)]
    assert dict((r.client_id, r.reasons) for r in bad.collect()) == {
        "2": "fullname", "3000000000": "client_id", "7.0": "client_id"
    }


def test_reconcile_reports_signed_deltas(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    dst = spark.createDataFrame([(1, "a"), (3, "c")], "k long, v string")
    assert rows(reconcile(src, dst)) == [(1, "a", -1), (2, None, -1), (3, "c", 1)]


# ---------------------------------------------------------------- calendar and facts

def test_calendar_conventions(spark):
    days = spark.createDataFrame([(D(2020, 2, 28),), (D(2021, 1, 4),), (D(2024, 12, 30),)], "day date")
    cal = {r.action_date: r for r in warehouse.dim_dates(days).collect()}
    assert len(cal) == (D(2024, 12, 30) - D(2020, 2, 28)).days + 1
    expect = {
        D(2020, 2, 29): (20200229, 9, 2, 2020, 6),
        D(2020, 12, 31): (20201231, 53, 12, 2020, 4),
        D(2021, 1, 1): (20210101, 53, 1, 2021, 5),
        D(2021, 1, 3): (20210103, 53, 1, 2021, 7),
        D(2021, 1, 4): (20210104, 1, 1, 2021, 1),
        D(2024, 12, 30): (20241230, 1, 12, 2024, 1),
    }
    for day, (tid, week, month, year, wd) in expect.items():
        r = cal[day]
        assert (r.time_id, r.action_week, r.action_month, r.action_year, r.action_weekday) == (tid, week, month, year, wd)


def test_no_fact_days_give_empty_calendar_and_null_day_gives_null_key(spark):
    empty = spark.createDataFrame([], "day date")
    assert warehouse.dim_dates(empty).count() == 0
    lines = spark.createDataFrame(
        [(1, 2, 3, 4, 5, None)], "order_id long, product_id long, client_id long, store_id long, quantity int, order_date date"
    )
    assert warehouse.orders_fact(lines).first().time_id is None


def test_dim_clients_keeps_versions_differing_only_in_area(spark):
    # Client names made up for the test.
    df = spark.createDataFrame([(1, "Ann Lee", 3), (1, "Ann Lee", 4)], "client_id long, fullname string, location_area_id long")
    assert rows(warehouse.dim_clients(dedup_rows(df))) == [(1, "Ann Lee"), (1, "Ann Lee")]


# ---------------------------------------------------------------- feed parsing

def test_feed_bodies(spark):
    calls = spark.createDataFrame(
        [
            (1, D(2021, 1, 1), 1, dt.datetime(2021, 1, 2), 200, "[]"),
            (2, D(2021, 1, 1), 1, dt.datetime(2021, 1, 2), 502, '{"error": "x", "code": "E1"}'),
            (3, D(2021, 1, 1), 1, dt.datetime(2021, 1, 2), 200, '[{"product_id": 1, "date": "2021-01-01"}, {"prod'),
            (4, D(2021, 1, 2), 1, dt.datetime(2021, 1, 3), 200,
             '[ {"product_id":5 , "date" : "2021-01-02"}, {"product_id": 5, "date": "2021-01-02"}, {"date": "2021-01-02"} ]'),
            (5, D(2021, 1, 2), 1, dt.datetime(2021, 1, 3), 200, '{"error": "x", "code": "E2"}'),
        ],
        schemas.SOURCE_SCHEMAS["oos_payloads"],
    )
    checked = {r.fetch_id: r.reason for r in common.checked_calls(calls).collect()}
    assert checked == {1: None, 2: "http_status", 3: "malformed_body", 4: None, 5: "malformed_body"}
    assert rows(common.feed_pairs_of(calls)) == [(5, D(2021, 1, 2))]


# ---------------------------------------------------------------- snapshots

def test_snapshot_rewrite_with_no_rows_empties_only_that_day(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    snapshots.snapshot_write(df, scratch, "t", "2024-01-01")
    snapshots.snapshot_write(df, scratch, "t", "2024-01-02")
    snapshots.snapshot_write(df.limit(0), scratch, "t", "2024-01-02")
    assert snapshots.snapshot_read(spark, scratch, "t", "2024-01-02").count() == 0
    assert rows(snapshots.snapshot_read(spark, scratch, "t", "2024-01-01")) == [(1, "a")]


def test_snapshot_read_of_missing_day_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        snapshots.snapshot_read(spark, scratch, "t", "2030-01-01")


# ---------------------------------------------------------------- JDBC

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_table_names_are_checked():
    assert check_identifier("dim_clients") == "dim_clients"
    for bad in ["t; DROP TABLE x", "a b", "", "x--", "1abc"]:
        with pytest.raises(ValueError):
            check_identifier(bad)


def test_jdbc_overwrite_replaces_columns_or_keeps_ddl(spark):
    url = "jdbc:derby:memory:larder_overwrite_test;create=true"
    three = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long")
    two = spark.createDataFrame([(7, 8), (7, 8)], "a long, b long")
    three.write.jdbc(url, "t3", mode="overwrite", properties=DERBY)
    jdbc_overwrite(two, url, "t3", DERBY)
    back = jdbc_table_extract(spark, url, "t3", DERBY)
    assert back.columns == ["a", "b"] and rows(back) == [(7, 8), (7, 8)]
    three.write.jdbc(url, "t4", mode="overwrite", properties=DERBY)
    jdbc_overwrite(two, url, "t4", DERBY, keep_ddl=True)
    kept = jdbc_table_extract(spark, url, "t4", DERBY)
    assert kept.columns == ["a", "b", "c"] and rows(kept) == [(7, 8, None), (7, 8, None)]
    with pytest.raises(ValueError):
        jdbc_table_extract(spark, url, "t4; DROP TABLE t3", DERBY)


# ---------------------------------------------------------------- incremental maintenance

def test_history_merge_is_idempotent(spark, scratch):
    day1 = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "client_id long, fullname string, location_area_id long")
    day2 = spark.createDataFrame([(1, "A", 1), (3, "c", 2)], "client_id long, fullname string, location_area_id long")
    path = f"{scratch}/h"
    history.merge_history(spark, path, day1, "2024-01-01")
    first = rows(history.merge_history(spark, path, day2, "2024-01-02"))
    again = rows(history.merge_history(spark, path, day2, "2024-01-02"))
    assert first == again == [
        (1, "A", 1, D(2024, 1, 2), None, True),
        (1, "a", 1, D(2024, 1, 1), D(2024, 1, 2), False),
        (2, "b", 1, D(2024, 1, 1), D(2024, 1, 2), False),
        (3, "c", 2, D(2024, 1, 2), None, True),
    ]


def test_stream_batch_replay_neither_loses_nor_repeats(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("day", T.DateType())])
    b0 = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 1)), (2, None)], schema)
    b1 = spark.createDataFrame([(1, D(2024, 1, 1)), (3, D(2024, 1, 2)), (2, None)], schema)
    path = f"{scratch}/s"
    append_new(b0, 0, path, schema, "day").unpersist()
    append_new(b1, 1, path, schema, "day").unpersist()
    append_new(b1, 1, path, schema, "day").unpersist()
    assert rows(read_appended(spark, path, schema)) == [(1, D(2024, 1, 1)), (2, None), (3, D(2024, 1, 2))]


# ---------------------------------------------------------------- plans

def test_report_plans_stay_in_the_jvm(spark, sf_small):
    from larder.plans import sales

    plan = sales.quantity_by_department_year(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_plans_one_exchange(spark, sf_small):
    from larder.plans import quality

    df = quality.dedup_rows_query(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PartialMerge" in plan or "partial_" in plan or "HashAggregate" in plan


def test_every_table_round_trips_through_bronze(spark, odd_dir, scratch):
    from larder.schemas import DATABASE_TABLES, SOURCE_SCHEMAS
    from larder.sources.tables import read_source

    lake = f"{scratch}/lake"
    for table in DATABASE_TABLES:
        source = read_source(spark, odd_dir, table)
        written = layers.export_table_to_bronze(source, lake, table, "2024-01-01")
        back = layers.read_bronze(spark, lake, table, "2024-01-01", SOURCE_SCHEMAS[table])
        assert written == source.count()
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0, table


def test_malformed_bronze_lines_are_quarantined(spark, scratch):
    lake = f"{scratch}/lake"
    day = snapshots.day_path(f"{lake}/bronze", "stores", "2024-01-01")
    import os

    os.makedirs(day)
    # A short line, a long line and text in an integer column, between good lines.
    with open(f"{day}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("store_id,location_area_id,store_type_id\n1,10,2\n2,11\n3,12,2,9\n4,x,1\n5,,3\n")
    open(f"{day}/_SUCCESS", "w").close()
    written = layers.bronze_to_silver_job(spark, lake, "stores", "2024-01-01")
    assert written == 2
    assert rows(layers.read_silver(spark, lake, "stores", "2024-01-01")) == [(1, 10, 2), (5, None, 3)]
    bad = snapshots.snapshot_read(spark, f"{lake}/quarantine", "stores", "2024-01-01")
    reasons = {r.store_id: (r._malformed, r.reasons) for r in bad.collect()}
    assert reasons == {
        2: ("field_count", "well_formed"),
        3: ("field_count", "well_formed"),
        4: ("bad_location_area_id", "well_formed"),
    }
    assert {r.store_id: r._raw for r in bad.collect()} == {2: "2,11", 3: "3,12,2,9", 4: "4,x,1"}
