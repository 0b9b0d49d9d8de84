"""Facts that join to exactly one row of each dimension, and one client record per person."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from larder.plans import clients, joinable
from larder.plans.feed import PAIRS_TABLE
from larder.sources.warehouse import FolderWarehouse

LINES = "order_id long, product_id long, client_id long, store_id long, quantity long, order_date date"
SHOPPERS = "client_id long, fullname string, location_area_id long"
DAY = dt.date(2022, 3, 1)


def silver(spark, lines, pairs, shoppers):
    tables = {
        "order_lines": (lines, LINES),
        PAIRS_TABLE: (pairs, "product_id long, stock_date date"),
        "shoppers": (shoppers, SHOPPERS),
        "products": ([(1, "tea", 1, 1), (-1, "returned", None, 1)], "product_id long, product_name string, aisle_id long, department_id long"),
        "aisles": ([(1, "hot"), (1, "drinks")], "aisle_id long, aisle string"),
        "departments": ([(1, "food")], "department_id long, department string"),
        "stores": ([(5, 1, 1)], "store_id long, store_type_id long, location_area_id long"),
        "store_types": ([(1, "shop")], "store_type_id long, store_type string"),
        "location_areas": ([(1, "north")], "location_area_id long, area string"),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}


def test_every_fact_row_joins_once(spark, scratch):
    lines = [(1, 1, 7, 5, 1, DAY), (1, None, None, None, None, None), (2, -1, 8, 6, 2, DAY), (3, 44, 7, 5, 0, DAY)]
    source = silver(spark, lines, [(1, DAY), (9, DAY)], [(7, None, 1), (7, "Ada", 1), (None, "nobody", 1)])
    warehouse = FolderWarehouse(scratch)
    report = {tuple(r) for r in joinable.load_joinable_star_job(source, warehouse).collect()}
    assert ("orders_fact", "clients", "known", 1, 2) in report
    assert {r[2:] for r in report if r[:2] == ("orders_fact", "products")} == {("known", 2, 2), ("unknown", 1, 1), ("missing", 1, 1)}
    assert {r[2:] for r in report if r[:2] == ("out_of_stock_fact", "products")} == {("known", 1, 1), ("unknown", 1, 1)}
    for fact, dimension in {r[:2] for r in report}:
        assert sum(r[4] for r in report if r[:2] == (fact, dimension)) == warehouse.read(spark, fact).count()

    def content():
        return {t: Counter(warehouse.read(spark, t).collect()) for t in (*joinable.FACTS, *joinable.KEYS)}

    first = content()
    # -1 is a real product here, so missing products have the next free key.
    assert {(r.product_id, r.member) for r in first["products"]} == {
        (1, "known"), (-1, "known"), (44, "unknown"), (9, "unknown"), (-2, "missing")
    }
    assert {(r.client_id, r.client_name) for r in first["clients"]} == {(7, "Ada"), (8, None), (-1, None)}
    joinable.load_joinable_star_job(source, warehouse)
    assert content() == first


def test_distinct_lines_are_made_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    rows = [(i, 1, 7, 5, 1, DAY) for i in range(10)]
    source = silver(spark, rows, [(1, DAY)], [(7, "Ada", 1)])
    raw = source["order_lines"]
    source["order_lines"] = raw.withColumn("order_date", F.udf(count, "date")("order_date"))
    report = joinable.load_joinable_star_job(source, FolderWarehouse(scratch), raw.union(raw)).collect()
    assert ("orders_fact", "dates", "known", 1, 10) in set(map(tuple, report))
    assert seen.value == 10


def test_joinable_star_of_empty_tables(spark, scratch):
    source = {t: df.limit(0) for t, df in silver(spark, [(1, 1, 7, 5, 1, DAY)], [(1, DAY)], [(7, "Ada", 1)]).items()}
    warehouse = FolderWarehouse(scratch)
    assert joinable.load_joinable_star_job(source, warehouse).count() == 0
    assert [r.member for r in warehouse.read(spark, "dates").collect()] == ["missing"]


def test_people_are_merged_with_their_orders(spark, scratch):
    shoppers = [
        (3, " Ada  Byron", 1), (1, None, 1), (1, "ada byron", 1), (2, "Ada Byron", 2), (4, "Bo", None),
        (5, "bo", 4), (5, "Cy", 4), (6, "CY ", 4), (6, "CY ", 4), (None, "Bo", 4), (8, " ", 4), (9, "", 4),
    ]
    lines = [(1, 1, 3, 1, 1, DAY), (1, 2, 1, 1, 1, DAY), (2, 1, 1, 1, 1, DAY), (3, 1, 6, 1, 1, None), (4, 1, 77, 1, 1, DAY), (5, 1, None, 1, 1, DAY)]
    lines += [(1, 1, 1, 1, 1, DAY)]  # equals the first line once both ids are one person
    warehouse = FolderWarehouse(scratch)
    people = clients.merge_duplicate_clients(spark.createDataFrame(shoppers, SHOPPERS), spark.createDataFrame(lines, LINES), warehouse)
    assert sorted(tuple(r) for r in people.collect()) == [
        (1, "ada byron", 1, 2, 2, 4),
        (2, "Ada Byron", 2, 1, 0, 0),
        (4, "Bo", None, 1, 0, 0),
        (5, "bo", 4, 2, 1, 1),
        (8, " ", 4, 1, 0, 0),
        (9, "", 4, 1, 0, 0),
    ]
    fact = warehouse.read(spark, "orders_fact")
    assert Counter(r.client_id for r in fact.collect()) == {1: 4, 5: 1, 77: 1, None: 1}
    assert {(r.old_client_id, r.client_id) for r in warehouse.read(spark, "client_ids").collect()} == {
        (1, 1), (3, 1), (2, 2), (4, 4), (5, 5), (6, 5), (8, 8), (9, 9)
    }
