"""Plans whose largest task and total traffic must stay in proportion to the tables."""

from __future__ import annotations

import glob
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.plans import approx, clients, common, feed, layout, names, sales
from larder.sources import csv_snapshot, rewrite, snapshots
from larder.sources.tables import read_source
from larder.sources.warehouse import FolderWarehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_entries_are_never_broadcast(spark):
    products = spark.createDataFrame([(1, "bread"), (2, "braed"), (3, "milk 1 l"), (4, "milk 2 l")], "product_id long, product_name string")
    found = names.near_names(products)
    assert "SortMergeJoin [key" in plan(found)
    assert [tuple(r) for r in found.collect()] == [("braed", "bread", 2, 1, 1)]


def test_each_sketch_of_buyers_is_held_by_one_task(spark, sf_small):
    by_group = plan(approx.approx_distinct_clients_by_store_month(spark, sf_small)).split("hashpartitioning(store_id")
    assert "approx_count_distinct" in by_group[0] and "approx_count_distinct" not in "".join(by_group[1:])


def test_segments_read_stored_measures(spark, sf_small):
    assert "FileScan" not in plan(clients.client_segments_kmeans(spark, sf_small))


def dealt(spark, monkeypatch, folder: str, query, key: str) -> bool:
    """Whether the query deals order lines out by ``key`` to more tasks when there are more lines."""
    monkeypatch.setattr(common, "LINES_PER_TASK", 100)
    tasks = -(-read_source(spark, folder, "order_lines").count() // 100)
    return bool(re.search(rf"hashpartitioning\({key}#[^()]*, {tasks}\), REPARTITION_BY_NUM", plan(query(spark, folder))))


def test_lost_sales_group_a_bounded_number_of_lines(spark, sf_small, monkeypatch):
    assert dealt(spark, monkeypatch, sf_small, feed.lost_sales_estimate, "product_id")


def test_basket_sizes_group_a_bounded_number_of_lines(spark, sf_small, monkeypatch):
    assert dealt(spark, monkeypatch, sf_small, sales.basket_size_distribution, "order_id")


def test_daily_sales_tell_orders_apart_after_reducing_lines(spark, sf_small, monkeypatch):
    assert dealt(spark, monkeypatch, sf_small, sales.daily_sales_by_store, "store_id")


def test_rewrites_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(rewrite, "ROWS_PER_TASK", 10)
    assert rewrite.spread(spark.range(300), "id", count=300).rdd.getNumPartitions() == 30


def test_pairs_are_listed_for_a_bounded_number_of_lines(spark, sf_small, monkeypatch):
    monkeypatch.setattr(common, "LINES_PER_TASK", 100)
    found = plan(sales.product_pair_cooccurrence(spark, sf_small, min_orders=2))
    by_order = [int(n) for n in re.findall(r"hashpartitioning\(order_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", found)]
    assert by_order and min(by_order) > 8


def test_clustering_computes_its_rows_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    rows = spark.range(0, 1000, 1, 2).select(
        F.udf(count, "long")("id").alias("product_id"), (F.col("id") % 7).alias("store_id"), (F.col("id") % 30).alias("time_id")
    )
    layout.write_clustered(rows, f"{scratch}/fact", files=8)
    stored = spark.read.parquet(f"{scratch}/fact")
    assert seen.value == 1000
    assert sorted(map(tuple, stored.collect())) == [(i, i % 7, i % 30) for i in range(1000)]
    assert [r[0] for r in stored.groupBy(F.input_file_name()).count().select("count").collect()] == [125] * 8


def test_raw_snapshots_are_compressed(spark, scratch):
    rows = spark.range(0, 20_000, 1, 1).withColumn("name", F.lit(' a "quoted", name '))
    csv_snapshot.write_csv(rows, f"{scratch}/raw")
    assert sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/raw/part-*")) < 200_000
    assert csv_snapshot.read_csv_typed(spark, f"{scratch}/raw", rows.schema).exceptAll(rows).isEmpty()


def codecs(folder: str) -> set[str]:
    files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files}


def test_silver_is_stored_densely(spark, scratch):
    assert codecs(snapshots.snapshot_write(spark.range(100), scratch, "t", "2024-01-01")) == {"ZSTD"}


def test_warehouse_folders_are_stored_densely(spark, scratch):
    FolderWarehouse(scratch).overwrite("t", spark.range(100))
    assert codecs(f"{scratch}/t") == {"ZSTD"}


def test_rewritten_tables_are_stored_densely(spark, scratch):
    table = rewrite.Dataset(f"{scratch}/t")
    spark.range(100).write.parquet(table.path)
    rewrite.replace(table.read(spark).filter("id > 9"), table)
    assert codecs(table.path) == {"ZSTD"} and table.read(spark).count() == 90
