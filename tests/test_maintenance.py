"""Upkeep jobs change only what they should, and can be stopped while they replace files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pytest

from larder.plans import layers, maintenance, star
from larder.sources import rewrite
from larder.sources.rewrite import Dataset
from larder.sources.warehouse import FolderWarehouse

SCHEMA = "order_id long, product_id long, client_id long, store_id long, quantity int, order_date date"


def lines(n: int = 300) -> list[tuple]:
    """Order lines of three days and of none, some of them stored twice."""
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3), None]
    rows = [(i, i % 7, i % 11 or None, i % 3, i % 5 or None, days[i % 4]) for i in range(n)]
    return rows + rows[::10]


def stored(spark, rows: list[tuple], scratch: str, files: int) -> Dataset:
    table = Dataset(f"{scratch}/silver/order_lines", "order_date")
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.partitionBy("order_date").parquet(table.path)
    return table


def content(spark, table: Dataset) -> Counter:
    return Counter(tuple(r) for r in table.read(spark).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect())


def stop_while_replacing(monkeypatch, table: Dataset, lost: str | None = None):
    """Let the next rewrite end after its copy is complete and one stored partition is gone."""
    real = rewrite._switch

    def stop(spark, dataset):
        monkeypatch.setattr(rewrite, "_switch", real)
        if lost:
            shutil.rmtree(f"{table.path}/{lost}")  # made by this test
        raise InterruptedError

    monkeypatch.setattr(rewrite, "_switch", stop)


def test_compaction_keeps_rows_and_merges_files(spark, scratch):
    table = stored(spark, lines(), scratch, 6)
    days = maintenance.compact_orders(spark, table.path).collect()
    assert content(spark, table) == Counter(lines())
    assert {(r.files_before, r.files_after) for r in days} == {(6, 1)}
    assert sum(r.lines for r in days) == len(lines()) and len(days) == 4
    before = sorted(glob.glob(f"{table.path}/**/*.parquet", recursive=True))
    again = maintenance.compact_orders(spark, table.path).collect()
    assert {(r.files_before, r.files_after) for r in again} == {(1, 1)}
    assert before == sorted(glob.glob(f"{table.path}/**/*.parquet", recursive=True))


def test_large_days_keep_several_files(spark, scratch):
    table = stored(spark, lines(4000), scratch, 8)
    size = sum(os.path.getsize(f) for f in glob.glob(f"{table.path}/order_date=2022-01-01/*.parquet"))
    days = maintenance.compact_orders(spark, table.path, target_bytes=size // 3).collect()
    assert all(1 < r.files_after <= 4 for r in days)
    assert content(spark, table) == Counter(lines(4000))


def test_compaction_goes_on_after_a_stop(spark, scratch, monkeypatch):
    table = stored(spark, lines(), scratch, 4)
    stop_while_replacing(monkeypatch, table, "order_date=2022-01-02")
    with pytest.raises(InterruptedError):
        maintenance.compact_orders(spark, table.path)
    maintenance.compact_orders(spark, table.path)
    assert content(spark, table) == Counter(lines())


def test_a_stop_before_the_copy_is_complete_changes_nothing(spark, scratch):
    table = stored(spark, lines(), scratch, 2)
    rows = spark.createDataFrame(lines(8), SCHEMA)
    rows.write.partitionBy("order_date").parquet(table.copy)
    os.remove(f"{table.copy}/_SUCCESS")
    assert not rewrite.resume(spark, table)
    assert content(spark, table) == Counter(lines())


@pytest.fixture()
def lake(spark, sf_small, scratch):
    warehouse = FolderWarehouse(f"{scratch}/warehouse")
    tables = ["shoppers", "order_lines"]
    for day in ("2024-01-01", "2024-01-02"):
        layers.ingest_tables_job(spark, sf_small, scratch, day, tables)
    star.load_tables_job(spark, scratch, "2024-01-02", warehouse, ["dim_clients", "orders_fact"], tables)
    return scratch, warehouse


def clients_on_disk(spark, root: str) -> Counter:
    """client_id of every row of every stored file, whatever folder it is in."""
    found = Counter()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        rows = spark.read.parquet(path)
        if "client_id" in rows.columns:
            found.update(str(r[0]) for r in rows.select("client_id").collect())
    for path in glob.glob(f"{root}/bronze/**/*.csv*", recursive=True):
        found.update(r[0] for r in Dataset(path, fmt="csv").read(spark).select("client_id").collect())
    return found


def test_erased_clients_are_in_no_file(spark, lake):
    root, warehouse = lake
    known = [r[0] for r in layers.read_silver(spark, root, "order_lines", "2024-01-01").select("client_id").distinct().collect()]
    gone = [c for c in known if c is not None][:5]
    ids = spark.createDataFrame([(c,) for c in gone] + [(None,), (gone[0],)], "client_id long")
    before = clients_on_disk(spark, root)
    totals = warehouse.read(spark, "orders_fact").selectExpr("count(*)", "sum(quantity)").first()
    first = {(r.layer, r.table_name): r for r in maintenance.erase_clients(spark, root, warehouse, ids).collect()}
    after = clients_on_disk(spark, root)
    assert all(before[str(c)] and not after[str(c)] for c in gone)
    assert {c: n for c, n in after.items() if c not in ("None", None)} == {
        c: n for c, n in before.items() if c not in ("None", None) and c not in {str(g) for g in gone}
    }
    assert warehouse.read(spark, "orders_fact").selectExpr("count(*)", "sum(quantity)").first() == totals
    again = maintenance.erase_clients(spark, root, warehouse, ids).collect()
    assert {(r.layer, r.table_name): r.rows for r in again} == {k: r.rows for k, r in first.items()}
    assert {r.erased for r in again} == {0} and min(r.erased for r in first.values()) > 0


def test_repair_finds_and_mends_drifted_days(spark, scratch, monkeypatch):
    source = lines()
    wrong = [r for r in source if r[5] != dt.date(2022, 1, 2)]
    changed = [(*r[:4], 99, r[5]) if r[0] == 0 else r for r in wrong] + [wrong[0]]
    extra = (5000, 1, 1, 1, 1, dt.date(2022, 2, 1))
    table = stored(spark, changed + [extra], scratch, 2)
    same = glob.glob(f"{table.path}/order_date=2022-01-03/*.parquet")
    stop_while_replacing(monkeypatch, table)
    frame = spark.createDataFrame(source, SCHEMA)
    with pytest.raises(InterruptedError):
        maintenance.repair_copy(spark, frame, table)
    left = {r.order_date: (r.missing, r.surplus) for r in maintenance.repair_copy(spark, frame, table).collect()}
    assert left == {dt.date(2022, 2, 1): (0, 1)}
    assert content(spark, table) == Counter(source)
    assert same == glob.glob(f"{table.path}/order_date=2022-01-03/*.parquet")
    assert maintenance.repair_copy(spark, frame, table).count() == 0


def test_repair_counts_missing_and_surplus(spark, scratch):
    source = lines()
    table = stored(spark, [(*r[:4], None, r[5]) if r[0] == 4 else r for r in source] + [source[3]], scratch, 1)
    report = maintenance.repair_copy(spark, spark.createDataFrame(source, SCHEMA), table)
    assert {r.order_date: (r.missing, r.surplus) for r in report.collect()} == {dt.date(2022, 1, 1): (1, 1), None: (0, 1)}
