"""Daily jobs can be stopped and rerun: same outputs, other days untouched, loads wait for silver."""

from __future__ import annotations

import os

import pytest

from larder.plans import history, layers, star
from larder.sources.warehouse import FolderWarehouse


def _files(root: str) -> dict[str, int]:
    out = {}
    for folder, _, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            out[os.path.relpath(path, root)] = os.stat(path).st_mtime_ns
    return out


def test_rerun_after_a_stop_gives_the_same_day(spark, sf_small, scratch):
    lake = f"{scratch}/lake"
    warehouse = FolderWarehouse(f"{lake}/warehouse")
    # A run that stopped after landing part of the day.
    layers.ingest_tables_job(spark, sf_small, lake, "2024-01-02", ["shoppers", "order_lines"])
    first = sorted(tuple(r) for r in star.daily_refresh_job(spark, sf_small, lake, "2024-01-02", warehouse).collect())
    again = sorted(tuple(r) for r in star.daily_refresh_job(spark, sf_small, lake, "2024-01-02", warehouse).collect())
    fresh_lake = f"{scratch}/fresh"
    fresh = sorted(
        tuple(r)
        for r in star.daily_refresh_job(
            spark, sf_small, fresh_lake, "2024-01-02", FolderWarehouse(f"{fresh_lake}/warehouse")
        ).collect()
    )
    assert first == again == fresh
    assert {r[0] for r in first} == {"bronze", "silver", "warehouse"}


def test_rerunning_a_day_leaves_other_days_alone(spark, sf_small, scratch):
    lake = f"{scratch}/lake"
    layers.ingest_tables_job(spark, sf_small, lake, "2024-01-01", ["products"])
    layers.ingest_tables_job(spark, sf_small, lake, "2024-01-02", ["products"])
    day1 = {k: v for k, v in _files(lake).items() if "load_date=2024-01-01" in k}
    layers.ingest_tables_job(spark, sf_small, lake, "2024-01-02", ["products"])
    assert day1 and day1 == {k: v for k, v in _files(lake).items() if "load_date=2024-01-01" in k}


def test_warehouse_load_waits_for_every_silver_input(spark, sf_small, scratch):
    lake = f"{scratch}/lake"
    warehouse = FolderWarehouse(f"{lake}/warehouse")
    layers.ingest_tables_job(spark, sf_small, lake, "2024-01-01", ["shoppers", "products"])
    with pytest.raises(FileNotFoundError):
        star.load_star_job(spark, lake, "2024-01-01", warehouse)
    assert not os.path.exists(f"{lake}/warehouse")


def test_history_merge_that_stops_loses_nothing(spark, scratch):
    path = f"{scratch}/history"
    day = lambda rows: spark.createDataFrame(rows, "client_id long, fullname string")
    history.merge_history(spark, path, day([(1, "Ann"), (2, "Bo")]), "2024-01-01")
    # A write that stopped part-way leaves a version without its completion mark.
    os.makedirs(f"{path}/version=2/_temporary")
    got = history.merge_history(spark, path, day([(1, "Ann")]), "2024-01-02")
    assert sorted((r.client_id, str(r.valid_from), r.is_current) for r in got.collect()) == [
        (1, "2024-01-01", True), (2, "2024-01-01", False)
    ]
    os.remove(f"{path}/version=3/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        history.merge_history(spark, path, day([(1, "Ann")]), "2024-01-03")


def test_an_earlier_day_merged_again_changes_nothing(spark, scratch):
    path = f"{scratch}/history"
    days = {"2024-01-01": [(1, "Ann"), (2, "Bo")], "2024-01-02": [(1, "Anne"), (3, "Cy")]}
    for day, rows in days.items():
        merged = history.merge_history(spark, path, spark.createDataFrame(rows, "client_id long, fullname string"), day)
    before = sorted(map(str, merged.collect()))
    for day, rows in days.items():
        again = history.merge_history(spark, path, spark.createDataFrame(rows, "client_id long, fullname string"), day)
        assert sorted(map(str, again.collect())) == before
