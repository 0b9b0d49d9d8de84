"""Clustered storage, buyers of any period, near names and drifting snapshots, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import random
from collections import Counter

import pytest

from larder.plans import buyers, drift, layout, names
from larder.sources import snapshots

FACT = "order_id int, product_id int, client_id int, store_id int, quantity int, time_id long"


def test_clustered_files_are_equal_and_narrow(spark, scratch):
    rng = random.Random(2)
    rows = [
        (i, rng.choice([1, rng.randint(2, 300)]), 1, rng.choice([None, *range(20)]), 1, 20220101 + rng.randint(0, 27))
        for i in range(6000)
    ]
    layout.write_clustered(spark.createDataFrame(rows + rows[:50], FACT), f"{scratch}/fact", files=64)
    stored = spark.read.parquet(f"{scratch}/fact")
    assert Counter(tuple(r) for r in stored.collect()) == Counter(rows + rows[:50])
    sizes = [spark.read.parquet(f).count() for f in glob.glob(f"{scratch}/fact/*.parquet")]
    assert len(sizes) == 64 and max(sizes) - min(sizes) <= 1
    shares = {}
    for r in layout.files_to_read(spark, f"{scratch}/fact").collect():
        shares.setdefault(r.key_column, []).append(r.file_share)
    assert all(sum(s) / len(s) <= 0.5 for s in shares.values()) and len(shares) == 3


def test_few_rows_and_null_keys_are_stored(spark, scratch):
    rows = [(1, 1, None, None, None, None), (2, 1, None, None, None, None)]
    layout.write_clustered(spark.createDataFrame(rows, FACT), f"{scratch}/fact", files=4)
    got = [tuple(r) for r in layout.files_to_read(spark, f"{scratch}/fact").collect()]
    assert got[0][:3] == ("product_id", 1, 2) and len(got) == 1


def test_buyers_come_from_summaries_and_late_lines_join_them(spark, scratch):
    path, day = f"{scratch}/buyers", dt.date(2022, 1, 1)
    schema = "store_id long, client_id long, order_date date"
    first = [(s, c, day + dt.timedelta(c % 40)) for s in (1, None) for c in range(300)] + [(9, None, day)]
    late = [(1, c, day) for c in range(1000, 1100)]
    buyers.add_buyers(spark.createDataFrame(first, schema), path)
    other_days = glob.glob(f"{path}/order_date=2022-01-02/*.parquet")
    for _ in range(2):  # the same load twice counts once
        buyers.add_buyers(spark.createDataFrame(late, schema), path)
    assert other_days == glob.glob(f"{path}/order_date=2022-01-02/*.parquet")
    got = {(r.store_id, str(r.last_day), r.days): r.buyers for r in buyers.buyers_in(spark, path, buyers.month_ends(spark, path, [31, 28])).collect()}
    every = first + late
    for last in (dt.date(2022, 1, 31), dt.date(2022, 2, 28)):
        for days in (31, 28):
            lines = [r for r in every if last - dt.timedelta(days) < r[2] <= last]
            for store in {r[0] for r in lines}:
                exact = len({r[1] for r in lines if r[0] == store} - {None})
                assert abs(got.pop((store, str(last), days)) - exact) <= 0.05 * exact
    assert not got


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_near_names_equal_comparing_all(spark, most):
    rng = random.Random(4)
    made = ["".join(rng.choice("ab1") for _ in range(rng.randint(0, 9))) for _ in range(250)]
    made += ["Grüne  Äpfel 1 kg", " grüne äpfel\t1 kg", "grüne apfel 1 kg", "grüne äpfel 2 kg", None, "tea", "a tea "]
    table = spark.createDataFrame(list(enumerate(made)), "product_id long, product_name string")
    got = {(r.name_a, r.name_b): (r.distance, r.products_a, r.products_b) for r in names.near_names(table, most).collect()}
    plain = Counter(" ".join(m.split()).lower() for m in made if m and m.strip())
    want = {}
    for a in plain:
        for b in plain:
            if a < b and [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()] and distance(a, b) <= most:
                want[a, b] = (distance(a, b), plain[a], plain[b])
    assert got == want


def test_snapshots_with_changing_columns(spark, scratch):
    days = {
        "2024-01-01": ("id long, name string", [(1, "007"), (2, "")]),
        "2024-01-02": ("name string, seen date, id long", [("x", dt.date(2024, 1, 1), 3)]),
        "2024-01-03": ("id string, seen string", [("B4", None), (None, None)]),
    }
    for day, (schema, rows) in reversed(days.items()):
        snapshots.snapshot_write(spark.createDataFrame(rows, schema), scratch, "items", day, fmt="csv")
    merged, report = drift.read_all_snapshots(spark, scratch, "items")
    assert dict(merged.dtypes) == {"load_date": "date", "id": "string", "name": "string", "seen": "date"}
    assert {(str(r.load_date)[-1], r.id, r.name, r.seen) for r in merged.collect()} == {
        ("1", "1", "007", None), ("1", "2", "", None), ("2", "3", "x", dt.date(2024, 1, 1)), ("3", "B4", None, None), ("3", None, None, None)
    }
    assert {(str(r.load_date)[-1], *r[1:]) for r in report.collect()} == {
        ("2", "seen", "added", None, "date"), ("3", "name", "lost", "string", None), ("3", "id", "type", "bigint", "string")
    }
