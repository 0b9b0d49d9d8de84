"""Recommendations are new to the client, complete, and better than the most popular products."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from larder.plans import recommend

SALES = """
SELECT DISTINCT client_id, order_id, product_id, order_date FROM read_parquet('{}')
WHERE quantity > 0 AND order_date IS NOT NULL AND client_id IS NOT NULL
"""


def history_and_target(source_dir: str):
    """Products of each client's earlier orders, and of the latest one."""
    orders = defaultdict(lambda: defaultdict(set))
    days = {}
    rows = duckdb.connect().execute(SALES.format(os.path.join(source_dir, "order_lines.parquet"))).fetchall()
    for client, order, product, day in rows:
        orders[client][order].add(product)
        days[client, order] = max(day, days.get((client, order), day))
    bought, target = {}, {}
    for client, its in orders.items():
        if len(its) > 1:
            latest = max(its, key=lambda o: (days[client, o], o))
            bought[client] = set().union(*[p for o, p in its.items() if o != latest])
            target[client] = its[latest]
    return bought, target


def mean_score(bought, target, recommended) -> float:
    shares = [
        len((target[c] - own) & set(recommended[c])) / len(target[c] - own) for c, own in bought.items() if target[c] - own
    ]
    return sum(shares) / len(shares)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_recommendations_beat_popularity(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    bought, target = history_and_target(source_dir)
    buyers = Counter(p for own in bought.values() for p in own)
    order = sorted(buyers, key=lambda p: (-buyers[p], p))
    got = defaultdict(dict)
    for r in recommend.client_product_recommendations(spark, source_dir).collect():
        got[r.client_id][r.rank] = r.product_id
    assert set(got) == {c for c, own in bought.items() if len(own) < len(order)}
    for client, ranked in got.items():
        products = [ranked[i] for i in range(1, len(ranked) + 1)]
        assert len(products) == len(set(products)) == min(10, len(order) - len(bought[client]))
        assert not set(products) & bought[client] and set(products) <= set(order)
    popular = {c: [p for p in order if p not in own][:10] for c, own in bought.items()}
    ours = mean_score(bought, target, {c: got[c].values() for c in bought})
    print("score", ours, "popular", mean_score(bought, target, popular))
    assert ours >= mean_score(bought, target, popular)


def test_few_products_and_no_rows(spark):
    schema = "client_id long, product_id long"
    rows = [(1, 10), (1, 11), (2, 10), (3, 10), (3, 11), (3, 12)]
    got = recommend.recommend(spark.createDataFrame(rows, schema)).collect()
    assert {c: {r.product_id for r in got if r.client_id == c} for c in (1, 2, 3)} == {1: {12}, 2: {11, 12}, 3: set()}
    assert recommend.recommend(spark.createDataFrame([], schema)).count() == 0
