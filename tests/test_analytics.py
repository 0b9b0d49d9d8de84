"""Queries without exact SQL: approximate aggregates against exact answers, clusters
against a brute-force union-find, models against their baselines on held-out days."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from larder.plans import approx, clients
from tests.oracle import duckdb_rows


def test_approx_distinct_clients_within_bounds(spark, sf_mid):
    got = {(r.store_id, r.month): r.clients for r in
           approx.approx_distinct_clients_by_store_month(spark, sf_mid).collect()}
    _, exact = duckdb_rows(approx.EXACT_DISTINCT_CLIENTS_SQL, sf_mid)
    want = {(s, m): c for s, m, c in exact}
    assert set(got) == set(want)
    ok = sum(
        math.floor(c * 0.95) <= got[k] <= math.ceil(c * 1.05) for k, c in want.items()
    )
    assert ok >= 0.95 * len(want)
    assert all(got[k] >= 1 for k, c in want.items() if c > 0)


def test_approx_percentiles_rank_within_one_percent(spark, sf_mid):
    _, rows = duckdb_rows(approx.DEPARTMENT_QUANTITIES_SQL, sf_mid)
    groups = defaultdict(list)
    for dept, q in rows:
        groups[dept].append(q)
    result = approx.approx_quantity_percentiles(spark, sf_mid).collect()
    assert {r.department_id for r in result} == set(groups)
    for r in result:
        values = sorted(groups[r.department_id])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_top_products(spark, sf_mid):
    _, exact = duckdb_rows(approx.EXACT_PRODUCT_LINES_SQL, sf_mid)
    counts = dict(exact)
    total = sum(counts.values())
    top = approx.approx_top_products(spark, sf_mid).collect()
    assert len(top) == min(100, len(counts))
    for r in top:
        assert abs(r.lines - counts[r.product_id]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(100, len(counts)) - 1]
    chosen = {r.product_id for r in top}
    assert all(p in chosen for p, c in counts.items() if c > hundredth + 0.002 * total)
    assert top[0].product_id == max(counts, key=counts.get)


def _union_find_clusters(source_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT client_id, fullname, location_area_id FROM '{source_dir}/shoppers.parquet'"
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_signature = {}
    for cid, name, area in rows:
        parent.setdefault(cid, cid)
        if area is None or name is None:
            continue
        key = " ".join(name.split()).lower()
        if key == "":
            continue
        other = by_signature.setdefault((area, key), cid)
        a, b = find(cid), find(other)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    return {cid: (min(m), len(m)) for m in members.values() for cid in m}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_identity_clusters_match_union_find(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    want = _union_find_clusters(source_dir)
    got = {r.client_id: (r.cluster_id, r.cluster_size)
           for r in clients.client_identity_clusters(spark, source_dir).collect()}
    assert got == want


def test_kmeans_segments_every_client_once(spark, sf_mid):
    seg = clients.client_segments_kmeans(spark, sf_mid)
    rows = seg.collect()
    ids = [r.client_id for r in rows]
    assert len(ids) == len(set(ids))
    _, buyers = duckdb_rows(
        "SELECT count(DISTINCT client_id) FROM order_lines "
        "WHERE quantity > 0 AND order_date IS NOT NULL AND client_id IS NOT NULL",
        sf_mid,
    )
    assert len(ids) == buyers[0][0]
    segments = {r.segment for r in rows}
    assert segments <= set(range(4)) and len(segments) >= 2
    again = {r.client_id: r.segment for r in clients.client_segments_kmeans(spark, sf_mid).collect()}
    assert again == {r.client_id: r.segment for r in rows}


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    order = sorted((s, i) for i, s in enumerate(pos + neg))
    ranks = {}
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and order[j][0] == order[i][0]:
            j += 1
        for k in range(i, j):
            ranks[order[k][1]] = (i + j + 1) / 2
        i = j
    rank_sum = sum(ranks[i] for i in range(len(pos)))
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
