"""Hard negatives, compared with all inner products of small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector string"


def expected(rows: list[tuple], anchors) -> list[tuple]:
    sound = [r for r in rows if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all()]
    ids, labels = np.array([r[0] for r in sound]), np.array([r[1] for r in sound])
    vectors = np.floor(256 * np.array([r[2] for r in sound], np.float32).astype(float)).astype(int)
    result = []
    for a in np.flatnonzero([anchors(i) for i in ids]):
        score = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            result += [(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:5])]
    return sorted(tuple(int(x) for x in r) for r in result)


def found(spark, rows: list[tuple], every: int) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    mined = negatives.hard_negatives(negatives.scaled_rows(table), F.col("id") % every == 0)
    return sorted(tuple(r) for r in mined.collect())


def vectors(rng, n: int) -> np.ndarray:
    """Clusters of near copies and single points, of very different lengths."""
    centres = rng.normal(size=(8, 12))
    near = centres[rng.integers(0, 8, n)] + rng.normal(size=(n, 12)) * rng.choice([0.01, 0.1, 2], (n, 1))
    return near * rng.choice([0.01, 1, 1, 5], (n, 1))


def test_equals_all_inner_products(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors(rng, 900))]
    assert found(spark, rows, 20) == expected(rows, lambda i: i % 20 == 0)


@pytest.mark.parametrize("size", [1, 40, 300])
def test_buckets_of_any_size_give_the_best_rows(size):
    rng = np.random.default_rng(6)
    v = np.floor(256 * vectors(rng, 600))
    length, ids = np.sqrt((v**2).sum(axis=1)), np.arange(600)
    order, asked = np.argsort(-length), np.arange(0, 600, 50)
    low, high = np.repeat(-np.inf, 12), (v[asked] ** 2).sum(axis=1) * 0.9
    search = negatives.Search(negatives.Queries(asked, asked, asked % 3, v[asked], low, high), False, 5)
    for at in range(0, 600, size):
        part = np.sort(order[at : at + size])
        search.add(negatives.Bucket(ids[part], part % 3, v[part], length[part]))
    for i, a in enumerate(asked):
        score = v @ v[a]
        fits = [j for j in np.lexsort((ids, -score)) if j % 3 != a % 3 and score[j] <= high[i]]
        assert search.id[i].tolist() == fits[:5]


def test_ranges_leave_few_rows_to_compare():
    rng = np.random.default_rng(1)
    v = rng.normal(size=(40, 12))[np.arange(4000) % 40] + rng.normal(size=(4000, 12)) * 0.01
    ids, v = np.arange(4000), np.floor(256 * v / np.sqrt((v**2).sum(axis=1))[:, None])
    bucket = negatives.Bucket(ids, ids % 2, v, np.sqrt((v**2).sum(axis=1)))
    one = np.array([7])
    least = np.array([0.98 * v[7] @ v[7]])
    search = negatives.Search(negatives.Queries(one, one, np.array([1]), v[7:8], least, np.array([np.inf])), True, 5)
    compared = []
    take = search._take
    search._take = lambda rows, columns, b: (compared.append(columns), take(rows, columns, b))
    search.add(bucket)
    assert [not isinstance(c, slice) and 5 <= len(c) < 200 for c in compared] == [True]


def test_ties_copies_and_unusable_rows(spark):
    rows = [(i, i % 2, [1.0, 0.5]) for i in range(60)]
    rows += [(60, None, [1.0, 0.5]), (61, 1, None), (62, 0, [1.0, None]), (63, 1, [float("nan"), 1.0])]
    rows += [(64, 0, [float("inf"), 0.0]), (65, 0, [0.0, 0.0]), (66, 1, [-1.0, -0.5]), (80, 1, [0.0, 0.0])]
    assert found(spark, rows, 20) == expected(rows, lambda i: i % 20 == 0)


def test_few_rows(spark):
    assert found(spark, [], 1) == []
    assert found(spark, [(0, 1, [1.0])], 1) == []
    assert found(spark, [(0, 1, [1.0]), (1, 1, [1.0]), (2, 0, [0.9])], 2) == [(0, 1, 1, 2, 65536, 58880)]
