"""Spelling variants, compared with deleting every letter of every word."""

from __future__ import annotations

import random
from collections import defaultdict

from larder.llm import spelling


def expected(words: dict[str, int]) -> dict:
    shorter, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            shorter[i, w[:i] + w[i + 1 :]].add(w)
    for (_, rest), group in shorter.items():
        for w in group:
            near[w] |= group - {w}
            if rest in words:
                near[w].add(rest)
                near[rest].add(w)
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= spelling.FORM_RATIO * words[w]}
    result = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        result[w] = (n, len(near[w]), form.get(w), words.get(form.get(w)), root)
    return result


def found(spark, words: dict[str, int]) -> dict:
    table = spark.createDataFrame([(w, n, "x", 1) for w, n in words.items()], "word string, n long, root string, id long")
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variants(table).collect()}


def test_equals_deleting_every_letter(spark):
    rng = random.Random(3)
    words = {}
    for _ in range(3000):
        word = "".join(rng.choice("abß") for _ in range(rng.randint(1, 9)))
        words[word] = rng.choice([1, 2, 10, 40, 500, 500])
    assert found(spark, words) == expected(words)


def test_chains_ties_and_long_words(spark):
    words = {"colour": 1000, "colou": 100, "colo": 10, "col": 1, "bat": 50, "cat": 50, "at": 5, "": 1}
    words |= {"a" * 5000: 2, "a" * 4999: 20, "a" * 2000 + "b" + "a" * 2999: 3}
    got = found(spark, words)
    assert got == expected(words)
    assert got["col"][4] == "colour" and got["at"][2] == "bat"


def test_a_common_beginning_across_partitions(spark):
    words = {f"prefix{i:05d}": 1 + i % 13 for i in range(4000)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(spark, words) == expected(words)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeats_nulls_and_no_words(spark):
    rows = [("horses", 3), ("horses", 4), (None, 9)]
    got = spelling.variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [tuple(r) for r in got] == [("horses", 7, 0, None, None, "horses")]
    assert found(spark, {}) == {}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Überall WORDS-words ABCÉdef ok"), (2, None), (3, "")], "doc_id long, text string")
    runs = spelling.letter_runs(docs, min_letters=5)
    assert sorted(r.word for r in runs.collect()) == ["abcÉdef", "words", "words", "Überall"]
    assert [tuple(r) for r in spelling.count_words(runs, 5, 2).collect()] == [("words", 2)]
