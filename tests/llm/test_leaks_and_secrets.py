"""Benchmark items of every length are found though edited; only hard-to-guess credentials are reported."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest

from larder.llm import leaks, secrets
from larder.llm.tokens import vocabulary_file
from larder.llm.words import scan

WORDS = [a + b + c for a in "ba ke lo mi nu".split() for b in "ra se to vi zu".split() for c in "n l r s t k".split()]


def _edited(rng: random.Random, words: list[str], n: int) -> list[str]:
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([["new"], [], ["new", words[at]]])
    return words


@pytest.mark.parametrize("length", [1, 3, 4, 5, 6, 8, 9, 10, 12, 14, 15, 16, 20, 40, 120])
def test_items_with_all_edits_allowed_are_found(length):
    rng = random.Random(length)
    items = [[rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(length)] for _ in range(150)]
    scanned = scan(pa.array([" ".join(i) for i in items]))
    hashes = [scanned.hash[a:b] for a, b in zip(scanned.first[:-1], scanned.first[1:])]
    index = leaks.build_index(hashes, leaks.repetitions_for(hashes))
    filler = lambda: [rng.choice(WORDS) for _ in range(rng.randrange(30))]
    texts = [" ".join(filler() + _edited(rng, i, leaks.allowed_edits(length)) + filler()) for i in items]
    batch = pa.record_batch([pa.array(range(150), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    found = leaks._search(batch, index, list(range(150))).to_pylist()
    hits = {r["doc_id"] for r in found if r["doc_id"] == r["item_id"]}
    assert len(hits) >= (150 if length < leaks.SHORT_ITEM else 0.9 * 150)
    assert all(r["edits"] <= leaks.allowed_edits(length) for r in found)


def test_short_items_in_blocks_equal_one_block(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "say yes or Yes"), (2, "one two three four six"), (3, None), (4, "")], "doc_id int, text string")
    items = spark.createDataFrame(
        [(1, "yes"), (2, "one two three four five"), (2, "one two three four five"), (3, None), (4, " "), (5, "two four")],
        "item_id int, text string",
    )
    want = [(1, 1, 4, 7, 0), (1, 1, 11, 14, 0), (2, 2, 0, 18, 1)]
    assert sorted(tuple(r) for r in leaks.find_leaks(docs, items).collect()) == want
    assert [r.item_id for r in leaks.find_leaks(docs, items, min_words=2).collect()] == [2]
    monkeypatch.setattr(leaks, "ITEM_BLOCK", 2)
    assert sorted(tuple(r) for r in leaks.find_leaks(docs, items).collect()) == want


def test_ordinary_words_are_no_secrets():
    ranks = secrets.word_ranks(vocabulary_file(secrets.DICTIONARY))
    # All credentials here are made up for the test.
    for text in ("token: identifier of the user", "login: administrator", "auth: middleware", "token = undefined"):
        assert secrets.find_spans(text, 10.0, ranks) == []
    rng = random.Random(3)
    signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789#!%"
    for _ in range(300):
        value = "".join(rng.choice(signs) for _ in range(10))
        assert secrets.find_spans(f"pwd: {value}", 10.0, ranks), value


def test_long_logs_take_linear_time():
    # Made up for the test: a log in which every line names a token.
    log = "".join(f"token=abcdef{i:06d} pin: 1234\n" for i in range(40_000))
    begun = time.perf_counter()
    assert len(secrets.find_spans(log, 10.0)) == 40_000
    assert time.perf_counter() - begun < 20
