"""Lines shared by many documents, compared with a plain count over made-up texts."""

from __future__ import annotations

from collections import Counter

import pytest

from larder.llm import lines

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, n_lines string, id string"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected(texts: dict, least: int) -> dict:
    held = Counter()
    for text in texts.values():
        held.update({key(x) for x in (text or "").split("\n")} - {""})
    result = {}
    for i, text in texts.items():
        every = (text or "").split("\n")
        kept = [x for x in every if held[key(x)] < least]
        result[i] = ("\n".join(kept), len(every), len(every) - len(kept))
    return result


def found(spark, texts: dict, **options) -> dict:
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_common_lines(docs, **options).collect()}


def test_common_lines_go_in_every_document(spark):
    texts = {i: f"Home | About\nonly here {i}\n\n  HOME | about\t\nÄrger {i % 2}\nrare {i // 2}" for i in range(24)}
    texts |= {100: None, 101: "", 102: "\n\n", 103: "home | about", 104: "ärger 1\nÄrger 1", 105: "x\r\nhome | About\r"}
    texts[None] = "home | about\nthe one without an id"
    for batches in (1, 5, 9):
        assert found(spark, texts, min_documents=10, batches=batches) == expected(texts, 10)


def test_a_line_counts_once_a_document(spark):
    texts = {i: "again\n" * 50 for i in range(3)}
    assert found(spark, texts, min_documents=4) == expected(texts, 4)
    assert found(spark, texts, min_documents=3) == expected(texts, 3)


def test_long_text_of_common_lines(spark):
    body = "\n".join(f"line {i}" for i in range(50_000))
    texts = {1: body, 2: body + "\nthe end", 3: "line 7"}
    assert found(spark, texts, min_documents=2) == expected(texts, 2)


def test_copies_of_a_row_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 3 + [(2, "b")], "doc_id long, text string")
    rows = sorted(tuple(r) for r in lines.drop_common_lines(docs, min_documents=4).collect())
    assert rows == [(1, "a", 2, 1)] * 3 + [(2, "", 1, 1)]


def test_no_documents(spark):
    assert found(spark, {}) == {}


@pytest.mark.parametrize("batches", [3, 8])
def test_runs_are_merged_by_level(spark, batches):
    docs = spark.createDataFrame([(i, f"all\n{i}") for i in range(40)], "doc_id long, text string")
    hashes = lines.line_hashes(docs)
    runs = lines.LineRuns(spark, min_documents=20)
    for i in range(batches):
        runs.add(hashes.filter(f"doc_id % {batches} = {i}"))
    assert [len(level) for level in runs.levels] == ([3] if batches == 3 else [0, 2])
    assert runs.common().count() == 1
    runs.close()
