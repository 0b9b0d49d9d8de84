"""Spelling variants: words one letter apart, found through pairs of trie nodes.

All words are entered in two tries, one read forwards and one read backwards, whose nodes
are numbered.  A pair of numbers, the node of what stands before a place and the node of
what stands after it, then stands for a whole string, however long it is.  Each word gives

* for every place between letters, the pair around it, which spells the word itself;
* for every letter, the pair around that letter, which spells the word without it.

Two words differ by a replaced letter if they share a pair of the second kind, and by an
inserted or deleted one if a pair of the first kind of the shorter is one of the second
kind of the longer.  The words of one pair differ in a single letter at one place, so a
pair has no more of them than the alphabet has letters, in any vocabulary.

Nodes are numbered in one pass over the sorted words: a word shares its nodes with the
word before it as far as both begin alike, and has new ones from there on.  Partitions
number their nodes alone; only the nodes along a partition's first word can also belong to
earlier ones, and are renumbered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import lower_ascii
from larder.llm.staging import saved

LETTER = r"[a-zÀ-ÿ]"
PART_BITS = 40  # a node's number: its partition, then its place in it
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10  # a form is so many times as frequent as its variant


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """doc_id and word, a row for every run of at least ``min_letters`` letters.

    Letters are A-Z, which are lower-cased, a-z and U+00C0 to U+00FF.  A null text has none.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"({LETTER}{{{min_letters},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, how often it occurs; shorter and rarer words are left out."""
    counts = runs.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """How many letters two words have in common at their beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while a[low] == b[low]:
        low += 1
    return low


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted words; the first word's nodes are numbered by their depth."""
    part = TaskContext.get().partitionId()
    free, before, nodes = part << PART_BITS, "", []
    for batch in batches:
        paths = []
        for word in batch.column("word").to_pylist():
            depth = _shared(before, word) + 1 if nodes else 0
            new = len(word) + 1 - depth
            nodes = nodes[:depth] + list(range(free, free + new))
            free, before = free + new, word
            paths.append(nodes)
        yield pa.record_batch(
            [batch.column("word"), pa.array([part] * len(paths), pa.int64()), pa.array(paths, pa.list_(pa.int64()))],
            names=["word", "part", "nodes"],
        )


def trie_nodes(words: DataFrame) -> DataFrame:
    """word and nodes: the number of its trie node at depth 0, 1, ... up to its length.

    ``words`` has a column word without repeats.  The driver holds two words of each
    partition, its first and its last.
    """
    ordered = words.select("word").repartitionByRange("word").sortWithinPartitions("word")
    local = saved(ordered.mapInArrow(_number, "word string, part long, nodes array<long>"), "trie")
    edges = local.groupBy("part").agg(F.min("word").alias("low"), F.max(F.struct("word", "nodes")).alias("high"))
    earlier, path, shared = "", [], []
    for part, low, high in edges.orderBy("part").collect():
        known = path[: _shared(earlier, low) + 1]
        places = [x - (part << PART_BITS) for x in high["nodes"]]
        path = [known[at] if at < len(known) else x for at, x in zip(places, high["nodes"])]
        earlier = high["word"]
        shared.append((part, known))
    known = F.broadcast(words.sparkSession.createDataFrame(shared, "part long, known array<long>"))
    base = F.shiftleft("part", PART_BITS)

    def number(x: Column) -> Column:
        return F.when(x - base < F.size("known"), F.get("known", (x - base).cast("int"))).otherwise(x)

    return local.join(known, "part").select("word", F.transform("nodes", number).alias("nodes"))


def near_words(words: DataFrame) -> DataFrame:
    """id, word, n, n_near, best_id and best_n of every word.

    ``words`` has word, without repeats or nulls, and n.  ``n_near`` counts the words one
    letter away; the best is the most frequent of them, the first in code-point order
    where several are.  Ids rise in code-point order.
    """
    backward = trie_nodes(words.select(F.reverse("word").alias("word")))
    nodes = saved(
        trie_nodes(words)
        .withColumnRenamed("nodes", "before")
        .join(backward.select(F.reverse("word").alias("word"), F.col("nodes").alias("after")), "word")
        .join(words, "word")
        # No earlier word in the order begins with this one, so its last node is its own.
        .select("word", "n", "before", "after", F.element_at("before", -1).alias("id")),
        "word-nodes",
    )
    length = F.size("before") - 1
    places = F.sequence(F.lit(0), length)

    def around(skipped: int) -> Column:
        return F.transform(
            places,
            lambda i: F.struct(F.get("before", i).alias("left"), F.get("after", length - skipped - i).alias("right")),
        )

    pairs = nodes.select("id", "n", F.explode(F.concat(around(0), around(1))).alias("pair"))
    groups = (
        pairs.filter(F.col("pair.right").isNotNull())
        .groupBy("pair.left", "pair.right")
        .agg(F.collect_list(F.struct("id", "n")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members", F.explode("members").alias("one"))
    )
    links = groups.select(F.col("one.id").alias("id"), F.explode("members").alias("other"))
    near = (
        links.filter(F.col("id") != F.col("other.id"))
        .distinct()  # a letter of a run such as "ss" can be left out at several places
        .groupBy("id")
        .agg(
            F.count("*").alias("n_near"),
            F.max(F.struct(F.col("other.n").alias("n"), (-F.col("other.id")).alias("id"))).alias("best"),
        )
    )
    return nodes.select("id", "word", "n").join(near, "id", "left").select(
        "id",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.id")).alias("best_id"),
        F.col("best.n").alias("best_n"),
    )


def _roots(forms: DataFrame) -> DataFrame:
    """id and root of every word that has a form: the last word reached from form to form.

    Each pass doubles the steps taken.  Every step multiplies the count of the word by
    ``FORM_RATIO`` at least, so chains are short and a few passes end them.
    """
    now = saved(forms.select("id", F.col("form_id").alias("root")), "roots")
    while True:
        further = now.select(F.col("id").alias("root"), F.col("root").alias("further"))
        moved = saved(now.join(further, "root", "left"), "roots")
        now = moved.select("id", F.coalesce("further", "root").alias("root"))
        if moved.filter(F.col("further").isNotNull()).isEmpty():
            return now


def variants(words: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word.

    ``words`` has word and n; counts of a repeated word are added up, null words are left
    out, and other columns ignored.  ``form`` is the most frequent word one inserted,
    deleted or replaced letter away, if it is at least ``FORM_RATIO`` times as frequent,
    else null; of equally frequent ones, the first in code-point order.  ``root`` is the last
    word reached from form to form, the word itself where it has none.  An empty table
    gives an empty result.
    """
    counted = saved(words.dropna(subset=["word"]).groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = saved(near_words(counted), "near-words")
    forms = near.filter(F.col("best_n") >= FORM_RATIO * F.col("n")).select(
        "id", F.col("best_id").alias("form_id"), F.col("best_n").alias("form_n")
    )
    names = near.select("id", "word")
    told = saved(
        forms.join(_roots(forms), "id")
        .join(names.toDF("form_id", "form"), "form_id")
        .join(names.toDF("root", "root_word"), "root")
        .select("id", "form", "form_n", "root_word"),
        "forms",
    )
    return near.join(told, "id", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root_word", "word").alias("root")
    )
