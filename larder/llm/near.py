"""Near-duplicate groups from bottom-k sketches of one hash function.

A text's set holds its distinct five-word shingles (or its whole word sequence, if
shorter).  Two texts are linked when their sets have a Jaccard similarity of at least
0.75, and a group is everything linked, directly or through others.

1. One pass hashes all shingles.  Texts with equal sets form one class; from here on
   one member stands for all of them.  The class keeps its ``SKETCH`` smallest hashes.
2. Inverted lists map each retained hash to the classes that hold it.  Two similar sets
   share at least ``OVERLAP`` retained hashes (a miss has a chance below 1e-5), so they
   also share one among all but the ``OVERLAP - 1`` most common hashes of either; only
   those rarer ones are listed, which keeps licence lines and the like out.
3. Each list proposes its members against one hub, the class whose hashes are the most
   common of all, usually the text that the others were copied from.  Proposals go
   through an estimate from the sketch of the union and then the exact similarity of the
   full sets.  Lists whose members all ended in one group are done.
4. In the other lists every pair that is still in different groups is compared: short
   lists pair by pair, long ones in blocks that return only the links that join groups.
   So no link that could join two groups is skipped, and a large group of copies never
   lists its own pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import rows_by_id, saved
from larder.llm.words import Words, mix, scan, slices
from larder.operators.graph import link_components

SHINGLE = 5
SIMILARITY = 75  # percent
SKETCH = 32
OVERLAP = 12
SHORT_LIST = 32  # members up to which a list is joined with itself; longer ones are compared in blocks
BLOCK = 1024
TEXT_AT_ONCE = 1 << 21  # bytes of text hashed at a time; the numbers made of them take about ten times as much
COLUMNS = 4096  # shingles compared at a time within a block
_PLACES = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """For each text, its sorted distinct shingle hashes, as non-negative 64-bit integers."""
    h, n = words.hash, len(words.hash)
    windows = np.zeros(max(0, n - SHINGLE + 1), np.uint64)
    for j in range(SHINGLE if len(windows) else 0):
        windows += h[j : j + len(windows)] * _PLACES[j]
    windows = mix(windows) >> np.uint64(1)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            found = np.sort(windows[a : b - SHINGLE + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))].view(np.int64)
        elif b > a:
            whole = (h[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield (mix(np.array([whole])) >> np.uint64(1)).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_AT_ONCE):
        sets = list(shingle_sets(scan(batch.column("text"))))
        digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                _lists([s[:SKETCH] for s in sets]),
            ],
            names=["doc_id", "n_shingles", "digest", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_AT_ONCE):
        sets = _lists(list(shingle_sets(scan(batch.column("text")))))
        yield pa.record_batch([batch.column("doc_id"), sets], names=["id", "shingles"])


def _postings(classes: DataFrame) -> DataFrame:
    """value, id, n, sketch weight: the rarer retained hashes of every class, where shared."""
    held = classes.select("id", F.explode("sketch").alias("value"))
    common = held.groupBy("value").agg(F.count("*").alias("holders")).filter("holders > 1")
    # Sets below 24 shingles and their partners are held whole, so 75 % of them is exact.
    needed = F.least(F.lit(OVERLAP), F.ceil(F.col("n") * SIMILARITY / 100))
    ranked = (
        held.join(common, "value")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"),  # SKETCH at most
            F.sum("holders").alias("weight"),
        )
        .join(classes.select("id", "n"), "id")
    )
    listed = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - needed + 1).cast("int"))
    return ranked.select("id", "n", "weight", F.explode(listed).alias("s")).select(
        F.col("s.value").alias("value"), "id", "n", "weight"
    )


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) that the sketch of their union doesn't rule out."""
    sketches = classes.select("id", "n", "sketch")
    union = F.slice(F.sort_array(F.array_union("sa", "sb")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sa", "sb"), union))
    return (
        pairs.distinct()
        .join(sketches.toDF("a", "na", "sa"), "a")
        .join(sketches.toDF("b", "nb", "sb"), "b")
        .filter(100 * F.least("na", "nb") >= SIMILARITY * F.greatest("na", "nb"))
        .filter(SKETCH * shared >= OVERLAP * F.size(union))
        .select("a", "b")
    )


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and full shingle set of the wanted documents."""
    chosen = rows_by_id(docs.select("doc_id", "text"), ids)
    sets = chosen.mapInArrow(_full_sets, "id long, shingles array<long>")
    return saved(sets.dropDuplicates(["id"]), "near-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    both = F.size(F.array_intersect("xa", "xb"))
    return (
        pairs.join(sets.toDF("a", "xa"), "a")
        .join(sets.toDF("b", "xb"), "b")
        .filter(100 * both >= SIMILARITY * (F.size("xa") + F.size("xb") - both))
        .select("a", "b")
    )


def _joining_links(block: pa.Table) -> pa.Table:
    """Links between similar sets of one block, as few as join all groups that they can join."""
    ids = block["id"].to_numpy()
    shingles = block["shingles"].combine_chunks()
    size = np.diff(shingles.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), size)
    _, place, holders = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = holders[place] > 1
    _, place = np.unique(place[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    both = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        a, b = np.searchsorted(place, [low, low + COLUMNS])
        held = np.zeros((len(ids), COLUMNS), np.float32)
        held[owner[a:b], place[a:b] - low] = 1
        both += held @ held.T
    linked = 100 * both >= SIMILARITY * (size[:, None] + size[None, :] - both)
    _, group = np.unique(block["group"].to_numpy(), return_inverse=True)
    links = []
    for i in range(len(ids)):
        for j in np.flatnonzero(linked[i] & (group != group[i])).tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((ids[i], ids[j]))
    return pa.table(
        {"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())}
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Long lists cut into blocks of about ``BLOCK`` members, each pair of blocks laid side by side."""
    cut = members.withColumn("blocks", F.ceil(F.col("holders") / BLOCK).cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    return cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "group"
    )


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select("a").union(pairs.select("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept.

    ``docs`` needs doc_id (integer) and text; other columns are ignored.  One row comes
    back per row.  A null or wordless text has no shingles and is its own group.  Rows
    without a doc_id take part but cannot lead a group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = saved(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>"),
        "near-sketches",
    )
    classes = saved(
        rows.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.first("n_shingles").alias("n"),
            F.first("sketch").alias("sketch"),
        ),
        "near-classes",
    )
    postings = saved(_postings(classes), "near-postings")
    hubs = postings.groupBy("value").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub"))
    stars = (
        postings.join(hubs, "value")
        .filter(F.col("id") != F.col("hub"))
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    )
    likely = saved(_likely(stars, classes), "near-pairs")
    links = saved(_confirmed(likely, _sets_of(docs, _ends(likely))), "near-links")
    groups = link_components(links)

    placed = postings.join(groups.toDF("id", "group"), "id", "left").select(
        "value", "id", "n", F.coalesce("group", "id").alias("group")
    )
    lists = placed.groupBy("value").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("holders")
    )
    undecided = lists.filter("low < high").select("value", "holders")
    members = saved(placed.join(undecided, "value"), "near-undecided")
    short = members.filter(F.col("holders") <= SHORT_LIST).select("value", "id", "group")
    pairs = (
        short.withColumnRenamed("id", "a")
        .join(short.toDF("value", "b", "group_b"), "value")
        .filter("group < group_b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    likely = saved(_likely(pairs, classes), "near-pairs")
    long = members.filter(F.col("holders") > SHORT_LIST)
    sets = _sets_of(docs, _ends(likely).union(long.select("id")))
    joining = (
        _blocks(long).join(sets, "id").groupBy("value", "i", "j").applyInArrow(_joining_links, "a long, b long")
    )
    groups = link_components(links.union(_confirmed(likely, sets)).union(joining))

    grouped = classes.join(groups.toDF("id", "group"), "id", "left").select(
        "digest", F.coalesce("group", "id").alias("group")
    )
    component = F.coalesce("group", "doc_id")
    return rows.join(grouped, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )
