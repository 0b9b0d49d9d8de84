"""Benchmark passages in texts, edited ones included.

Edit distance between word sequences is turned into Hamming distance by the random walk
of Chakraborty, Goldenberg and Koucky: both sequences are read by a pointer that, at
every step, advances or stays by a random bit chosen by the step and the word under it.
Sequences a few edits apart soon read the same words at the same steps again.

Locality-sensitive hashing then samples a few steps of the walk.  Each repetition has its
own bits and steps; from every word of every text a walk begins, as long as a benchmark
item at most, and is given up at the first sampled word with which no item goes on.
Items are entered at several anchors, so that edits near one leave the others.  Whatever
agrees in all samples of a repetition is compared with the item by exact edit distance.
There are as many repetitions as it takes to find ``RECALL`` of a block's own items when
they are edited up to the limit.

Items of fewer than ``SHORT_ITEM`` words leave too little to sample.  They are cut into one
piece more than the edits they may have, so one piece is always left whole; texts are looked
through for the pieces, and the same exact comparison follows.  No short item is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import saved
from larder.llm.words import code_points, mix, scan, slices

RECALL = 0.95  # share of items, edited up to the limit, that the repetitions must find
PROBES = 200  # items on which that is measured, spread evenly over a block
MAX_REPETITIONS = 32
SAMPLES = 5
SPACING = (3, 6)  # steps between samples; the walk has then mostly moved on to another word
STEPS = 5 * SAMPLES  # a walk covers about half as many words
ANCHORS = 4
SHORT_ITEM = 15  # words from which the walks are sampled
MAX_EDITS = 0.2  # of the item's words
ITEM_BLOCK = 20_000  # items searched for in one pass over the texts


class Index(NamedTuple):
    """Sampled walks of a block of benchmark items."""

    items: list[np.ndarray]  # word hashes
    vocabulary: np.ndarray  # sorted word hashes; symbol i + 1 stands for entry i, 0 for others
    advance: np.ndarray  # [repetition, step, symbol] -> 0 or 1
    steps: np.ndarray  # [repetition, sample] -> step
    prefixes: list[list[np.ndarray]]  # [repetition][sample] -> sorted keys of all items so far
    entries: list[dict[int, list[tuple[int, int]]]]  # [repetition]: full key -> (item, anchor)
    pieces: dict[int, dict[int, list[tuple[int, int]]]]  # [words of the piece]: key -> (item, offset), of short items


def _extend(key, symbol):
    return mix(key * np.uint64(31) + symbol.astype(np.uint64) + np.uint64(1))


def allowed_edits(n_words: int) -> int:
    return int(MAX_EDITS * n_words)


def _piece_keys(symbols: np.ndarray, size: int) -> np.ndarray:
    """A key for every run of ``size`` symbols."""
    key = np.zeros(len(symbols) - size + 1, np.uint64)
    for j in range(size):
        key = _extend(key, symbols[j : j + len(key)])
    return key


def build_index(items: list[np.ndarray], repetitions: int, seed: int = 7) -> Index:
    rng = np.random.default_rng(seed)
    vocabulary = np.unique(np.concatenate(items)) if items else np.zeros(0, np.uint64)
    advance = rng.integers(0, 2, (repetitions, STEPS, len(vocabulary) + 1), dtype=np.int8)
    gaps = rng.integers(*SPACING, (repetitions, SAMPLES))
    steps = np.cumsum(gaps, axis=1) - gaps[:, :1]  # the first sample is the word that the walk begins with
    pieces: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for i, item in enumerate(items):
        if 0 < len(item) < SHORT_ITEM:
            symbols, parts = np.searchsorted(vocabulary, item) + 1, allowed_edits(len(item)) + 1
            cuts = [len(item) * p // parts for p in range(parts + 1)]
            for low, high in zip(cuts, cuts[1:]):
                key = int(_piece_keys(symbols[low:high], high - low)[0])
                pieces.setdefault(high - low, {}).setdefault(key, []).append((i, low))
    prefixes, entries = [], []
    for r in range(repetitions):
        seen, full = [set() for _ in range(SAMPLES)], {}
        for i, item in enumerate(items):
            if len(item) < SHORT_ITEM:
                continue
            symbols = np.searchsorted(vocabulary, item) + 1
            for anchor in sorted({len(item) * a // ANCHORS for a in range(ANCHORS)}):
                at, key, n = anchor, np.zeros(1, np.uint64), 0
                for step in range(STEPS):
                    if at >= len(item) or n == SAMPLES:
                        break
                    if step == steps[r, n]:
                        key = _extend(key, symbols[at : at + 1])
                        seen[n].add(int(key[0]))
                        n += 1
                    at += int(advance[r, step, symbols[at]])
                if n == SAMPLES:
                    full.setdefault(int(key[0]), []).append((i, anchor))
        prefixes.append([np.array(sorted(s), np.uint64) for s in seen])
        entries.append(full)
    return Index(items, vocabulary, advance, steps, prefixes, entries, pieces)


def _position_in(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, values), max(0, len(keys) - 1))
    return at, (keys[at] == values) if len(keys) else np.zeros(len(values), bool)


def repetitions_for(items: list[np.ndarray], recall: float = RECALL) -> int:
    """The fewest repetitions that find this share of the items once they have all edits allowed."""
    items = [x for x in items if len(x) >= SHORT_ITEM]
    items = items[:: -(-len(items) // PROBES) or 1]
    rng = np.random.default_rng(11)
    text, begins = [], []
    for item in items:
        words = item.tolist()
        for _ in range(allowed_edits(len(item))):
            at, new = int(rng.integers(len(words))), int(rng.integers(1 << 63))
            words[at : at + 1] = [[new], [], [new, words[at]]][rng.integers(3)]
        begins.append(len(text))
        text += words + rng.integers(1 << 63, size=STEPS).tolist()
    hashes, n = np.array(text, np.uint64), 4
    while items and n < MAX_REPETITIONS:
        found = candidates(hashes, build_index(items, n))
        near = {i for i, at in found if abs(at - begins[i]) <= max(2, allowed_edits(len(items[i])))}
        if len(near) >= recall * len(items):
            break
        n += 2
    return n


def _short_candidates(symbols: np.ndarray, index: Index) -> Iterator[tuple[int, int]]:
    """(item, word at which it would begin), for every piece of a short item."""
    for size, entries in index.pieces.items():
        if len(symbols) >= size:
            keys, known = _piece_keys(symbols, size), np.array(sorted(entries), np.uint64)
            for at in np.flatnonzero(_position_in(known, keys)[1]).tolist():
                for item, offset in entries[int(keys[at])]:
                    yield item, at - offset


def candidates(hashes: np.ndarray, index: Index) -> set[tuple[int, int]]:
    """(item, word at which it would begin), for every full agreement of a repetition and every piece."""
    at, known = _position_in(index.vocabulary, hashes)
    symbols = np.concatenate([np.where(known, at + 1, 0), np.zeros(STEPS, np.int64)]).astype(np.int32)
    possible = np.flatnonzero(known)
    found = set(_short_candidates(symbols[: len(hashes)], index))
    for r in range(len(index.steps)):
        start = place = possible
        key, n = np.zeros(len(start), np.uint64), 0
        for step in range(STEPS):
            if step == index.steps[r, n]:
                key = _extend(key, symbols[place])
                going = _position_in(index.prefixes[r][n], key)[1]
                start, place, key = start[going], place[going], key[going]
                n += 1
                if n == SAMPLES or not len(start):
                    break
            place = place + index.advance[r, step, symbols[place]]
        for s, k in zip(start.tolist(), key.tolist()) if n == SAMPLES else ():
            found.update((item, s - anchor) for item, anchor in index.entries[r].get(k, ()))
    return found


def closest(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and the end of the first such part.

    Myers' bit-parallel recurrence over whole words, in integers of any length.
    """
    m = len(item)
    where: dict[int, int] = {}
    for i, w in enumerate(item):
        where[w] = where.get(w, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance, best = full, 0, m, (m, 0)
    for j, w in enumerate(text):
        same = where.get(w, 0)
        x = same | minus
        diagonal = ((((same & plus) + plus) ^ plus) | same) & full
        up = minus | (full & ~(diagonal | plus))
        down = plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(x | up))
        minus = up & x
        best = min(best, (distance, j + 1))
    return best


def _search(batch: pa.RecordBatch, index: Index, ids: list) -> pa.RecordBatch:
    words = scan(batch.column("text"))
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for item, begin in sorted(candidates(words.hash, index)):
        target = index.items[item].tolist()
        edits = allowed_edits(len(target))
        slack = edits if len(target) < SHORT_ITEM else max(2, edits)
        row = int(np.searchsorted(words.first, max(0, begin + len(target) // 2), side="right")) - 1
        row = min(row, len(words.first) - 2)
        first, last = int(words.first[row]), int(words.first[row + 1])
        known = found.setdefault((row, item), [])
        if any(a - slack <= begin <= a + slack for a, _, _ in known):
            continue
        low, high = max(first, begin - slack), min(last, begin + len(target) + slack)
        part = words.hash[low:high].tolist() if low < high else []
        distance, end = closest(target, part)
        if distance > edits:
            continue
        _, back = closest(target[::-1], part[:end][::-1])
        known.append((low + end - back, low + end, distance))
    rows = [(row, item, *span) for (row, item), spans in found.items() for span in spans]
    points = code_points(words.data)
    base = points[words.offset]
    return pa.record_batch(
        [
            batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
            pa.array([ids[r[1]] for r in rows], pa.int64()),
            pa.array([points[words.start[r[2]]] - base[r[0]] for r in rows], pa.int64()),
            pa.array([points[words.end[r[3] - 1]] - base[r[0]] for r in rows], pa.int64()),
            pa.array([r[4] for r in rows], pa.int64()),
        ],
        names=["doc_id", "item_id", "start", "end", "edits"],
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """doc_id, item_id, start, end (code points) and edits, one row per passage found.

    ``benchmark`` has item_id and text.  Null and wordless texts match nothing, nor do items of
    fewer than ``min_words`` words; raise it if the benchmark has answers such as "yes".  A fifth
    of an item's words may be edited, so items of up to four words are found unchanged only.
    Repeated rows of ``docs`` have their passages each; repeated items count once.

    The items are searched for in blocks of at most ``ITEM_BLOCK``, which is all that tasks and
    the driver hold of them: with several blocks, each one's passages are written before the next.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def passages_of(block: int) -> DataFrame:
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = scan(pa.array([r.text for r in mine], pa.string()))
        hashes = [found.hash[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        kept = [i for i, h in enumerate(hashes) if len(h) >= max(1, min_words)]
        wanted, ids = [hashes[i] for i in kept], [mine[i].item_id for i in kept]
        index = build_index(wanted, repetitions_for(wanted))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                yield _search(batch, index, ids)

        return rows.mapInArrow(search, "doc_id long, item_id long, start long, end long, edits long")

    if blocks == 1:
        return passages_of(0)
    return reduce(DataFrame.union, [saved(passages_of(b), "leaks") for b in range(blocks)])
