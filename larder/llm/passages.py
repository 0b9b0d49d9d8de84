"""Passages that repeat across documents, from a sparse suffix array.

Of all word positions only anchors are kept: the anchor of a window of ``MIN_WORDS`` words is
the position, among its first ``WINDOW``, whose four-word hash is the least.  It depends on
the words alone, so equal windows have equal anchors.  The text from an anchor on is a
suffix.  Suffixes are sorted over the cluster: by the words that all windows of the anchor
hold, then by the rest of ``MIN_WORDS`` words, then by the words before the anchor.

Neighbours in that order are compared.  If a suffix agrees with one of another document in
all of these words, every window of its anchor repeats, and the match reaches to the left
and right as far as such windows go on.  If it agrees with none in the first part, no window
does.  Only where a suffix agrees with others in part, as at the ends of a passage and
around edits, its single windows are looked up by their hash.  No repeat is missed, however many
documents hold a part of it, and a common passage is never gathered: its suffixes may lie in
many partitions, and those at a cut are looked up like the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import saved
from larder.llm.words import code_points, mix, scan, slices

MIN_WORDS = 50
GRAM = 4
WINDOW = 20
AFTER = MIN_WORDS - WINDOW + 1  # words from an anchor on that lie in all of its windows
BEFORE = WINDOW - 1  # words before an anchor that lie in one of its windows
CHUNK = 10
COMPARED = 1 << 20  # suffixes compared at a time
_PLACES = mix(np.arange(1, CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def _combined(h: np.ndarray, offsets: list[int]) -> np.ndarray:
    """For each position, one hash of the values at these offsets from it; zero beyond the end."""
    padded = np.concatenate([h, np.zeros(offsets[-1], np.uint64)])
    out = np.zeros(len(h), np.uint64)
    for j, offset in enumerate(offsets):
        out += padded[offset : offset + len(h)] * _PLACES[j]
    return mix(out)


def _stretches(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position, by chunks of which the last may overlap."""
    chunks = _combined(h, list(range(CHUNK)))
    return _combined(chunks, [*range(0, width - CHUNK, CHUNK), width - CHUNK]).view(np.int64)


def anchors(h: np.ndarray) -> np.ndarray:
    """The anchor of each window of ``MIN_WORDS`` words, in order of the windows."""
    n = len(h) - MIN_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64)
    grams = _combined(h, list(range(GRAM)))[: n + WINDOW - 1]
    return np.arange(n) + np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(axis=1)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of every text, with hashes of the words after and before them."""
    for batch in slices(batches, "text"):
        words = scan(batch.column("text"))
        first = words.first.tolist()
        places = [np.unique(anchors(words.hash[a:b])) for a, b in zip(first, first[1:])]
        row = np.repeat(np.arange(len(places)), [len(p) for p in places])
        place = np.concatenate([np.zeros(0, np.int64), *places])
        # Texts are set apart, so that no hash runs into the next one.
        gaps = MIN_WORDS * (np.repeat(np.arange(len(places)), np.diff(words.first)) + 1)
        apart = np.zeros(len(words.hash) + MIN_WORDS * (len(places) + 1), np.uint64)
        apart[np.arange(len(words.hash)) + gaps] = words.hash
        at = words.first[row] + place + MIN_WORDS * (row + 1)
        hashes = _stretches(apart, AFTER)[at], _stretches(apart, MIN_WORDS)[at], _stretches(apart, BEFORE)[at - BEFORE]
        columns = [batch.column("doc_id").take(pa.array(row)), pa.array(place, pa.int32()), *map(pa.array, hashes)]
        yield pa.record_batch(columns, names=["doc_id", "place", "near", "after", "before"])


def _settle(table: pa.Table) -> pa.RecordBatch:
    """Compare neighbours in a stretch of the sorted suffixes; those that repeat nothing are left out.

    ``other`` is a document with the same words around the anchor.  ``look_up`` marks suffixes
    whose windows have to be compared one by one: those without such a document, and of those
    with one, two of different documents that stand for all.
    """
    doc, near, after, before = (table.column(c).to_numpy() for c in ("doc_id", "near", "after", "before"))
    n = len(doc)
    opens = np.ones(n, bool)
    opens[1:] = near[1:] != near[:-1]
    alike = opens.copy()
    alike[1:] |= (after[1:] != after[:-1]) | (before[1:] != before[:-1])
    group, low = np.cumsum(opens) - 1, np.flatnonzero(opens)
    run, start = np.cumsum(alike) - 1, np.flatnonzero(alike)
    end = np.append(start[1:], n) - 1
    least, greatest = doc[start][run], doc[end][run]  # equal suffixes are in order of document
    settled = least != greatest
    cut = (group == 0) | (group == group[-1])  # may go on in another stretch
    several = (np.minimum.reduceat(doc, low) != np.maximum.reduceat(doc, low))[group] | cut
    mixed = (np.add.reduceat(alike.astype(np.int64), low) > 1)[group] | cut
    at = np.arange(n)
    look_up = np.where(settled, mixed & ((at == start[run]) | (at == end[run])), several)
    kept = np.flatnonzero(settled | look_up)
    other = pa.array(np.where(doc == least, greatest, least)[kept], mask=~settled[kept])
    columns = [pa.array(doc[kept]), table.column("place").combine_chunks().take(pa.array(kept)), other, pa.array(look_up[kept])]
    return pa.record_batch(columns, names=["doc_id", "place", "other", "look_up"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= COMPARED:
            yield _settle(pa.Table.from_batches(waiting))
            waiting = []
    if waiting:
        yield _settle(pa.Table.from_batches(waiting))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows known to repeat, and single windows to look up by ``words``, their hash.

    Both have their first and last window, by its first word, and their ends in code points.
    """
    names = ["doc_id", "first_word", "last_word", "start", "end", "other", "words"]
    for batch in slices(batches, "text"):
        words = scan(batch.column("text"))
        whole, points = _stretches(words.hash, MIN_WORDS), code_points(words.data)
        rows = []
        for i, found in enumerate(batch.column("places")):
            low, high = words.first[i : i + 2]
            place, other, look_up = (found.values.field(k) for k in ("place", "other", "look_up"))
            place = place.to_numpy()
            anchor = anchors(words.hash[low:high])
            partner, asked = np.full(high - low, -1), np.zeros(high - low, bool)
            known = np.zeros(high - low, bool)
            known[place] = other.is_valid().to_numpy(zero_copy_only=False)
            partner[place] = other.fill_null(-1).to_numpy()
            asked[place] = look_up.to_numpy(zero_copy_only=False)
            sure = np.flatnonzero(known[anchor])
            breaks = np.flatnonzero(np.diff(sure) > 1) + 1
            first, last = (sure[np.r_[0, breaks]], sure[np.r_[breaks - 1, -1]]) if len(sure) else (sure, sure)
            single = np.flatnonzero(asked[anchor])
            a, b = np.r_[first, single], np.r_[last, single]
            at, unknown = len(first), np.zeros(len(first), np.int64)
            base = points[words.offset[i]]
            ends = points[words.start[low + a]] - base, points[words.end[low + b + MIN_WORDS - 1]] - base
            is_single = np.arange(len(a)) >= at
            rows.append((np.full(len(a), i), a, b, *ends, partner[anchor[a]], np.r_[unknown, whole[low + single]], is_single))
        row, a, b, start, end, other, key, single = (np.concatenate(c) for c in zip(*rows))
        columns = [batch.column("doc_id").take(pa.array(row)), *(pa.array(c) for c in (a, b, start, end))]
        columns += [pa.array(other, mask=single), pa.array(key, mask=~single)]
        yield pa.record_batch(columns, names=names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, start, end (code points), n_words and other_doc of every repeated passage.

    A passage is a stretch of a document covered by runs of at least ``MIN_WORDS`` words
    that also stand in another document.  ``other_doc`` holds one of these runs too.  Letter
    case A-Z and the kind of white space do not matter.  Null and shorter texts have none;
    rows without a doc_id are left out.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    order = ["near", "after", "before", "doc_id", "place"]
    suffixes = docs.mapInArrow(_suffixes, "doc_id long, place int, near long, after long, before long")
    array = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = saved(array.mapInArrow(_neighbours, "doc_id long, place int, other long, look_up boolean"), "anchors")
    places = found.groupBy("doc_id").agg(F.collect_list(F.struct("place", "other", "look_up")).alias("places"))
    schema = "doc_id long, first_word long, last_word long, start long, end long, other long, words long"
    runs = saved(docs.join(places, "doc_id").mapInArrow(_runs, schema), "runs")  # places: at most the words of a text
    windows = runs.filter("words IS NOT NULL")
    holders = windows.groupBy("words").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
    matched = windows.join(holders.filter("least < greatest"), "words").withColumn(
        "other", F.when(F.col("doc_id") == F.col("least"), F.col("greatest")).otherwise(F.col("least"))
    )
    repeated = runs.filter("words IS NULL").drop("words").unionByName(matched.drop("words", "least", "greatest"))
    ordered = Window.partitionBy("doc_id").orderBy("first_word")
    reached = F.max("last_word").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeated.withColumn("opens", F.when(F.col("first_word") > reached + MIN_WORDS, 1).otherwise(0))
        .withColumn("passage", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last_word") + MIN_WORDS - F.min("first_word")).alias("n_words"),
            F.min("other").alias("other_doc"),
        )
        .drop("passage")
    )
