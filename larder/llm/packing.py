"""Best-fit packing of token sequences by hierarchical merging of underfull bins.

Long documents are cut into full pieces; everything else stays whole.  Each task packs
its share of pieces best-fit, largest first.  Bins that are nearly full are finished;
the others go on, as items of their combined length, to a round with an eighth of the
tasks, where they are packed best-fit again, until one group holds them all or a round
no longer saves bins.  A task never holds more than about ``GROUP`` items of a few bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import saved
from larder.llm.tokens import encoder
from larder.llm.words import slices

GROUP = 200_000
FAN_IN = 8
NEARLY_FULL = 4  # free places with which a bin is finished

ITEM = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every piece; null texts hold only the end id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, bounds = encoder(vocabulary).encode(batch.column("text"), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            size = np.diff(bounds)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, size[row] - start)
            first = bounds[row] + start
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(i)
        else:
            room, chosen = capacity, len(bins)
            bins.append([i])
        room -= size
        if room:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return bins


def _pack_round(bins: DataFrame, groups: int, capacity: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        items = table["items"].combine_chunks()
        merged = best_fit(table["size"].to_pylist(), capacity)
        order = [i for b in merged for i in b]
        moved = items.take(pa.array(order, pa.int64()))
        counts = np.diff(moved.offsets.to_numpy())
        ends = np.concatenate(([0], np.cumsum([len(b) for b in merged])))
        bounds = np.concatenate(([0], np.cumsum(counts)))[ends]
        parts = moved.flatten()
        fields = {f.name: parts.field(f.name) for f in parts.type}
        before = np.concatenate(([0], np.cumsum(fields["length"].to_numpy())))
        fields["offset"] = pa.array(before[:-1] - np.repeat(before[bounds[:-1]], np.diff(bounds)))
        whole = pa.StructArray.from_arrays(list(fields.values()), fields=list(parts.type))
        for at in range(0, len(merged), 10_000):
            to = min(at + 10_000, len(merged))
            low, high = bounds[at], bounds[to]
            yield pa.record_batch(
                [
                    pa.array(before[bounds[at + 1 : to + 1]] - before[bounds[at:to]], pa.int64()),
                    pa.ListArray.from_arrays(pa.array((bounds[at : to + 1] - low).astype(np.int32)), whole[low:high]),
                ],
                names=["size", "items"],
            )

    return bins.repartition(groups).mapInArrow(pack, f"size long, items array<{ITEM}>")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: gapless sequences of at most ``capacity`` tokens.

    ``pieces`` is the result of ``cut_pieces``.  Sequence ids are distinct, not consecutive.
    """
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    pieces = saved(pieces, "pieces")
    waiting = pieces.select(F.col("length").alias("size"), F.array(item).alias("items"))
    left, finished = pieces.count(), []
    groups = max(1, -(-left // GROUP))
    while True:
        packed = saved(_pack_round(waiting, groups, capacity), "bins")
        waiting = packed.filter(F.col("size") < capacity - NEARLY_FULL)
        still = waiting.count()
        if groups == 1 or still > 0.999 * left:
            finished.append(packed)
            break
        finished.append(packed.filter(F.col("size") >= capacity - NEARLY_FULL))
        left, groups = still, max(1, -(-groups // FAN_IN), -(-still // GROUP))
    bins = finished[0]
    for more in finished[1:]:
        bins = bins.union(more)
    numbered = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "items")
    return numbered.select("sequence_id", F.inline("items"))
