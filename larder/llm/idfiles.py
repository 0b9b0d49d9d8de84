"""Corpora of token ids in compressed binary files, in document order.

``write_ids`` sorts documents by doc_id over the cluster and writes one file per range:
groups of coded ids, then the documents' ids and lengths, then where everything lies.
Documents without a doc_id come first; their lengths are stored as negative numbers.
``read_ids`` reads the files back, each in one task and one group at a time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.codec import BLOCK, GROUP_BLOCKS, decode_group, encode_group
from larder.llm.staging import saved
from larder.llm.storage import create, new_file, reopen
from larder.llm.tokens import encoder
from larder.llm.words import slices

GROUP_IDS = BLOCK * GROUP_BLOCKS
_END = "<QQ4s"


def write_ids(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """file, first_doc, n_docs and n_ids of every file written; null texts hold only the end id."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, waiting, held, groups, docs_in, lengths = "", None, [], 0, [], [], []

        def flush(least: int) -> None:
            nonlocal waiting, held
            while held > least:
                ids = np.concatenate(waiting)
                data = encode_group(ids[:GROUP_IDS])
                groups.append(len(data))
                out.write(data)
                waiting, held = [ids[GROUP_IDS:]], max(0, held - GROUP_IDS)

        for batch in slices(batches, "text"):
            if out is None:
                path = new_file(folder, ".ids")
                out = create(path)
            ids, bounds = encoder(vocabulary).encode(batch.column("text"), end_id)
            waiting.append(ids)
            held += len(ids)
            names = batch.column("doc_id")
            docs_in.append(names.fill_null(0).to_numpy())
            lengths.append(np.diff(bounds) * np.where(names.is_null().to_numpy(zero_copy_only=False), -1, 1))
            flush(GROUP_IDS)
        if out is None:
            return
        flush(0)
        doc_ids, sizes = np.concatenate(docs_in), np.concatenate(lengths)
        table = zlib.compress(
            doc_ids.astype("<i8").tobytes() + sizes.astype("<i8").tobytes() + np.array(groups, "<i8").tobytes(), 1
        )
        out.write(table + struct.pack(_END, len(table), len(doc_ids), b"IDSF"))
        out.close()
        first = int(doc_ids[0]) if sizes[0] > 0 else None
        yield pa.record_batch(
            [pa.array([path]), pa.array([first], pa.int64()), pa.array([len(doc_ids)]), pa.array([int(np.abs(sizes).sum())])],
            names=["file", "first_doc", "n_docs", "n_ids"],
        )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_ids long"), "id-files")


def _read_file(path: str, start: int) -> Iterator[pa.RecordBatch]:
    with reopen(path) as f:
        end = f.size() - struct.calcsize(_END)
        size, n, magic = struct.unpack(_END, f.read_at(struct.calcsize(_END), end))
        if magic != b"IDSF":
            raise ValueError(f"not a complete file of token ids: {path}")
        table = np.frombuffer(zlib.decompress(f.read_at(size, end - size)), "<i8")
        doc_ids, lengths, groups = np.split(table, [n, 2 * n])
        unnamed, lengths = lengths < 0, np.abs(lengths)
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        offset = seen = first = 0
        rest = np.zeros(0, np.uint32)
        for group in groups.tolist():
            ids = np.concatenate([rest, decode_group(f.read_at(group, offset))])
            offset += group
            done = int(np.searchsorted(bounds, seen + len(ids), side="right")) - 1
            at = bounds[first : done + 1] - seen
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.record_batch(
                [
                    pa.array(doc_ids[first:done], mask=unnamed[first:done]),
                    pa.array(start + bounds[first:done]),
                    pa.array(lengths[first:done]),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )
            rest, seen, first = ids[at[-1] :], int(bounds[done]), done


def read_ids(spark: SparkSession, files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the files.

    ``files`` is the result of ``write_ids``: one row per file, which is all that is ordered
    on the driver.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_file(row["file"], row["start"])

    listed = sorted(files.collect(), key=lambda r: (r.first_doc is not None, r.first_doc))
    starts = np.cumsum([0, *(r.n_ids for r in listed)]).tolist()
    rows = [(r.file, s) for r, s in zip(listed, starts)]
    tasks = spark.createDataFrame(rows, "file string, start long").repartition(max(1, len(rows)))
    return tasks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
