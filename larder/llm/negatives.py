"""Hard negatives: rows of another label that score close to an anchor's positives.

Inner products above a threshold are found by coordinates (the LEMP method).  Rows are
sorted by length and cut into buckets.  For a query q and a bucket whose rows are at most
l long, a row p can only reach the threshold t if the angle between q and p is at most
arccos(t / (|q| l)).  If no angle is that small, the bucket is left out.  Otherwise each
coordinate of p, as a share of its length, must lie in a range around that of q: the ranges
of q's largest coordinates are looked up in the bucket's sorted lists of values, and rows
that lie in all of them are compared exactly.  Where the shortest list still covers a large
part of the bucket, the whole bucket is compared, for all such queries at once.

Queries are sent to all tasks in blocks of a fixed size, and each block makes one pass over
the rows; no row meets another outside a task, and each task returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import saved

SCALE = 256
LARGEST = 1 << 20  # of a scaled component, so that inner products stay exact in doubles
BUCKET = 4096  # rows
BLOCK = 16_384  # queries sent to all tasks at once
FOCUS = 6  # coordinates looked up for a query
SPARSE = 0.1  # share of a bucket up to which the candidates of one query are compared alone
SLACK = 1e-9  # for rounding, when an angle is compared
LOW_PERCENT, HIGH_PERCENT = 80, 100
POSITIVES, NEGATIVES = 5, 5


class Queries(NamedTuple):
    """Vectors in search of the best rows that score between ``low`` and ``high``."""

    number: np.ndarray  # given back with each row found
    self_id: np.ndarray  # the row that is not its own partner
    label: np.ndarray
    vector: np.ndarray  # float64, whole numbers
    low: np.ndarray
    high: np.ndarray


class Bucket(NamedTuple):
    """Rows of similar length, in order of id."""

    ids: np.ndarray
    labels: np.ndarray
    vector: np.ndarray
    length: np.ndarray


def scaled_rows(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """id, label, vector (each component times ``scale``, rounded down) and squared length.

    ``rows`` has vec_id, label and the vector.  Rows with a null id, label or vector, or with
    a component that is null, not finite or beyond ``LARGEST`` after scaling, are left out.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale <= LARGEST))
    return (
        rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
        .withColumn("length2", F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x))
    )


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _bucket(table: pa.Table) -> Bucket:
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    vector = _matrix(table.column("vector"), len(ids))[order]
    return Bucket(ids[order], table.column("label").to_numpy()[order], vector, np.sqrt((vector**2).sum(axis=1)))


def _best(rows: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the ``keep`` highest scores of each line, the first of equal ones; -inf is none."""
    width = scores.shape[1]
    if width > keep:
        limit = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1 : keep]
        above = scores > limit
        tied = (scores == limit) & (np.cumsum(scores == limit, axis=1) <= keep - above.sum(axis=1, keepdims=True))
        chosen = (above | tied) & (scores > -np.inf)
    else:
        chosen = scores > -np.inf
    line, column = np.nonzero(chosen)
    return rows[line], column


class Search:
    """The best rows so far of each query, over the buckets of one task."""

    def __init__(self, queries: Queries, same_label: bool, keep: int):
        self.q, self.same_label, self.keep = queries, same_label, keep
        n = len(queries.number)
        self.length = np.sqrt((queries.vector**2).sum(axis=1))
        self.unit = queries.vector / np.maximum(self.length, 1)[:, None]
        self.focus = np.argsort(-np.abs(self.unit), axis=1)[:, :FOCUS]
        self.score = np.full((n, keep), -np.inf)
        self.id = np.full((n, keep), np.iinfo(np.int64).max)

    def _angles(self, bucket: Bucket) -> np.ndarray:
        """The largest angle at which a row of the bucket can matter to each query; -1 for none."""
        least = np.maximum(self.q.low, self.score[:, -1])
        size = np.where(least > 0, bucket.length.max(), bucket.length.min()) * self.length
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(size > 0, least / size, np.where(least > 0, np.inf, -1.0))
        angle = np.arccos(np.clip(cosine - SLACK, -1, 1))
        return np.where(cosine > 1 + SLACK, -1.0, angle)

    def _allowed(self, rows: np.ndarray, columns, bucket: Bucket, scores: np.ndarray) -> np.ndarray:
        """``scores`` with -inf where a row is no partner of the query."""
        q = self.q
        same = bucket.labels[columns] == q.label[rows][:, None]
        bad = (same != self.same_label) | (bucket.ids[columns] == q.self_id[rows][:, None])
        bad |= (scores < q.low[rows][:, None]) | (scores > q.high[rows][:, None])
        return np.where(bad, -np.inf, scores)

    def add(self, bucket: Bucket) -> None:
        angle = self._angles(bucket)
        rows = np.flatnonzero(angle >= 0)
        share = bucket.vector / np.maximum(bucket.length, 1)[:, None]
        lists = np.argsort(share, axis=0, kind="stable")
        focus = self.focus[rows]
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        own = np.arccos(np.clip(np.take_along_axis(self.unit[rows], focus, axis=1), -1, 1))
        reach = angle[rows][:, None]
        low = np.cos(np.minimum(np.pi, own + reach)) - SLACK
        high = np.cos(np.maximum(0, own - reach)) + SLACK
        for f in np.unique(focus):
            at = focus == f
            values = share[lists[:, f], f]
            first[at] = np.searchsorted(values, low[at], side="left")
            last[at] = np.searchsorted(values, high[at], side="right")
        covered = last - first
        shortest = covered.argmin(axis=1)
        found = covered.min(axis=1) if len(rows) else np.zeros(0, np.int64)
        for i in np.flatnonzero((found > 0) & (found <= SPARSE * len(bucket.ids))):
            k = shortest[i]
            candidates = lists[first[i, k] : last[i, k], focus[i, k]]
            near = share[candidates[:, None], focus[i]]
            candidates = np.sort(candidates[((near >= low[i]) & (near <= high[i])).all(axis=1)])
            if len(candidates):
                self._take(rows[i : i + 1], candidates, bucket)
        dense = rows[found > SPARSE * len(bucket.ids)]
        for at in range(0, len(dense), 1024):
            self._take(dense[at : at + 1024], slice(None), bucket)

    def _take(self, rows: np.ndarray, columns, bucket: Bucket) -> None:
        """Compare queries with rows of the bucket exactly, and keep the best."""
        scores = self.q.vector[rows] @ bucket.vector[columns].T
        scores = self._allowed(rows, columns, bucket, scores)
        line, column = _best(np.arange(len(rows)), scores, self.keep)
        if not len(line):
            return
        place = np.arange(len(line)) - np.searchsorted(line, line)
        more_score = np.full((len(rows), self.keep), -np.inf)
        more_id = np.full((len(rows), self.keep), np.iinfo(np.int64).max)
        more_score[line, place], more_id[line, place] = scores[line, column], bucket.ids[columns][column]
        score, ids = np.hstack([self.score[rows], more_score]), np.hstack([self.id[rows], more_id])
        order = np.lexsort((ids, -score), axis=1)[:, : self.keep]
        self.score[rows], self.id[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)

    def result(self) -> pa.RecordBatch:
        row, column = np.nonzero(self.score > -np.inf)
        columns = [self.q.number[row], self.id[row, column], self.score[row, column].astype(np.int64)]
        return pa.record_batch([pa.array(c) for c in columns], names=["query", "id", "score"])


def _best_rows(buckets: DataFrame, queries: Queries, same_label: bool, keep: int) -> DataFrame:
    """query, id, score and rank: the ``keep`` best rows of every query, ties by smaller id."""
    sent = buckets.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(sent.value, same_label, keep)
        waiting, held = [], 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, BUCKET - held)
                waiting, held, at = [*waiting, part], held + part.num_rows, at + part.num_rows
                if held == BUCKET:
                    found.add(_bucket(pa.Table.from_batches(waiting)))
                    waiting, held = [], 0
        if held:
            found.add(_bucket(pa.Table.from_batches(waiting)))
        yield found.result()

    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    rows = buckets.mapInArrow(search, "query long, id long, score long")
    return rows.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= keep)


def _queries(rows: list, low: list[int] | None = None, high: list[int] | None = None) -> Queries:
    n = len(rows)
    return Queries(
        np.arange(n),
        np.array([r.id for r in rows], np.int64),
        np.array([r.label for r in rows], np.int64),
        np.array([r.vector for r in rows], np.float64).reshape(n, -1),
        np.full(n, -np.inf) if low is None else np.array(low, np.float64),
        np.full(n, np.inf) if high is None else np.array(high, np.float64),
    )


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` is the result of ``scaled_rows``; ``is_anchor`` says which of them are anchors.
    An anchor's positives are the other rows of its label that score highest with it.  For
    each, the rows of other labels are returned that score highest among those with 80 to
    100 percent of the positive's score.  Ties go to the smaller id.  Positives without such
    rows, as all with a negative score, have no row in the result.  Ids must be unique.
    """
    spark = rows.sparkSession
    buckets = saved(rows.repartitionByRange(F.desc("length2"), "id").sortWithinPartitions(F.desc("length2")), "vectors")
    anchors = buckets.filter(is_anchor)
    blocks = -(-anchors.count() * 2 // BLOCK)  # half full on average, as rows are dealt by hash
    result = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    for block in range(blocks):
        mine = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if not mine:
            continue
        found = _best_rows(buckets, _queries(mine), True, positives).orderBy("query", "rank").collect()
        found = [r for r in found if r.score >= 0]
        low = [-(-LOW_PERCENT * r.score // 100) for r in found]
        high = [HIGH_PERCENT * r.score // 100 for r in found]
        pairs = spark.createDataFrame(
            [(i, mine[r.query].id, r.id, r.score) for i, r in enumerate(found)],
            "query long, anchor_id long, positive_id long, positive_score long",
        )
        if not found:
            continue
        best = _best_rows(buckets, _queries([mine[r.query] for r in found], low, high), False, negatives)
        part = best.join(pairs, "query").select(
            "anchor_id",
            "positive_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        result = result.union(saved(part, "negatives"))
    return result
