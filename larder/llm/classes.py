"""Texts scored by a class-based n-gram model learned from the corpus.

Each word belongs to a class, and a text's probability is the product, over its words, of
the probability of the word's class after the word before it and of the word within its
class.  Classes are found by exchange in two steps:

* The ``FREQUENT`` most common words, and groups of the others by their last two bytes,
  move one by one to the class that raises the likelihood of all neighbouring pairs most,
  until a round no longer pays.
* Every other word of the training texts then takes the class that its own predecessors
  make likeliest.  A word seen a few times leans on the words with its ending.

As a predecessor, a rarer word stands for its ending's group, so that its successor can be
scored without looking it up.  Words never seen in training have their ending's class.

Word counts are exact and cover the whole vocabulary.  The driver holds only tables of
symbols by classes, of fixed size.  Words reach the texts by blocks of documents: each
block asks for its distinct words, so neither texts nor vocabulary are ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import saved
from larder.llm.words import Words, mix, scan, slices

FREQUENT = 4096
ENDINGS = 1024
END = FREQUENT + ENDINGS  # the symbol of the text's end
SYMBOLS = END + 1
CLASSES = 64  # the end has one more of its own
LEAST_GAIN = 1e-4  # of the likelihood; a round that gains less is the last
ENDING_WEIGHT = 4.0  # neighbours that a word borrows from its ending
NO_CONTEXT = CLASSES + 1  # stands for the predecessors of words whose class is settled
BLOCK_BYTES = 16 << 20  # text of a block of documents
END_HASH = -1


def _endings(words: Words) -> np.ndarray:
    """The symbol of each word's last two bytes, A-Z lower-cased."""
    last = words.data[np.stack([np.maximum(words.end - 2, words.start), words.end - 1])].astype(np.uint64)
    last += np.uint64(32) * ((last >= 65) & (last <= 90))
    return (mix(last[1] * np.uint64(256) + last[0]) % np.uint64(ENDINGS)).astype(np.int64) + FREQUENT


def _hashes(words: Words) -> np.ndarray:
    """Word hashes as non-negative integers; ``END_HASH`` is none of them."""
    return (words.hash >> np.uint64(1)).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash), ending and n for every distinct word of ``text``, and one row for the ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 24):
            words = scan(batch.column("text"))
            keys, at, n = np.unique(_hashes(words), return_index=True, return_counts=True)
            columns = np.append(keys, END_HASH), np.append(_endings(words)[at], END), np.append(n, batch.num_rows)
            yield pa.record_batch([pa.array(c) for c in columns], names=["word", "ending", "n"])

    parts = docs.select("text").mapInArrow(count, "word long, ending long, n long")
    return parts.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def symbols_of(hashes: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A word's place among the sorted frequent words, else the symbol of its ending."""
    if not len(frequent):
        return endings
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, endings)


def _with_ends(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with the end after each text, and where each text then begins (n + 1)."""
    n = len(first) - 1
    out = np.full(len(symbols) + n, END, np.int64)
    out[np.arange(len(symbols)) + np.repeat(np.arange(n), np.diff(first))] = symbols
    return out, first + np.arange(n + 1)


def count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """a, b, n: how often symbol b follows symbol a; a text begins after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 24):
            words = scan(batch.column("text"))
            symbols, _ = _with_ends(symbols_of(_hashes(words), _endings(words), frequent), words.first)
            pairs, n = np.unique(np.append(END, symbols[:-1]) * SYMBOLS + symbols, return_counts=True)
            yield pa.record_batch([pa.array(pairs // SYMBOLS), pa.array(pairs % SYMBOLS), pa.array(n)], names=["a", "b", "n"])

    return docs.select("text").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame, frequent: np.ndarray, classes: np.ndarray) -> DataFrame:
    """word (hash), symbol, and contexts: how often a word of each class stands before it.

    Frequent words have one context, ``NO_CONTEXT``, with their count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 24):
            words = scan(batch.column("text"))
            hashes = _hashes(words)
            own = symbols_of(hashes, _endings(words), frequent)
            before = np.full(len(own), END)
            before[1:] = own[:-1]
            before[words.first[:-1][np.diff(words.first) > 0]] = END
            cell = np.where(own < FREQUENT, NO_CONTEXT, classes[before])
            order = np.lexsort((cell, hashes))
            h, c = hashes[order], cell[order]
            new = np.append(True, (h[1:] != h[:-1]) | (c[1:] != c[:-1])) if len(h) else np.zeros(0, bool)
            at = np.flatnonzero(new)
            yield pa.record_batch(
                [
                    pa.array(h[at]),
                    pa.array(own[order[at]].astype(np.int32)),
                    pa.array(c[at].astype(np.int32)),
                    pa.array(np.diff(np.append(at, len(h)))),
                ],
                names=["word", "symbol", "cell", "n"],
            )

    parts = docs.select("text").mapInArrow(count, "word long, symbol int, cell int, n long").repartition("word")
    cells = parts.groupBy("word", "symbol", "cell").agg(F.sum("n").alias("n"))
    return cells.groupBy("word", "symbol").agg(F.collect_list(F.struct("cell", "n")).alias("contexts"))


def choose_classes(contexts: DataFrame, classes: np.ndarray, before: np.ndarray) -> DataFrame:
    """``contexts`` with n, each word's count, and class, the one its predecessors make likeliest."""
    table = _class_table(before, classes)
    fit = (np.log(table + 0.5) - np.log(table.sum(0) + 0.5 * len(table)))[:, :CLASSES]  # of a predecessor, in each class
    usual = ENDING_WEIGHT * before / np.maximum(before.sum(1, keepdims=True), 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbol, lists = batch.column("symbol").to_numpy(), batch.column("contexts")
            cell, n = (x.to_numpy() for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(symbol)), lists.value_lengths().to_numpy())
            seen = np.bincount(row * (NO_CONTEXT + 1) + cell, n, len(symbol) * (NO_CONTEXT + 1))
            seen = seen.reshape(len(symbol), NO_CONTEXT + 1)
            best = np.argmax((seen[:, :NO_CONTEXT] + usual[symbol]) @ fit, axis=1)
            own = np.where(symbol < FREQUENT, classes[symbol], best).astype(np.int32)
            columns = [batch.column("word"), lists, pa.array(seen.sum(1).astype(np.int64)), pa.array(own)]
            yield pa.record_batch(columns, names=["word", "contexts", "n", "class"])

    return contexts.mapInArrow(choose, "word long, contexts array<struct<cell: int, n: long>>, n long, class int")


def _class_table(before: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """[class, class after it] counts from the predecessors of each symbol."""
    table = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(table, classes, before)
    return table.T


def _neighbour_classes(pairs: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """[symbol, class] counts of the classes that follow, and that precede, each symbol."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, SYMBOLS * (CLASSES + 1)), np.int64)
        for batch in batches:
            a, b, n = (c.to_numpy() for c in batch.columns)
            tables[0] += np.bincount(a * (CLASSES + 1) + classes[b], n, tables.shape[1]).astype(np.int64)
            tables[1] += np.bincount(b * (CLASSES + 1) + classes[a], n, tables.shape[1]).astype(np.int64)
        side, cell = np.nonzero(tables)
        yield pa.record_batch([pa.array(side), pa.array(cell), pa.array(tables[side, cell])], names=["side", "cell", "n"])

    counted = pairs.mapInArrow(count, "side long, cell long, n long").groupBy("side", "cell").agg(F.sum("n").alias("n"))
    out = np.zeros((2, SYMBOLS * (CLASSES + 1)))
    rows = counted.toArrow()  # at most 2 * SYMBOLS * (CLASSES + 1), whatever the corpus
    out[rows["side"].to_numpy(), rows["cell"].to_numpy()] = rows["n"].to_numpy()
    after, before = out.reshape(2, SYMBOLS, CLASSES + 1)
    return after, before


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(after: np.ndarray, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """One round of moves, each symbol to its best class given where the others stand."""
    classes = classes.copy()
    table = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(table, classes, after)
    for s in np.argsort(-after.sum(1))[: np.count_nonzero(after.sum(1))].tolist():
        if s == END:
            continue
        row, column, own = after[s], before[s], classes[s]
        table[own] = np.maximum(table[own] - row, 0)
        table[:, own] = np.maximum(table[:, own] - column, 0)
        gain = (_xlogx(table + row) - _xlogx(table)).sum(1) + (_xlogx(table + column[:, None]) - _xlogx(table)).sum(0)
        rows, columns = table.sum(1), table.sum(0)
        gain -= _xlogx(rows + row.sum()) - _xlogx(rows) + _xlogx(columns + column.sum()) - _xlogx(columns)
        best = int(np.argmax(gain[:CLASSES]))
        table[best] += row
        table[:, best] += column
        classes[s] = best
    return classes


def _likelihood(table: np.ndarray) -> float:
    return float(_xlogx(table).sum() - _xlogx(table.sum(0)).sum() - _xlogx(table.sum(1)).sum())


def learn_classes(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class of each symbol, and [symbol, class] counts of what stands before it."""
    classes = np.arange(SYMBOLS) % CLASSES
    classes[END] = CLASSES
    best = None
    while True:
        after, before = _neighbour_classes(pairs, classes)
        now = _likelihood(_class_table(before, classes))
        if best is not None and now - best[0] <= LEAST_GAIN * abs(best[0]):
            return best[1], best[2]
        best = now, classes, before
        classes = exchange(after, before, classes)


def _transitions(table: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """log10 of the chance of each class after each class, drawn towards the class's overall share."""
    share = (table.sum(0) + 0.5) / (table.sum() + 0.5 * len(table))
    return np.log10((table + weight * share) / (table.sum(1, keepdims=True) + weight))


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every text.

    The fifth of the documents with ``crc32(doc_id) mod 5 = 1`` is held out of learning.
    Scores are log10 probabilities: ``base_score`` of single words, ``score`` of the class
    model.  A null text holds only its end.  A null doc_id counts as the text ``null``.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))) % 5 == 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("held_out", held_out)
    train = docs.filter(~F.col("held_out"))
    top = count_words(train).orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").collect()
    frequent = np.sort(np.array([r.word for r in top], np.int64))
    classes, before = learn_classes(saved(count_pairs(train, frequent), "symbol-pairs"))
    learned = saved(choose_classes(count_contexts(train, frequent, classes), classes, before), "word-classes")

    settled = np.append(np.arange(FREQUENT), END)
    moved, tokens, kinds = _class_table(before[settled], classes[settled]), *np.zeros((2, CLASSES + 1))
    tokens[CLASSES] = before[END].sum()
    kinds[CLASSES] = tokens[CLASSES] > 0
    for r in learned.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("kinds")).collect():
        tokens[r["class"]], kinds[r["class"]] = r.tokens, r.kinds
    cells = learned.select("class", F.inline("contexts")).filter(F.col("cell") != NO_CONTEXT)
    for r in cells.groupBy("cell", "class").agg(F.sum("n").alias("n")).collect():  # at most classes x classes
        moved[r.cell, r["class"]] += r.n
    n_train, n_kinds, moves = int(tokens.sum()), int(kinds.sum()), _transitions(moved)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    # Dealt out once: the blocks' questions and the scoring read the same shuffle.
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).repartition("block")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 25):
            words, block = scan(batch.column("text")), batch.column("block").to_numpy()
            asked = np.stack([np.repeat(block, np.diff(words.first)), _hashes(words)])
            asked = asked[:, np.lexsort(asked[::-1])]
            asked = asked[:, np.append(True, (np.diff(asked) != 0).any(0))] if asked.size else asked
            yield pa.record_batch([pa.array(c) for c in asked], names=["block", "word"])

    asked = placed.mapInArrow(ask, "block long, word long").distinct()
    answers = asked.join(learned.select("word", "n", "class"), "word").select("block", "word", "n", "class")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["word"].to_numpy())
        word, n, kind = (known[c].to_numpy()[order] for c in ("word", "n", "class"))
        out = []
        for batch in slices(iter(texts.combine_chunks().to_batches()), "text"):
            words = scan(batch.column("text"))
            h = _hashes(words)
            at = np.minimum(np.searchsorted(word, h), max(0, len(word) - 1))
            found = word[at] == h if len(word) else np.zeros(len(h), bool)
            symbols, first = _with_ends(symbols_of(h, _endings(words), frequent), words.first)
            inner = np.ones(len(symbols), bool)
            inner[first[1:] - 1] = False  # the ends
            seen, own = np.full(len(symbols), tokens[CLASSES]), classes[symbols]
            before = np.append(CLASSES, own[:-1])
            seen[inner] = np.where(found, n[at], 0) if len(word) else 0
            own[inner] = np.where(found, kind[at], own[inner]) if len(word) else own[inner]
            single = np.log10((seen + 0.5) / (n_train + 0.5 * (n_kinds + 1)))
            model = moves[before, own] + np.log10((seen + 0.5) / (tokens[own] + 0.5 * (kinds[own] + 1)))
            add = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
            out.append(
                pa.table(
                    {
                        "doc_id": batch.column("doc_id"),
                        "held_out": batch.column("held_out"),
                        "n_tokens": pa.array(np.diff(first)),
                        "n_known": add((seen > 0).astype(np.int64)),
                        "train_tokens": pa.array(np.full(len(first) - 1, n_train)),
                        "base_score": add(single),
                        "score": add(model),
                    }
                )
            )
        return pa.concat_tables(out) if out else RESULT.empty_table()

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


RESULT = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
    + [("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)
