"""Token ids of whole texts, with a `tokenizers` vocabulary file.

The vocabulary's pieces never span white space, so each distinct word of a batch is
encoded once and the ids of the texts are put together from those of their words.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from larder.llm.words import scan

CACHED_WORDS = 1_500_000  # about 60 MB
JOINED_WORDS = 500
ENCODED_STRINGS = 40  # joined strings encoded at a time; the tokenizer's results take far more room than their ids


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The process's encoder, shared by the tasks that a Python worker runs one after another."""
    return Encoder(path)


class Encoder:
    """Encodes batches of texts; keeps the ids of words seen before, up to a bound."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id, special = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.mark = special.content
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted hashes of the known words
        self.entry = np.zeros(0, np.int32)  # for each of them, its place in ``ends``
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each word hash, and whether it has one."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int32), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.entry[at], self.keys[at] == keys

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words, many in one string, parted by a special token."""
        joined = [
            "".join(w + self.mark for w in words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)
        ]
        parts = []
        for i in range(0, len(joined), ENCODED_STRINGS):
            found = self.tokenizer.encode_batch_fast(joined[i : i + ENCODED_STRINGS], add_special_tokens=False)
            parts += [np.array(e.ids, np.uint32) for e in found]
        ids = np.concatenate(parts)
        marks = ids == self.mark_id
        ends = np.flatnonzero(marks) - np.arange(len(words))
        order = np.argsort(keys)
        place = np.searchsorted(self.keys, keys[order])
        self.entry = np.insert(self.entry, place, (len(self.keys) + order).astype(np.int32))
        self.keys = np.insert(self.keys, place, keys[order])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.ids = np.concatenate([self.ids, ids[~marks]])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, ``end_id`` after each text, and where each text's ids begin (n + 1)."""
        words = scan(texts)
        coded = pa.array(words.hash).dictionary_encode()
        code, keys = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        if len(self.keys) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~self._find(keys)[1])
        if len(new):
            raw = words.data.tobytes()
            at = np.flatnonzero(np.diff(np.maximum.accumulate(code), prepend=-1))[new]  # first occurrences
            spans = zip(words.start[at].tolist(), words.end[at].tolist())
            # A "<|" could spell the special token; its texts are encoded whole below.
            self._learn(keys[new], [raw[a:b].decode().replace("<|", "") for a, b in spans])
        entry = self._find(keys)[0]
        # One more entry, the end id, goes after the words of each text.
        which = np.full(len(code) + len(texts), len(self.keys), np.int32)
        n_words = np.diff(words.first)
        which[np.arange(len(code)) + np.repeat(np.arange(len(texts)), n_words)] = entry[code]
        known = pa.ListArray.from_arrays(
            pa.array(np.append(self.ends, self.ends[-1] + 1).astype(np.int32)),
            pa.array(np.append(self.ids, np.uint32(end_id))),
        )
        chosen = known.take(pa.array(which))
        bounds = chosen.offsets.to_numpy()[words.first + np.arange(len(texts) + 1)].astype(np.int64)
        return self._with_markers(texts, words, end_id, chosen.flatten().to_numpy(), bounds)

    def _with_markers(self, texts, words, end_id, ids, bounds):
        """Encode anew, as a whole, the texts that may hold the name of a special token."""
        if b"<|" not in words.data.tobytes():
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, text in enumerate(texts.to_pylist()):
            if text and "<|" in text:
                whole = self.tokenizer.encode(text, add_special_tokens=False).ids
                parts[i] = np.array([*whole, end_id], np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
