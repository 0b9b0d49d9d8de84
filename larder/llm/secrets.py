"""Secrets in texts: known patterns, and credential values that are hard to guess.

Three patterns are always reported.  Besides, every value in a credential context
(``login: ...``, ``pwd=...``) is priced by the cheapest way to guess it: a dynamic
programme cuts it into known words, dates, repeats, keyboard walks and brute-force
spans, multiplies the guesses of the parts, and reports values that take at least
``10 ** min_guesses`` guesses.  So ``password=letmein2019`` and ``token: identifier`` are
left alone and ``pwd: xK9#vQ2m`` is not.

A word's guesses are its rank.  Common words of passwords come first, then the whole words of
a byte-level BPE vocabulary, which learned the more frequent ones earlier.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import vocabulary_file
from larder.llm.words import slices

_KEY = r"(password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(_KEY + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words that announce a credential, also after an underscore as in DB_PASSWORD; their values
#: may hold any visible character.
CONTEXT = re.compile(
    r"(?<![A-Za-z0-9])(password|passwd|passphrase|pwd|pass|pin|secret|token|api_?key|credentials?|login|auth)"
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>,;]+)""",
    re.I | re.A,
)
KINDS = ("assign", "access", "hex", "guess")

#: Common words in passwords, most common first.
COMMON_WORDS = (
    "password pass love admin welcome monkey dragon master login letmein qwerty sunshine princess football "
    "baseball shadow superman batman michael jordan hunter killer trust secret summer winter spring autumn "
    "flower cheese computer internet server root user guest test hello freedom whatever ninja starwars angel "
    "money happy family house green blue black white silver gold orange purple coffee pepper ginger cookie "
    "tiger lion eagle falcon phoenix horse mustang ferrari porsche yankees soccer hockey player gamer change "
    "default example none null true false your here token key value string changeme database"
).split()
_RANK = {w: i + 2 for i, w in enumerate(COMMON_WORDS)}
DICTIONARY = "byte_bpe_50k.json"
LONGEST_WORD = 20
_UNLEET = str.maketrans("@4301!5$7", "aaeoiisst")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in _ROWS for a, b in zip(row, row[1:])} | {b + a for row in _ROWS for a, b in zip(row, row[1:])}
_DATE = re.compile(r"(19|20)\d\d([-/.]?)(0?[1-9]|1[0-2])\2(0?[1-9]|[12]\d|3[01])|(0?[1-9]|[12]\d|3[01])([-/.]?)(0?[1-9]|1[0-2])\6(19|20)\d\d|(19|20)\d\d")


def word_ranks(vocabulary: str) -> dict[str, int]:
    """Ranks of all known words: the common ones of passwords, then those of a vocabulary file.

    A vocabulary's whole words are its pieces of letters with a blank (written as \u0120) before them.
    """
    with open(vocabulary, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    ranks = dict(_RANK)
    for piece in sorted(pieces, key=pieces.get):
        word = piece[1:].lower()
        if piece[0] == "\u0120" and word.isalpha() and 3 <= len(word) <= LONGEST_WORD:
            ranks.setdefault(word, len(ranks) + 2)
    return ranks


def guesses(value: str, ranks: Mapping[str, int] = _RANK) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs.

    Linear in the value's length: runs are followed while they last, words and dates are
    at most ``LONGEST_WORD`` characters long, and brute-force spans extend the best cut so far.
    """
    low, n = value.lower(), len(value)
    plain = low.translate(_UNLEET)
    best = [0.0] + [math.inf] * n

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    repeat = walk = 0  # where the runs that hold position i begin
    for i in range(n):
        if i and low[i] != low[i - 1]:
            repeat = i
        if i and low[i - 1 : i + 1] not in _NEXT:
            walk = i
        c = value[i]
        brute = 1.0 if c.isdigit() else math.log10(26) if c.islower() else math.log10(52) if c.isalpha() else math.log10(95)
        reach(i + 1, best[i] + brute)
        if i - repeat >= 2:
            reach(i + 1, best[repeat] + math.log10(95 * (i + 1 - repeat)))
        if i - walk >= 2:
            reach(i + 1, best[walk] + math.log10(47 * 2 * (i + 1 - walk)))
        for size in range(3, min(LONGEST_WORD, n - i) + 1):
            rank = ranks.get(plain[i : i + size])
            if rank:
                part = value[i : i + size]
                twists = (not part.islower()) + (part.lower() != plain[i : i + size])
                reach(i + size, best[i] + math.log10(rank * 4**twists))
        if value[i].isdigit():
            date = _DATE.match(value, i)
            if date:
                reach(date.end(), best[i] + math.log10(150 if len(date[0]) == 4 else 150 * 366 * 4))
    return best[n]


def find_spans(text: str, min_guesses: float, ranks: Mapping[str, int] = _RANK) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; kind numbers follow ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts, reach = [a for a, _, _ in found], list(accumulate((b for _, _, b in found), max))
    for m in CONTEXT.finditer(text):
        # A pattern may stop inside the value; only one that holds all of it makes this span needless.
        before = bisect_right(starts, m.start(2))
        if (not before or reach[before - 1] < m.end()) and guesses(m[2], ranks) >= min_guesses:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(docs: DataFrame, min_guesses: float = 10.0, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_guess for every row.

    Spans are ``kind:start:end`` in code points, end exclusive.  ``base_sha256`` digests
    those of the three fixed patterns.  A null text counts as empty and has no spans.
    ``vocabulary`` is the file for ``word_ranks``, by default that of TOKENIZER_DIR; only the
    driver reads it.
    """
    ranks = word_ranks(vocabulary or vocabulary_file(DICTIONARY))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [find_spans(t or "", min_guesses, ranks) for t in batch.column("text").to_pylist()]
            base = [[s for s in found if s[1] < 3] for found in spans]
            count = [[sum(s[1] == k for s in found) for found in spans] for k in range(4)]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    *(pa.array(c, pa.int64()) for c in count[:3]),
                    pa.array([hashlib.sha256(_written(b).encode()).hexdigest() for b in base]),
                    pa.array([_written(s) for s in spans]),
                    pa.array(count[3], pa.int64()),
                ],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long",
    )


def redact(docs: DataFrame, min_guesses: float = 10.0, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with every secret of its texts replaced by ``[secret]``; all rows and columns stay."""
    ranks = word_ranks(vocabulary or vocabulary_file(DICTIONARY))

    def clean(text: str) -> str:
        out, at = [], 0
        for start, _, end in find_spans(text, min_guesses, ranks):
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join(out) + text[at:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            cleaned = pa.array([t and clean(t) for t in texts.to_pylist()], texts.type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", cleaned)

    return docs.mapInArrow(replace, docs.schema)
