"""Fast word scanning of Arrow text batches with numpy.

A word is a run of bytes other than the six ASCII white-space characters; A-Z are
lower-cased.  Each word gets a 64-bit hash: a polynomial over its bytes modulo 2**64,
taken for all words at once from one running sum over the text.  Equal words always
have equal hashes; two different words share one with a chance below 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20  # bytes hashed at a time, so that temporaries stay small
BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _U(BASE))[_LOWER]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = _powers(BASE, CHUNK)
_INVERSE = _powers(pow(BASE, -1, 2**64), CHUNK)


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    data: np.ndarray  # the texts' bytes
    start: np.ndarray  # first byte of each word in ``data``
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # uint64
    first: np.ndarray  # for text i, its words are first[i]:first[i + 1]
    offset: np.ndarray  # for text i, its bytes are offset[i]:offset[i + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array and the n + 1 offsets into them; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def _long_hash(word: np.ndarray) -> int:
    """The same polynomial for a single word that is longer than a chunk."""
    total, scale = 0, 1
    step = pow(BASE, CHUNK, 2**64)
    for at in range(0, len(word), CHUNK):
        part = _BYTE_VALUE[word[at : at + CHUNK]]
        total += int((part * _POWER[: len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * step % 2**64
    return total % 2**64


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = int(np.searchsorted(end, start[at] + CHUNK, side="right"))
        if stop <= at:
            out[at] = _long_hash(data[start[at] : end[at]])
            at += 1
            continue
        low = start[at]
        values = _BYTE_VALUE[data[low : end[stop - 1]]]
        values *= _POWER[: len(values)]
        running = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=running[1:])
        first = start[at:stop] - low
        out[at:stop] = (running[end[at:stop] - low] - running[first]) * _INVERSE[first]
        at = stop
    return mix(out + (end - start).astype(np.uint64))


def scan(texts: pa.Array) -> Words:
    """All words of an Arrow string array."""
    data, offset = text_bytes(texts)
    solid = ~_IS_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid
    closes[:-1] &= ~solid[1:].copy() if len(solid) else solid[:0]
    inner = offset[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    solid_at = ~_IS_SPACE[data[inner]]
    opens[inner[solid_at]] = True
    before = inner - 1
    closes[before[~_IS_SPACE[data[before]]]] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, _hashes(data, start, end), np.searchsorted(start, offset), offset)


def code_points(data: np.ndarray) -> np.ndarray:
    """For every byte position (and the end), the code points that begin before it."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one row.

    What Arrow keeps of earlier batches is given back after each one: a worker process outlives
    its task, and would hold that memory while later stages run.
    """
    for batch in batches:
        _, offset = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offset, offset[at] + size, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
        del batch
        pa.default_memory_pool().release_unused()
