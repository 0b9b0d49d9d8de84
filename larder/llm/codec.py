"""Token ids in compressed files: a range coder driven by mixed order-0 to order-2 predictions.

Ids are cut into blocks of ``BLOCK``.  Every block starts from the same state, has its own
length and checksum, and can be decoded alone.  Before each id the model knows

* the id that last followed the two ids before it (order 2),
* the id that last followed the one before it (order 1), and
* how frequent each id is in the group of blocks (order 0, stored with the group).

Two weights per block say how often the first two have been right lately.  The coder's
interval is shared out by these weights, the rest by order 0, and the weights move towards
what came.  All blocks of a group take the same step at once, as numpy lanes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
GROUP_BLOCKS = 4096
SLOTS = 2048  # remembered successors per block and order
WHOLE = 1 << 24  # the interval in parts
SCALE_BITS = 16, 20  # the order-0 share in parts: 2**16, more for groups of many different ids
RATE = 5  # weights move by 1/32 of the error
MAX_WEIGHT = 65_000 * 120  # per order, so that order 0 keeps a sixteenth
_U = np.uint64
_32 = _U(32)
_LOW = _U(0xFFFFFFFF)


def _frequencies(counts: np.ndarray, scale: int) -> np.ndarray:
    """Counts scaled to sum to ``scale``, none of them zero."""
    share = np.maximum(1, counts * (scale - len(counts)) // counts.sum())
    share[np.argmax(share)] += scale - share.sum()
    return share


class _Lanes:
    """The model and coder state of all blocks of a group."""

    def __init__(self, n: int):
        self.lane = np.arange(n, dtype=np.int32) * SLOTS
        self.after1 = np.full(n * SLOTS, -1, np.int32)
        self.after2 = np.full(n * SLOTS, -1, np.int32)
        self.last = np.zeros(n, np.int32)
        self.before = np.zeros(n, np.int32)
        self.right1 = np.full(n, 8_000, np.int32)  # of 65,536
        self.right2 = np.full(n, 16_000, np.int32)
        self.low = np.zeros(n, _U)
        self.range = np.full(n, 2**64 - 1, _U)

    def predict(self):
        """Predicted ids of order 2 and 1, and the parts of the interval that each gets."""
        spread = self.last * 40503  # products may wrap around
        self.at1 = self.lane + (spread & SLOTS - 1)
        self.at2 = self.lane + ((spread + self.before * 30011 >> 3) & SLOTS - 1)
        id1, id2 = self.after1[self.at1], self.after2[self.at2]
        part2 = self.right2 * 120 * (id2 >= 0)
        part1 = self.right1 * 120 * ((id1 >= 0) & (id1 != id2))
        return id2, id1, part2, part1

    def learn(self, ids, id2, id1, part2, part1) -> None:
        hit2 = id2 == ids
        self.right2 += ((hit2 * np.int32(65_000) - self.right2) >> RATE) * (part2 > 0)
        self.right1 += (((id1 == ids) * np.int32(65_000) - self.right1) >> RATE) * ((part1 > 0) & ~hit2)
        self.after1[self.at1] = ids
        self.after2[self.at2] = ids
        self.before, self.last = self.last, ids

    def narrow(self, begin, size):
        """Take the part [begin, begin + size) of the interval; returns lanes to shift and their words."""
        part = self.range >> _U(24)
        self.low += part * begin.astype(_U)
        self.range = part * size.astype(_U)
        short = np.flatnonzero(self.range <= _LOW)
        low, width = self.low[short], self.range[short]
        crosses = ((low & _LOW) + width) > _LOW
        width = np.where(crosses, _LOW + _U(1) - (low & _LOW), width)
        self.low[short] = low << _32
        self.range[short] = np.where(width > _LOW, _U(2**64 - 1), width << _32)
        return short, low >> _32


def encode_group(ids: np.ndarray) -> bytes:
    """One group: at most ``GROUP_BLOCKS`` blocks of ids below 2**31, of up to 524,288 different ones."""
    n = -(-len(ids) // BLOCK)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    counts = counts[known]
    bits = max(SCALE_BITS[0], (2 * len(known) - 1).bit_length())  # at least two parts an id
    if bits > SCALE_BITS[1]:
        raise ValueError("a group may hold at most 524,288 different ids")
    share = _frequencies(counts, 1 << bits)
    ends = np.concatenate(([0], np.cumsum(share)))
    code_of = np.zeros(int(known[-1]) + 1, np.int32)
    code_of[known] = np.arange(len(known))
    grid = np.zeros((n, BLOCK), np.int32)
    grid.reshape(-1)[: len(ids)] = code_of[ids]
    steps = grid.T.copy()
    lanes = _Lanes(n)
    words, written = np.zeros((n, BLOCK + 2), np.uint32), np.zeros(n, np.int64)
    for now in steps[: min(BLOCK, len(ids))]:
        id2, id1, part2, part1 = guess = lanes.predict()
        rest = WHOLE - part2 - part1
        low = rest * ends[now] >> bits  # ends are 64 bits wide
        begin = part2 + part1 + low
        size = (rest * ends[now + 1] >> bits) - low
        hit2, hit1 = (id2 == now) & (part2 > 0), (id1 == now) & (part1 > 0)
        begin = np.where(hit2, 0, np.where(hit1, part2, begin))
        size = np.where(hit2, part2, np.where(hit1, part1, size))
        short, word = lanes.narrow(begin, size)
        words[short, written[short]] = word  # a step writes at most one word a block
        written[short] += 1
        lanes.learn(now, *guess)
    every = np.arange(n)
    words[every, written], words[every, written + 1] = lanes.low >> _32, lanes.low & _LOW
    size = written + 2
    raw = ids.astype("<u4").tobytes()
    sums = [zlib.crc32(raw[i * 4 * BLOCK : (i + 1) * 4 * BLOCK]) for i in range(n)]
    return b"".join(
        [
            struct.pack("<4sIII", b"IDS1", len(ids), n, len(known)),
            known.astype("<u4").tobytes(),
            share.astype("<u4").tobytes(),
            size.astype("<u4").tobytes(),
            np.array(sums, "<u4").tobytes(),
            words[np.arange(BLOCK + 2) < size[:, None]].astype("<u4").tobytes(),
        ]
    )


def decode_group(data: bytes, block: int | None = None) -> np.ndarray:
    """The ids of a group, or of one of its blocks; raises ValueError if a checksum fails."""
    magic, total, n, n_known = struct.unpack_from("<4sIII", data)
    if magic != b"IDS1":
        raise ValueError("not a group of token ids")
    numbers = np.frombuffer(data, "<u4", offset=16)
    known, share, size, sums, words = np.split(numbers, np.cumsum([n_known, n_known, n, n]))
    first = np.cumsum(size.astype(np.int64)) - size
    chosen = np.arange(n) if block is None else np.array([block])
    read, n = first[chosen].copy(), len(chosen)
    words = np.append(words, np.zeros(2, np.uint32)).astype(_U)
    ends = np.concatenate(([0], np.cumsum(share.astype(np.int64))))
    slot_id = np.repeat(np.arange(n_known, dtype=np.int32), share)
    bits = len(slot_id).bit_length() - 1
    lanes = _Lanes(n)
    code = words[read] << _32 | words[read + 1]
    read += 2
    steps = np.zeros((min(BLOCK, total), n), np.int32)
    for out in steps:
        id2, id1, part2, part1 = guess = lanes.predict()
        slot = np.minimum((code - lanes.low) // (lanes.range >> _U(24)), _U(WHOLE - 1)).astype(np.int64)
        both = part2 + part1
        rest, inner = WHOLE - both, np.maximum(slot - both, 0)
        now = slot_id[np.minimum(((inner + 1 << bits) - 1) // rest, len(slot_id) - 1)]
        low = rest * ends[now] >> bits
        begin, size = both + low, (rest * ends[now + 1] >> bits) - low
        hit2, hit1 = slot < part2, (slot >= part2) & (slot < both)
        now = np.where(hit2, id2, np.where(hit1, id1, now))
        begin = np.where(hit2, 0, np.where(hit1, part2, begin))
        size = np.where(hit2, part2, np.where(hit1, part1, size))
        short, _ = lanes.narrow(begin, size)
        code[short] = code[short] << _32 | words[np.minimum(read[short], len(words) - 1)]
        read[short] += 1
        lanes.learn(now, *guess)
        out[:] = now
    ids = known[steps.T.reshape(-1)]
    whole = []
    for i, b in enumerate(chosen.tolist()):
        part = ids[i * len(steps) :][: min(BLOCK, total - b * BLOCK)]
        if zlib.crc32(part.astype("<u4").tobytes()) != sums[b]:
            raise ValueError(f"block {b} is damaged")
        whole.append(part)
    return np.concatenate(whole)
