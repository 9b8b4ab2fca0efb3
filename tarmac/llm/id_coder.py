"""Compress token ids with an adaptive range coder.

Three orders of context predict each id.  Order 2 and order 1 name the id
that last followed the two ids before it, or the one; order 0 knows the
share of every id in the run of blocks.  The predictions are mixed by
weights that adapt to how often each order has been right at its present
confidence, and the id narrows the coder's range by its mixed probability.

Every block starts afresh, so blocks can be decoded on their own.  It also
means that all blocks of a run can be coded side by side: each array below
has one place for each block, and a step codes one id of every block.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block.
BLOCK = 2048
#: Bits of the tables that hold what followed one id and two ids.
ONE, TWO = 10, 11
#: Shares of ids add up to 1 << SHARES, so there can be as many different ids.
SHARES = 18
_MIX, _MASK = 0x9E3779B1, (1 << 24) - 1
#: Least range, and how far two ends of it differ while their first 16 bits are not settled.
_LEAST, _OPEN = np.uint64(1 << 32), np.uint64(1 << 48)
#: Constants of the types that the steps work with, made once.
_0, _1, _12, _16, _48, _SHARES = (np.uint64(x) for x in (0, 1, 12, 16, 48, SHARES))
_CONFIDENCE, _SUREST, _NEXT = np.uint32(24), np.uint32(3), np.uint32(1)


def shares_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and the share of each, at least 1."""
    counts = np.bincount(ids)
    found = np.flatnonzero(counts)
    counts = counts[found]
    shares = 1 + counts * ((1 << SHARES) - len(found)) // max(1, len(ids))
    if len(found):
        shares[counts.argmax()] += (1 << SHARES) - shares.sum()
    return found.astype(np.uint32), shares.astype(np.uint32)


class _Contexts:
    """What each block's ids so far predict for its next one."""

    def __init__(self, blocks: int):
        self.before, self.last = np.zeros(blocks, np.uint32), np.zeros(blocks, np.uint32)
        self.tables = np.zeros(blocks << ONE, np.uint32), np.zeros(blocks << TWO, np.uint32)
        self.rows = tuple(np.arange(blocks, dtype=np.int64) << bits for bits in (ONE, TWO))
        # How often an order was right, in parts of 65536, by block and confidence.
        self.right = np.full(blocks * 4, 32768, np.int32), np.full(blocks * 4, 32768, np.int32)
        self.own = np.arange(blocks, dtype=np.int64) * 4

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For the first n blocks: the ids that orders 1 and 2 name, and their weights in parts of 4096."""
        last = self.last[:n] * np.uint32(_MIX)
        pair = (last ^ (self.before[:n] + _NEXT)) * np.uint32(_MIX)
        self.at = self.rows[0][:n] + (last >> np.uint32(32 - ONE)), self.rows[1][:n] + (pair >> np.uint32(32 - TWO))
        one, two = (table[at] for table, at in zip(self.tables, self.at, strict=True))
        self.sure = one >> _CONFIDENCE, two >> _CONFIDENCE
        self.cell = self.own[:n] + self.sure[0], self.own[:n] + self.sure[1]
        one &= np.uint32(_MASK)
        two &= np.uint32(_MASK)
        weights = [(right[cell] >> 4).astype(np.uint64) for right, cell in zip(self.right, self.cell, strict=True)]
        weights[0][one == two] = 0
        return one, two, *weights

    def learn(self, ids: np.ndarray, named: tuple[np.ndarray, np.ndarray]) -> None:
        n = len(ids)
        for table, at, sure, right, cell, name in zip(self.tables, self.at, self.sure, self.right, self.cell, named, strict=True):
            hit = name == ids
            table[at] = ids | np.minimum(sure + _NEXT, _SUREST) * hit << _CONFIDENCE
            now = right[cell]
            right[cell] = now + ((np.where(hit, 64512, 1024) - now) >> 5)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _unsettled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    return np.flatnonzero(((low ^ (low + width)) < _OPEN) | (width < _LEAST))


def _shift(low: np.ndarray, width: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Take out the first 16 bits of these blocks' ranges, which are shortened first where they aren't settled."""
    down, wide = low[at], width[at]
    wide = np.where((down ^ (down + wide)) < _OPEN, wide, (~down + _1) & (_LEAST - _1))
    low[at], width[at] = down << _16, wide << _16
    return (down >> _48).astype(np.uint16)


def encode(ids: np.ndarray) -> tuple[list[bytes], np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The coded blocks of these ids, a CRC-32 of each block's ids, and the shares that decoding needs."""
    ids = ids.astype(np.uint32)
    known, shares = shares_of(ids)
    ends = np.cumsum(shares, dtype=np.uint64)
    blocks = -(-len(ids) // BLOCK)
    steps = np.zeros((BLOCK, blocks), np.uint32)
    whole = len(ids) // BLOCK
    steps[:, :whole] = ids[: whole * BLOCK].reshape(whole, BLOCK).T
    steps[: len(ids) - whole * BLOCK, whole:] = ids[whole * BLOCK :, None]
    place = np.zeros(int(known[-1]) + 1 if len(known) else 1, np.int64)
    place[known] = np.arange(len(known))
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, np.uint64(2**64 - 1))
    out, size = np.zeros((blocks, 2 * BLOCK + 8), np.uint16), np.zeros(blocks, np.int64)
    contexts = _Contexts(blocks)
    shares = shares.astype(np.uint64)
    for t in range(min(BLOCK, len(ids))):
        n = blocks if t < len(ids) - (blocks - 1) * BLOCK else blocks - 1
        now, down, wide = steps[t, :n], low[:n], width[:n]
        one, two, weigh_one, weigh_two = contexts.predict(n)
        for_two = (wide >> _12) * weigh_two
        rest = wide - for_two
        for_one = (rest >> _12) * weigh_one
        is_two, is_one = two == now, one == now
        other = np.flatnonzero(~(is_two | is_one))
        from_here = down + np.where(is_two, _0, for_two)
        wide = np.where(is_two, for_two, for_one)
        own = place[now[other]]
        left = for_one[other]
        unit = (rest[other] - left) >> _SHARES
        from_here[other] += left + unit * (ends[own] - shares[own])
        wide[other] = unit * shares[own]
        low[:n], width[:n] = from_here, wide
        while len(at := _unsettled(low[:n], width[:n])):
            out[at, size[at]] = _shift(low, width, at)
            size[at] += 1
        contexts.learn(now, (one, two))
    for _ in range(4):
        out[np.arange(blocks), size] = low >> _48
        low <<= _16
        size += 1
    coded = [out[i, : size[i]].astype("<u2").tobytes() for i in range(blocks)]
    sums = [zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    return coded, np.array(sums, np.uint32), (known, shares.astype(np.uint32))


def decode(coded: list[bytes], sums: np.ndarray, known: np.ndarray, shares: np.ndarray, count: int) -> np.ndarray:
    """The ids of all blocks; fails if a block's ids don't match its CRC-32."""
    blocks = len(coded)
    sizes = np.array([len(c) // 2 for c in coded], np.int64)
    words = np.zeros((blocks, int(sizes.max(initial=0)) + 8), np.uint16)
    for i, c in enumerate(coded):
        words[i, : sizes[i]] = np.frombuffer(c, "<u2")
    starts = np.cumsum(shares, dtype=np.uint64) - shares
    owner = np.repeat(np.arange(len(known), dtype=np.int32), shares)
    shares = shares.astype(np.uint64)
    low, width, code = np.zeros(blocks, np.uint64), np.full(blocks, np.uint64(2**64 - 1)), np.zeros(blocks, np.uint64)
    for k in range(4):
        code = code << _16 | words[:, k]
    size = np.full(blocks, 4)
    steps = np.zeros((BLOCK, blocks), np.uint32)
    contexts = _Contexts(blocks)
    for t in range(min(BLOCK, count)):
        n = blocks if t < count - (blocks - 1) * BLOCK else blocks - 1
        down, wide = low[:n], width[:n]
        one, two, weigh_one, weigh_two = contexts.predict(n)
        for_two = (wide >> _12) * weigh_two
        rest = wide - for_two
        for_one = (rest >> _12) * weigh_one
        far = code[:n] - down
        is_two = far < for_two
        other = np.flatnonzero(far >= for_two + for_one)
        from_here = down + np.where(is_two, _0, for_two)
        wide = np.where(is_two, for_two, for_one)
        now = np.where(is_two, two, one)
        left = for_one[other]
        unit = (rest[other] - left) >> _SHARES
        own = owner[np.minimum((far[other] - for_two[other] - left) // unit, np.uint64((1 << SHARES) - 1))]
        now[other] = known[own]
        from_here[other] += left + unit * starts[own]
        wide[other] = unit * shares[own]
        low[:n], width[:n] = from_here, wide
        while len(at := _unsettled(low[:n], width[:n])):
            _shift(low, width, at)
            code[at] = code[at] << _16 | words[at, np.minimum(size[at], words.shape[1] - 1)]
            size[at] += 1
        contexts.learn(now, (one, two))
        steps[t, :n] = now
    ids = steps.T.reshape(-1)[:count]
    for i, expected in enumerate(sums):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids
