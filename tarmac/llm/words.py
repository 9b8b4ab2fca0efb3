"""Words, word hashes and n-gram hashes of many texts at once.

Texts arrive as Arrow string columns, whose bytes lie in one buffer, so a
whole batch is split and hashed by a few array operations.  A word is a
maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _BLOCK + 4096), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes; the starts ascend."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a == b:
            continue
        first, last = int(starts[a]), int(ends[a:b].max())
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[first:last]] * _powers_of(_BASE, last - first), out=sums[1:])
        s = starts[a:b] - first
        out[a:b] = (sums[ends[a:b] - first] - sums[s]) * _powers_of(inverse, last - first + 1)[s]
    return mix(out)


def run_hashes(hashes: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The hash of the k values that start at each of these places."""
    n = len(hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[at + k] - sums[at]) * _powers_of(pow(_BASE, -1, 1 << 64), n)[at])


@dataclass
class Texts:
    """The bytes of several texts; text i lies at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Texts:
        """Read an Arrow string column; a null is an empty text."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
        first, last = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
        found = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.empty(0, np.uint8)
        return cls(LOWER[found] if lower else found, offsets - first if len(column) else np.zeros(1, np.int64))


@dataclass
class Words:
    """The words of several texts; text i has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Words:
        data, n = texts.data, len(texts.data)
        space = IS_SPACE[data]
        before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
        before[1:n] = space[: n - 1]
        after[: max(n - 1, 0)] = space[1:]
        before[texts.offsets[:-1]] = True
        after[texts.offsets[1:] - 1] = True
        starts = np.flatnonzero(~space & before[:n])
        ends = np.flatnonzero(~space & after[:n]) + 1
        return cls(starts, ends, np.searchsorted(starts, texts.offsets), span_hashes(data, starts, ends))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which k words of one text start, and the hash of those words."""
        at = np.flatnonzero(np.arange(len(self.hashes)) + k <= np.repeat(self.offsets[1:], self.counts))
        return at, run_hashes(self.hashes, at, k)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """As text positions and hashes: every k-gram, or all words of a text with fewer."""
        at, hashes = self.grams(k)
        owner = self.text_of
        short = np.flatnonzero((self.counts > 0) & (self.counts < k))
        whole = np.zeros(len(short), np.uint64)
        for j in range(k - 1):
            more = self.counts[short] > j
            whole[more] = whole[more] * np.uint64(_BASE) + self.hashes[self.offsets[short[more]] + j]
        texts = np.concatenate([owner[at], short])
        order = np.argsort(texts, kind="stable")
        return texts[order], np.concatenate([hashes, mix(whole + self.counts[short].astype(np.uint64))])[order]


def slices(batches: Iterable[pa.RecordBatch | pa.Table], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Cut batches into runs of rows of about ``most`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        table = batch if isinstance(batch, pa.Table) else pa.Table.from_batches([batch])
        sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy().astype(np.int64)
        part = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), table.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(a, b - a).combine_chunks()


def distinct_per_text(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats of a hash within its text; sorted by text, then hash."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    keep = np.ones(len(texts), bool)
    keep[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[keep], hashes[keep]
