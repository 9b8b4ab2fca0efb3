"""Sort all suffixes of many short texts, with queues that can go to disk.

This is induced sorting.  A suffix is small if it is smaller than the one
after it, and large otherwise; those small ones that follow a large one are
sorted first.  From them, one pass in ascending order puts all large suffixes
in their place, and one in descending order all small ones: each suffix,
when its turn comes, sends the one before it to the queue of that one's first
letter.  The queues hold positions, and write them to disk beyond a bound;
the texts and a few values for each suffix stay in memory.

The suffixes to start from are sorted by the same two passes as far as the
next of them, then by names given to pairs of these stretches, to pairs of
pairs, and so on until all names differ.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np

from tarmac.llm.words import run_hashes


class Queues:
    """A queue of positions for each letter; beyond ``most`` bytes they wait in files of ``folder``."""

    def __init__(self, letters: int, folder: str, most: int):
        self.folder, self.most, self.held = Path(tempfile.mkdtemp(dir=folder)), most, 0
        self.arrays: list[list[np.ndarray]] = [[] for _ in range(letters)]
        self.on_disk: set[int] = set()

    def push(self, positions: np.ndarray, letters: np.ndarray) -> None:
        """Add positions to the queues of their letters, in the order given."""
        if not len(positions):
            return
        if letters[0] != letters[-1] or (letters != letters[0]).any():
            order = np.argsort(letters, kind="stable")
            letters, positions = letters[order], positions[order]
        cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        for letter, part in zip(letters[np.append(0, cuts)], np.split(positions, cuts), strict=True):
            self.arrays[letter].append(part)
        self.held += positions.nbytes
        if self.held > self.most:
            for letter, parts in enumerate(self.arrays):
                if parts:
                    with (self.folder / str(letter)).open("ab") as file:
                        np.concatenate(parts).tofile(file)
                    parts.clear()
                    self.on_disk.add(letter)
            self.held = 0

    def pop(self, letter: int) -> np.ndarray:
        """All positions in the queue of a letter."""
        parts = self.arrays[letter]
        if letter in self.on_disk:
            file = self.folder / str(letter)
            parts = [np.fromfile(file, np.int32), *parts]
            file.unlink()
            self.on_disk.remove(letter)
        self.held -= sum(p.nbytes for p in self.arrays[letter])
        self.arrays[letter] = []
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _small(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is."""
    change = np.append(np.flatnonzero(codes[1:] != codes[:-1]), len(codes) - 1)
    smaller = np.append(codes[change[:-1]] < codes[change[:-1] + 1], True)
    return np.repeat(smaller, np.diff(np.append(-1, change)))


def _induced(codes: np.ndarray, small: np.ndarray, start: np.ndarray, folder: str, most: int) -> Iterator[np.ndarray]:
    """The suffixes in descending order, in parts, from those to start from in ascending order."""
    letters = int(codes.max()) + 1
    ahead, large, seeds = (Queues(letters, folder, most) for _ in range(3))
    seeds.push(start, codes[start])
    both = codes * 2 + small  # one look-up tells a suffix's first letter and its kind

    def send(now: np.ndarray, letter: int, kind: int) -> np.ndarray:
        """Queue the suffixes before these if they are of this kind; those of the letter itself are returned."""
        before = now[now > 0] - 1
        found = both[before]
        some = found & 1 == kind
        before, found = before[some], found[some] >> 1
        same = found == letter
        if same.any():
            ahead.push(before[~same], found[~same])
            return before[same]
        ahead.push(before, found)
        return before[:0]

    for letter in range(letters):
        now = ahead.pop(letter)
        while len(now):
            large.push(now, np.full(len(now), letter, codes.dtype))
            now = send(now, letter, 0)
        send(seeds.pop(letter), letter, 0)
    for letter in range(letters - 1, -1, -1):
        now = ahead.pop(letter)
        while len(now):
            yield now
            now = send(now, letter, 1)
        now = large.pop(letter)[::-1]
        if len(now):
            yield now
            send(now, letter, 1)


def _starts(codes: np.ndarray, small: np.ndarray, folder: str, most: int) -> np.ndarray:
    """The small suffixes that follow a large one, in ascending order."""
    at = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    ends = codes[at] == 0
    is_start = np.zeros(len(codes), bool)
    is_start[at[~ends]] = True
    parts = [p[is_start[p]] for p in _induced(codes, small, at, folder, most)]
    order = np.concatenate([at[ends], np.concatenate([np.zeros(0, np.int32), *parts])[::-1]])
    # Stretches are equal if they have the same letters up to the next start; ends of texts all differ.
    number = np.empty(len(codes), np.int32)
    number[at] = np.arange(len(at), dtype=np.int32)
    here = number[order]
    length = np.append(np.diff(at), 1)[here]
    closing = ends[np.minimum(here + 1, len(at) - 1)] | ends[here]
    same = (length[1:] == length[:-1]) & ~closing[1:] & ~closing[:-1]
    if same.any():
        wide = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
        prints = np.zeros(len(order), np.uint64)
        some = np.flatnonzero(np.append(same, False) | np.append(False, same))
        prints[some] = run_hashes(wide, order[some], length[some] + 1)
        same &= prints[1:] == prints[:-1]
    names = np.empty(len(at), np.int64)
    names[here] = np.append(0, np.cumsum(~same))
    step = 1
    while len(at) and names.max() + 1 < len(at):
        further = np.append(names[step:], np.zeros(min(step, len(names)), np.int64))[: len(names)]
        _, names = np.unique(names * len(at) + further, return_inverse=True)
        step *= 2
    order = np.empty(len(at), np.int32)
    order[names] = at
    return order


def descending(codes: np.ndarray, most: int = 64 << 20) -> Iterator[np.ndarray]:
    """Positions of all suffixes from the largest to the smallest, in parts.

    ``codes`` holds one or more texts, none empty, each with a 0 after it and
    other values from 1; a suffix ends with its text.  Which of several equal
    suffixes comes first is not defined.  ``most`` bounds the bytes of
    positions that each kind of queue keeps in memory.
    """
    with tempfile.TemporaryDirectory(prefix="suffixes-") as folder:
        small = _small(codes)
        start = _starts(codes, small, folder, most)
        yield from _induced(codes, small, start, folder, most)
