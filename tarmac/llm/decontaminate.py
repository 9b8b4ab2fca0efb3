"""Find short benchmark items inside long documents.

MinHash compares sets of similar size well, so items are partitioned by size
and each partition searches windows of a document twice as long as its items
can be, one starting in the middle of the other: an item that a document
holds lies whole in one of them.  A window and an item that share the
minimum of any of the hash functions become a candidate pair, and the item's
exact containment in the whole document decides.

An item whose containment is at least 0.8 is missed with a probability of
about one in a million (a fifth of the window's and the item's shingles are
shared, and none of the functions shows it).  One or two shingles are too few
for that, so items with no more are looked up by the shingles themselves, and
items shorter than a shingle by all their words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.rows import add_columns
from tarmac.llm.words import Texts, Words, distinct_per_text, mix

SHINGLE = 5
CONTAINMENT = 0.8
FUNCTIONS = 64
SMALLEST = 8
#: Items of no more distinct shingles than this are looked up exactly.
FEW = 2
#: Items and bytes of their text that are sent to all tasks at once; a larger benchmark takes several passes.
BLOCK_ITEMS, BLOCK_BYTES = 10_000, 8 << 20

_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def _index(texts: list[str]) -> tuple[list[np.ndarray], dict[int, tuple[np.ndarray, np.ndarray]], dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Each item's distinct shingles, by window size the sorted minima with their items, and by number of words the hashes to look up."""
    words = Words.of(Texts.of(pa.array(texts, pa.string()), lower=True))
    at, hashes = words.grams(SHINGLE)
    at, hashes = distinct_per_text(words.text_of[at], hashes)
    sets = np.split(hashes, np.searchsorted(at, np.arange(1, len(texts))))
    by_size: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i, found in enumerate(sets):
        if len(found) > FEW:
            size = max(SMALLEST, 1 << math.ceil(math.log2(len(found))))
            by_size.setdefault(size, []).append(((found[:, None] * _FACTORS).min(0), i))
    index = {}
    for size, entries in by_size.items():
        minima = np.concatenate([m for m, _ in entries])
        order = np.argsort(minima)
        index[size] = minima[order], np.repeat([i for _, i in entries], FUNCTIONS)[order]
    exact = {}
    few = np.bincount(at, minlength=len(texts)) <= FEW
    for k in range(1, SHINGLE + 1):
        first, hashes = words.grams(k)
        items = words.text_of[first]
        some = few[items] if k == SHINGLE else words.counts[items] == k
        if some.any():
            order = np.argsort(hashes[some])
            exact[k] = hashes[some][order], items[some][order]
    return sets, index, exact


def _looked_up(words: Words, k: int, known: np.ndarray, items: np.ndarray) -> set[tuple[int, int]]:
    """Texts and items that share a run of k words."""
    first, hashes = words.grams(k)
    low = np.searchsorted(known, hashes)
    hit = known[np.minimum(low, len(known) - 1)] == hashes
    pairs = np.unique(np.stack([words.text_of[first[hit]], low[hit]], 1), axis=0)
    return {(int(text), int(i)) for text, a in pairs for i in items[a : np.searchsorted(known, known[a], "right")]}


def _block_starts(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut consecutive runs of these lengths into blocks: where each starts, and blocks per run."""
    blocks = -(-lengths // size)
    first = np.cumsum(lengths) - lengths
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(first, blocks) + number * size, blocks


def _candidates(at: np.ndarray, hashes: np.ndarray, n: int, index: dict) -> set[tuple[int, int]]:
    lengths = np.bincount(at, minlength=n)
    starts, blocks = _block_starts(lengths, SMALLEST)
    minima = np.stack([np.minimum.reduceat(hashes * f, starts) for f in _FACTORS], 1)
    found: set[tuple[int, int]] = set()
    size = SMALLEST
    while True:
        owner = np.repeat(np.arange(n), blocks)
        if size in index:
            known, items = index[size]
            windows = minima.copy()
            joined = np.flatnonzero(owner[1:] == owner[:-1])
            windows[joined] = np.minimum(minima[joined], minima[joined + 1])
            low = np.searchsorted(known, windows)
            hit = np.argwhere(known[np.minimum(low, len(known) - 1)] == windows)
            for w, f in hit:
                a, b = low[w, f], np.searchsorted(known, windows[w, f], "right")
                found.update((int(owner[w]), int(i)) for i in items[a:b])
        if size >= max(index):
            return found
        starts, blocks = _block_starts(blocks, 2)
        minima = np.minimum.reduceat(minima, starts, axis=0)
        size *= 2


def _search(part: pa.Table, sets: list[np.ndarray], index: dict, exact: dict, containment: float) -> list[list[tuple[int, float]]]:
    """For each text, the items it holds with their containment."""
    found: list[list[tuple[int, float]]] = [[] for _ in range(part.num_rows)]
    words = Words.of(Texts.of(part["text"], lower=True))
    at, hashes = words.grams(SHINGLE)
    at = words.text_of[at]
    candidates = _candidates(at, hashes, part.num_rows, index) if len(at) and index else set()
    for k, (known, items) in exact.items():
        pairs = _looked_up(words, k, known, items)
        if k == SHINGLE:
            candidates |= pairs
        else:
            for text, item in pairs:
                found[text].append((item, 1.0))
    cuts = np.searchsorted(at, np.arange(part.num_rows + 1))
    last, own = -1, hashes[:0]
    for text, item in sorted(candidates):
        if text != last:
            last, own = text, np.unique(hashes[cuts[text] : cuts[text + 1]])
        place = np.minimum(np.searchsorted(own, sets[item]), len(own) - 1)
        share = float((own[place] == sets[item]).mean())
        if share >= containment:
            found[text].append((item, share))
    return [sorted(f) for f in found]


def mark_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``items_held``, an array of ``item_id`` and ``containment``.

    Containment is the share of an item's distinct five-word shingles, A-Z in
    lower case, that the document has.  An item of fewer than five words is
    held, with 1, where all its words follow each other; one without words, or
    a null or empty text, matches nothing.  Items repeated
    with the same id count once.  An input column named ``items_held`` is
    replaced.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, -(-2 * size["n"] // BLOCK_ITEMS), -(-2 * size["bytes"] // BLOCK_BYTES)) if size["n"] > BLOCK_ITEMS or size["bytes"] > BLOCK_BYTES else 1
    id_type = items.schema["item_id"].dataType
    held = T.ArrayType(T.StructType([T.StructField("item_id", id_type), T.StructField("containment", T.DoubleType())]))
    out = docs
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        sent = docs.sparkSession.sparkContext.broadcast((own["item_id"].combine_chunks(), *_index(own["text"].to_pylist())))
        earlier = ["items_held"] if block else []

        def compute(part: pa.Table, sent=sent, earlier=earlier) -> list[pa.Array]:
            ids, *known = sent.value
            found = _search(part, *known, containment)
            before = part["items_held"].to_pylist() if earlier else [[]] * part.num_rows
            kind = pa.list_(pa.struct([("item_id", ids.type), ("containment", pa.float64())]))
            return [pa.array([[*b, *({"item_id": ids[i].as_py(), "containment": s} for i, s in f)] for b, f in zip(before, found, strict=True)], kind)]

        kept = [c for c in (docs.columns if keep is None else keep) if c != "items_held"]
        out = add_columns(out, compute, {"items_held": held}, kept if block == blocks - 1 else [*dict.fromkeys([*kept, "text"])], uses=earlier)
    return out
