"""Remove passages of many words that recur anywhere in a corpus.

A passage that recurs has phrases that recur.  From every window of words
the phrase with the smallest hash is sampled, and phrases found twice or
more in the corpus are confirmed.  Each shard of documents compiles the
confirmed phrases it has into an Aho-Corasick automaton and streams its
documents through it to locate every occurrence.  Windows around
occurrences are then counted over the corpus, and the words of those that
start more than once are removed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import stored
from tarmac.llm.tally import SENT, dealt, received, sent, totals
from tarmac.llm.words import Texts, Words, run_hashes

WINDOW = 35
PHRASE = 12
#: Phrases in one automaton, which bounds its memory; a shard with more of them uses several.
AUTOMATON = 50_000
ALPHABET_BITS = 6


def _sampled(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sampled phrases in order, how often each occurs, and a word at which each starts."""
    at, found = words.grams(PHRASE)
    phrases = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    phrases[at] = found
    starts, _ = words.grams(window)
    least, width, places = phrases, 1, window - PHRASE + 1
    while 2 * width <= places:
        least = np.minimum(least, np.append(least[width:], least[-width:])[: len(least)])
        width *= 2
    sampled = np.unique(np.minimum(least[starts], least[starts + places - width]))
    keys, first, counts = np.unique(found, return_index=True, return_counts=True)
    chosen = np.searchsorted(keys, sampled)
    return sampled, counts[chosen], at[first[chosen]]


def _letters(numbers: np.ndarray, width: int) -> str:
    """Each number as ``width`` letters of a small alphabet, which keeps the automaton's nodes small."""
    digits = numbers.reshape(-1, 1) >> (ALPHABET_BITS * np.arange(width)) & ((1 << ALPHABET_BITS) - 1)
    return (digits + 48).astype(np.uint8).tobytes().decode("latin-1")


def _located(words: Words, starts: np.ndarray) -> np.ndarray:
    """Every word at which one of the phrases that start at these words occurs."""
    if not len(starts):
        return starts
    spots = starts[:, None] + np.arange(PHRASE)
    known = np.unique(words.hashes[spots])
    place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    numbers = np.where(known[place] == words.hashes, place + 1, 0)
    width = -(-len(known).bit_length() // ALPHABET_BITS)
    text, found = _letters(numbers, width), []
    for part in np.split(spots, range(AUTOMATON, len(spots), AUTOMATON)):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        letters, step = _letters(numbers[part], width), PHRASE * width
        for i in range(0, len(letters), step):
            automaton.add_word(letters[i : i + step])
        automaton.make_automaton()
        found.append(np.fromiter((end for end, _ in automaton.iter(text)), np.int64) + 1 - step)
    at = np.concatenate(found)
    at = np.unique(at[at % width == 0] // width)
    return at[at + PHRASE <= np.repeat(words.offsets[1:], words.counts)[at]]


def _windows(words: Words, phrases: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that hold a phrase at one of these words."""
    n = len(words.hashes)
    near = np.zeros(n + 1, np.int64)
    np.add.at(near, np.maximum(phrases - (window - PHRASE), 0), 1)
    np.add.at(near, phrases + 1, -1)
    starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (np.arange(n) + window <= np.repeat(words.offsets[1:], words.counts)))
    return starts, run_hashes(words.hashes, starts, window)


def remove_recurring(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left joined by one space.

    A word goes if a window of ``window`` words over it also starts anywhere
    else, in the same text or another.  Windows are judged on the texts as
    given.  Words are compared as they are written.  A null text counts as
    empty, rows with the same id are texts of their own, and no row is
    dropped.
    """
    sharded, shards = dealt(docs.select("doc_id", "text"))
    buckets = max(1, shards // 4)

    def sample(group: pa.Table) -> pa.Table:
        keys, counts, _ = _sampled(Words.of(Texts.of(group["text"])), window)
        return sent(group["shard"][0].as_py(), keys, counts, buckets)

    phrases = stored(totals(sharded.groupBy("shard").applyInArrow(sample, SENT)).where("shard >= 0").select("shard", "bucket", "totals", F.lit(0).alias("step")), "passages")

    def candidates(group: pa.Table, answers: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
        words = Words.of(Texts.of(group["text"]))
        keys, _, starts = _sampled(words, window)
        first = answers.filter(pa.compute.equal(answers["step"], 0))
        return words, *_windows(words, _located(words, starts[received(first, keys, buckets) > 1]), window)

    def count(group: pa.Table, answers: pa.Table) -> pa.Table:
        if not group.num_rows:
            return sent(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), buckets)
        _, _, hashes = candidates(group, answers)
        return sent(group["shard"][0].as_py(), *np.unique(hashes, return_counts=True), buckets)

    counted = totals(sharded.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(count, SENT))
    answers = phrases.union(counted.where("shard >= 0").select("shard", "bucket", "totals", F.lit(1)))

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        words, starts, hashes = candidates(group, answers)
        keys, place = np.unique(hashes, return_inverse=True)
        second = answers.filter(pa.compute.equal(answers["step"], 1))
        again = starts[received(second, keys, buckets)[place] > 1] if len(keys) else starts
        over = np.zeros(len(words.hashes) + 1, np.int64)
        over[again] += 1
        over[again + window] -= 1
        gone = np.cumsum(over[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(gone))[words.offsets])
        left = []
        for i, text in enumerate(group["text"].to_pylist()):
            own = (text or "").encode().split()
            if removed[i]:
                own = [w for w, g in zip(own, gone[words.offsets[i] : words.offsets[i + 1]].tolist(), strict=True) if not g]
            left.append(b" ".join(own).decode())
        return pa.table({"doc_id": group["doc_id"], "n_words": words.counts, "n_removed": removed, "text": pa.array(left, pa.string())})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return sharded.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(remove, schema)
