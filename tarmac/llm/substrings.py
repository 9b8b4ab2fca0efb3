"""Remove long strings of bytes that a document with a smaller id has too.

Texts are searched as bytes, whatever their words.  From every window of
bytes the place with the smallest hash of a short string is sampled, and
only windows whose sampled string recurs in the corpus are looked at
further.  They travel, with the bytes around, to the shard of their sampled
string, where equal windows therefore meet.  A piece of text that a shard of
documents has several times travels once, and windows around a very common
string are dealt by all their bytes, so that a passage found in many
documents does not fill one task.  There, external induced sorting
orders all suffixes, equal windows become neighbours, and the smallest
document id among them tells which copies go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tarmac.llm.storage import stored
from tarmac.llm.suffixes import descending
from tarmac.llm.tally import SENT, dealt, received, sent, totals
from tarmac.llm.words import Texts, mix, span_hashes

WINDOW = 50
SAMPLED = 16  # a power of two
SHARD_BYTES = 1 << 20
#: Strings sampled more often than this in the corpus are too many to compare all their surroundings in one task.
OFTEN = 1 << 16
_PLACE_BITS = np.uint64(31)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FACTORS = mix(np.arange(1000, 1000 + SAMPLED, dtype=np.uint64)) | np.uint64(1)


def _runs(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their sampled place: first window, number of windows, sampled string's hash."""
    data, n = texts.data, len(texts.data)
    room = np.maximum(np.diff(texts.offsets) - window + 1, 0)
    starts = np.repeat(texts.offsets[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    strings, width = _CODES[data], 1
    while width < SAMPLED:
        strings = strings[:-width] * _FACTORS[width] + strings[width:]
        width *= 2
    strings = mix(strings)
    # The hash's upper bits, then the place: of equal strings in a window the first is taken.
    least = (strings >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(strings), dtype=np.uint64)
    width, places = 1, window - SAMPLED + 1
    while 2 * width <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = places - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    place = least.view(np.int64)[starts]
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)))
    return starts[first], np.diff(np.append(first, len(starts))), strings[place[first]]


def _ids(group: pa.Table) -> np.ndarray:
    return pc.fill_null(group["doc_id"].cast(pa.int64()), np.iinfo(np.int64).min).to_numpy()


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs with these starts and lengths, one run after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _once(texts: Texts, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which runs of windows to compare with other shards', one of each kind, and what that says about the rest.

    The run in the smallest document is chosen.  Equal ones in later documents
    are copies in any case: the second result has the first window of each and
    the one after its last.  Equal ones in the same document share the chosen
    run's fate: the third has the chosen run's start and length, and the start
    and length of each stretch that repeats it.
    """
    if not len(starts):
        return starts, np.zeros((0, 2), np.int32), np.zeros((0, 4), np.int32)
    prints = span_hashes(texts.data, starts, starts + counts + window - 1)
    order = np.lexsort((starts, ids, prints))
    new = np.append(True, prints[order][1:] != prints[order][:-1])
    chosen = order[new]
    like = chosen[np.cumsum(new) - 1]
    later = ids[order] > ids[like]
    copies = np.sort(order[later])
    ends = starts[copies] + counts[copies]
    apart = starts[copies][1:] != ends[:-1]
    settled = np.stack([starts[copies][np.append(True, apart)[: len(copies)]], ends[np.append(apart, True)[: len(copies)]]], 1)
    order, like = order[~later], like[~later]
    goes_on = (like[1:] == like[:-1]) & (starts[order][1:] == (starts + counts)[order][:-1])
    first = np.flatnonzero(np.append(True, ~goes_on))
    repeats = np.stack([starts[like[first]], counts[like[first]], starts[order[first]], np.add.reduceat(counts[order], first)], 1)
    repeats = repeats[(repeats[:, :2] != repeats[:, 2:]).any(1)]
    return np.sort(chosen), settled.astype(np.int32), repeats.astype(np.int32)


def _earlier(pieces: np.ndarray, lengths: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """For every window of every piece, whether a piece of a smaller document has it too."""
    begins = np.cumsum(lengths) - lengths
    prints = span_hashes(pieces, begins, begins + lengths)
    order = np.lexsort((docs, prints))
    new = np.append(True, prints[order][1:] != prints[order][:-1])
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    chosen = order[new]  # equal pieces are sorted once, as the smallest document's
    sizes = lengths[chosen]
    codes = np.zeros(int((sizes + 1).sum()), np.uint16)
    heads = np.cumsum(sizes + 1) - sizes - 1
    codes[_spread(heads, sizes)] = pieces[_spread(begins[chosen], sizes)].astype(np.uint16) + 1
    windows = sizes - window + 1
    owner = np.full(len(codes), -1, np.int32)
    owner[_spread(heads, windows)] = np.repeat(np.arange(len(chosen), dtype=np.int32), windows)
    least = np.full(len(codes), np.iinfo(np.int64).max)
    views = np.lib.stride_tricks.sliding_window_view(codes, window)
    waiting: list[np.ndarray] = []

    def settle(found: np.ndarray) -> np.ndarray:
        """Give each group of equal windows its smallest document; the last group may go on, so it is returned."""
        equal = np.ones(len(found) - 1, bool)
        for i in range(0, len(equal), 1 << 16):
            j = min(i + (1 << 16), len(equal))
            equal[i:j] = (views[found[i:j]] == views[found[i + 1 : j + 1]]).all(1)
        first = np.flatnonzero(np.append(True, ~equal))
        smallest = np.minimum.reduceat(docs[chosen[owner[found]]], first)
        least[found] = np.repeat(smallest, np.diff(np.append(first, len(found))))
        return found[first[-1] :]

    for part in descending(codes):
        part = part[owner[part] >= 0]
        if len(part):
            waiting.append(part)
            if sum(map(len, waiting)) > 1 << 18:
                waiting = [settle(np.concatenate(waiting))]
    if waiting:
        settle(np.concatenate(waiting))
    first = heads[kind]
    counts = lengths - window + 1
    return least[_spread(first, counts)] < np.repeat(docs, counts)


def remove_copied(docs: DataFrame, window: int = WINDOW, often: int = OFTEN) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``body``, the bytes left.

    A byte goes if a string of ``window`` bytes over it also starts in a
    document with a smaller integer ``doc_id``; a null id is smaller than any
    other.  Strings are judged on the texts as given, so overlaps count.
    ``n_spans`` counts maximal removed runs.  A null text is empty.  Rows with
    the same id take nothing from each other, and no row is dropped.
    """
    sharded, shards = dealt(docs.select("doc_id", "text"), SHARD_BYTES)
    buckets = max(1, shards // 4)
    sorters = max(1, shards // 2)

    def sample(group: pa.Table) -> pa.Table:
        _, _, strings = _runs(Texts.of(group["text"]), window)
        return sent(group["shard"][0].as_py(), *np.unique(strings, return_counts=True), buckets)

    recurring = stored(totals(sharded.groupBy("shard").applyInArrow(sample, SENT)).where("shard >= 0").select("shard", "bucket", "totals"), "substrings")

    def send(group: pa.Table, answers: pa.Table) -> pa.Table:
        """Pieces of text around the windows whose sampled string recurs, with their places in the shard."""
        group = group.sort_by("key")
        texts = Texts.of(group["text"])
        starts, counts, strings = _runs(texts, window)
        keys, place = np.unique(strings, return_inverse=True)
        total = received(answers, keys, buckets)[place] if len(keys) else np.zeros(0, np.int64)
        some, common = (total > 1) & (total <= often), total > max(often, 1)
        single = _spread(starts[common], counts[common])
        if len(single):
            strings = np.append(strings[some], span_hashes(texts.data, single, single + window))
            starts, counts = np.append(starts[some], single), np.append(counts[some], np.ones_like(single))
            order = np.argsort(starts)
            starts, counts, strings = starts[order], counts[order], strings[order]
        else:
            starts, counts, strings = starts[some], counts[some], strings[some]
        ids = _ids(group)[np.searchsorted(texts.offsets, starts, "right") - 1]
        chosen, settled, repeats = _once(texts, starts, counts, ids, window)
        sorter = (mix(strings[chosen]) % np.uint64(sorters)).astype(np.int64)
        order = np.argsort(sorter, kind="stable")
        chosen, cuts = chosen[order], np.searchsorted(sorter[order], np.arange(sorters + 1))
        starts, counts, ids = starts[chosen], counts[chosen], ids[chosen]
        shard = group["shard"][0].as_py()
        rows = [
            (shard, s, texts.data[_spread(starts[a:b], counts[a:b] + window - 1)].tobytes(), *(x[a:b].astype(t).tobytes() for x, t in ((starts, np.int32), (counts, np.uint8), (ids, np.int64))), None, None)
            for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]
        # What the shard knows by itself passes the comparison in a group of its own.
        rows.append((shard, -1 - shard, None, None, None, None, settled.tobytes(), repeats.tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] * 2 + [pa.binary()] * 6, strict=True)], names=["shard", "sorter", "pieces", "starts", "counts", "ids", "settled", "repeats"])

    def compare(group: pa.Table) -> pa.Table:
        """The windows of each shard's text that smaller documents have, as first ones and those after the last."""
        if group["sorter"][0].as_py() < 0:
            return group.select(["shard", "settled", "repeats"]).rename_columns(["shard", "spans", "repeats"])
        read = lambda name, kind: [np.frombuffer(x, kind) for x in group[name].to_pylist()]
        counts, starts = [c.astype(np.int64) for c in read("counts", np.uint8)], read("starts", np.int32)
        gone = _earlier(np.concatenate(read("pieces", np.uint8)), np.concatenate(counts) + window - 1, np.concatenate(read("ids", np.int64)), window)
        back = []
        for s, c, g in zip(starts, counts, np.split(gone, np.cumsum([c.sum() for c in counts])[:-1]), strict=True):
            places = np.sort(_spread(s.astype(np.int64), c)[g])
            cut = np.flatnonzero(np.diff(places) > 1)
            spans = np.stack([places[np.append(0, cut + 1)], places[np.append(cut, -1)] + 1], 1) if len(places) else np.zeros((0, 2))
            back.append(spans.astype(np.int32).tobytes())
        return pa.table({"shard": group["shard"], "spans": pa.array(back, pa.binary()), "repeats": pa.array([b""] * len(back), pa.binary())})

    pieces = sharded.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(send, "shard int, sorter int, pieces binary, starts binary, counts binary, ids binary, settled binary, repeats binary")
    compared = pieces.groupBy("sorter").applyInArrow(compare, "shard int, spans binary, repeats binary")

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        texts = Texts.of(group["text"])
        spans = np.frombuffer(b"".join(answers["spans"].to_pylist()), np.int32).reshape(-1, 2)
        over = np.bincount(spans[:, 0], minlength=len(texts.data) + 1) - np.bincount(spans[:, 1], minlength=len(texts.data) + 1)
        copied = np.cumsum(over[:-1]) > 0
        source, period, start, length = np.frombuffer(b"".join(answers["repeats"].to_pylist()), np.int32).reshape(-1, 4).astype(np.int64).T
        at = _spread(start, length)
        copied[at] = copied[np.repeat(source, length) + (at - np.repeat(start, length)) % np.repeat(period, length)]
        sums = np.append(0, np.cumsum(copied))
        gone = sums[1:] > sums[np.maximum(np.arange(1, len(sums)) - window, 0)]
        sums = np.append(0, np.cumsum(gone))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        opens[heads] = gone[heads]
        spans = np.append(0, np.cumsum(opens))
        left = texts.data[~gone]
        ends = texts.offsets - sums[texts.offsets]
        body = pa.Array.from_buffers(pa.binary(), group.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(left)])
        return pa.table({"doc_id": group["doc_id"], "n_bytes": np.diff(texts.offsets), "n_removed": np.diff(sums[texts.offsets]), "n_spans": np.diff(spans[texts.offsets]), "body": body})

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("body", T.BinaryType())])
    return sharded.groupBy("shard").cogroup(compared.groupBy("shard")).applyInArrow(remove, schema)
