"""Remove runs of lines that other documents, or the same one, already have.

Any two neighbouring lines count as a run, so a longer one is found whole,
whatever stands around it.  Hashes tell which pairs of lines recur in the
corpus.  Each shard of documents sends every such pair once, with its first
document, and pairs are then compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tarmac.llm.rows import column
from tarmac.llm.tally import SENT, dealt, received, sent, totals
from tarmac.llm.words import IS_SPACE, Texts, mix, span_hashes


class Lines:
    """The lines of several texts; line ends belong to their line, and a pair skips blank lines."""

    def __init__(self, texts: Texts):
        data, offsets = texts.data, texts.offsets
        begins = np.zeros(len(data) + 1, bool)
        begins[1:] = data == 10
        begins[offsets] = True
        self.data, self.starts = data, np.flatnonzero(begins[:-1])
        self.ends = np.append(self.starts[1:], len(data)) if len(data) else self.starts
        self.text_of = np.searchsorted(offsets, self.starts, "right") - 1
        self.full = np.logical_or.reduceat(~IS_SPACE[data], self.starts) if len(data) else np.zeros(0, bool)
        lines = np.flatnonzero(self.full)
        same = self.text_of[lines[:-1]] == self.text_of[lines[1:]]
        self.first, self.last = lines[:-1][same], lines[1:][same]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the bytes of each pair begin and end, without the last line end, which a text may lack."""
        ends = self.ends[self.last]
        return self.starts[self.first], ends - (self.data[ends - 1] == 10)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, *self.spans()) if len(self.first) else np.zeros(0, np.uint64)


def _distinct(group: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """A shard's rows by ``doc_id``, null first; the distinct ones by id and text; and each row's place among these."""
    group = group.take(pc.sort_indices(group, sort_keys=[("doc_id", "ascending"), ("key", "ascending")], null_placement="at_start")).combine_chunks()
    new = np.ones(group.num_rows, bool)
    keys, texts = (group[c].combine_chunks() for c in ("key", "text"))
    new[1:] = pc.fill_null(pc.or_(pc.not_equal(keys[1:], keys[:-1]), pc.not_equal(texts[1:], texts[:-1])), True).to_numpy(zero_copy_only=False)
    return group, group.filter(pa.array(new)), np.cumsum(new) - 1


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs of two or more lines cut from ``text``, and ``n_lines_removed``.

    Of equal runs the first stays: the one in the smallest ``doc_id`` (null
    first), earliest in its text.  Runs are judged on the texts as given, so
    they may overlap.  Every distinct line stays at least once, and a line
    that recurs with other neighbours always stays.  Blank lines do not count
    as lines of a run: those within one go with it, and the others only when
    nothing else is left.  Rows equal in doc_id and text share one fate, a
    null text stays null, and every row is returned, also with nothing left
    of its text.  Input columns named ``n_lines_removed`` are replaced.
    """
    docs = docs.drop("n_lines_removed")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    carried = [f"other_{i}" for i in range(len(others))]
    sharded, shards = dealt(docs.select("doc_id", "text", *(column(c).alias(n) for c, n in zip(others, carried, strict=True))))
    buckets, id_type = max(1, shards // 4), docs.schema["doc_id"].dataType
    texts = sharded.select("doc_id", "text", "key", "shard")

    def count(group: pa.Table) -> pa.Table:
        hashes = Lines(Texts.of(group["text"])).hashes()
        return sent(group["shard"][0].as_py(), *np.unique(hashes, return_counts=True), buckets)

    def send(group: pa.Table, answers: pa.Table) -> pa.Table:
        """Each recurring pair of a shard once, with its first document and all its places as line numbers."""
        _, rows, _ = _distinct(group)
        lines = Lines(Texts.of(rows["text"]))
        hashes = lines.hashes()
        keys, place = np.unique(hashes, return_inverse=True)
        some = np.flatnonzero(received(answers, keys, buckets)[place] > 1) if len(keys) else np.zeros(0, np.int64)
        starts, ends = (x[some] for x in lines.spans())
        bodies = pa.array([lines.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.large_binary()).dictionary_encode()
        kinds = bodies.indices.to_numpy()
        order = np.argsort(kinds, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(kinds[order]) > 0)) if len(order) else order
        first = some[order[cuts]]
        places = np.stack([lines.first[some], lines.last[some]], 1).astype(np.int32)[order]
        owners = pa.array(lines.text_of[lines.first[first]])
        return pa.table(
            {
                "shard": pa.array(np.full(len(first), group["shard"][0].as_py() if group.num_rows else 0), pa.int32()),
                "sorter": pa.array((mix(hashes[first]) % np.uint64(buckets)).astype(np.int32)),
                "doc_id": rows["doc_id"].take(owners),
                "key": rows["key"].take(owners),
                "body": bodies.dictionary.cast(pa.binary()),
                "places": pa.array([p.tobytes() for p in np.split(places, cuts[1:])][: len(first)], pa.binary()),
            }
        )

    def compare(group: pa.Table) -> pa.Table:
        """The places of all pairs but the first of each kind, and but those that overlap it."""
        group = group.take(pc.sort_indices(group, sort_keys=[("doc_id", "ascending"), ("key", "ascending")], null_placement="at_start"))
        kinds = group["body"].combine_chunks().dictionary_encode().indices.to_numpy()
        places = group["places"].to_pylist()
        for i in np.unique(kinds, return_index=True)[1]:
            found = np.frombuffer(places[i], np.int32).reshape(-1, 2)
            places[i] = found[found[:, 0] > found[0, 1]].tobytes()
        some = [i for i, p in enumerate(places) if p]
        return pa.table({"shard": group["shard"].take(pa.array(some, pa.int64())), "places": pa.array([places[i] for i in some], pa.binary())})

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, rows, row_of = _distinct(group)
        texts = Texts.of(rows["text"])
        lines, n = Lines(texts), rows.num_rows
        places = np.frombuffer(b"".join(answers["places"].to_pylist()), np.int32).reshape(-1, 2)
        over = np.bincount(places[:, 0], minlength=len(lines.starts) + 1) - np.bincount(places[:, 1] + 1, minlength=len(lines.starts) + 1)
        gone = np.cumsum(over[:-1]) > 0
        has = lambda some: np.bincount(lines.text_of[some], minlength=n) > 0
        gone |= (has(gone) & ~has(lines.full & ~gone))[lines.text_of]
        kept = np.repeat(~gone, lines.ends - lines.starts)
        ends = np.append(0, np.cumsum(kept))[texts.offsets]
        left = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(texts.data[kept])])
        left = pc.if_else(pc.is_valid(rows["text"]), left, pa.scalar(None, pa.large_string())).cast(group["text"].type)
        removed = np.bincount(lines.text_of[gone], minlength=n)
        return pa.table({"doc_id": group["doc_id"], "text": left.take(pa.array(row_of)), **{c: group[c] for c in carried}, "n_lines_removed": removed[row_of]})

    recurring = totals(texts.groupBy("shard").applyInArrow(count, SENT)).where("shard >= 0").select("shard", "bucket", "totals")
    pair = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("sorter", T.IntegerType()), T.StructField("doc_id", id_type), T.StructField("key", T.LongType()), T.StructField("body", T.BinaryType()), T.StructField("places", T.BinaryType())])
    pairs = texts.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(send, pair)
    repeats = pairs.groupBy("sorter").applyInArrow(compare, "shard int, places binary")
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in sharded.schema if f.name not in ("key", "shard")), T.StructField("n_lines_removed", T.LongType())])
    whole = sharded.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInArrow(remove, schema)
    return whole.toDF("doc_id", "text", *others, "n_lines_removed").select(*map(column, [*docs.columns, "n_lines_removed"]))
