"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents are sketched by fast similarity sketching: in each round every
shingle is hashed to a place of the sketch and a value, and a place keeps
the smallest value of the first round that reached it.  After as many random
rounds as the sketch has places, one round for each place fills what is
left.  Places agree with a probability equal to the similarity, so bands of
places bring similar documents together, and their whole shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.components import smallest_reachable
from tarmac.llm.rows import add_columns
from tarmac.llm.storage import stored
from tarmac.llm.words import Texts, Words, distinct_per_text, mix

SHINGLE = 5
BANDS, BAND = 24, 5  # at similarity 0.85, a pair shares no band once in a million
#: Places of a sketch; those after the bands only sharpen estimates of similarity.
PLACES = 480
#: Most turns in which a bucket is compared with one of its documents before the rest are compared in pairs,
#: and the share of all links so far that a turn has to add for another to follow.
PIVOTS, WORTHWHILE = 8, 0.01
#: Documents that a task compares with as many others at once; buckets up to SMALL are paired by a join.
BLOCK, SMALL = 1000, 12


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text position and hash of every distinct shingle, sorted; A-Z count as lower case."""
    return distinct_per_text(*Words.of(Texts.of(column, lower=True)).shingles(SHINGLE))


def sketches(at: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """The sketches of n sets, as rows; that of an empty set is all ones."""
    out = np.full(n * PLACES, np.iinfo(np.uint64).max)
    for turn in range(2 * PLACES):
        if not len(at):
            break
        h = mix(hashes ^ mix(np.full(1, turn + 1, np.uint64)))
        place = (h >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32) if turn < PLACES else np.full(len(h), turn - PLACES, np.uint64)
        np.minimum.at(out, at * PLACES + place.astype(np.int64), (np.uint64(turn) << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF)))
        full = (out.reshape(n, PLACES) != np.iinfo(np.uint64).max).all(1)
        left = ~full[at]
        at, hashes = at[left], hashes[left]
    return out.reshape(n, PLACES)


def _describe(part: pa.Table) -> list[pa.Array]:
    """Size of the set, its fingerprint of 128 bits as text, a hash of each band, and a byte of each place."""
    n = part.num_rows
    at, hashes = shingle_sets(part["text"])
    sizes = np.bincount(at, minlength=n)
    cuts = np.append(0, np.cumsum(sizes))
    sums = [np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64))[cuts] for h in (hashes, mix(hashes + np.uint64(1)))]
    prints = [f"{int(a):016x}{int(b):016x}" for a, b in zip(*(s[1:] - s[:-1] for s in sums), strict=True)]
    bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    sketch = sketches(at, hashes, n)
    places = [x.tobytes() for x in sketch.astype(np.uint8)]
    for i in range(BAND):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + sketch[:, i : BANDS * BAND : BAND])
    rows = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, pa.array(bands.view(np.int64).ravel()))
    return [pa.array(sizes), pa.array(prints), rows, pa.array(places, pa.binary())]


def _sets(part: pa.Table) -> list[pa.Array]:
    at, hashes = shingle_sets(part["text"])
    cuts = np.searchsorted(at, np.arange(part.num_rows + 1))
    return [pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())]


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least this percentage of their union."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    with_sets = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
    return with_sets.select("a", "b", "x", "y").mapInArrow(compare, pairs.select("a", "b").schema)


def _hubs(links: DataFrame) -> DataFrame:
    """For every document with a smaller neighbour, one that links reach from it, the same for most of those connected.

    It is the smallest neighbour's smallest neighbour's and so on, four links
    away at most, which takes far fewer jobs than finding whole components.
    """
    least = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
    for _ in range(2):
        next_one = least.select(F.col("id").alias("component"), F.col("component").alias("further"))
        least = stored(least.join(next_one, "component", "left").select("id", F.coalesce("further", "component").alias("component")), "near_duplicates")
    return least


def _open(buckets: DataFrame, labels: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Bucket members with their component, and of each bucket with several: size and a pivot that changes by turn."""
    known = buckets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = F.struct(F.xxhash64("id", F.lit(turn)) if turn else F.col("id"), "id")
    found = known.groupBy("band").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"), F.min_by(F.struct("id", "component"), first).alias("pivot")
    )
    return known, found.where("least != most").select("band", "n", "pivot")


def _with_pivot(buckets: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Each bucket's pivot with every member that no link connects to it so far."""
    known, open_ones = _open(buckets, labels, turn)
    found = known.join(open_ones, "band").where("component != pivot.component")
    return found.select(F.least("pivot.id", "id").alias("a"), F.greatest("pivot.id", "id").alias("b")).distinct()


def _rest(buckets: DataFrame, labels: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """All other pairs of a bucket that no link connects so far and whose sketches allow one.

    Large buckets are cut into blocks, and tasks compare the sketches of two
    blocks, so that only pairs worth verifying become rows.  A pair similar
    enough is left out if its sketches agree in fewer places than expected
    by 4.5 standard deviations.
    """
    known, open_ones = _open(buckets, labels, PIVOTS)
    members = known.join(open_ones.select("band", "n"), "band")
    small = members.where(F.col("n") <= SMALL).select("band", "id", "component")
    joined = small.alias("l").join(small.alias("r"), "band").where("l.id < r.id AND l.component != r.component").select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    share = percent / 100
    agreeing = PLACES * share - 4.5 * (PLACES * share * (1 - share)) ** 0.5

    def compare(group: pa.Table) -> pa.Table:
        block, component = group["block"].to_numpy(), group["component"].to_pylist()
        number = np.unique(np.array([str(c) for c in component]), return_inverse=True)[1]
        places = np.frombuffer(b"".join(group["places"].to_pylist()), np.uint8).reshape(-1, PLACES)
        bands, own = np.array(group["bands"].to_pylist()), group["band"][0].as_py()
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        a, b = [], []
        for i in left:
            near = right[(number[right] != number[i]) & ((places[right] == places[i]).sum(1) >= agreeing)]
            shared = bands[near] == bands[i]
            near = near[bands[i][shared.argmax(1)] == own]  # the other bands they share leave the pair to this one
            a.append(np.full(len(near), i))
            b.append(near)
        ids = group["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(np.concatenate(a))), "b": ids.take(pa.array(np.concatenate(b)))})

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sketched = described.select(F.col("doc_id").alias("id"), "bands", "places").dropDuplicates(["id"])
    large = members.where(F.col("n") > SMALL).join(sketched, "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    large = large.select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "component", "places", "bands")
    found = large.groupBy("band", "i", "j").applyInArrow(compare, joined.schema).where("a != b")
    return joined.union(found.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of this similarity reach.

    A document's set holds its distinct five-word shingles, or all its words
    as one where it has fewer.  A document without words has an empty set
    and is linked with nothing, not even with another such document.  A row
    with a null ``doc_id`` links nothing and takes the group of an equal set,
    or null.  Rows that repeat an id are one document in comparisons, the one
    with the largest set.

    Equal sets are merged first, so copies cost no comparison.  A bucket of
    similar documents is compared with one of them at a time, and those
    already connected never again, so that a group of n near copies takes
    about n comparisons for each pivot instead of n squared.
    """
    kinds = {"n_shingles": T.LongType(), "fingerprint": T.StringType(), "bands": T.ArrayType(T.LongType()), "places": T.BinaryType()}
    described = stored(add_columns(docs.select("doc_id", "text"), _describe, kinds, ["doc_id"]), "near_duplicates")
    sized = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = sized.groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("id"))
    firsts = sized.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = firsts.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("band")
    buckets = stored(firsts.join(shared, "band", "left_semi"), "near_duplicates")
    asked = docs.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", "text")
    sets = add_columns(asked, _sets, {"set": T.BinaryType()}, ["doc_id"]).select(F.col("doc_id").alias("id"), "set")
    sets = stored(sets.groupBy("id").agg(F.max_by("set", F.length("set")).alias("set")), "near_duplicates")

    labels = buckets.select("id", F.col("id").alias("component")).limit(0)
    tested = links = labels.toDF("a", "b")
    n_links = 0
    for turn in range(PIVOTS):
        pairs = stored(_with_pivot(buckets, labels, turn).join(tested, ["a", "b"], "left_anti"), "near_duplicates")
        found = stored(_linked(pairs, sets, percent), "near_duplicates")
        tested, links = tested.union(pairs), links.union(found)
        added = found.count()
        n_links += added
        if added <= WORTHWHILE * n_links:
            break
        labels = _hubs(links)
    labels = smallest_reachable(links).withColumnRenamed("node", "id")
    pairs = stored(_rest(buckets, labels, sized, percent).join(tested, ["a", "b"], "left_anti"), "near_duplicates")
    found = stored(_linked(pairs, sets, percent), "near_duplicates")
    labels = smallest_reachable(links.union(found)).withColumnRenamed("node", "id")

    reached = classes.join(labels, "id", "left").select("fingerprint", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return described.join(reached, ["fingerprint", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
