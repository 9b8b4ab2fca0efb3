"""Look up corpus-wide totals of text features for the texts that have them.

Documents are dealt into shards of a bounded size.  Each shard sends every
distinct feature once, with a value of its own; the totals of all shards
come back in the same order, without the features.  Features are 64-bit
hashes and travel in packed runs, so that even one for each word of a corpus
stays cheaper to shuffle than the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20
Features = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def dealt(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a hash of each row as ``key``, a ``shard`` by it, and the number of shards."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    return docs.withColumn("key", F.xxhash64("doc_id", "text")).withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")), shards


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // max(n, 1) or 1}").astype(np.int64)


def sent(shard: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """Rows that carry a shard's ascending features to their buckets, each a range of hashes."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    full = [(b, x, y) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if y > x]
    return pa.table(
        {
            "shard": pa.array([shard] * len(full), pa.int32()),
            "bucket": pa.array([b for b, _, _ in full], pa.int32()),
            "keys": pa.array([keys[x:y].tobytes() for _, x, y in full], pa.binary()),
            "counts": pa.array([_packed(values[x:y]) for _, x, y in full], pa.binary()),
        }
    )


SENT = "shard int, bucket int, keys binary, counts binary"


def totals(parts: DataFrame) -> DataFrame:
    """For rows made by ``sent``: ``shard``, ``bucket`` and the packed ``totals`` of their features.

    A bucket also has a row for shard -1 with the totals of its distinct
    features, in order, and their ``keys`` cut to the first two bytes.
    """

    def add_up(group: pa.Table) -> pa.Table:
        runs = [np.frombuffer(k, np.uint64) for k in group["keys"].to_pylist()]
        counts = np.concatenate([_unpacked(c, len(k)) for c, k in zip(group["counts"].to_pylist(), runs, strict=True)])
        keys, place = np.unique(np.concatenate(runs), return_inverse=True)
        total = np.bincount(place, counts).astype(np.int64)
        cuts = np.cumsum([len(k) for k in runs])[:-1]
        back = [_packed(t) for t in np.split(total[place], cuts)]
        bucket = group["bucket"][0].as_py()
        return pa.table(
            {
                "shard": pa.array([*group["shard"].to_pylist(), -1], pa.int32()),
                "bucket": pa.array([bucket] * (len(runs) + 1), pa.int32()),
                "totals": pa.array([*back, _packed(total)], pa.binary()),
                "keys": pa.array([None] * len(runs) + [(keys >> np.uint64(48)).astype(np.uint16).tobytes()], pa.binary()),
            }
        )

    return parts.groupBy("bucket").applyInArrow(add_up, "shard int, bucket int, totals binary, keys binary")


def received(answers: pa.Table, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The totals of a shard's ascending features, from its rows of ``totals``."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    sizes = np.diff([0, *np.searchsorted(keys, edges).tolist(), len(keys)])
    rows = sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist(), strict=True))
    return np.concatenate([np.zeros(0, np.int64), *(_unpacked(t, int(sizes[b])) for b, t in rows)])
