"""Mix sources to target weights by Poisson replication.

Each source's target share of the corpus, divided by the share it has, is
its mean repetition rate.  Every document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at
numbers hashed from a seed and the document, and all copies are dealt out
in random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A draw with a larger mean is the sum of draws with means up to this, so
# that e^-mean stays far from underflow and the distribution's table short.
LARGEST_MEAN = 16.0
TABLE = 100


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """``source``, its ``size`` in characters, its target ``share`` and its mean ``rate`` of repetition.

    Without weights, a source's share is its size raised to ``flatten`` (1
    keeps the mixture, 0 makes all sources equal).  With weights, sources
    that have none get rate 0.  The corpus keeps its size on average.  A
    null source is a source of its own, with the weight of the key ``None``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)).cast("double")).alias("size"))
    if weights is None:
        weight = F.when(F.col("size") > 0, F.pow("size", F.lit(flatten))).otherwise(0.0)
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return weighed.crossJoin(F.broadcast(total)).select(
        "source",
        "size",
        (F.col("weight") / F.nullif("all_weight", F.lit(0.0))).alias("share"),
        # A source of empty texts takes no room at any rate; it keeps each once on average.
        F.when(F.col("size") > 0, F.coalesce(F.col("weight") / F.nullif("all_weight", F.lit(0.0)) * F.col("all_size") / F.nullif("size", F.lit(0.0)), F.lit(0.0)))
        .otherwise(1.0)
        .alias("rate"),
    )


def _table(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable X."""
    first = F.exp(-mean)
    start = F.struct(F.array(first).alias("sums"), first.alias("p"))

    def further(a: Column, k: Column) -> Column:
        p = a["p"] * mean / k
        return F.struct(F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + p)).alias("sums"), p.alias("p"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE)), start, further, lambda a: a["sums"])


def replicate(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5, seed: int = 17) -> DataFrame:
    """Every document as often as its draw says, in random order, with ``copy_no`` from 1.

    The same seed and rows give the same copies on any cluster; rows equal in
    doc_id and text draw alike.  Columns keep their values, except that an
    input column named ``copy_no`` is replaced.  An empty table gives an
    empty result.
    """
    rates = source_rates(docs, weights, flatten).select(
        F.col("source").alias("rated"), F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int").alias("parts"), "rate"
    )
    rates = rates.select("rated", "parts", _table(F.col("rate") / F.col("parts")).alias("table"))
    rows = docs.drop("copy_no").select(F.struct("*").alias("row"))
    key = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), F.col("key"), part), 11) / F.lit(float(1 << 53))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda n, part: n + F.aggregate("table", F.struct(uniform(part).alias("u"), F.lit(0).alias("n")), lambda a, p: F.struct(a["u"].alias("u"), (a["n"] + (p <= a["u"]).cast("int")).alias("n")), lambda a: a["n"]),
    )
    drawn = (
        rows.withColumn("key", key)
        .join(rates, F.col("row.source").eqNullSafe(F.col("rated")))
        .select("row", "key", copies.alias("copies"))
        .where("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no"))
        .withColumn("place", F.xxhash64(F.lit(seed + 2), "key", "copy_no"))
    )
    return drawn.repartition("place").sortWithinPartitions("place").select("row.*", "copy_no")
