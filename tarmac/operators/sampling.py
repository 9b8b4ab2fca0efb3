"""Segment preference weights and reproducible weighted assignment.

A segment's weights are completed over the category list, optionally
boosted, and normalised to shares.  Assignment draws a uniform number from
a hash of the seed and the row's key, so the same inputs always give the
same choice however the data is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.joins import broadcast_if_small

DEFAULT_SEGMENT = "DEFAULT"
DEFAULT_BOOST = 1.2


def segment_preference_weights(
    prefs: DataFrame,
    categories: DataFrame,
    boosts: list[tuple] | None = None,
    category_col: str = "category",
) -> DataFrame:
    """Complete each segment's weights over the category list and normalise.

    Listed choices keep their weight (even ones outside the list); each
    unlisted category shares ``max(0, 100 - listed total)`` equally.  A
    boost ``(segment, category[, factor])`` multiplies one weight, by 1.2
    unless given.  A segment whose weights sum to 0 gets equal shares.
    """
    listed = prefs.select("segment", "choice", F.col("weight").cast("double").alias("weight")).distinct()
    all_categories = categories.select(F.array_sort(F.collect_set(category_col))).scalar()
    per_segment = listed.groupBy("segment").agg(
        F.collect_set("choice").alias("_listed"),
        F.sum("weight").alias("_listed_total"),
    )
    unlisted = per_segment.select(
        "segment",
        F.array_except(all_categories, F.col("_listed")).alias("_missing"),
        "_listed_total",
    )
    filled = unlisted.select(
        "segment",
        F.explode("_missing").alias("choice"),
        (F.greatest(F.lit(0.0), F.lit(100.0) - F.col("_listed_total")) / F.size("_missing")).alias("weight"),
    )
    weights = listed.unionByName(filled)
    if boosts:
        rows = [(b[0], b[1], float(b[2]) if len(b) > 2 else DEFAULT_BOOST) for b in boosts]
        boost_df = broadcast_if_small(
            prefs.sparkSession.createDataFrame(rows, "segment string, choice string, _factor double")
        )
        weights = weights.join(boost_df, ["segment", "choice"], "left").select(
            "segment", "choice", (F.col("weight") * F.coalesce("_factor", F.lit(1.0))).alias("weight")
        )
    totals = weights.groupBy("segment").agg(F.sum("weight").alias("_total"), F.count(F.lit(1)).alias("_rows"))
    return weights.join(totals, "segment").select(
        "segment",
        "choice",
        "weight",
        F.when(F.col("_total") == 0, F.lit(1.0) / F.col("_rows"))
        .otherwise(F.col("weight") / F.col("_total"))
        .alias("share"),
    )


def uniform_draw(seed: int, key: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the key."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def choice_intervals(weights: DataFrame) -> DataFrame:
    """One row per segment holding its choices' cumulative share intervals."""
    positive = weights.filter(F.col("share") > 0)
    per_segment = positive.groupBy("segment").agg(
        F.array_sort(F.collect_list(F.struct("choice", "share"))).alias("_choices")
    )
    return per_segment.select(
        F.col("segment").alias("_segment"),
        F.transform(
            "_choices",
            lambda c, i: F.struct(
                c["choice"].alias("choice"),
                F.aggregate(F.slice("_choices", 1, i), F.lit(0.0), lambda acc, x: acc + x["share"]).alias("lo"),
                F.aggregate(F.slice("_choices", 1, i + 1), F.lit(0.0), lambda acc, x: acc + x["share"]).alias("hi"),
            ),
        ).alias("_intervals"),
    )


def weighted_assign(
    df: DataFrame,
    weights: DataFrame,
    on: str,
    key: str,
    seed: int,
    default_segment: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Give each row one choice drawn from its segment's shares.

    Rows whose segment has no weights use ``default_segment``.  The segment
    tables are small and fixed in number, so they are broadcast as one
    array of intervals per segment; the draw picks the interval holding a
    hash-derived uniform number, falling back to the last choice for the
    rounding sliver at the top.
    """
    intervals = choice_intervals(weights)
    fallback = intervals.filter(F.col("_segment") == default_segment).select("_intervals").scalar()
    rows = df.join(broadcast_if_small(intervals), F.col(on) == F.col("_segment"), "left").withColumn(
        "_table", F.coalesce(F.col("_intervals"), fallback)
    )
    segment = F.when(F.col("_intervals").isNotNull(), F.col(on)).otherwise(F.lit(default_segment))
    table = F.col("_table")
    u = uniform_draw(seed, F.col(key))
    picked = F.filter(table, lambda x: (x["lo"] <= u) & (u < x["hi"]))
    choice = F.coalesce(F.try_element_at(picked, F.lit(1))["choice"], F.try_element_at(table, F.lit(-1))["choice"])
    return rows.select(key, segment.alias("segment"), choice.alias("choice"))
