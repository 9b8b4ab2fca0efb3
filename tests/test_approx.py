"""Approximate reports stay within their stated error against the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac import jobs


def test_segment_reach_within_five_percent(spark, sf01):
    approx = jobs.approx_segment_reach(spark, sf01)
    fact, customers, flights, _, _ = jobs._star(spark, sf01)
    exact = (
        fact.join(customers, "customer_id", "left").join(flights, "flight_id", "left")
        .groupBy("nationality", "airline")
        .agg(F.countDistinct("customer_id").alias("b"), F.countDistinct("tx_id").alias("t"), F.count(F.lit(1)).alias("n"))
    )
    joined = approx.join(exact, approx["nationality"].eqNullSafe(exact["nationality"]) & approx["airline"].eqNullSafe(exact["airline"]))
    assert joined.count() == exact.count() == approx.count()
    worst = joined.select(
        F.max(F.abs(F.col("approx_buyers") - F.col("b")) / F.greatest(F.col("b"), F.lit(1))).alias("b"),
        F.max(F.abs(F.col("approx_baskets") - F.col("t")) / F.col("t")).alias("t"),
        F.max(F.abs(F.col("lines") - F.col("n"))).alias("n"),
    ).first()
    assert worst["b"] <= 0.05 and worst["t"] <= 0.05 and worst["n"] == 0


def test_approximate_medians_rank_within_one_percent(spark, sf01):
    approx = jobs.approx_profitability_medians(spark, sf01)
    exact = jobs.product_profitability_matrix(spark, sf01)
    n = exact.count()
    assert approx.count() == n
    row = approx.select("benchmark_median_volume", "benchmark_median_margin").first()
    ex = exact.select("benchmark_median_volume", "benchmark_median_margin").first()

    def rank_gap(col, got, want):
        below_got = exact.filter(F.col(col) < got).count()
        upto_got = exact.filter(F.col(col) <= got).count()
        below_want = exact.filter(F.col(col) < want).count()
        upto_want = exact.filter(F.col(col) <= want).count()
        return max(0, below_got - upto_want, below_want - upto_got)

    assert rank_gap("total_units_sold", row[0], ex[0]) <= 0.01 * n
    assert rank_gap("profit_margin", row[1], ex[1]) <= 0.01 * n
