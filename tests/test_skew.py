"""Hot keys: a line re-sent many times and one very large basket (made-up rows)."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tarmac.operators import silver


def _lines(spark, n_copies: int):
    base = spark.range(0, n_copies).select(
        F.lit("HOT").alias("tx_id"), F.lit(1).cast("bigint").alias("line_no"),
        F.when(F.col("id") == 7, F.lit("2024-01-02 09:00:00")).otherwise(F.lit("2024-01-01 09:00:00")).alias("tx_time"),
        F.lit("C1").alias("customer_id"), F.lit("F1").alias("flight_id"), F.lit(None).cast("string").alias("event_id"),
        F.lit("S1").alias("product_sku"), (F.col("id") % 5 + 1).alias("qty"), F.lit(10.0).alias("unit_price"),
        F.lit(10.0).alias("net_amount"), F.lit(0.0).alias("disc_amount"), F.lit(None).cast("string").alias("promo_id"),
        F.lit("Cash").alias("payment_method"), F.lit("2024-01-03 00:00:00").cast("timestamp_ntz").alias("landed_at"),
    )
    return base.repartition(6)


def test_a_line_sent_many_times_keeps_one_survivor(spark):
    raw = _lines(spark, 30000)
    fact = silver.fact_transactions(raw).collect()
    assert len(fact) == 1
    assert fact[0]["tx_timestamp"].day == 2 and fact[0]["qty"] == 3
