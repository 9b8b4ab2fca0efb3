"""Publish cleaned sale lines and quality-gate rejects as stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import integrity, silver


def publish_fact(spark: SparkSession, raw_transactions: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the fact partitioned by sale month and its rejects; return the stored fact.

    Rows failing the gates go to ``<out_dir>/quarantine`` with their reason;
    the fact goes to ``<out_dir>/fact_transactions/sale_month=.../``, so a
    report over a period reads only that period's files.
    """
    root = out_dir.rstrip("/")
    integrity.rejected_rows("raw_transactions", raw_transactions).write.parquet(f"{root}/quarantine")
    fact = silver.fact_transactions(raw_transactions, strict)
    # Rebalanced by month, so that a month's files depend on its size and not on the number of tasks.
    fact.withColumn("sale_month", F.trunc("sale_date", "month")).hint("rebalance", F.col("sale_month")).write.partitionBy("sale_month").parquet(
        f"{root}/fact_transactions"
    )
    stored = spark.read.schema(fact.schema.add("sale_month", "date")).parquet(f"{root}/fact_transactions")
    return stored.drop("sale_month")


def publish_quarantine(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every rejected raw row with its table and reason; return counts of what was written."""
    path = f"{out_dir.rstrip('/')}/quarantine"
    integrity.quarantine_rows(raw).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
