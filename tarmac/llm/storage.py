"""Keep intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat nor depend on its lineage."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
