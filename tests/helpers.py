"""Small frames built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.raw import LANDED_AT, RAW_CUSTOMERS, RAW_EVENTS, RAW_FLIGHTS, RAW_PRODUCTS, RAW_TRANSACTIONS
from pyspark.sql import types as T

TX_SCHEMA = T.StructType(RAW_TRANSACTIONS.fields + [LANDED_AT])


def frame(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def customers(spark, rows):
    return frame(spark, rows, RAW_CUSTOMERS)


def products(spark, rows):
    return frame(spark, rows, RAW_PRODUCTS)


def flights(spark, rows):
    return frame(spark, rows, RAW_FLIGHTS)


def events(spark, rows):
    return frame(spark, rows, RAW_EVENTS)


def transactions(spark, rows):
    """Sale lines; rows may omit landed_at, which then defaults to a fixed time."""
    import datetime as dt

    full = [r if len(r) == 14 else tuple(r) + (dt.datetime(2024, 6, 1, 0, 0),) for r in rows]
    return frame(spark, full, TX_SCHEMA)


def collect(df: DataFrame, *order: str) -> list[dict]:
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [r.asDict() for r in rows]
