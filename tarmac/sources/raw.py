"""Raw (bronze) table schemas and a loader for a folder of Parquet tables.

Schemas are declared, never inferred.  Every raw column is nullable; ids
are text.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("tx_time", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("net_amount", T.DoubleType()),
    T.StructField("disc_amount", T.DoubleType()),
    T.StructField("promo_id", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])
LANDED_AT = T.StructField("landed_at", T.TimestampNTZType())

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("age_group", T.StringType()),
])

RAW_FLIGHTS = T.StructType([
    T.StructField("flight_id", T.StringType()),
    T.StructField("flight_no", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_time", T.StringType()),
    T.StructField("flight_status", T.StringType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("selling_price", T.DoubleType()),
    T.StructField("cost_price", T.DoubleType()),
])

# Bronze tables in load order, with the file name each CSV extract has.
RAW_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_flights": RAW_FLIGHTS,
    "raw_events": RAW_EVENTS,
    "raw_products": RAW_PRODUCTS,
    "raw_transactions": RAW_TRANSACTIONS,
}
EXTRACT_FILES = {
    "raw_customers": "customer_details.csv",
    "raw_flights": "flight_schedules.csv",
    "raw_events": "holiday_events.csv",
    "raw_products": "product_master.csv",
    "raw_transactions": "transactions.csv",
}


class Tables:
    """Lazily opened Parquet tables ``<folder>/<name>.parquet``.

    Each attribute is a DataFrame over one table; nothing is read until an
    action runs, and Catalyst prunes the columns a query does not use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.table("raw_customers")

    @cached_property
    def raw_flights(self) -> DataFrame:
        return self.table("raw_flights")

    @cached_property
    def raw_products(self) -> DataFrame:
        return self.table("raw_products")

    @cached_property
    def raw_events(self) -> DataFrame:
        return self.table("raw_events")

    @cached_property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @cached_property
    def promos(self) -> DataFrame:
        return self.table("promos")

    @cached_property
    def cost_ratios(self) -> DataFrame:
        return self.table("cost_ratios")

    @cached_property
    def category_prefs(self) -> DataFrame:
        return self.table("category_prefs")
