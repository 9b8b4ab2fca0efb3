"""Erase customers from stored tables while their sale lines stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import refresh
from tarmac.sources import catalog


def lapsed_customers(raw_customers: DataFrame, raw_transactions: DataFrame, fact: DataFrame, since: str) -> DataFrame:
    """Ids of all known customers without a valid sale line on or after the date ``since``."""
    known = raw_customers.select("customer_id").union(raw_transactions.select("customer_id")).where("customer_id IS NOT NULL").distinct()
    return known.join(fact.where(F.col("sale_date") >= F.lit(since).cast("date")).select("customer_id"), "customer_id", "left_anti")


def erase_customers(
    spark: SparkSession, ids: DataFrame, bronze: str = refresh.BRONZE, silver: str = refresh.SILVER, location_root: str | None = None
) -> DataFrame:
    """Erase the customers whose ``customer_id`` is in ``ids`` from the bronze and silver tables.

    ``raw_customers`` loses their rows.  ``raw_transactions`` keeps every row,
    with NULL for their id.  Silver tables, key checks and quarantined rows
    are then rebuilt, so they hold what a refresh over the new bronze tables
    gives.  Replaced tables are dropped with their files.  Ids match exactly;
    NULL, repeated and unknown ones change nothing, and neither does a second
    run.  ``ids`` may be a query over the same tables: it is read before they
    change, and is stored nowhere.

    Returns, for the two bronze and the two silver tables that name customers,
    their rows afterwards and how many held an erased id before.
    """
    gone = ids.select("customer_id").where("customer_id IS NOT NULL").distinct().persist()
    try:
        raw = refresh.bronze_tables(spark, bronze)
        places = {
            "raw_customers": f"`{bronze}`.`raw_customers`",
            "raw_transactions": f"`{bronze}`.`raw_transactions`",
            "dim_customers": f"`{silver}`.`dim_customers`",
            "fact_transactions": f"`{silver}`.`fact_transactions`",
        }
        held = {name: spark.table(place).join(gone, "customer_id", "left_semi").count() for name, place in places.items()}
        lines = raw["raw_transactions"]
        marked = lines.join(gone.select("customer_id", F.lit(True).alias("_gone")), "customer_id", "left")
        without = {
            "raw_customers": raw["raw_customers"].join(gone, "customer_id", "left_anti").select(*raw["raw_customers"].columns),
            "raw_transactions": marked.withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*lines.columns),
        }
        changed = [name for name in without if held[name]]
        catalog.replace_tables({f"{name}__staging": without[name] for name in changed}, bronze)
    finally:
        gone.unpersist()
    for name in changed:
        catalog.swap_table(spark, f"`{bronze}`.`{name}__staging`", places[name], f"`{bronze}`.`{name}__replaced`")
    refresh.silver_refresh(spark, refresh.bronze_tables(spark, bronze), silver, location_root)
    left = {row["table_name"]: row["row_count"] for row in catalog.row_counts(spark, places).collect()}
    return spark.createDataFrame([(name, left[name], held[name]) for name in places], "table_name string, row_count bigint, erased_rows bigint")
