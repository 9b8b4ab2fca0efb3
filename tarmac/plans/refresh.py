"""Layer refreshes: CSV landing -> bronze -> silver -> gold, and the daily run.

Each step writes whole tables into catalog databases whose location the
caller chooses (a shared folder on a cluster), then reports row counts
read back from what it wrote.  Steps run in order; an exception stops the
run and leaves the tables of earlier steps in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import analyses, gold, integrity, silver, summaries
from tarmac.sources import catalog
from tarmac.sources.csv import read_csv
from tarmac.sources.raw import EXTRACT_FILES, RAW_SCHEMAS

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD, ANALYSIS, SUMMARY = "bronze", "silver", "gold", "analysis", "summary"


def _db_location(root: str | None, database: str) -> str | None:
    return f"{root.rstrip('/')}/{database}.db" if root else None


def land_raw_extracts(
    spark: SparkSession, landing_dir: str, database: str = BRONZE, location_root: str | None = None
) -> DataFrame:
    """Load the five CSV extracts into typed bronze tables.

    Schemas are declared, null tokens become NULL, and a malformed row
    fails the load.  Logs a ten-row preview of the fact and returns one row
    per bronze table with its row count.
    """
    catalog.ensure_database(spark, database, _db_location(location_root, database))
    extracts = {
        name: read_csv(spark, f"{landing_dir.rstrip('/')}/{EXTRACT_FILES[name]}", schema)
        for name, schema in RAW_SCHEMAS.items()
    }
    catalog.replace_tables(extracts, database)
    preview = spark.table(f"`{database}`.`raw_transactions`").limit(10).collect()
    log.info("bronze raw_transactions preview:\n%s", "\n".join(str(r) for r in preview))
    return catalog.row_counts(spark, {n: f"`{database}`.`{n}`" for n in RAW_SCHEMAS})


def bronze_tables(spark: SparkSession, database: str = BRONZE) -> dict[str, DataFrame]:
    return {name: spark.table(f"`{database}`.`{name}`") for name in RAW_SCHEMAS}


SILVER_ORDER = ["dim_customers", "dim_products", "dim_flights", "dim_events", "fact_transactions"]


def silver_refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    database: str = SILVER,
    location_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the five silver tables and store their key checks and rejects.

    The fact is stored partitioned by sale month, so reports over a period
    read only that period's files.  It is bucketed by basket, so that reports
    group a basket's lines without a shuffle, and lines are written from where
    their latest version was found.  Returns one row per silver table.
    """
    catalog.ensure_database(spark, database, _db_location(location_root, database))
    parts = silver.basket_parts(raw["raw_transactions"])
    tables = silver.silver_tables(raw, strict, parts)
    fact = tables["fact_transactions"].withColumn("sale_month", F.trunc("sale_date", "month"))
    catalog.replace_table(fact, f"`{database}`.`fact_transactions`", ["sale_month"], (parts, "tx_id"))
    catalog.replace_tables({name: tables[name] for name in SILVER_ORDER if name != "fact_transactions"}, database)
    stored = stored_silver(spark, database)
    catalog.replace_tables(
        {
            "primary_key_checks": integrity.check_primary_keys(stored),
            "foreign_key_checks": integrity.check_foreign_keys(stored),
            "quarantine": integrity.quarantine_rows(raw),
        },
        database,
    )
    return catalog.row_counts(spark, {n: f"`{database}`.`{n}`" for n in SILVER_ORDER})


def stored_silver(spark: SparkSession, database: str = SILVER) -> dict[str, DataFrame]:
    """The stored silver tables, with the fact's partition column dropped."""
    out = {name: spark.table(f"`{database}`.`{name}`") for name in SILVER_ORDER}
    out["fact_transactions"] = out["fact_transactions"].drop("sale_month")
    return out


GOLD_REPORTS = [
    "daily_sales_overview", "customer_segmentation", "flight_operations", "promotion_roi",
    "basket_dynamics", "hourly_sales_heatmap", "product_profitability_matrix",
]


def gold_reports(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fact, customers, flights = s["fact_transactions"], s["dim_customers"], s["dim_flights"]
    products, events = s["dim_products"], s["dim_events"]
    return {
        "daily_sales_overview": gold.daily_sales_overview(fact),
        "customer_segmentation": gold.customer_segmentation(fact, customers),
        "flight_operations": gold.flight_operations(fact, flights),
        "promotion_roi": gold.promotion_roi(fact, events),
        "basket_dynamics": gold.basket_dynamics(fact, customers, flights, products),
        "hourly_sales_heatmap": gold.hourly_sales_heatmap(fact, customers, flights),
        "product_profitability_matrix": gold.product_profitability_matrix(fact, products, customers, flights),
    }


def gold_refresh(
    spark: SparkSession, silver_database: str = SILVER, database: str = GOLD, location_root: str | None = None
) -> DataFrame:
    """Materialise the seven gold reports and publish each as a named view.

    Each report is written once as ``gold.<name>``; a temporary view of
    the same name lets SQL users read it as ``SELECT * FROM <name>``.
    """
    catalog.ensure_database(spark, database, _db_location(location_root, database))
    reports = gold_reports(stored_silver(spark, silver_database))
    catalog.replace_tables({name: reports[name] for name in GOLD_REPORTS}, database)
    catalog.register_views({name: spark.table(f"`{database}`.`{name}`") for name in GOLD_REPORTS})
    return catalog.row_counts(spark, {n: n for n in GOLD_REPORTS}, label="report_name")


def analysis_results(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tx, customers, products, events = raw["raw_transactions"], raw["raw_customers"], raw["raw_products"], raw["raw_events"]
    return {
        "volume_and_time_range": analyses.volume_and_time_range(tx),
        "sku_count_by_category": analyses.sku_count_by_category(products),
        "customer_null_profile": analyses.customer_null_profile(customers),
        "customer_types": analyses.customer_types(customers),
        "sku_performance": analyses.sku_performance(tx, products),
        "item_sales_share": analyses.item_sales_share(tx, products),
        "daily_sales": analyses.daily_sales(tx, events),
        "daily_sales_trend": analyses.daily_sales_trend(tx, events),
        "holiday_stats": analyses.holiday_stats(tx, customers, products, events),
        "holiday_demographic_share": analyses.holiday_demographic_share(tx, customers, products, events),
        "category_performance_tiers": analyses.category_performance_tiers(tx, products),
        "item_sales_base": analyses.item_sales_base(tx, products),
        "item_velocity": analyses.item_velocity(tx, products),
        "luxury_items": analyses.luxury_items(tx, products),
        "top_velocity_items": analyses.top_velocity_items(tx, products),
        "price_velocity_quartiles": analyses.price_velocity_quartiles(tx, products),
    }


def summary_results(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tx, customers, products = raw["raw_transactions"], raw["raw_customers"], raw["raw_products"]
    lines = summaries.enriched_lines(tx, customers, products)
    return {
        "enriched_lines": lines,
        "nationality_transaction_share": summaries.nationality_transaction_share(lines),
        "basket_size_by_nationality": summaries.basket_size_by_nationality(lines),
        "category_margin_markdown": summaries.category_margin_markdown(lines),
        "top_nationalities_by_atv": summaries.top_nationalities_by_atv(lines),
        "holiday_coverage": summaries.holiday_coverage(lines),
        "category_volume_vs_revenue": summaries.category_volume_vs_revenue(tx, products),
    }


def _write_all(spark: SparkSession, results: dict[str, DataFrame], database: str, location_root: str | None) -> None:
    catalog.ensure_database(spark, database, _db_location(location_root, database))
    catalog.replace_tables(results, database)


def _staged(stage: str, counts: DataFrame, name_col: str) -> DataFrame:
    return counts.select(F.lit(stage).alias("stage"), F.col(name_col).alias("result_name"), "row_count")


def daily_refresh(spark: SparkSession, landing_dir: str, location_root: str | None = None) -> DataFrame:
    """Land extracts, rebuild silver, check keys, refresh gold, run analyses and summaries.

    Every result is written under its own name; the returned table lists
    each with its stage and row count.  The first failing stage raises and
    stops the run, leaving the results of earlier stages in place.
    """
    bronze_counts = land_raw_extracts(spark, landing_dir, BRONZE, location_root)
    stages = [_staged(BRONZE, bronze_counts, "table_name")]
    raw = bronze_tables(spark, BRONZE)
    stages.append(_staged(SILVER, silver_refresh(spark, raw, SILVER, location_root), "table_name"))
    stages.append(_staged(GOLD, gold_refresh(spark, SILVER, GOLD, location_root), "report_name"))
    _write_all(spark, analysis_results(raw), ANALYSIS, location_root)
    stages.append(_staged(ANALYSIS, catalog.row_counts(spark, {n: f"`{ANALYSIS}`.`{n}`" for n in analysis_results(raw)}), "table_name"))
    _write_all(spark, summary_results(raw), SUMMARY, location_root)
    stages.append(_staged(SUMMARY, catalog.row_counts(spark, {n: f"`{SUMMARY}`.`{n}`" for n in summary_results(raw)}), "table_name"))
    out = stages[0]
    for part in stages[1:]:
        out = out.unionByName(part)
    return out
