"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job opens the Parquet tables it needs from ``tables_dir``, builds the
silver layer where its report reads silver, and returns the report as a
lazy DataFrame.  The functions below are the entry points a scheduler or
a notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import analyses, approx, associations, audits, cube, enrich, forecast, gold, insights, integrity, restatement, sampling, segments, silver, summaries, synthetic
from tarmac.plans import merge, publish, refresh
from tarmac.plans import tables as tables_plan
from tarmac.session import new_work_dir
from tarmac.sources import catalog
from tarmac.sources.csv import read_csv, write_csv
from tarmac.sources.raw import EXTRACT_FILES, RAW_TRANSACTIONS, Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Silver -------------------------------------------------------------------

def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.dim_customers(_tables(spark, tables_dir).raw_customers)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.dim_products(_tables(spark, tables_dir).raw_products)


def dim_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.dim_flights(_tables(spark, tables_dir).raw_flights)


def dim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.dim_events(_tables(spark, tables_dir).raw_events)


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned fact, stored partitioned by sale month with its rejects quarantined."""
    root = new_work_dir(spark, "fact_transactions")
    return publish.publish_fact(spark, _tables(spark, tables_dir).raw_transactions, root)


# Gold ---------------------------------------------------------------------

def _star(spark: SparkSession, tables_dir: str, columns: list[str] | None = None):
    t = _tables(spark, tables_dir)
    return (
        silver.fact_transactions(t.raw_transactions, columns=columns),
        silver.dim_customers(t.raw_customers),
        silver.dim_flights(t.raw_flights),
        silver.dim_products(t.raw_products),
        silver.dim_events(t.raw_events),
    )


def daily_sales_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_sales_overview(silver.fact_transactions(_tables(spark, tables_dir).raw_transactions))


def customer_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return gold.customer_segmentation(silver.fact_transactions(t.raw_transactions), silver.dim_customers(t.raw_customers))


def flight_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return gold.flight_operations(silver.fact_transactions(t.raw_transactions), silver.dim_flights(t.raw_flights))


def promotion_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return gold.promotion_roi(silver.fact_transactions(t.raw_transactions), silver.dim_events(t.raw_events))


def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, products, _ = _star(spark, tables_dir, gold.BASKET_COLUMNS)
    return gold.basket_summary(fact, customers, flights, products)


def basket_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, products, _ = _star(spark, tables_dir, gold.BASKET_COLUMNS)
    return gold.basket_metrics(fact, customers, flights, products)


def category_co_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, products, _ = _star(spark, tables_dir, gold.BASKET_COLUMNS)
    return gold.category_co_purchase(fact, customers, flights, products)


def basket_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, products, _ = _star(spark, tables_dir, gold.BASKET_COLUMNS)
    return gold.basket_dynamics(fact, customers, flights, products)


def hourly_sales_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, _, _ = _star(spark, tables_dir)
    return gold.hourly_sales_heatmap(fact, customers, flights)


def product_profitability_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, products, _ = _star(spark, tables_dir)
    return gold.product_profitability_matrix(fact, products, customers, flights)


# Exploratory analyses over raw tables -------------------------------------



def volume_and_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.volume_and_time_range(_tables(spark, tables_dir).raw_transactions)


def sku_count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.sku_count_by_category(_tables(spark, tables_dir).raw_products)


def customer_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.customer_null_profile(_tables(spark, tables_dir).raw_customers)


def customer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.customer_types(_tables(spark, tables_dir).raw_customers)


def sku_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.sku_performance(t.raw_transactions, t.raw_products)


def item_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.item_sales_share(t.raw_transactions, t.raw_products)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.daily_sales(t.raw_transactions, t.raw_events)


def daily_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.daily_sales_trend(t.raw_transactions, t.raw_events)


def holiday_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.holiday_stats(t.raw_transactions, t.raw_customers, t.raw_products, t.raw_events)


def holiday_demographic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.holiday_demographic_share(t.raw_transactions, t.raw_customers, t.raw_products, t.raw_events)


def category_performance_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.category_performance_tiers(t.raw_transactions, t.raw_products)


def item_sales_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.item_sales_base(t.raw_transactions, t.raw_products)


def item_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.item_velocity(t.raw_transactions, t.raw_products)


def luxury_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.luxury_items(t.raw_transactions, t.raw_products)


def top_velocity_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.top_velocity_items(t.raw_transactions, t.raw_products)


def price_velocity_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analyses.price_velocity_quartiles(t.raw_transactions, t.raw_products)


# Validation summaries -----------------------------------------------------

def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return summaries.enriched_lines(t.raw_transactions, t.raw_customers, t.raw_products)


def enriched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(spark, tables_dir)


def nationality_transaction_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.nationality_transaction_share(_enriched(spark, tables_dir))


def basket_size_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.basket_size_by_nationality(_enriched(spark, tables_dir))


def category_margin_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.category_margin_markdown(_enriched(spark, tables_dir))


def top_nationalities_by_atv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_nationalities_by_atv(_enriched(spark, tables_dir))


def holiday_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.holiday_coverage(_enriched(spark, tables_dir))


def category_volume_vs_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return summaries.category_volume_vs_revenue(t.raw_transactions, t.raw_products)


# Key checks and quarantine ------------------------------------------------

def _raw(t: Tables) -> dict[str, DataFrame]:
    return {
        "raw_customers": t.raw_customers,
        "raw_products": t.raw_products,
        "raw_flights": t.raw_flights,
        "raw_events": t.raw_events,
        "raw_transactions": t.raw_transactions,
    }


def _silver(spark: SparkSession, tables_dir: str, parts: int | None = None) -> dict[str, DataFrame]:
    return silver.silver_tables(_raw(_tables(spark, tables_dir)), parts=parts)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_keys(_silver(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_silver(spark, tables_dir))


def raw_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows written to a quarantine table, counted by table and reason."""
    root = new_work_dir(spark, "raw_quarantine")
    return publish.publish_quarantine(spark, _raw(_tables(spark, tables_dir)), root)


# Table rules --------------------------------------------------------------

def cost_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return enrich.cost_catalog(silver.dim_products(t.raw_products), t.cost_ratios)


def product_cost_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return enrich.product_cost_backfill(silver.dim_products(t.raw_products), t.cost_ratios)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures numbered F-000001.. in departure order (unknown times last)."""
    from pyspark.sql import functions as F

    flights = silver.dim_flights(_tables(spark, tables_dir).raw_flights).select("flight_id", "departure_timestamp")
    order = [F.col("departure_timestamp").asc_nulls_last(), F.col("flight_id").asc_nulls_last()]
    return enrich.assign_surrogate_keys(flights, order, "F-", 6)


def expand_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.expand_schedule(_tables(spark, tables_dir).routes)


def tag_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return enrich.tag_events(silver.fact_transactions(t.raw_transactions), silver.dim_events(t.raw_events))


def apply_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return enrich.apply_promotions(
        silver.fact_transactions(t.raw_transactions), silver.dim_products(t.raw_products), t.promos
    )


def segment_preference_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return sampling.segment_preference_weights(t.category_prefs, t.cost_ratios)


WEIGHTED_ASSIGN_SEED = 42


def weighted_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    weights = sampling.segment_preference_weights(t.category_prefs, t.cost_ratios)
    customers = silver.dim_customers(t.raw_customers)
    return sampling.weighted_assign(customers, weights, "nationality", "customer_id", WEIGHTED_ASSIGN_SEED)


def synthetic_sales(spark: SparkSession, tables_dir: str, baskets: int | None = None, seed: int = 42) -> DataFrame:
    """Made-up sale lines, as many baskets as the shop has unless told otherwise, written as a CSV extract and read back."""
    t = _tables(spark, tables_dir)
    fact, customers, flights, products, events = _star(spark, tables_dir)
    baskets = fact.select("tx_id").distinct().count() if baskets is None else baskets
    lines = synthetic.synthetic_sales(customers, products, flights, events, t.promos, t.category_prefs, t.cost_ratios, baskets, seed)
    extract = f"{new_work_dir(spark, 'synthetic_sales')}/{EXTRACT_FILES['raw_transactions']}"
    write_csv(lines, extract)
    return read_csv(spark, extract, RAW_TRANSACTIONS)


# Audits -------------------------------------------------------------------

def promo_pricing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.promo_pricing_audit(
        silver.fact_transactions(t.raw_transactions), silver.dim_products(t.raw_products), t.promos
    )


def event_tag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.event_tag_audit(silver.fact_transactions(t.raw_transactions), silver.dim_events(t.raw_events))


def schedule_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audits.schedule_reconciliation(t.routes, silver.dim_flights(t.raw_flights))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_line_report(_tables(spark, tables_dir).raw_transactions)


def raw_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.raw_duplicate_lines(_tables(spark, tables_dir).raw_transactions)


# Business questions -------------------------------------------------------

def holiday_revenue_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, _, products, _ = _star(spark, tables_dir)
    return insights.holiday_revenue_drivers(fact, products)


def category_profit_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, _, products, _ = _star(spark, tables_dir)
    return insights.category_profit_tradeoff(fact, products)


def delay_basket_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, flights, _, _ = _star(spark, tables_dir)
    return insights.delay_basket_effect(fact, flights)


def nationality_category_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, _, products, _ = _star(spark, tables_dir)
    return insights.nationality_category_preference(fact, customers, products)


def promotion_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return insights.promotion_uplift(
        silver.fact_transactions(t.raw_transactions), silver.dim_products(t.raw_products), t.promos
    )


def unscanned_customer_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, _, products, _ = _star(spark, tables_dir)
    return insights.unscanned_customer_behaviour(fact, customers, products)


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, _, _, _ = _star(spark, tables_dir)
    return insights.payment_mix(fact, customers)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, _, _, _ = _star(spark, tables_dir)
    return insights.repeat_buyers(fact, customers)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, flights, _, _ = _star(spark, tables_dir)
    return insights.basket_size_distribution(fact, flights)


def item_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, _, products, _ = _star(spark, tables_dir)
    return associations.item_association_rules(fact, products)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatement.month_close_restatement(_tables(spark, tables_dir).raw_transactions)


def departure_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, flights, _, _ = _star(spark, tables_dir)
    return insights.departure_lead_time(fact, flights)


def shopper_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, _, _, _ = _star(spark, tables_dir)
    return segments.shopper_segments(fact)


def item_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, flights, products, _ = _star(spark, tables_dir)
    return forecast.item_demand_forecast(fact, products, flights)


def delay_value_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, flights, _, _ = _star(spark, tables_dir)
    return insights.delay_value_significance(fact, flights)


def seasonal_hero_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, _, products, events = _star(spark, tables_dir)
    return insights.seasonal_hero_products(fact, customers, products, events)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, products, _ = _star(spark, tables_dir)
    return cube.sales_cube(fact, customers, products, flights)


# Approximate reports ------------------------------------------------------

def approx_daily_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_baskets(silver.fact_transactions(_tables(spark, tables_dir).raw_transactions))


def approx_profitability_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, products, _ = _star(spark, tables_dir)
    return approx.approx_profitability_medians(fact, products, customers, flights)


def approx_segment_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers, flights, _, _ = _star(spark, tables_dir)
    return approx.approx_segment_reach(fact, customers, flights)


# Layer refreshes, stores and exports ---------------------------------------
# These jobs write tables; they keep them in a fresh folder under the
# cluster's shared folder (spark.checkpoint.dir).

def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return _raw(_tables(spark, tables_dir))


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "silver_refresh")
    return refresh.silver_refresh(spark, _raw_tables(spark, tables_dir), "silver", root)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "gold_refresh")
    refresh.silver_refresh(spark, _raw_tables(spark, tables_dir), "silver", root)
    return refresh.gold_refresh(spark, "silver", "gold", root)


def keyed_table_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "keyed_table_rebuild")
    parts = silver.basket_parts(_tables(spark, tables_dir).raw_transactions)
    return tables_plan.rebuild_with_keys(
        spark, _silver(spark, tables_dir, parts), silver.SILVER_KEYS, "keyed", f"{root}/keyed.db", dealt={"fact_transactions": parts}
    )


def export_csv_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "export_csv_extracts")
    parts = silver.basket_parts(_tables(spark, tables_dir).raw_transactions)
    return tables_plan.export_csv_extracts(spark, _silver(spark, tables_dir, parts), f"{root}/csv")


def save_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "save_to_catalog")
    return catalog.save_tables(spark, _raw_tables(spark, tables_dir), "raw_store", location=f"{root}/raw_store.db")


def fact_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact merged from landed batches in two runs, the first of which ends early."""
    root = new_work_dir(spark, "fact_incremental_merge")
    raw = _tables(spark, tables_dir).raw_transactions
    merge.merge_batches(spark, raw, root, max_batches=180)
    return merge.merge_batches(spark, raw, root)
