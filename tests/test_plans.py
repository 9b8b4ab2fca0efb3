"""Physical plans stay JVM-side, avoid cartesian products and push work to the scan."""

from __future__ import annotations

import pytest

from tarmac import jobs
from tarmac.operators import silver
from tarmac.plans import refresh, tables
from tarmac.sources.raw import RAW_SCHEMAS, Tables

QUERIES = [
    "daily_sales_overview", "customer_segmentation", "flight_operations", "promotion_roi", "basket_dynamics",
    "hourly_sales_heatmap", "product_profitability_matrix", "fact_transactions", "sku_performance",
    "price_velocity_quartiles", "holiday_demographic_share", "nationality_transaction_share", "apply_promotions",
    "promo_pricing_audit", "event_tag_audit", "check_foreign_keys", "weighted_assign", "promotion_uplift",
    "approx_profitability_medians", "schedule_reconciliation",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not [op for op in FORBIDDEN if op in text], text


def _fact(spark, folder):
    return silver.fact_transactions(spark.read.parquet(f"{folder}/raw_transactions.parquet"))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = _fact(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tx_id), IsNotNull(net_amount), GreaterThanOrEqual(net_amount,0.0)]" in text or (
        "GreaterThanOrEqual(net_amount,0.0)" in text)
    narrow = jobs.late_line_report(spark, sf001)
    scan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tx_time:string,landed_at:timestamp_ntz>" in scan


def test_fact_dedup_limits_copies_before_the_shuffle(spark, sf001):
    text = plan_text(_fact(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["price_velocity_quartiles", "luxury_items", "category_margin_markdown", "category_volume_vs_revenue"])
def test_shares_of_a_total_read_the_sale_lines_once(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" not in plan


@pytest.mark.parametrize("name", ["basket_summary", "basket_dynamics"])
def test_basket_reports_shuffle_no_columns_that_cannot_change_them(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "net_amount" in text
    assert not [c for c in ("disc_amount", "promo_id", "payment_method", "landed_at") if c in text]


def test_fact_does_not_read_landing_times(spark, sf001):
    assert "landed_at" not in plan_text(_fact(spark, sf001))


def test_stored_baskets_are_grouped_without_a_shuffle(spark, sf001, scratch):
    t = Tables(spark, sf001)
    refresh.silver_refresh(spark, {name: t.table(name) for name in RAW_SCHEMAS}, "bucket_silver", scratch)
    fact = refresh.stored_silver(spark, "bucket_silver")["fact_transactions"]
    assert "Exchange" not in plan_text(fact.groupBy("tx_id", "line_no").count())


def test_large_facts_get_more_partitions_than_small_ones(spark, sf001):
    assert silver.basket_parts(spark.range(10)) == 1
    assert silver.basket_parts(spark.range(40 * silver.TASK_LINES + 1)) == 41
    raw = Tables(spark, sf001).raw_transactions
    assert silver.fact_transactions(raw, parts=3).rdd.getNumPartitions() == 3


def test_keyed_fact_is_bucketed_as_its_baskets_were_dealt_out(spark, sf001, scratch):
    fact = silver.fact_transactions(Tables(spark, sf001).raw_transactions, parts=3)
    tables.rebuild_with_keys(spark, {"fact_transactions": fact}, silver.SILVER_KEYS, "dealt_keyed", f"{scratch}/dealt.db", dealt={"fact_transactions": 3})
    stored = spark.table("dealt_keyed.fact_transactions")
    assert len(stored.inputFiles()) == 3
    assert "Exchange" not in plan_text(stored.groupBy("tx_id", "line_no").count())
