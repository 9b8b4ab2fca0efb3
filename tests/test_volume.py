"""What jobs shuffle, broadcast and write stays in proportion to their rows (made-up rows)."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tarmac import jobs
from tarmac.operators import silver, synthetic
from tarmac.sources.raw import Tables


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_lines_are_dealt_out_once_for_their_latest_version_and_their_basket(spark, sf001):
    fact = silver.fact_transactions(Tables(spark, sf001).raw_transactions)
    baskets = fact.groupBy("tx_id").count()
    assert _plan(baskets).count("Exchange hashpartitioning(tx_id") == _plan(fact).count("Exchange hashpartitioning(tx_id") == 1


def test_made_baskets_are_not_broadcast(spark, sf001):
    t = Tables(spark, sf001)
    tables = silver.silver_tables({n: t.table(n) for n in ("raw_customers", "raw_products", "raw_flights", "raw_events", "raw_transactions")})
    dims = (tables[n] for n in ("dim_customers", "dim_products", "dim_flights", "dim_events"))
    plan = _plan(synthetic.synthetic_sales(*dims, t.promos, t.category_prefs, t.cost_ratios, 100))
    assert "SortMergeJoin [_no" in plan and "HashJoin [_no" not in plan


def test_cube_does_not_gather_baskets_by_the_texts_of_16_levels(spark, sf001):
    assert not re.search(r"keys=\[(tx_id|customer_id)[^\]]*grouped_by", _plan(jobs.sales_cube(spark, sf001)))


def test_approximate_medians_read_stored_groups(spark, sf001):
    assert "raw_transactions" not in _plan(jobs.approx_profitability_medians(spark, sf001))


def test_basket_metrics_need_no_sets_of_categories(spark, sf001):
    assert not re.search(r"collect_(set|list)\(", _plan(jobs.basket_metrics(spark, sf001)))


# From a shuffle by buyer or flight straight down to the choice of each line's latest version.
SINGLE_LINES_SHUFFLED = re.compile(r"Exchange hashpartitioning\((?:customer_id|flight_id)#.*\n(?:.*(?:Project|Filter) .*\n)*.*Window .*windowspecdefinition\(_line#")


@pytest.mark.parametrize("report", [
    "basket_summary", "category_co_purchase", "basket_dynamics", "unscanned_customer_behaviour", "approx_segment_reach",
    "customer_segmentation", "flight_operations", "hourly_sales_heatmap",
])
def test_baskets_are_summed_before_large_dimensions_are_joined(spark, sf001, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, report)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning(customer_id#" in plan or "Exchange hashpartitioning(flight_id#" in plan
    assert not SINGLE_LINES_SHUFFLED.search(plan)
