"""Results do not depend on the session time zone or on input partitioning."""

from __future__ import annotations

import pytest

from tarmac import jobs

from compare import rows

NAMES = ["daily_sales_overview", "hourly_sales_heatmap", "late_line_report", "expand_schedule", "daily_sales_trend"]


@pytest.mark.parametrize("name", NAMES)
def test_session_time_zone_does_not_move_wall_clock_times(spark, sf001, name):
    before = sorted(rows(getattr(jobs, name)(spark, sf001).toPandas()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(rows(getattr(jobs, name)(spark, sf001).toPandas()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_shuffle_width_does_not_change_results(spark, sf001):
    before = sorted(rows(jobs.product_profitability_matrix(spark, sf001).toPandas()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(rows(jobs.product_profitability_matrix(spark, sf001).toPandas()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
