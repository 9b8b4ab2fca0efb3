"""How a month's revenue has changed since the month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.money import cents, from_cents
from tarmac.functions.times import parse_time
from tarmac.operators.silver import keep_first, latest_version_order, passes_fact_gates

LINE = ["tx_id", "line_no"]


def month_close_restatement(raw_transactions: DataFrame, close_day: int = 4) -> DataFrame:
    """Revenue as known at each month's close and now, and what made the difference.

    A month closes at the start of day ``close_day`` of the next one.  At
    any time a line is in the month that its latest version so far was sold
    in; a version without a readable sale time is in none.  A correction can
    therefore move a line to another month, where it counts as added, while
    its old month counts it as removed.

    Each version is compared only within the months that some version of its
    own line was sold in, one for nearly all lines, so all closes together
    cost little more than building the fact once.
    """
    valid = raw_transactions.where(passes_fact_gates()).withColumn("_month", F.trunc(F.to_date(parse_time("tx_time")), "month"))
    months = valid.where("_month IS NOT NULL").select(*LINE, F.col("_month").alias("sale_month")).distinct()
    versions = valid.join(months, LINE)
    closes = (F.add_months("sale_month", 1) + F.lit(close_day - 1)).cast("timestamp_ntz")
    order = latest_version_order(raw_transactions.columns)

    def state(rows: DataFrame, name: str) -> DataFrame:
        latest = keep_first(rows, [*LINE, "sale_month"], order).where("_month = sale_month")
        return latest.select(*LINE, "sale_month", cents("net_amount").alias(name))

    closed, now = F.col("_closed"), F.col("_now")
    both = closed.isNotNull() & now.isNotNull()
    lines = state(versions.where(F.col("landed_at") < closes), "_closed").join(state(versions, "_now"), [*LINE, "sale_month"], "full")
    total = lambda value: from_cents(F.coalesce(F.sum(value), F.lit(0)))
    return lines.groupBy("sale_month").agg(
        total(closed).alias("revenue_at_close"),
        total(now).alias("revenue_now"),
        total(F.when(closed.isNull(), now)).alias("added_revenue"),
        total(F.when(now.isNull(), closed)).alias("removed_revenue"),
        total(F.when(both, now - closed)).alias("corrected_revenue"),
        F.count_if(both & (now != closed)).alias("corrected_lines"),
    )
