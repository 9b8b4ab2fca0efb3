"""Exploratory analyses over the raw (bronze) tables.

These read raw values as stored, with real NULLs and no cleaning, and
join on exact ids, so a dimension id listed twice counts its lines twice.
Line counts (``tx_count``, ``tx_freq``) count joined lines, not baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.money import cents, from_cents, money_ratio, pct_label, ratio
from tarmac.functions.times import parse_time


def volume_and_time_range(tx: DataFrame) -> DataFrame:
    """Row count and the smallest and largest sale-time text."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("tx_time").alias("start_date"),
        F.max("tx_time").alias("end_date"),
    )


def sku_count_by_category(products: DataFrame) -> DataFrame:
    """Distinct SKUs per raw category value, most first."""
    return (
        products.groupBy("category")
        .agg(F.countDistinct("product_sku").alias("sku_count"))
        .orderBy(F.col("sku_count").desc(), F.col("category").asc_nulls_last())
    )


def customer_null_profile(customers: DataFrame) -> DataFrame:
    """Customers with an id and missing demographics, with the missing share."""
    return customers.agg(
        F.count("customer_id").alias("total_customers"),
        F.count_if(F.col("nationality").isNull()).alias("null_nationality_count"),
        F.count_if(F.col("age_group").isNull()).alias("null_age_group_count"),
        pct_label(ratio(F.count_if(F.col("nationality").isNull()), F.count(F.lit(1)), 2, 100)).alias("null_ratio"),
    )


def customer_types(customers: DataFrame) -> DataFrame:
    """``Passenger`` when both demographics are present, else ``No Boarding Pass``."""
    present = F.col("nationality").isNotNull() & F.col("age_group").isNotNull()
    return customers.select(
        "customer_id", F.when(present, "Passenger").otherwise("No Boarding Pass").alias("customer_type")
    )


def _sold(tx: DataFrame, products: DataFrame) -> DataFrame:
    return tx.join(products, "product_sku", "inner")


def sku_performance(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, sales and realised (after discount) unit price per SKU."""
    keys = ["product_sku", "category", "item", "variant"]
    grouped = _sold(tx, products).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("qty").alias("total_qty"),
        F.sum(cents("net_amount")).alias("_sales"),
    )
    return grouped.select(
        *keys, "tx_count", "total_qty", from_cents("_sales").alias("total_sales"),
        money_ratio(F.col("_sales"), F.col("total_qty")).alias("avg_unit_price"),
    ).orderBy(F.col("total_qty").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def item_sales_share(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Each raw item's sales and its share of all sales, as a label."""
    grouped = _sold(tx, products).groupBy("item").agg(F.sum(cents("net_amount")).alias("_sales"))
    total = grouped.select(F.sum("_sales")).scalar()
    return grouped.select(
        "item",
        from_cents("_sales").alias("total_sales"),
        pct_label(ratio(F.col("_sales"), total, 2, 100)).alias("sales_share"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("item").asc_nulls_last())


def _daily_sales(tx: DataFrame, events: DataFrame) -> DataFrame:
    lines = tx.select(F.to_date(parse_time("tx_time")).alias("tx_date"), "event_id", "net_amount").join(
        events.select("event_id", "event_name"), "event_id", "left"
    )
    return lines.groupBy("tx_date").agg(
        F.coalesce(F.min("event_name"), F.lit("Normal")).alias("period_type"),
        F.sum(cents("net_amount")).alias("_sales"),
    )


def daily_sales(tx: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue per sale date, labelled with the smallest holiday name that day."""
    return _daily_sales(tx, events).select("tx_date", "period_type", from_cents("_sales").alias("daily_sales"))


def daily_sales_trend(tx: DataFrame, events: DataFrame) -> DataFrame:
    """Daily sales with week-ago sales, growth, a 7-row moving average and the gap to it.

    Offsets count rows, not calendar days.  The window runs over one row
    per date, a few hundred rows a year, after the aggregation.
    """
    daily = _daily_sales(tx, events)
    order = Window.orderBy(F.col("tx_date").asc_nulls_first())
    week = order.rowsBetween(-6, 0)
    with_avg = daily.select(
        "*",
        F.lag("_sales", 7).over(order).alias("_last"),
        money_ratio(F.sum("_sales").over(week), F.count("_sales").over(week)).alias("moving_avg_7d"),
    )
    avg_c = cents("moving_avg_7d")
    return with_avg.select(
        "tx_date",
        "period_type",
        from_cents("_sales").alias("daily_sales"),
        from_cents("_last").alias("last_week_sales"),
        ratio(F.col("_sales") - F.col("_last"), F.col("_last"), 2, 100).alias("wow_growth_rate"),
        "moving_avg_7d",
        ratio(F.col("_sales") - avg_c, avg_c, 2, 100).alias("gap_percentage"),
    ).orderBy(F.col("tx_date").asc_nulls_first())


HOLIDAY_KEYS = ["period_type", "nationality", "age_group", "category", "item"]


def _holiday_stats(tx: DataFrame, customers: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    lines = (
        tx.select("customer_id", "product_sku", "event_id", "qty", "net_amount")
        .join(customers.select("customer_id", "nationality", "age_group"), "customer_id", "inner")
        .join(products.select("product_sku", "category", "item"), "product_sku", "inner")
        .join(events.select("event_id", "event_name"), "event_id", "left")
        .withColumn("period_type", F.coalesce("event_name", F.lit("Normal")))
    )
    return lines.groupBy(*HOLIDAY_KEYS).agg(
        F.sum(cents("net_amount")).alias("_sales"),
        F.sum("qty").alias("total_qty"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def holiday_stats(tx: DataFrame, customers: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """Sales per holiday period, nationality, age group, category and item."""
    return _holiday_stats(tx, customers, products, events).select(
        *HOLIDAY_KEYS, from_cents("_sales").alias("item_total_sales"), "total_qty", "tx_count"
    )


def holiday_demographic_share(tx: DataFrame, customers: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """Each nationality and age group's share of its holiday period's sales."""
    keys = ["period_type", "nationality", "age_group"]
    grouped = _holiday_stats(tx, customers, products, events).groupBy(*keys).agg(F.sum("_sales").alias("_sales"))
    period_total = F.sum("_sales").over(Window.partitionBy("period_type"))
    return grouped.select(
        *keys,
        from_cents("_sales").alias("total_sales_de"),
        ratio(F.col("_sales"), period_total, 2, 100).alias("nationality_share"),
    ).orderBy(F.col("period_type").asc_nulls_last(), F.col("nationality_share").desc_nulls_last())


def category_performance_tiers(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Categories above or below the plain mean of category mean line amounts."""
    means = (
        _sold(tx, products)
        .groupBy("category")
        .agg(F.sum(cents("net_amount")).alias("_sales"), F.count("net_amount").alias("_n"))
        .filter(F.col("_n") > 0)
        .select(
            "category",
            (from_cents("_sales") / F.col("_n")).alias("avg_total_sales"),
            # Means are compared as decimals: the mean of equal doubles can exceed them.
            (F.col("_sales").cast("decimal(28,6)") / F.col("_n")).alias("_mean"),
        )
    )
    threshold = F.avg("_mean").over(Window.partitionBy())
    high = F.col("_mean") >= threshold
    return means.select(
        "category",
        "avg_total_sales",
        F.when(high, "High-Performer").otherwise("Low-Performer").alias("status"),
        F.when(high, "Maintain Current Strategy").otherwise("Immediate Action Required").alias("recommendation"),
    )


def item_sales_base(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines joined to their product, with the sale date."""
    return _sold(tx, products).select(
        "product_sku", "item", "variant", "tx_id", "qty", "unit_price", "cost_price", "net_amount",
        F.to_date(parse_time("tx_time")).alias("tx_date"),
    )


def _item_measures(base: DataFrame) -> DataFrame:
    return base.groupBy("item").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("qty").alias("_units"),
        F.countDistinct("tx_date").alias("_days"),
        F.sum(cents("net_amount")).alias("_rev"),
        F.sum(F.col("qty") * cents("unit_price")).alias("_shelf"),
        F.sum(F.col("qty") * cents("cost_price")).alias("_cost"),
    )


def item_velocity(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and units per selling day for each item."""
    m = _item_measures(item_sales_base(tx, products))
    return m.select(
        "item",
        F.col("_lines").alias("tx_freq"),
        F.col("_units").alias("total_item_qty"),
        ratio(F.col("_units"), F.col("_days"), 2).alias("item_unit_sold_per_day"),
    ).orderBy(F.col("total_item_qty").desc_nulls_last(), F.col("item").asc_nulls_last())


def _item_report(tx: DataFrame, products: DataFrame) -> DataFrame:
    m = _item_measures(item_sales_base(tx, products))
    total = F.sum("_rev").over(Window.partitionBy())
    return m.select(
        "item",
        F.col("_lines").alias("tx_count"),
        money_ratio(F.col("_shelf"), F.col("_units")).alias("avg_unit_price"),
        from_cents("_rev").alias("total_revenue"),
        ratio(F.col("_rev"), total, 2, 100).alias("revenue_ratio"),
        ratio(F.col("_units"), F.col("_days"), 2).alias("daily_velocity"),
        "_rev",
        "_cost",
    )


REPORT_COLUMNS = ["item", "tx_count", "avg_unit_price", "total_revenue", "revenue_ratio", "daily_velocity"]


def luxury_items(tx: DataFrame, products: DataFrame, min_price: float = 100) -> DataFrame:
    """Revenue share and velocity of items whose average shelf price is at least ``min_price``."""
    return _item_report(tx, products).filter(F.col("avg_unit_price") >= min_price).select(*REPORT_COLUMNS)


def top_velocity_items(tx: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the most units per selling day."""
    return (
        _item_report(tx, products)
        .orderBy(F.col("daily_velocity").desc_nulls_last(), F.col("item").asc_nulls_last())
        .limit(k)
        .select(*REPORT_COLUMNS)
    )


def price_velocity_quartiles(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Price and velocity quartiles per item, keeping items in either top quartile.

    ``margin_percentage_as_written`` keeps the value of the formula as
    originally written without parentheses, ``rev - 100 * cost / rev``.
    The quartile windows run over one row per item.
    """
    r = _item_report(tx, products)
    profit = F.col("_rev") - F.col("_cost")
    r = r.withColumn("_p", profit)
    total_p = F.sum("_p").over(Window.partitionBy())
    by_price = Window.orderBy(F.col("avg_unit_price").desc_nulls_last(), F.col("item").asc_nulls_last())
    by_velocity = Window.orderBy(F.col("daily_velocity").desc_nulls_last(), F.col("item").asc_nulls_last())
    rev = F.col("_rev").cast("decimal(19,0)")  # squared below, which a long cannot hold
    as_written = F.when(
        rev != 0,
        ratio(rev * rev - F.col("_cost") * 10000, rev * 100, 2),
    )
    q = r.select(
        "item",
        "avg_unit_price",
        "daily_velocity",
        ratio(profit, rev, 2, 100).alias("margin_percentage"),
        as_written.alias("margin_percentage_as_written"),
        ratio(F.col("_p"), total_p, 2, 100).alias("profit_contribution_ratio"),
        F.ntile(4).over(by_price).alias("_pq"),
        F.ntile(4).over(by_velocity).alias("_vq"),
    )
    level = lambda qc, top, bottom, mid: F.when(qc == 1, top).when(qc == 4, bottom).otherwise(mid)
    return (
        q.filter((F.col("_pq") == 1) | (F.col("_vq") == 1))
        .select(
            "item", "avg_unit_price", "daily_velocity", "margin_percentage", "margin_percentage_as_written",
            "profit_contribution_ratio",
            level(F.col("_pq"), "Luxury", "Budget", "Mid-Tier").alias("price_level"),
            level(F.col("_vq"), "High-Velocity", "Low-Velocity", "Steady-Seller").alias("velocity_level"),
        )
        .orderBy(F.col("profit_contribution_ratio").desc_nulls_last(), F.col("item").asc_nulls_last())
    )
