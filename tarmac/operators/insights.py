"""Business questions over the silver star schema: holiday drivers, category
trade-offs, delays, nationality preferences, promotion uplift and shoppers
without a scanned boarding pass.

All of them aggregate the fact first and only then compare groups, so the
windows and totals run over a handful of rows per group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.money import cents, from_cents, money_ratio, ratio, round_div
from tarmac.functions.stats import t_upper_tail
from tarmac.operators.enrich import product_rules
from tarmac.operators.silver import NORMAL, NO_PROMO


def _hundredths(num, den):
    """A percentage in hundredths of a percent, rounded half up (whole number)."""
    return round_div(num.cast("decimal(38,0)") * 10000, den)


def holiday_revenue_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Category revenue shares in holiday windows against normal days."""
    is_event = F.col("event_id") != NORMAL
    grouped = (
        fact.select("product_sku", "event_id", "net_amount")
        .join(products.select("product_sku", "category"), "product_sku", "left")
        .groupBy("category")
        .agg(
            F.sum(F.when(is_event, cents("net_amount"))).alias("_event"),
            F.sum(F.when(~is_event, cents("net_amount"))).alias("_normal"),
        )
    )
    event_total = grouped.select(F.sum("_event")).scalar()
    normal_total = grouped.select(F.sum("_normal")).scalar()
    shares = grouped.select(
        "*",
        _hundredths(F.col("_event"), event_total).alias("_es"),
        _hundredths(F.col("_normal"), normal_total).alias("_ns"),
    )
    return shares.select(
        "category",
        from_cents("_event").alias("event_revenue"),
        from_cents("_normal").alias("normal_revenue"),
        (F.col("_es").cast("double") / 100).alias("event_share"),
        (F.col("_ns").cast("double") / 100).alias("normal_share"),
        ratio(F.col("_es"), F.col("_ns"), 2).alias("share_lift"),
    )


def category_profit_tradeoff(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Volume, revenue, profit and margin per cleaned category, with ranks."""
    grouped = (
        fact.select("tx_id", "product_sku", "qty", "net_amount")
        .join(products.select("product_sku", "category", "cost_price"), "product_sku", "left")
        .groupBy("category")
        .agg(
            F.sum("qty").alias("total_units"),
            F.countDistinct("tx_id").alias("baskets"),
            F.sum(cents("net_amount")).alias("_rev"),
            F.sum(F.col("qty") * cents("cost_price")).alias("_cost"),
        )
        .withColumn("_profit", F.col("_rev") - F.col("_cost"))
    )
    return grouped.select(
        "category",
        "total_units",
        "baskets",
        from_cents("_rev").alias("revenue"),
        from_cents("_cost").alias("cost"),
        from_cents("_profit").alias("profit"),
        ratio(F.col("_profit"), F.col("_rev"), 2, 100).alias("margin_pct"),
        F.dense_rank().over(Window.orderBy(F.col("_rev").desc_nulls_last())).alias("revenue_rank"),
        F.dense_rank().over(Window.orderBy(F.col("_profit").desc_nulls_last())).alias("profit_rank"),
    )


def delay_basket_effect(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Basket value and size per flight status."""
    grouped = (
        fact.select("tx_id", "flight_id", "qty", "net_amount")
        .join(flights.select("flight_id", "flight_status"), "flight_id", "left")
        .groupBy("flight_status")
        .agg(
            F.countDistinct("tx_id").alias("baskets"),
            F.sum(cents("net_amount")).alias("_rev"),
            F.count(F.lit(1)).alias("_lines"),
            F.sum("qty").alias("_units"),
        )
    )
    b = F.col("baskets")
    return grouped.select(
        "flight_status",
        "baskets",
        from_cents("_rev").alias("revenue"),
        money_ratio(F.col("_rev"), b).alias("avg_basket_value"),
        ratio(F.col("_lines"), b, 2).alias("avg_lines_per_basket"),
        ratio(F.col("_units"), b, 2).alias("avg_units_per_basket"),
    )


def nationality_category_preference(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each nationality's category shares, indexed against the all-customer share."""
    grouped = (
        fact.select("customer_id", "product_sku", "net_amount")
        .join(customers.select("customer_id", "nationality"), "customer_id", "left")
        .join(products.select("product_sku", "category"), "product_sku", "left")
        .groupBy("nationality", "category")
        .agg(F.sum(cents("net_amount")).alias("_rev"))
    )
    total = grouped.select(F.sum("_rev")).scalar()
    by_nat = F.sum("_rev").over(Window.partitionBy("nationality"))
    by_cat = F.sum("_rev").over(Window.partitionBy("category"))
    shares = grouped.select(
        "nationality",
        "category",
        "_rev",
        _hundredths(F.col("_rev"), by_nat).alias("_share"),
        _hundredths(by_cat, total).alias("_overall"),
    )
    return shares.select(
        "nationality",
        "category",
        from_cents("_rev").alias("revenue"),
        (F.col("_share").cast("double") / 100).alias("share_pct"),
        (F.col("_overall").cast("double") / 100).alias("overall_share_pct"),
        ratio(F.col("_share"), F.col("_overall"), 2, 100).alias("preference_index"),
    )


def promotion_uplift(fact: DataFrame, products: DataFrame, promos: DataFrame) -> DataFrame:
    """Units and revenue per line with and without each deal, on the lines it covers."""
    lines = fact.select("product_sku", "qty", "net_amount", "disc_amount", "promo_id")
    with_rules = lines.join(product_rules(products, promos), "product_sku")
    covered = with_rules.select(
        "qty", "net_amount", "disc_amount", "promo_id",
        F.explode("_rules.promo_id").alias("rule_id"),
    )
    on_deal = F.col("promo_id") == F.col("rule_id")
    off_deal = F.col("promo_id") == NO_PROMO
    grouped = covered.groupBy("rule_id").agg(
        F.count_if(on_deal).alias("promo_lines"),
        F.count_if(off_deal).alias("other_lines"),
        F.sum(F.when(on_deal, F.col("qty"))).alias("_pq"),
        F.sum(F.when(off_deal, F.col("qty"))).alias("_oq"),
        F.sum(F.when(on_deal, cents("net_amount"))).alias("_pn"),
        F.sum(F.when(off_deal, cents("net_amount"))).alias("_on"),
        F.sum(F.when(on_deal, cents("disc_amount"))).alias("_pd"),
    )
    per_rule = promos.select("promo_id").distinct().join(
        grouped, F.col("promo_id") == F.col("rule_id"), "left"
    )
    return per_rule.select(
        "promo_id",
        F.coalesce("promo_lines", F.lit(0)).cast("bigint").alias("promo_lines"),
        F.coalesce("other_lines", F.lit(0)).cast("bigint").alias("other_lines"),
        ratio(F.col("_pq"), F.col("promo_lines"), 2).alias("promo_units_per_line"),
        ratio(F.col("_oq"), F.col("other_lines"), 2).alias("other_units_per_line"),
        money_ratio(F.col("_pn"), F.col("_pq")).alias("promo_net_per_unit"),
        money_ratio(F.col("_on"), F.col("_oq")).alias("other_net_per_unit"),
        from_cents("_pd").alias("discount_given"),
    )


def unscanned_customer_behaviour(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Shopping of customers without a scanned boarding pass against scanned ones."""
    flag = "is_boarding_pass_scanned"
    flags = customers.select("customer_id", flag)
    # Summed by basket, and by buyer and category, before the joins: these then shuffle no single lines.
    baskets = fact.groupBy("tx_id", "customer_id").agg(F.sum(cents("net_amount")).alias("_rev"))
    grouped = baskets.join(flags, "customer_id", "left").groupBy(flag).agg(
        F.countDistinct("customer_id").alias("buyers"),
        F.countDistinct("tx_id").alias("baskets"),
        F.sum("_rev").alias("_rev"),
    )
    by_category = (
        fact.join(products.select("product_sku", "category"), "product_sku", "left")
        .filter(F.col("category").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum(cents("net_amount")).alias("_rev"))
        .join(flags, "customer_id", "left")
        .groupBy(flag, "category")
        .agg(F.sum("_rev").alias("_cat_rev"))
    )
    best = by_category.groupBy(F.col(flag).alias("_flag")).agg(
        F.min(F.struct(F.col("_cat_rev").isNull().alias("_none"), (-F.col("_cat_rev")).alias("_neg"), "category")).alias(
            "_best"
        )
    ).select("_flag", F.col("_best.category").alias("top_category"))
    out = grouped.join(best, F.col(flag).eqNullSafe(F.col("_flag")), "left")
    return out.select(
        flag,
        "buyers",
        "baskets",
        from_cents("_rev").alias("revenue"),
        money_ratio(F.col("_rev"), F.col("baskets")).alias("avg_basket_value"),
        ratio(F.col("baskets"), F.col("buyers"), 2).alias("baskets_per_buyer"),
        "top_category",
    )


def payment_mix(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """How each nationality pays: baskets and revenue per payment group and wallet.

    Shares are of the nationality's own baskets and revenue, so a nationality
    that pays mostly by wallet stands out however large it is.
    """
    lines = fact.select("tx_id", "customer_id", "payment_method", "digital_wallet_provider", "net_amount").join(
        customers.select("customer_id", "nationality"), "customer_id", "left"
    )
    keys = ["nationality", "payment_method", "digital_wallet_provider"]
    grouped = lines.groupBy(*keys).agg(
        F.countDistinct("tx_id").alias("baskets"), F.sum(cents("net_amount")).alias("_rev")
    )
    per_nationality = lines.groupBy(F.col("nationality").alias("_nat")).agg(
        F.countDistinct("tx_id").alias("_nat_baskets"), F.sum(cents("net_amount")).alias("_nat_rev")
    )
    joined = grouped.join(per_nationality, F.col("nationality").eqNullSafe(F.col("_nat")), "left")
    return joined.select(
        *keys,
        "baskets",
        from_cents("_rev").alias("revenue"),
        ratio(F.col("baskets"), F.col("_nat_baskets"), 2, 100).alias("basket_share_pct"),
        ratio(F.col("_rev"), F.col("_nat_rev"), 2, 100).alias("revenue_share_pct"),
    )


def repeat_buyers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers who shop on more than one departure, per nationality.

    Each buyer is first reduced to one row (departures, revenue, first and
    last sale date), so a very frequent buyer costs one row in the second
    aggregation.
    """
    per_buyer = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("flight_id").alias("_visits"),
            F.sum(cents("net_amount")).alias("_rev"),
            F.min("sale_date").alias("_first"),
            F.max("sale_date").alias("_last"),
        )
        .join(customers.select("customer_id", "nationality"), "customer_id", "left")
    )
    repeat = F.col("_visits") >= 2
    span = F.when(repeat, F.datediff("_last", "_first"))
    grouped = per_buyer.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(repeat).alias("repeat_buyers"),
        F.sum("_rev").alias("_rev"),
        F.sum(F.when(repeat, F.col("_rev"))).alias("_repeat_rev"),
        F.sum(span).alias("_span"),
        F.count(span).alias("_span_n"),
    )
    return grouped.select(
        "nationality",
        "buyers",
        "repeat_buyers",
        ratio(F.col("repeat_buyers"), F.col("buyers"), 2, 100).alias("repeat_share_pct"),
        ratio(F.coalesce(F.col("_repeat_rev"), F.lit(0)), F.col("_rev"), 2, 100).alias("repeat_revenue_share_pct"),
        ratio(F.col("_span"), F.col("_span_n"), 2).alias("avg_visit_span_days"),
    )


def basket_size_distribution(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """How many baskets of each size (lines) sell per flight status.

    A basket is first reduced to one row per flight status its lines carry,
    so the distribution is a small second aggregation.
    """
    baskets = (
        fact.select("tx_id", "flight_id", "net_amount")
        .join(flights.select("flight_id", "flight_status").distinct(), "flight_id", "left")
        .groupBy("tx_id", "flight_status")
        .agg(F.count(F.lit(1)).alias("basket_lines"), F.sum(cents("net_amount")).alias("_rev"))
    )
    grouped = baskets.groupBy("flight_status", "basket_lines").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("_rev").alias("_rev")
    )
    per_status = F.sum("baskets").over(Window.partitionBy("flight_status"))
    return grouped.select(
        "flight_status",
        "basket_lines",
        "baskets",
        from_cents("_rev").alias("revenue"),
        ratio(F.col("baskets"), per_status, 2, 100).alias("basket_share_pct"),
    )


def departure_lead_time(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Baskets and revenue by how long before departure they were sold, in half hours, per flight status.

    A line belongs to the next departure of its flight at or after the sale.
    A flight's departures travel as one array, so a flight listed several
    times neither repeats its lines nor pairs each with every departure.
    Lines without such a departure form a group of their own.
    """
    departures = (
        flights.where("flight_id IS NOT NULL AND departure_timestamp IS NOT NULL")
        .groupBy("flight_id")
        .agg(F.collect_list(F.struct("departure_timestamp", "flight_status")).alias("_departures"))
    )
    upcoming = F.filter("_departures", lambda d: d["departure_timestamp"] >= F.col("tx_timestamp"))
    lines = fact.select("tx_id", "flight_id", "tx_timestamp", "net_amount").join(departures, "flight_id", "left")
    lines = lines.withColumn("_next", F.array_min(upcoming))
    minutes = F.timestamp_diff("MINUTE", F.col("tx_timestamp"), F.col("_next.departure_timestamp"))
    grouped = lines.groupBy(
        F.col("_next.flight_status").alias("flight_status"), (F.floor(minutes / 30) * 30).cast("int").alias("lead_from_min")
    ).agg(F.countDistinct("tx_id").alias("baskets"), F.sum(cents("net_amount")).alias("_rev"))
    of_status = F.sum("_rev").over(Window.partitionBy("flight_status"))
    return grouped.select(
        "flight_status", "lead_from_min", "baskets", from_cents("_rev").alias("revenue"), ratio(F.col("_rev"), of_status, 2, 100).alias("revenue_share")
    )


def delay_value_significance(fact: DataFrame, flights: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test of whether baskets of delayed flights are worth more than those of flights on time.

    A basket counts if all departures of its lines' flights share one status.
    Sums and sums of squares are whole numbers, so the variances don't suffer
    from cancellation.  The test is NULL with fewer than two baskets on a
    side or with no variance on both.
    """
    statuses = flights.groupBy("flight_id").agg(F.min("flight_status").alias("_first"), F.max("flight_status").alias("_last"))
    baskets = (
        fact.select("tx_id", "flight_id", "net_amount")
        .join(statuses, "flight_id", "left")
        .groupBy("tx_id")
        .agg(F.sum(cents("net_amount")).alias("_value"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .where("_first = _last")
    )
    value = F.col("_value").cast("decimal(19,0)")
    sides = {"delayed": "DELAYED", "on_time": "ON TIME"}
    sums = baskets.agg(*(
        expr.alias(f"{side}_{name}")
        for side, status in sides.items()
        for name, expr in {
            "baskets": F.count_if(F.col("_first") == status),
            "sum": F.sum(F.when(F.col("_first") == status, value)),
            "squares": F.sum(F.when(F.col("_first") == status, value * value)),
        }.items()
    ))
    mean, error = {}, {}  # in money, and the squared standard error of the mean
    for side in sides:
        n, total, squares = F.col(f"{side}_baskets"), F.col(f"{side}_sum"), F.col(f"{side}_squares")
        mean[side] = F.when(n > 0, total.cast("double") / n / 100)
        spread = n.cast("decimal(18,0)") * squares.cast("decimal(38,0)") - total.cast("decimal(19,0)") * total.cast("decimal(19,0)")
        error[side] = F.when(n > 1, spread.cast("double") / n / n / (n - 1) / 10_000)
    both = error["delayed"] + error["on_time"]
    t = F.when(both > 0, (mean["delayed"] - mean["on_time"]) / F.sqrt(both))
    parts = sum((F.pow(error[side], F.lit(2)) / (F.col(f"{side}_baskets") - 1) for side in sides), F.lit(0.0))
    tested = sums.select(
        "delayed_baskets", "on_time_baskets",
        mean["delayed"].alias("delayed_mean"), mean["on_time"].alias("on_time_mean"), (mean["delayed"] - mean["on_time"]).alias("mean_difference"),
        t.alias("t_statistic"), F.when(both > 0, F.pow(both, F.lit(2)) / parts).alias("degrees_of_freedom"),
    )
    tail = F.udf(lambda t, degrees: t_upper_tail(t, degrees), "double")  # for the single row of the result
    return tested.withColumn("p_value", F.round(tail("t_statistic", "degrees_of_freedom"), 6)).withColumn("is_significant", F.col("p_value") < alpha)


def seasonal_hero_products(fact: DataFrame, customers: DataFrame, products: DataFrame, events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` items that gain most in a traveller group's spending in each holiday season.

    The gain is an item's share of the group's revenue in the season less its
    share on normal days, both in percent to two places; only gains above
    zero count.  Ties go to the item that sorts first.
    """
    group = ["nationality", "age_group"]
    sales = (
        fact.select("customer_id", "product_sku", "event_id", "net_amount")
        .join(products.select("product_sku", "item").where("item IS NOT NULL"), "product_sku")
        .join(customers.select("customer_id", *group), "customer_id", "left")
        .groupBy(*group, "event_id", "item")
        .agg(F.sum(cents("net_amount")).alias("_rev"))
    )
    share = F.coalesce(_hundredths(F.col("_rev"), F.sum("_rev").over(Window.partitionBy(*group, "event_id"))), F.lit(0))
    normal = F.max(F.when(F.col("event_id") == NORMAL, F.col("_share"))).over(Window.partitionBy(*group, "item"))
    shares = sales.withColumn("_share", share).withColumn("_normal", F.coalesce(normal, F.lit(0)))
    gains = (
        shares.where(F.col("event_id") != NORMAL)
        .withColumn("_gain", F.col("_share") - F.col("_normal"))
        .where("_gain > 0")
        .join(events.select("event_id", "event_name"), "event_id")
    )
    rank = F.row_number().over(Window.partitionBy(*group, "event_id").orderBy(F.col("_gain").desc(), "item"))
    percent = lambda c: F.col(c).cast("double") / 100
    return gains.withColumn("hero_rank", rank).where(F.col("hero_rank") <= k).select(
        *group, "event_id", "event_name", "hero_rank", "item", from_cents("_rev").alias("season_revenue"),
        percent("_share").alias("season_share"), percent("_normal").alias("normal_share"), percent("_gain").alias("share_gain"),
    )
