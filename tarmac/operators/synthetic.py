"""Make a year of sale lines over the shop's own customers, products, departures and holidays.

Every draw is a hash of the seed and of what is drawn for, so a seed gives
the same rows however Spark deals the work.  Baskets are made in blocks of a
bounded size, and look up their buyer and departure by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.joins import broadcast_if_small
from tarmac.operators.enrich import event_days, priced_lines
from tarmac.operators.sampling import DEFAULT_SEGMENT, choice_intervals, segment_preference_weights, uniform_draw
from tarmac.sources.raw import RAW_TRANSACTIONS

# Share of a mean day's baskets that each weekday gets, Monday first.
WEEKDAY_FACTORS = [1.2, 0.9, 0.8, 0.9, 1.3, 1.5, 1.1]
# Odds of 1, 2, ... lines in a basket, by nationality.
BASKET_LINES = {"CN": [20, 15, 15, 35, 15]}
OTHER_BASKET_LINES = [30, 45, 20, 5]
PAYMENT_METHODS = ["Credit/Debit Card", "Cash", "AliPay", "WeChat Pay", "Digital Wallet"]
OPENS, CLOSES = 6 * 60, 22 * 60 + 59
DAY = 24 * 60
BLOCK = 10_000
GROUPS = 1024


def _numbered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_no``, from 0 without gaps, and the row count ``_of``; no task orders more than a share of the rows."""
    grouped = df.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS)))
    sizes = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))  # GROUPS rows at most
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    return grouped.withColumn("_place", place).join(F.broadcast(starts), "_group").withColumn("_no", F.col("_start") + F.col("_place")).drop("_group", "_place", "_start")


def _pick(draw: Column, odds: list[int]) -> Column:
    """1 for the first of some odds, 2 for the second, and so on."""
    total, passed = sum(odds), 0
    picked = F.lit(1)
    for share in odds[:-1]:
        passed += share
        picked = picked + (draw >= passed / total).cast("int")
    return picked


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def sale_windows(flights: DataFrame) -> DataFrame:
    """Departures whose passengers can shop, with the first and last minute for it, as minutes since 1970.

    They shop 30 to 180 minutes ahead, while shops are open: those who leave after
    midnight may do so on the evening before.
    """
    seconds = F.timestamp_diff("SECOND", _epoch(), F.col("departure_timestamp"))
    first, last = F.ceil((seconds - 180 * 60) / 60), F.floor((seconds - 30 * 60) / 60)
    of_day = lambda minute: F.pmod(minute, F.lit(DAY))
    midnight = lambda minute: minute - of_day(minute)
    opening = (
        F.when(of_day(first) < OPENS, midnight(first) + OPENS)
        .when(of_day(first) > CLOSES, midnight(first) + DAY + OPENS)
        .otherwise(first)
    )
    closing = (
        F.when(of_day(last) < OPENS, midnight(last) - DAY + CLOSES)
        .when(of_day(last) > CLOSES, midnight(last) + CLOSES)
        .otherwise(last)
    )
    return flights.where("departure_timestamp IS NOT NULL").select(
        "flight_id", "departure_timestamp", F.to_date("departure_timestamp").alias("day"), opening.alias("opening"), closing.alias("closing")
    ).where("opening <= closing")


def _daily_baskets(windows: DataFrame, events: DataFrame, baskets: int, seed: int) -> DataFrame:
    """How many baskets each departure date gets, and how many departures it has; one row a date."""
    days = windows.groupBy("day").agg(F.count(F.lit(1)).alias("departures"))
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAY_FACTORS)), F.weekday("day") + 1)
    holiday = F.when(F.col("_day").isNotNull(), 1.5 + 0.5 * uniform_draw(seed, F.struct(F.lit("holiday"), "day"))).otherwise(1.0)
    noise = 0.9 + 0.2 * uniform_draw(seed, F.struct(F.lit("noise"), "day"))
    mean = F.lit(float(baskets)) / F.count(F.lit(1)).over(Window.partitionBy())  # over calendar dates: few rows
    return days.join(broadcast_if_small(event_days(events)), F.col("day") == F.col("_day"), "left").select(
        "day", "departures", F.round(mean * weekday * holiday * noise).cast("long").alias("baskets")
    )


def synthetic_sales(
    customers: DataFrame, products: DataFrame, flights: DataFrame, events: DataFrame,
    promos: DataFrame, category_prefs: DataFrame, cost_ratios: DataFrame, baskets: int, seed: int = 42,
) -> DataFrame:
    """About ``baskets`` baskets of made-up sale lines, with the columns of ``raw_transactions``.

    Departure dates share the baskets by weekday, holidays and chance.  All
    customers buy equally often.  A line's category follows the shares of its
    buyer's nationality among categories that have products, or the default
    shares where it has none; all products of a category sell alike.  Prices
    and deals follow the products and promotion rules.  Without departures,
    customers or products there are no lines.
    """
    def draw(what: str, *of: str) -> Column:
        return uniform_draw(seed, F.struct(F.lit(what), *of))

    def at(what: str, count: str | Column, *of: str) -> Column:
        return F.floor(draw(what, *of) * (F.col(count) if isinstance(count, str) else count)).cast("long")

    windows = sale_windows(flights)
    blocks = _daily_baskets(windows, events, baskets, seed).where("baskets > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("baskets") - 1) / BLOCK))).alias("_block")
    )
    last = F.least(F.col("baskets"), (F.col("_block") + 1) * BLOCK)
    # A fixed number of parts: Spark would join these few short rows into one part, which then makes all baskets.
    parts = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    made = blocks.repartition(parts, "day", "_block").select("day", "departures", F.explode(F.sequence(F.col("_block") * BLOCK + 1, last)).alias("basket"))

    people = _numbered(customers.select("customer_id", "nationality"), "customer_id")
    n_people = customers.count()
    numbered_windows = windows.withColumn("_flight", (F.row_number().over(Window.partitionBy("day").orderBy("flight_id", "departure_timestamp")) - 1).cast("long"))
    one = ("day", "basket")
    whole = (
        made.withColumn("_no", at("buyer", F.lit(n_people), *one))
        .withColumn("_flight", at("flight", "departures", *one))
        .join(people.hint("merge"), "_no")  # Spark takes the baskets for as few as their blocks, and would broadcast them
        .join(numbered_windows.drop("departure_timestamp"), ["day", "_flight"])
    )
    minute = F.col("opening") + at("minute", F.col("closing") - F.col("opening") + 1, *one)
    n_lines = _pick(draw("lines", *one), OTHER_BASKET_LINES)
    for nationality, odds in BASKET_LINES.items():
        n_lines = F.when(F.col("nationality") == nationality, _pick(draw("lines", *one), odds)).otherwise(n_lines)
    paid = F.element_at(F.array(*map(F.lit, PAYMENT_METHODS)), (at("payment", F.lit(len(PAYMENT_METHODS)), *one) + 1).cast("int"))
    lines = whole.select(
        *one,
        F.concat(F.lit("TX-"), F.date_format("day", "yyyyMMdd"), F.format_string("%07d", "basket")).alias("tx_id"),
        F.timestamp_add("MINUTE", minute, _epoch()).alias("_time"),
        "customer_id", "nationality", "flight_id", paid.alias("payment_method"),
        F.explode(F.sequence(F.lit(1).cast("long"), n_lines.cast("long"))).alias("line_no"),
    )

    goods = products.where("category IS NOT NULL").select("product_sku", "category", "selling_price")
    sold = goods.groupBy("category").agg(F.count(F.lit(1)).alias("_goods"))
    shares = segment_preference_weights(category_prefs, cost_ratios).join(broadcast_if_small(sold), F.col("choice") == F.col("category")).where("share > 0")
    shares = shares.select("segment", "choice", (F.col("share") / F.sum("share").over(Window.partitionBy("segment"))).alias("share"))
    intervals = choice_intervals(shares)
    fallback = intervals.where(F.col("_segment") == DEFAULT_SEGMENT).select("_intervals").scalar()
    each = (*one, "line_no")
    u = draw("category", *each)
    table = F.col("_table")
    choice = F.coalesce(F.try_element_at(F.filter(table, lambda x: u < x["hi"]), F.lit(1)), F.try_element_at(table, F.lit(-1)))
    chosen = (
        lines.join(broadcast_if_small(intervals), F.col("nationality") == F.col("_segment"), "left")
        .withColumn("_table", F.coalesce("_intervals", fallback))
        .withColumn("category", choice["choice"])
        .join(broadcast_if_small(sold), "category")
        .withColumn("_good", at("product", "_goods", *each))
    )
    shelf = goods.withColumn("_good", (F.row_number().over(Window.partitionBy("category").orderBy("product_sku")) - 1).cast("long"))
    priced = priced_lines(
        chosen.join(broadcast_if_small(shelf), ["category", "_good"]).select(
            "tx_id", "line_no", "_time", "customer_id", "flight_id", "product_sku", "payment_method",
            (1 + F.floor(20 * F.pow(draw("quantity", *each), F.lit(3.0)))).cast("long").alias("qty"),  # few pieces far more often than many
            F.col("selling_price").alias("unit_price"), F.col("product_sku").alias("_sku"),
        ),
        products, promos, ["_sku", "_time", "customer_id", "flight_id", "payment_method"],
    )
    tagged = priced.join(broadcast_if_small(event_days(events)), F.to_date("_time") == F.col("_day"), "left")
    return tagged.select(
        "tx_id", "line_no", F.date_format("_time", "yyyy-MM-dd HH:mm:ss").alias("tx_time"), "customer_id", "flight_id",
        F.col("tagged_event_id").alias("event_id"), F.col("_sku").alias("product_sku"), "qty", "unit_price",
        F.col("priced_net").cast("double").alias("net_amount"), F.col("discount").cast("double").alias("disc_amount"),
        F.col("priced_promo_id").alias("promo_id"), "payment_method",
    ).select(*RAW_TRANSACTIONS.fieldNames())
