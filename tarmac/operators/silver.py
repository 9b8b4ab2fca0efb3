"""Bronze -> silver cleaning: four dimensions and the sale-line fact.

Quality gates run before de-duplication, so a rejected newer row never
hides a valid older one.  De-duplication keeps one row per key with a
fully specified order (``row_number() == 1``), which Spark plans as a
top-1-per-group limit on both sides of the key shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import aliases
from tarmac.functions.money import cents, from_cents, row_ratio
from tarmac.functions.text import canonical, lookup, title_case, upper_trim
from tarmac.functions.times import parse_date, parse_time

NO_BOARDING_PASS = "NO_BOARDING_PASS"
UNKNOWN = "UNKNOWN"
NORMAL = "NORMAL"
NO_PROMO = "NO_PROMO"


def keep_first(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first in ``order``.

    Spark plans this as a top-1-per-key limit on each input task, then the
    key shuffle, then the limit again: every input task sends at most one
    row per key, so a line re-sent any number of times costs one row per
    task in the shuffle, and no task receives all copies of a hot key.

    A 64-bit hash of the key leads the partitioning: the sorts then compare
    on a nearly unique prefix, not on ids that share their first bytes.
    """
    hashed = df.withColumn("_key_hash", F.xxhash64(*key))
    w = Window.partitionBy("_key_hash", *key).orderBy(*order)
    return hashed.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank", "_key_hash")


# Lines with more than this share of all rows are reduced before the shuffle.
OFTEN = 0.001
# Lines that a task sorts at once, so that its sort fits in memory; small tables are dealt out to all cores in parts of FEW_LINES.
TASK_LINES, FEW_LINES = 250_000, 20_000


def basket_parts(raw_transactions: DataFrame) -> int:
    """How many parts to deal baskets out to, so that each part can be sorted in memory however large the table is."""
    lines = raw_transactions.count()
    return max(1, -(-lines // TASK_LINES), min(raw_transactions.sparkSession.sparkContext.defaultParallelism, lines // FEW_LINES))


def keep_first_line(lines: DataFrame, order: list[Column], *within: str, parts: int | None = None) -> DataFrame:
    """One row per sale line (and value of ``within``): the first in ``order``.

    Nearly all lines occur once or twice, so sorting whole input files by
    line before the shuffle would only fill the disk.  They are shuffled
    first and sorted in small parts.  Lines re-sent so often that they could
    swamp a task, fewer than ``1 / OFTEN``, are reduced by ``keep_first``
    before that.

    The rows are dealt out by basket: what groups them by ``tx_id`` next needs
    no other shuffle.  ``parts`` is the number of partitions, by default
    Spark's choice.
    """
    key = [*within, "tx_id", "line_no"]
    line = F.xxhash64(*key)
    often = F.broadcast(lines.select(line.alias("_line")).freqItems(["_line"], OFTEN).select(F.explode("_line_freqItems").alias("_often")))
    seldom = lines.join(often, line == F.col("_often"), "left_anti")
    reduced = keep_first(lines.join(often, line == F.col("_often"), "left_semi"), key, order)
    dealt = seldom.union(reduced).repartition(*([parts] if parts else []), "tx_id").withColumn("_line", line)
    w = Window.partitionBy("_line", *key).orderBy(*order)
    return dealt.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank", "_line")


def asc_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def dim_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer id with a standard nationality code.

    Known spellings map to 12 two-letter codes, other values are title
    cased, and a missing value becomes ``NO_BOARDING_PASS``.  The scan flag
    says both raw demographics were present on the surviving row.
    """
    survivors = keep_first(
        raw_customers.filter(F.col("customer_id").isNotNull()),
        ["customer_id"],
        asc_last("nationality", "age_group"),
    )
    nat, age = F.col("nationality"), F.col("age_group")
    return survivors.select(
        "customer_id",
        F.coalesce(canonical(nat, aliases.NATIONALITY_ALIASES), title_case(nat), F.lit(NO_BOARDING_PASS)).alias("nationality"),
        F.coalesce(F.trim(age), F.lit(NO_BOARDING_PASS)).alias("age_group"),
        (nat.isNotNull() & age.isNotNull()).alias("is_boarding_pass_scanned"),
    )


def dim_products(raw_products: DataFrame) -> DataFrame:
    """One row per sellable SKU with a standard category and unit margin."""
    sellable = raw_products.filter(F.col("product_sku").isNotNull() & (F.col("selling_price") > 0))
    survivors = keep_first(
        sellable, ["product_sku"], asc_last("category", "item", "variant", "selling_price", "cost_price")
    )
    cat = F.col("category")
    return survivors.select(
        "product_sku",
        F.coalesce(canonical(cat, aliases.CATEGORY_ALIASES), title_case(cat)).alias("category"),
        title_case("item").alias("item"),
        title_case("variant").alias("product_variant"),
        "selling_price",
        "cost_price",
        from_cents(cents("selling_price") - cents("cost_price")).alias("profit_margin"),
    )


def dim_flights(raw_flights: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (flight id, departure) with carrier code and number split out.

    A flight id reused for a rescheduled departure keeps both rows, so the
    declared key ``flight_id`` may repeat; the key check reports it.
    """
    parsed = raw_flights.filter(F.col("flight_id").isNotNull()).withColumn(
        "departure_timestamp", parse_time("departure_time", strict)
    )
    survivors = keep_first(
        parsed,
        ["flight_id", "departure_timestamp"],
        asc_last("flight_no", "airline", "destination", "flight_status"),
    )
    flight_no = upper_trim("flight_no")
    return survivors.select(
        "flight_id",
        flight_no.alias("flight_no"),
        F.regexp_substr(flight_no, F.lit("^[A-Z0-9]{2}")).alias("airline_code"),
        F.regexp_substr(flight_no, F.lit("[0-9]+$")).try_cast("int").alias("flight_num"),
        F.coalesce(title_case("airline"), F.lit(UNKNOWN)).alias("airline"),
        F.coalesce(title_case("destination"), F.lit(UNKNOWN)).alias("destination"),
        "departure_timestamp",
        F.coalesce(upper_trim("flight_status"), F.lit(UNKNOWN)).alias("flight_status"),
    )


def dim_events(raw_events: DataFrame) -> DataFrame:
    """One row per holiday window with parsed bounds and inclusive length."""
    parsed = raw_events.select(
        "event_id",
        "event_name",
        F.col("start_date").alias("start_text"),
        F.col("end_date").alias("end_text"),
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
    ).filter(F.col("event_id").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    survivors = keep_first(parsed, ["event_id"], asc_last("event_name", "start_text", "end_text"))
    return survivors.select(
        "event_id",
        F.coalesce(title_case("event_name"), F.lit(NORMAL)).alias("event_name"),
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("event_duration_days"),
    )


def passes_fact_gates() -> Column:
    """Quality gates a raw sale line must pass to enter the fact."""
    return F.col("tx_id").isNotNull() & (F.col("net_amount") >= 0)


TX_TIEBREAK = [
    "customer_id", "flight_id", "event_id", "product_sku", "qty", "unit_price",
    "net_amount", "disc_amount", "promo_id", "payment_method", "landed_at",
]


def latest_version_order(columns: list[str]) -> list[Column]:
    """The order that picks the surviving version of a sale line.

    The largest time text wins and a NULL time outranks all text; the other
    raw columns break ties, ascending with NULLs last.
    """
    return [F.col("tx_time").desc_nulls_first()] + asc_last(*[c for c in TX_TIEBREAK if c in columns])


def deciding_columns(columns: list[str] | None = None) -> list[str]:
    """The tie-breaks that can change the fact's ``columns`` (all of them by default).

    Versions that are equal up to the last raw column these are made of give
    the same values, so what would come after it need not be read or shuffled.
    """
    made_of = {"disc_pct": "disc_amount", "digital_wallet_provider": "payment_method"}
    wanted = {"payment_method"} if columns is None else {made_of.get(c, c) for c in columns}
    return TX_TIEBREAK[: max((n for n, c in enumerate(TX_TIEBREAK, 1) if c in wanted), default=0)]


def fact_columns(df: DataFrame, strict: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Silver fact columns computed from surviving raw sale lines, and those of ``also`` as they are."""
    ts = parse_time("tx_time", strict)
    disc_c, net_c = cents("disc_amount"), cents("net_amount")
    method = upper_trim("payment_method")
    payment_lookup = lookup(method, aliases.invert(aliases.PAYMENT_GROUPS))
    return df.select(
        "tx_id",
        "line_no",
        ts.alias("tx_timestamp"),
        F.to_date(ts).alias("sale_date"),
        F.hour(ts).alias("sale_hour"),
        "customer_id",
        "flight_id",
        F.coalesce("event_id", F.lit(NORMAL)).alias("event_id"),
        "product_sku",
        F.abs("qty").alias("qty"),
        "unit_price",
        "net_amount",
        "disc_amount",
        F.when(disc_c.isNull(), F.lit(None))
        .when(net_c + disc_c == 0, F.lit(0.0))
        .otherwise(row_ratio(disc_c, net_c + disc_c, 2, 100))
        .cast("double")
        .alias("disc_pct"),
        F.coalesce("promo_id", F.lit(NO_PROMO)).alias("promo_id"),
        F.when(F.col("payment_method").isNull(), F.lit(UNKNOWN))
        .otherwise(F.coalesce(payment_lookup, title_case("payment_method")))
        .alias("payment_method"),
        lookup(method, aliases.WALLET_PROVIDERS).alias("digital_wallet_provider"),
        *also,
    )


def fact_transactions(
    raw_transactions: DataFrame, strict: bool = False, columns: list[str] | None = None, parts: int | None = None
) -> DataFrame:
    """Clean sale lines, keeping the latest valid version of each basket line; all columns or just those named.

    Baskets are whole in each partition; ``parts`` sets how many there are.
    """
    valid = raw_transactions.filter(passes_fact_gates())
    fact = fact_columns(keep_first_line(valid, latest_version_order(deciding_columns(columns)), parts=parts), strict)
    return fact.select(*columns) if columns else fact


SILVER_KEYS = {
    "dim_customers": ["customer_id"],
    "dim_products": ["product_sku"],
    "dim_flights": ["flight_id"],
    "dim_events": ["event_id"],
    "fact_transactions": ["tx_id", "line_no"],
}


def silver_tables(raw: dict[str, DataFrame], strict: bool = False, parts: int | None = None) -> dict[str, DataFrame]:
    """All five silver tables from the five raw tables, keyed by name; the fact in ``parts`` partitions."""
    return {
        "dim_customers": dim_customers(raw["raw_customers"]),
        "dim_products": dim_products(raw["raw_products"]),
        "dim_flights": dim_flights(raw["raw_flights"], strict),
        "dim_events": dim_events(raw["raw_events"]),
        "fact_transactions": fact_transactions(raw["raw_transactions"], strict, parts=parts),
    }
