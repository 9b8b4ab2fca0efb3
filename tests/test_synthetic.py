"""Made-up sales keep the rules they were made by, over the test tables and small made-up ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import customers, events, flights, products
from tarmac import jobs
from tarmac.operators import sampling, silver, synthetic
from tarmac.sources.raw import Tables


def test_sales_windows_keep_to_opening_hours(spark):
    times = {"EARLY": "2024-03-02 01:00:00", "NIGHT": "2024-03-02 06:10:00", "DAWN": "2024-03-02 07:00:30", "NOON": "2024-03-02 12:00:00", "LATE": "2024-03-02 23:45:00", "NEVER": None}
    raw = flights(spark, [(name, "SX1", None, None, time, None) for name, time in times.items()])
    zero = dt.datetime(1970, 1, 1)
    found = {r.flight_id: tuple(f"{zero + dt.timedelta(minutes=m):%d %H:%M}" for m in (r.opening, r.closing)) for r in synthetic.sale_windows(silver.dim_flights(raw)).collect()}
    assert found == {"EARLY": ("01 22:00", "01 22:59"), "DAWN": ("02 06:00", "02 06:30"), "NOON": ("02 09:00", "02 11:30"), "LATE": ("02 20:45", "02 22:59")}


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return jobs.synthetic_sales(spark, sf001, 20_000).cache()


def test_baskets_are_whole_and_shares_hold(spark, sf001, sales):
    t = Tables(spark, sf001)
    baskets = sales.groupBy("tx_id").agg(
        *(F.countDistinct(c).alias(c) for c in ("tx_time", "customer_id", "flight_id", "payment_method")),
        F.first("customer_id").alias("buyer"), F.count("*").alias("n"), F.max("line_no").alias("last"),
    )
    assert baskets.where("tx_time + customer_id + flight_id + payment_method != 4 OR n != last").isEmpty()
    people = silver.dim_customers(t.raw_customers)
    sizes = baskets.join(people, baskets.buyer == people.customer_id).groupBy((F.col("nationality") == "CN").alias("cn"), "n").count().collect()
    for cn, odds in ((False, [30, 45, 20, 5]), (True, [20, 15, 15, 35, 15])):
        found = {r.n: r["count"] for r in sizes if r.cn == cn}
        assert set(found) == set(range(1, len(odds) + 1))
        assert all(abs(found[i + 1] / sum(found.values()) - share / 100) < (0.05 if cn else 0.02) for i, share in enumerate(odds))
    late = sales.join(silver.dim_flights(t.raw_flights), "flight_id").select(
        "tx_id", "line_no", F.timestamp_diff("SECOND", F.col("tx_time").cast("timestamp_ntz"), "departure_timestamp").alias("ahead")
    ).groupBy("tx_id", "line_no").agg(F.max(F.col("ahead").between(1800, 10800)).alias("fits"))
    assert late.where("NOT fits").isEmpty()
    assert sales.where("substr(tx_time, 12, 5) NOT BETWEEN '06:00' AND '22:59' OR qty NOT BETWEEN 1 AND 20").isEmpty()


def test_a_seed_fixes_all_rows(spark, sf001, sales):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.synthetic_sales(spark, sf001, 20_000)
        other = jobs.synthetic_sales(spark, sf001, 20_000, seed=7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again.exceptAll(sales).isEmpty() and again.count() == sales.count()
    assert not other.exceptAll(sales).isEmpty()


def test_categories_follow_shares_among_those_with_products(spark):
    # Made up: CN prefers TEA 3 to 1 over HONEY; WINE has no products; KR has no weights and takes the default.
    goods = silver.dim_products(products(spark, [("P1", "TEA", "a", "a", 5.0, 1.0), ("P2", "TEA", "b", "a", 5.0, 1.0), ("P3", "HONEY", "c", "a", 5.0, 1.0)]))
    prefs = spark.createDataFrame([("CN", "TEA", 30.0), ("CN", "HONEY", 10.0), ("CN", "LIQUOR", 60.0), ("DEFAULT", "HONEY", 100.0)], "segment string, choice string, weight double")
    ratios = spark.createDataFrame([("TEA",), ("HONEY",), ("LIQUOR",)], "category string")
    promos = spark.createDataFrame([], "promo_id string, category string, item string, variant string, promo_type string, buy_qty int, free_qty int, bundle_price decimal(18,2)")
    people = silver.dim_customers(customers(spark, [("C1", "CN", "20s"), ("C2", "KR", "20s")]))
    monday_and_friday = flights(spark, [(f"F{d}", "SX1", "Air", "Town", f"2024-03-{d:02} 12:00:00", "On Time") for d in (4, 8)])
    holidays = silver.dim_events(events(spark, [("E-1", "Fair", "2024-03-08", "2024-03-09")]))
    make = lambda flights_: synthetic.synthetic_sales(people, goods, silver.dim_flights(flights_), holidays, promos, prefs, ratios, 10_000)
    sales = make(monday_and_friday)
    found = Counter({(r.customer_id, r.product_sku): r["count"] for r in sales.groupBy("customer_id", "product_sku").count().collect()})
    assert set(found) == {("C1", "P1"), ("C1", "P2"), ("C1", "P3"), ("C2", "P3")}
    mine = sum(n for (c, _), n in found.items() if c == "C1")
    assert abs(found["C1", "P1"] / mine - 0.375) < 0.02 and abs(found["C1", "P3"] / mine - 0.25) < 0.02
    days = {r[0]: r[1] for r in sales.groupBy(F.substring("tx_time", 1, 10)).agg(F.countDistinct("tx_id")).collect()}
    assert 5000 * 1.2 * 0.9 <= days["2024-03-04"] <= 5000 * 1.2 * 1.1
    assert 5000 * 1.3 * 1.5 * 0.9 <= days["2024-03-08"] <= 5000 * 1.3 * 2 * 1.1
    assert {r[0] for r in sales.where("tx_time LIKE '2024-03-08%'").select("event_id").distinct().collect()} == {"E-1"}
    assert make(flights(spark, [])).isEmpty()
