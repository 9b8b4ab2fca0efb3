"""Cases that once gave wrong rows or failed, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import analyses, insights
from tarmac.plans import tables
from tarmac.sources.raw import RAW_SCHEMAS


def rows(spark, schema, *values):
    """Rows of a schema from dictionaries; what they leave out is null."""
    return spark.createDataFrame([tuple(v.get(n) for n in schema.fieldNames()) for v in values], schema)


def line(n, hour, **more):
    when = dt.datetime(2024, 3, 5, hour)
    return {"tx_id": f"TX-{n}", "line_no": 1, "tx_time": "2024-03-05 08:00:00", "product_sku": "SKU-1", "qty": 1, "unit_price": 5.0, "net_amount": 5.0, "disc_amount": 0.0, "landed_at": when} | more


def transactions(spark, odd_dir, *values):
    return rows(spark, spark.read.parquet(f"{odd_dir}/raw_transactions.parquet").schema, *values)


def products(spark, *values):
    return rows(spark, RAW_SCHEMAS["raw_products"], *values)


def test_items_with_revenue_in_billions_have_quartiles(spark, odd_dir):
    sold = transactions(spark, odd_dir, line(1, 9, net_amount=4e7), line(2, 9, product_sku="SKU-2", qty=5, net_amount=4e10))
    goods = products(spark, *({"product_sku": f"SKU-{i}", "category": "Tea", "item": f"i{i}", "selling_price": 5.0, "cost_price": 1.0} for i in (1, 2)))
    found = {r.item: r for r in analyses.price_velocity_quartiles(sold, goods).collect()}
    assert found["i2"].margin_percentage == 100.0 and found["i2"].margin_percentage_as_written == 4e10


def test_equal_category_means_reach_their_own_mean(spark, odd_dir):
    sold = transactions(spark, odd_dir, *(line(i, 9, product_sku=f"SKU-{i}", net_amount=0.1) for i in (1, 2, 3)))
    goods = products(spark, *({"product_sku": f"SKU-{i}", "category": f"c{i}", "item": "x"} for i in (1, 2, 3)))
    assert [r.status for r in analyses.category_performance_tiers(sold, goods).collect()] == ["High-Performer"] * 3


def test_flight_listed_twice_does_not_double_a_basket(spark):
    fact = spark.createDataFrame([("TX-1", "FL-1", 10.0)] * 3, "tx_id string, flight_id string, net_amount double")
    flights = spark.createDataFrame([("FL-1", "On Time")] * 2, "flight_id string, flight_status string")
    assert [r.basket_lines for r in insights.basket_size_distribution(fact, flights).collect()] == [3]


def test_keyed_tables_have_one_file_for_each_bucket(spark, scratch):
    df = spark.range(1000).repartition(8).withColumn("v", F.col("id") * 2)
    for _ in range(2):
        assert tables.rebuild_with_keys(spark, {"numbers": df}, {"numbers": ["id"]}, "keyed_once", scratch + "/k.db", buckets=4).first()["replaced"]
    stored = spark.table("keyed_once.numbers")
    assert stored.count() == 1000 and len(stored.inputFiles()) == 4
