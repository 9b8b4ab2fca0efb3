"""Promotion pricing, calendars, ids, weights, sampling and key checks (made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.operators import integrity, sampling, silver

from helpers import collect, customers, events, products, transactions

PROMOS_SCHEMA = ("promo_id string, category string, item string, variant string, promo_type string, "
                 "buy_qty int, free_qty int, bundle_price decimal(18,2)")


def test_segment_weights_fill_unlisted_and_normalise(spark):
    prefs = spark.createDataFrame([
        ("AU", "HONEY", 20.0), ("AU", "TEA", 10.0), ("AU", "LIQUOR", 20.0), ("AU", "TOYS", 10.0), ("AU", "TOYS", 10.0),
        ("CN", "HONEY", 100.0),
    ] + [("ZZ", c, 0.0) for c in ["HONEY", "TEA", "LIQUOR", "A", "B", "C", "D", "E"]], "segment string, choice string, weight double")
    cats = spark.createDataFrame([(c,) for c in ["HONEY", "TEA", "LIQUOR", "A", "B", "C", "D", "E"]], "category string")
    got = {(r["segment"], r["choice"]): r for r in collect(sampling.segment_preference_weights(prefs, cats))}
    assert got[("AU", "A")]["weight"] == 8.0 and got[("AU", "TOYS")]["weight"] == 10.0
    assert got[("CN", "A")]["weight"] == 0.0
    assert abs(sum(r["share"] for k, r in got.items() if k[0] == "AU") - 1) < 1e-12
    assert all(abs(r["share"] - 1 / 8) < 1e-12 for k, r in got.items() if k[0] == "ZZ")
    boosted = {(r["segment"], r["choice"]): r for r in collect(
        sampling.segment_preference_weights(prefs, cats, boosts=[("AU", "HONEY")]))}
    assert boosted[("AU", "HONEY")]["weight"] == 24.0


def test_weighted_assign_is_reproducible_and_accurate(spark):
    weights = spark.createDataFrame([
        ("AU", "HONEY", 0.0, 0.5), ("AU", "TEA", 0.0, 0.3), ("AU", "LIQUOR", 0.0, 0.2), ("AU", "NONE", 0.0, 0.0),
        ("DEFAULT", "TEA", 0.0, 1.0),
    ], "segment string, choice string, weight double, share double")
    people = spark.range(0, 20000).select(
        F.concat(F.lit("C-"), F.col("id").cast("string")).alias("customer_id"),
        F.when(F.col("id") % 4 == 0, F.lit("XX")).otherwise(F.lit("AU")).alias("nationality"),
    )
    a = sampling.weighted_assign(people, weights, "nationality", "customer_id", seed=7)
    b = sampling.weighted_assign(people.repartition(13).orderBy(F.rand(1)), weights, "nationality", "customer_id", seed=7)
    assert collect(a, "customer_id") == collect(b, "customer_id")
    au = a.filter("segment = 'AU'")
    n = au.count()
    share = {r["choice"]: r["count"] / n for r in au.groupBy("choice").count().collect()}
    assert set(share) == {"HONEY", "TEA", "LIQUOR"}
    assert abs(share["HONEY"] - 0.5) < 0.02 and abs(share["TEA"] - 0.3) < 0.02 and abs(share["LIQUOR"] - 0.2) < 0.02
    assert {r["choice"] for r in a.filter("segment = 'DEFAULT'").collect()} == {"TEA"}
    other_seed = sampling.weighted_assign(people, weights, "nationality", "customer_id", seed=8)
    assert collect(other_seed, "customer_id") != collect(a, "customer_id")


def test_key_checks_find_repeats_nulls_and_orphans(spark):
    tables = {
        "dim_customers": silver.dim_customers(customers(spark, [("C1", "AU", "30s")])),
        "dim_products": silver.dim_products(products(spark, [("P1", "tea", "x", "y", 1.0, 0.5)])),
        "dim_flights": spark.createDataFrame([("F1",), ("F1",)], "flight_id string"),
        "dim_events": silver.dim_events(events(spark, [("E-01", "x", "2024-01-01", "2024-01-02")])),
        "fact_transactions": silver.fact_transactions(transactions(spark, [
            ("T1", 1, "2024-01-01 08:00:00", "C1", "F1", None, "P9", 1, 1.0, 1.0, 0.0, None, "Cash"),
            ("T1", 2, "2024-01-01 08:00:00", None, "F1", "E-01", "P1", 1, 1.0, 1.0, 0.0, None, "Cash"),
        ])),
    }
    pk = {r["table_name"]: r for r in collect(integrity.check_primary_keys(tables))}
    assert (pk["dim_flights"]["duplicate_keys"], pk["dim_flights"]["duplicate_rows"], pk["dim_flights"]["passed"]) == (1, 2, False)
    assert pk["fact_transactions"]["passed"] and pk["fact_transactions"]["total_rows"] == 2
    fk = {r["fk_column"]: r for r in collect(integrity.check_foreign_keys(tables))}
    assert (fk["product_sku"]["orphan_rows"], fk["product_sku"]["orphan_values"]) == (1, 1)
    assert (fk["customer_id"]["checked_rows"], fk["customer_id"]["orphan_rows"]) == (1, 0)
    assert (fk["event_id"]["checked_rows"], fk["event_id"]["orphan_rows"]) == (1, 0)
