"""Gold reports and analyses on a small worked example (made-up rows).

Products: P1 (TEA, price 10, cost 5), P2 (HONEY, 40, 24), P3 (TEA, 20, 10).
All lines share one customer and one flight and carry no discount.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import analyses, silver

from helpers import collect, customers, events, flights, products, transactions


@pytest.fixture()
def star(spark):
    raw_tx = transactions(spark, [
        ("T1", 1, "2024-01-01 08:00:00", "C1", "F1", None, "P1", 2, 10.0, 20.0, 0.0, None, "Cash"),
        ("T1", 2, "2024-01-01 08:00:00", "C1", "F1", None, "P2", 1, 40.0, 40.0, 0.0, None, "Cash"),
        ("T1", 3, "2024-01-01 08:00:00", "C1", "F1", None, "P3", 1, 20.0, 20.0, 0.0, None, "Cash"),
        ("T2", 1, "2024-01-01 22:30:00", "C1", "F1", None, "P1", 2, 10.0, 20.0, 0.0, None, "Cash"),
        ("T3", 1, "2024-03-05 12:00:00", "C1", "F1", None, "P2", 3, 40.0, 120.0, 0.0, None, "Cash"),
    ])
    raw_products = products(spark, [
        ("P1", "TEA", "green tea", "a", 10.0, 5.0),
        ("P2", "HONEY", "manuka honey", "b", 40.0, 24.0),
        ("P3", "TEA", "black tea", "c", 20.0, 10.0),
    ])
    return {
        "raw_tx": raw_tx,
        "raw_products": raw_products,
        "fact": silver.fact_transactions(raw_tx),
        "customers": silver.dim_customers(customers(spark, [("C1", "AU", "30s")])),
        "flights": silver.dim_flights(flights(spark, [("F1", "AB1", "air x", "y", "2024-01-01 10:00:00", "On Time")])),
        "products": silver.dim_products(raw_products),
        "events": silver.dim_events(events(spark, [("E-01", "new year", "2024-01-01", "2024-01-07")])),
    }


def test_price_velocity_margin_as_written(spark, star):
    only_p2 = star["raw_tx"].filter("product_sku = 'P2'")
    got = collect(analyses.price_velocity_quartiles(only_p2, star["raw_products"]))
    assert len(got) == 1
    assert (got[0]["margin_percentage"], got[0]["margin_percentage_as_written"]) == (40.0, 100.0)
