"""Analyses, summaries and refreshes over a made-up shop small enough to work out by hand.

It has ids that are missing, unknown or repeated, texts that are no times,
amounts that are missing, and ties.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from helpers import customers, events, flights, products, transactions
from tarmac.operators import analyses

FIRST, SECOND = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def unordered(df):
    return sorted(tuples(df), key=repr)


@pytest.fixture(scope="module")
def shop(spark):
    return SimpleNamespace(
        raw_products=products(spark, [
            ("P1", "LUX", "Watch", "a", 200.0, 120.0), ("P2", "TEA", "Green", "a", 10.0, 4.0), ("P3", "TEA", "Black", "a", 10.0, None),
            ("P4", None, "Odd", None, 5.0, 1.0), ("P4", None, "Odd", "b", 5.0, 1.0), (None, "TEA", "Lost", "a", 5.0, 1.0),
        ]),
        raw_customers=customers(spark, [("C1", "CN", "20s"), ("C2", "KR", None), ("C3", None, None), ("C3", None, None), (None, "CN", "20s")]),
        raw_flights=flights(spark, [("F1", "SX1", "Air", "Town", "2024-01-01 10:00:00", "On Time")]),
        raw_events=events(spark, [("E1", "Fair", "2024-01-01", "2024-01-01"), ("E2", None, "2024-01-02", "2024-01-02")]),
        raw_transactions=transactions(spark, [
            ("T1", 1, "2024-01-01 08:00:00", "C1", "F1", "E1", "P1", 1, 200.0, 200.0, 0.0, None, "Cash"),
            ("T1", 2, "2024-01-01 08:00:00", "C1", "F1", "E1", "P2", 2, 10.0, 15.0, 5.0, "PR-1", "Cash"),
            ("T2", 1, "2024-01-01 09:00:00", "C2", "F1", None, "P2", 3, 10.0, 30.0, 0.0, None, "Cash"),
            ("T3", 1, "2024-01-02 09:00:00", "C3", "F1", "E2", "P3", 2, 10.0, 20.0, None, None, "Cash"),
            ("T4", 1, "soon", None, "F1", None, "P4", 4, 5.0, 20.0, 0.0, None, "Cash"),
            ("T5", 1, "2024-01-02 10:00:00", "C1", "F1", None, None, 1, 7.0, 7.0, 0.0, None, "Cash"),
            ("T6", 1, "2024-01-02 11:00:00", "C9", "F1", None, "P2", 1, 10.0, None, None, None, "Cash"),
        ]),
    )


# Analyses -------------------------------------------------------------------

def test_profiles_of_raw_tables(shop):
    assert tuples(analyses.volume_and_time_range(shop.raw_transactions)) == [(7, "2024-01-01 08:00:00", "soon")]
    assert tuples(analyses.sku_count_by_category(shop.raw_products)) == [("TEA", 2), ("LUX", 1), (None, 1)]
    assert tuples(analyses.customer_null_profile(shop.raw_customers)) == [(4, 2, 3, "40.0%")]
    assert unordered(analyses.customer_types(shop.raw_customers)) == [
        ("C1", "Passenger"), ("C2", "No Boarding Pass"), ("C3", "No Boarding Pass"), ("C3", "No Boarding Pass"), (None, "Passenger"),
    ]


def test_sales_by_product_and_item(shop):
    assert tuples(analyses.sku_performance(shop.raw_transactions, shop.raw_products)) == [
        ("P2", "TEA", "Green", "a", 3, 6, 45.0, 7.5), ("P4", None, "Odd", "b", 1, 4, 20.0, 5.0), ("P4", None, "Odd", None, 1, 4, 20.0, 5.0),
        ("P3", "TEA", "Black", "a", 1, 2, 20.0, 10.0), ("P1", "LUX", "Watch", "a", 1, 1, 200.0, 200.0),
    ]
    assert tuples(analyses.item_sales_share(shop.raw_transactions, shop.raw_products)) == [
        ("Watch", 200.0, "65.57%"), ("Green", 45.0, "14.75%"), ("Odd", 40.0, "13.11%"), ("Black", 20.0, "6.56%"),
    ]


def test_sales_by_day(spark, shop):
    assert {r[0]: r[1:] for r in tuples(analyses.daily_sales(shop.raw_transactions, shop.raw_events))} == {
        None: ("Normal", 20.0), FIRST: ("Fair", 245.0), SECOND: ("Normal", 27.0),
    }
    assert tuples(analyses.daily_sales_trend(shop.raw_transactions, shop.raw_events)) == [
        (None, "Normal", 20.0, None, None, 20.0, 0.0), (FIRST, "Fair", 245.0, None, None, 132.5, 84.91), (SECOND, "Normal", 27.0, None, None, 97.33, -72.26),
    ]
    # Ten more in sales on each day than on the one before; the days have gaps, which do not count.
    days = transactions(spark, [(f"T{i}", 1, f"2024-01-{2 * i:02} 08:00:00", None, None, None, None, 1, None, 10.0 * i, 0.0, None, None) for i in range(1, 9)])
    assert tuples(analyses.daily_sales_trend(days, shop.raw_events))[-1] == (dt.date(2024, 1, 16), "Normal", 80.0, 10.0, 700.0, 50.0, 60.0)


def test_sales_by_holiday_and_traveller(shop):
    tables = shop.raw_transactions, shop.raw_customers, shop.raw_products, shop.raw_events
    assert unordered(analyses.holiday_stats(*tables)) == [
        ("Fair", "CN", "20s", "LUX", "Watch", 200.0, 1, 1), ("Fair", "CN", "20s", "TEA", "Green", 15.0, 2, 1),
        ("Normal", "KR", None, "TEA", "Green", 30.0, 3, 1), ("Normal", None, None, "TEA", "Black", 40.0, 4, 2),
    ]
    assert tuples(analyses.holiday_demographic_share(*tables)) == [
        ("Fair", "CN", "20s", 215.0, 100.0), ("Normal", None, None, 40.0, 57.14), ("Normal", "KR", None, 30.0, 42.86),
    ]


def test_item_velocity_and_prices(shop):
    tables = shop.raw_transactions, shop.raw_products
    odd = [("P4", "Odd", v, "T4", 4, 5.0, 1.0, 20.0, None) for v in ("b", None)]
    assert unordered(analyses.item_sales_base(*tables)) == [
        ("P1", "Watch", "a", "T1", 1, 200.0, 120.0, 200.0, FIRST), ("P2", "Green", "a", "T1", 2, 10.0, 4.0, 15.0, FIRST),
        ("P2", "Green", "a", "T2", 3, 10.0, 4.0, 30.0, FIRST), ("P2", "Green", "a", "T6", 1, 10.0, 4.0, None, SECOND),
        ("P3", "Black", "a", "T3", 2, 10.0, None, 20.0, SECOND), *odd,
    ]
    assert tuples(analyses.item_velocity(*tables)) == [("Odd", 2, 8, None), ("Green", 3, 6, 3.0), ("Black", 1, 2, 2.0), ("Watch", 1, 1, 1.0)]
    watch, green, black = ("Watch", 1, 200.0, 200.0, 65.57, 1.0), ("Green", 3, 10.0, 45.0, 14.75, 3.0), ("Black", 1, 10.0, 20.0, 6.56, 2.0)
    assert tuples(analyses.luxury_items(*tables)) == [watch]
    assert unordered(analyses.luxury_items(*tables, min_price=10)) == [black, green, watch]
    assert tuples(analyses.top_velocity_items(*tables, k=2)) == [green, black]
    assert [r[0] for r in tuples(analyses.top_velocity_items(*tables))] == ["Green", "Black", "Watch", "Odd"]


# Summaries ------------------------------------------------------------------


# Reports and rules over cleaned tables ----------------------------------------


# Stored layers ----------------------------------------------------------------
