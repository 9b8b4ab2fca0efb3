"""Cleaning rules on hand-built dirty rows (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac.functions.text import title_case
from tarmac.operators import silver

from helpers import collect, customers, events, flights, products, transactions


def test_title_case_breaks_after_space_and_punctuation(spark):
    df = spark.createDataFrame(
        [(" plain t-shirt ",), ("3-pack",), ("côte d'ivoire",), ("a(b)c+d",), (None,), ("ÉCOLE élève",), ("x\tY",)], "t string"
    )
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == ["Plain T-Shirt", "3-Pack", "Côte D'ivoire", "A(B)C+D", None, "École Élève", "X\tY"]


def test_dim_customers_codes_sentinels_and_flag(spark):
    raw = customers(spark, [
        ("C1", " australia ", " 30s "),
        ("C2", "south africa", "20s"),
        ("C3", None, None),
        ("C4", "uk", None),
        (None, "AU", "40s"),
        ("C5", "NZ", "50s"),
        ("C5", "AU", "50s"),
    ])
    got = {r["customer_id"]: r for r in collect(silver.dim_customers(raw))}
    assert set(got) == {"C1", "C2", "C3", "C4", "C5"}
    assert (got["C1"]["nationality"], got["C1"]["age_group"], got["C1"]["is_boarding_pass_scanned"]) == ("AU", "30s", True)
    assert got["C2"]["nationality"] == "South Africa"
    assert (got["C3"]["nationality"], got["C3"]["age_group"], got["C3"]["is_boarding_pass_scanned"]) == (
        "NO_BOARDING_PASS", "NO_BOARDING_PASS", False)
    assert (got["C4"]["nationality"], got["C4"]["age_group"], got["C4"]["is_boarding_pass_scanned"]) == (
        "GB", "NO_BOARDING_PASS", False)
    # The survivor of a repeated id is the smallest raw nationality.
    assert got["C5"]["nationality"] == "AU"


def test_dim_products_categories_names_margin_and_price_gate(spark):
    raw = products(spark, [
        ("P1", " wine ", "plain t-shirt", "3-pack", 30.0, 19.5),
        ("P2", "toys", "x", "y", 10.0, 4.0),
        ("P3", None, "x", "y", 10.0, None),
        ("P4", "tea", "x", "y", 0.0, 1.0),
        ("P5", "tea", "x", "y", -3.0, 1.0),
        ("P6", "tea", "x", "y", None, 1.0),
        (None, "tea", "x", "y", 5.0, 1.0),
    ])
    got = {r["product_sku"]: r for r in collect(silver.dim_products(raw))}
    assert set(got) == {"P1", "P2", "P3"}
    p1 = got["P1"]
    assert (p1["category"], p1["item"], p1["product_variant"], p1["profit_margin"]) == ("LIQUOR", "Plain T-Shirt", "3-Pack", 10.5)
    assert got["P2"]["category"] == "Toys"
    assert got["P3"]["category"] is None and got["P3"]["profit_margin"] is None


def test_dim_flights_split_and_unknowns(spark):
    raw = flights(spark, [
        ("F1", " qr007 ", "qatar air", "doha", "2024-01-01 10:00:00", "on time"),
        ("F2", "5J32", None, None, "2024-01-02 10:00:00", None),
        ("F3", "U2123", "x", "y", "TBA", "Delayed"),
        ("F4", "?", "x", "y", "2024-01-03 10:00:00", "Canceled "),
        ("F5", "AB1", "x", "y", "2024-01-04 10:00:00", "On Time"),
        ("F5", "AB1", "x", "y", "2024-01-05 10:00:00", "On Time"),
    ])
    got = collect(silver.dim_flights(raw), "flight_id", "departure_timestamp")
    by = {(r["flight_id"], r["departure_timestamp"]): r for r in got}
    f1 = by[("F1", dt.datetime(2024, 1, 1, 10))]
    assert (f1["flight_no"], f1["airline_code"], f1["flight_num"], f1["airline"], f1["flight_status"]) == (
        "QR007", "QR", 7, "Qatar Air", "ON TIME")
    f2 = by[("F2", dt.datetime(2024, 1, 2, 10))]
    assert (f2["airline_code"], f2["flight_num"], f2["airline"], f2["destination"], f2["flight_status"]) == (
        "5J", 32, "UNKNOWN", "UNKNOWN", "UNKNOWN")
    f3 = by[("F3", None)]
    assert (f3["airline_code"], f3["flight_num"]) == ("U2", 2123)
    f4 = by[("F4", dt.datetime(2024, 1, 3, 10))]
    assert (f4["airline_code"], f4["flight_num"], f4["flight_status"]) == (None, None, "CANCELED")
    assert len([r for r in got if r["flight_id"] == "F5"]) == 2


def test_dim_flights_strict_fails_on_bad_time(spark):
    raw = flights(spark, [("F1", "AB1", "x", "y", "TBA", "On Time")])
    with pytest.raises(PySparkException):
        silver.dim_flights(raw, strict=True).collect()


def test_dim_events_duration_and_gates(spark):
    raw = events(spark, [
        ("E1", "leap  week", "2024-02-28", "2024-03-01"),
        ("E2", None, "2024-05-01", "2024-05-01"),
        ("E3", "x", "2024-05-02", "2024-05-01"),
        ("E4", "x", "2024-05-02", None),
        ("E5", "b", "2024-06-01", "2024-06-02"),
        ("E5", "a", "2024-07-01", "2024-07-02"),
    ])
    got = {r["event_id"]: r for r in collect(silver.dim_events(raw))}
    assert set(got) == {"E1", "E2", "E5"}
    assert got["E1"]["event_duration_days"] == 3 and got["E1"]["event_name"] == "Leap  Week"
    assert got["E2"]["event_duration_days"] == 1 and got["E2"]["event_name"] == "NORMAL"
    assert got["E5"]["event_name"] == "A"


def test_fact_gates_versions_discount_and_payment(spark):
    raw = transactions(spark, [
        ("T1", 1, "2024-01-01 08:00:00", "C1", "F1", None, "P1", -2, 10.0, 20.0, 0.0, None, "wechat pay"),
        ("T2", 1, "2024-01-01 08:00:00", "C1", "F1", None, "P1", 1, 10.0, -1.0, 0.0, None, "Cash"),
        ("T3", 1, "2024-01-01 08:00:00", "C1", "F1", None, "P1", 1, 10.0, None, 0.0, None, "Cash"),
        ("T4", 1, "2024-01-01 08:00:00", "C1", "F1", "E-01", "P1", 1, 28.0, 24.0, 4.0, "PR-01", "visa"),
        ("T5", 1, "2024-01-01 08:00:00", "C1", "F1", None, "P1", 1, 0.0, 0.0, 0.0, None, "gift voucher"),
        ("T6", 1, "2024-01-01 08:00:00", "C1", "F1", None, "P1", 1, 10.0, 10.0, None, None, None),
        ("T7", 1, "2024-01-01 09:00:00", "C1", "F1", None, "P1", 1, 10.0, 10.0, 0.0, None, "Cash"),
        ("T7", 1, "2024-01-01 10:00:00", "C1", "F1", None, "P1", 2, 10.0, 20.0, 0.0, None, "Cash"),
        ("T7", 1, "2024-01-01 11:00:00", "C1", "F1", None, "P1", 3, 10.0, -30.0, 0.0, None, "Cash"),
        (None, 1, "2024-01-01 11:00:00", "C1", "F1", None, "P1", 3, 10.0, 30.0, 0.0, None, "Cash"),
    ])
    got = {r["tx_id"]: r for r in collect(silver.fact_transactions(raw))}
    assert set(got) == {"T1", "T4", "T5", "T6", "T7"}
    t1 = got["T1"]
    assert (t1["qty"], t1["payment_method"], t1["digital_wallet_provider"], t1["event_id"], t1["promo_id"]) == (
        2, "DIGITAL_WALLET", "WECHAT_PAY", "NORMAL", "NO_PROMO")
    assert (got["T4"]["disc_pct"], got["T4"]["payment_method"], got["T4"]["digital_wallet_provider"]) == (14.29, "CARD", None)
    assert (got["T5"]["disc_pct"], got["T5"]["payment_method"]) == (0.0, "Gift Voucher")
    assert (got["T6"]["disc_pct"], got["T6"]["payment_method"]) == (None, "UNKNOWN")
    t7 = got["T7"]
    assert (t7["tx_timestamp"], t7["qty"], t7["sale_hour"], t7["sale_date"]) == (
        dt.datetime(2024, 1, 1, 10), 2, 10, dt.date(2024, 1, 1))


def test_fact_null_time_outranks_text_and_bad_time_is_null(spark):
    raw = transactions(spark, [
        ("T1", 1, "2024-01-01 09:00:00", "C1", "F1", None, "P1", 1, 10.0, 10.0, 0.0, None, "Cash"),
        ("T1", 1, None, "C1", "F1", None, "P1", 5, 10.0, 50.0, 0.0, None, "Cash"),
        ("T2", 1, "not a time", "C1", "F1", None, "P1", 1, 10.0, 10.0, 0.0, None, "Cash"),
    ])
    got = {r["tx_id"]: r for r in collect(silver.fact_transactions(raw))}
    assert got["T1"]["qty"] == 5 and got["T1"]["tx_timestamp"] is None
    assert got["T2"]["tx_timestamp"] is None and got["T2"]["sale_date"] is None
    with pytest.raises(PySparkException):
        silver.fact_transactions(raw, strict=True).collect()


def test_fact_is_independent_of_input_partitioning(spark):
    raw = transactions(spark, [
        ("T1", 1, "2024-01-01 09:00:00", "C1", "F1", None, "P1", 1, 10.0, 10.0, 0.0, None, "Cash"),
        ("T1", 1, "2024-01-01 09:00:00", "C2", "F1", None, "P1", 1, 10.0, 10.0, 0.0, None, "Cash"),
        ("T1", 1, "2024-01-01 09:00:00", None, "F1", None, "P1", 1, 10.0, 10.0, 0.0, None, "Cash"),
    ])
    base = collect(silver.fact_transactions(raw))
    for n in (1, 3, 7):
        assert collect(silver.fact_transactions(raw.repartition(n))) == base
    assert base[0]["customer_id"] == "C1"
    assert raw.select(F.lit(1)).count() == 3
