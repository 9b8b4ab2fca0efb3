"""Lead times, restated months, item rules, shopper segments, forecasts and tests of means, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from helpers import collect, events, flights, products, transactions
from tarmac.functions.stats import t_upper_tail
from tarmac.operators import associations, forecast, insights, restatement, segments, silver


def sale(tx, time, value, *, line=1, customer="C1", flight="F1", event=None, sku="P1", qty=1, landed=None):
    row = (tx, line, time, customer, flight, event, sku, qty, value, value, 0.0, None, "Cash")
    return (*row, landed) if landed else row


def fact(spark, rows):
    return silver.fact_transactions(transactions(spark, rows))


def items(spark, names):
    return silver.dim_products(products(spark, [(sku, "TEA", name, "a", 10.0, 5.0) for sku, name in names.items()]))


# Item rules -----------------------------------------------------------------

def rules(spark, baskets, support, confidence):
    rows = [sale(f"T{i}", "2024-01-01 08:00:00", 1.0, line=j + 1, sku=sku) for i, basket in enumerate(baskets) for j, sku in enumerate(basket)]
    names = {c: c for c in "ABCDE"}
    got = associations.item_association_rules(fact(spark, rows), items(spark, names), support, confidence).collect()
    return {("".join(r.antecedent), r.consequent): (r.basket_count, round(r.support, 9), round(r.confidence, 9), round(r.lift, 9)) for r in got}


def test_rules_that_just_meet_a_limit_stay(spark):
    # A and B share 3 of 10 baskets; 3 of the 10 that hold A also hold B. "X" is no known product.
    baskets = ["AB", "BA", "ABBX", *["A"] * 7]
    assert rules(spark, baskets, "0.3", "0.3") == {("A", "B"): (3, 0.3, 0.3, 1.0), ("B", "A"): (3, 0.3, 1.0, 1.0)}
    assert rules(spark, baskets, "0.3", "0.3000001") == {("B", "A"): (3, 0.3, 1.0, 1.0)}
    assert rules(spark, baskets, "0.3000001", "0.3") == {}


def test_rules_equal_a_count_of_all_subsets(spark):
    rng = random.Random(1)
    baskets = ["".join(rng.choices("ABCDE", weights=[5, 4, 3, 2, 1], k=rng.randint(1, 6))) for _ in range(40)]
    count = lambda some: sum(set(some) <= set(b) for b in baskets)
    expected = {}
    for size in range(2, 6):
        for some in itertools.combinations("ABCDE", size):
            for last in some:
                before = "".join(c for c in some if c != last)
                if 10 * count(some) >= 40 and 2 * count(some) >= count(before):
                    expected[before, last] = (count(some), round(count(some) / 40, 9), round(count(some) / count(before), 9), round(40 * count(some) / count(before) / count(last), 9))
    assert expected and rules(spark, baskets, "0.1", "0.5") == expected


def test_no_baskets_no_rules(spark):
    assert rules(spark, [], "0.1", "0.1") == {}


# Restated months ------------------------------------------------------------

def test_month_close_tells_added_removed_and_corrected_lines_apart(spark):
    on_time, late = dt.datetime(2024, 2, 3, 23, 59), dt.datetime(2024, 2, 4)
    rows = [
        sale("T1", "2024-01-10 08:00:00", 10.0, landed=on_time),
        sale("T2", "2024-01-11 08:00:00", 20.0, landed=late),  # lands exactly at the close
        sale("T3", "2024-01-12 08:00:00", 30.0, landed=on_time), sale("T3", "2024-01-12 09:00:00", 25.5, landed=late),
        sale("T4", "2024-01-31 08:00:00", 40.0, landed=on_time), sale("T4", "2024-02-01 08:00:00", 41.0, landed=late),  # moves to February
        sale("T5", "2024-01-13 08:00:00", 50.0, landed=on_time), sale("T5", None, 1.0, landed=late),  # its latest version has no time
        sale("T6", "junk", 60.0, landed=on_time),
    ]
    got = collect(restatement.month_close_restatement(transactions(spark, rows)), "sale_month")
    names = ["revenue_at_close", "revenue_now", "added_revenue", "removed_revenue", "corrected_revenue", "corrected_lines"]
    assert [(r["sale_month"].month, *(r[n] for n in names)) for r in got] == [(1, 130.0, 55.5, 20.0, 90.0, -4.5, 1), (2, 41.0, 41.0, 0.0, 0.0, 0.0, 0)]


# Flights --------------------------------------------------------------------

def test_lead_time_counts_to_the_next_departure(spark):
    listed = silver.dim_flights(flights(spark, [
        ("F1", "AB1", "air", "x", "2024-01-01 10:00:00", "Delayed"), ("F1", "AB1", "air", "x", "2024-01-01 14:00:00", "On Time"),
        ("F2", "AB2", "air", "x", "TBA", "On Time"),
    ]))
    rows = [
        sale("T1", "2024-01-01 09:30:00", 10.0), sale("T1", "2024-01-01 09:30:01", 5.0, line=2), sale("T2", "2024-01-01 10:00:00", 5.0),
        sale("T3", "2024-01-01 10:00:01", 7.0), sale("T4", "2024-01-01 15:00:00", 1.0), sale("T5", "2024-01-01 09:00:00", 1.0, flight="F2"), sale("T6", None, 1.0),
    ]
    got = {(r["flight_status"], r["lead_from_min"]): (r["baskets"], r["revenue"], r["revenue_share"]) for r in collect(insights.departure_lead_time(fact(spark, rows), listed))}
    assert got == {("DELAYED", 30): (1, 10.0, 50.0), ("DELAYED", 0): (2, 10.0, 50.0), ("ON TIME", 210): (1, 7.0, 100.0), (None, None): (3, 3.0, 100.0)}


@pytest.mark.parametrize("t, degrees, tail", [
    (6.314, 1, 0.05), (12.706, 1, 0.025), (2.920, 2, 0.05), (1.812, 10, 0.05), (3.169, 10, 0.005), (2.042, 30, 0.025), (1.980, 120, 0.025), (0, 7, 0.5), (-1.812, 10, 0.95),
])
def test_tail_agrees_with_published_tables(t, degrees, tail):
    assert math.isclose(t_upper_tail(t, degrees), tail, abs_tol=6e-5)


def compared(spark, delayed, on_time):
    listed = silver.dim_flights(flights(spark, [
        ("D", "AB1", "a", "x", "2024-01-01 10:00:00", "Delayed"), ("D", "AB1", "a", "x", "2024-01-01 12:00:00", "delayed "), ("O", "AB2", "a", "x", "2024-01-01 10:00:00", "On Time"),
        ("M", "AB3", "a", "x", "2024-01-01 10:00:00", "On Time"), ("M", "AB3", "a", "x", "2024-01-01 11:00:00", "Delayed"),
    ]))
    rows = [sale(f"{f}{i}", "2024-01-01 08:00:00", v, flight=f) for f, values in (("D", delayed), ("O", on_time), ("M", [999.0])) for i, v in enumerate(values)]
    rows += [sale("X", "2024-01-01 08:00:00", 500.0, flight="D"), sale("X", "2024-01-01 08:00:00", 500.0, line=2, flight="O")]
    return collect(insights.delay_value_significance(fact(spark, rows), listed))[0]


def test_baskets_of_delayed_flights_are_tested(spark):
    got = compared(spark, [30.0, 34.0, 38.0], [10.0, 12.0, 14.0, 16.0])
    # Variances 16 and 20/3: t = 21 / sqrt(16/3 + 5/3).
    assert (got["delayed_baskets"], got["on_time_baskets"], got["delayed_mean"], got["on_time_mean"], got["mean_difference"]) == (3, 4, 34.0, 13.0, 21.0)
    assert math.isclose(got["t_statistic"], 21 / math.sqrt(7)) and math.isclose(got["degrees_of_freedom"], 49 / ((16 / 3) ** 2 / 2 + (5 / 3) ** 2 / 3))
    assert 0 < got["p_value"] < 0.01 and got["is_significant"] is True


@pytest.mark.parametrize("delayed, on_time, mean", [([], [1.0, 2.0], None), ([5.0], [1.0, 2.0], 5.0), ([5.0, 5.0], [3.0, 3.0], 5.0)])
def test_too_few_baskets_or_no_variance(spark, delayed, on_time, mean):
    got = compared(spark, delayed, on_time)
    assert got["delayed_mean"] == mean
    assert [got[c] for c in ("t_statistic", "degrees_of_freedom", "p_value", "is_significant")] == [None] * 4


# Seasons --------------------------------------------------------------------

def test_heroes_gain_on_normal_days(spark):
    names = {"P1": "Ale", "P2": "Bun", "P3": "Cup", "P4": "Dye", "P5": "Egg"}
    season = dict(time="2024-02-01 08:00:00", event="E-01")
    rows = [sale("N1", "2024-01-01 08:00:00", 60.0, sku="P1"), sale("N2", "2024-01-01 08:00:00", 40.0, sku="P2")]
    rows += [sale(f"S{s}", season["time"], v, event="E-01", sku=s) for s, v in {"P1": 20.0, "P2": 41.0, "P3": 13.0, "P4": 13.0, "P5": 13.0}.items()]
    rows += [sale("Z", season["time"], 0.0, event="E-01", sku="P1", customer="C2"), sale("U", season["time"], 9.0, event="E-99", sku="P1")]
    people = silver.dim_customers(spark.createDataFrame([("C2", "AU", "30s")], "customer_id string, nationality string, age_group string"))
    seasons = silver.dim_events(events(spark, [("E-01", "lights", "2024-02-01", "2024-02-07")]))
    got = collect(insights.seasonal_hero_products(fact(spark, rows), people, items(spark, names), seasons), "hero_rank")
    assert [(r["nationality"], r["event_name"], r["hero_rank"], r["item"], r["season_share"], r["normal_share"], r["share_gain"]) for r in got] == [
        (None, "Lights", 1, "Cup", 13.0, 0.0, 13.0), (None, "Lights", 2, "Dye", 13.0, 0.0, 13.0), (None, "Lights", 3, "Egg", 13.0, 0.0, 13.0)]


# Segments -------------------------------------------------------------------

def test_fewer_kinds_of_shoppers_than_segments(spark):
    rows = [sale(f"T{i}", "2024-01-01 08:00:00", 10.0 if i % 2 else 500.0, customer=f"C{i}") for i in range(9)] + [sale("N", None, 5.0, customer=None)]
    got = collect(segments.shopper_segments(fact(spark, rows)))
    assert {(r["revenue"], r["segment"]) for r in got} == {(500.0, 1), (10.0, 2)} and len(got) == 9
    assert segments.shopper_segments(fact(spark, [])).count() == 0


def test_clear_groups_are_found(spark):
    rng = random.Random(2)
    rows = [sale(f"T{c}-{i}", "2024-01-01 08:00:00", float(round(price * rng.uniform(0.9, 1.1))), customer=f"C{c}")
            for c in range(60) for price, visits in [[(10, 1), (1000, 1), (50, 20)][c % 3]] for i in range(visits)]
    got = {int(r["customer_id"][1:]): r["segment"] for r in collect(segments.shopper_segments(fact(spark, rows), k=3))}
    assert {c % 3: {s for d, s in got.items() if d % 3 == c % 3} for c in range(3)} == {0: {3}, 1: {1}, 2: {2}} or len(set(got.values())) == 3
    assert all(len({s for c, s in got.items() if c % 3 == kind}) == 1 for kind in range(3))


# Forecast -------------------------------------------------------------------

def test_forecast_follows_departures_and_ignores_later_sales(spark):
    day = lambda n: f"2024-01-{n:02d}"
    listed = silver.dim_flights(flights(spark, [(f"F{n}-{i}", "AB1", "a", "x", f"{day(n)} 10:00:00", "On Time") for n in range(1, 11) for i in range(n % 3)]))
    past = [sale(f"T{n}", f"{day(n)} 08:00:00", 1.0, qty=4 * (n % 3)) for n in range(1, 8) if n % 3]
    past += [sale("O", f"{day(1)} 08:00:00", 1.0, sku="P2", qty=3)]
    known = items(spark, {"P1": "Ale", "P2": "Bun", "P3": "Cup"})
    ask = lambda rows, departures=listed: {(r["item"], r["forecast_date"].day): r["forecast_units"] for r in collect(forecast.item_demand_forecast(fact(spark, rows), known, departures, day(8), 3))}
    got = ask(past)
    assert set(got) == {(i, d) for i in ("Ale", "Bun") for d in (8, 9, 10)}
    assert math.isclose(got["Ale", 8], 8) and got["Ale", 9] == 0 and math.isclose(got["Ale", 10], 4)
    assert ask([*past, sale("L", f"{day(8)} 08:00:00", 1.0, qty=90), sale("M", f"{day(9)} 08:00:00", 1.0, sku="P3")]) == got
    even = ask(past, listed.where("false"))
    assert even["Ale", 8] == even["Ale", 9] > 0
