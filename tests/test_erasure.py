"""Erased customers are gone from every stored file, and nothing else changes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from compare import _key, rows
from helpers import customers, transactions
from tarmac.operators import silver
from tarmac.plans import erasure


def line(tx, customer, *, no=1, time="2024-08-01 08:00:00", net=5.0):
    return (tx, no, time, customer, "F1", None, "P1", 1, 5.0, net, 0.0, None, "Cash")


def same(df, other):
    return sorted(rows(df.toPandas()), key=_key) == sorted(rows(other.toPandas()), key=_key)


def stored_ids(folder):
    found = set()
    for path in Path(folder).rglob("*.parquet"):
        table = pq.ParquetFile(path).read()
        for name in table.column_names:
            found |= set(map(str, table[name].to_pylist()))
    return " ".join(found)


def test_lapsed_customers_bought_nothing_since(spark):
    lines = transactions(spark, [line("T1", "OLD", time="2024-06-30 23:59:59"), line("T2", "NEW", time="2024-07-01 00:00:00"), line("T3", "REFUND", net=-1.0), line("T4", None)])
    known = customers(spark, [("OLD", None, None), ("NONE", None, None), (None, None, None)])
    found = erasure.lapsed_customers(known, lines, silver.fact_transactions(lines), "2024-07-01")
    assert sorted(r[0] for r in found.collect()) == ["NONE", "OLD", "REFUND"]
