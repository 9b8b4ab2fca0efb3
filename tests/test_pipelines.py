"""Landing, exports, keyed rebuilds, incremental merges and the stream (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tarmac.plans import tables as tables_plan

from helpers import collect


def _write(path: str, text: str, bom: bool = True) -> None:
    with open(path, "wb") as f:
        f.write(("﻿" if bom else "").encode("utf-8") + text.encode("utf-8"))


def test_keyed_rebuild_only_replaces_when_the_key_holds(spark, scratch):
    good = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    bad = spark.createDataFrame([("A", 3), ("A", 4)], "k string, v int")
    location = os.path.join(scratch, "keyed.db")
    first = collect(tables_plan.rebuild_with_keys(spark, {"t": good}, {"t": ["k"]}, "keyed_test", location))
    assert first == [{"table_name": "t", "key_ok": True, "replaced": True, "row_count": 2}]
    second = collect(tables_plan.rebuild_with_keys(spark, {"t": bad}, {"t": ["k"]}, "keyed_test", location))
    assert second[0]["key_ok"] is False and second[0]["replaced"] is False
    assert collect(spark.table("keyed_test.t"), "k") == [{"k": "A", "v": 1}, {"k": "B", "v": 2}]


def _landing_rows():
    def line(tx, n, time, qty, net, landed):
        return (tx, n, time, "C", "F", None, "S", qty, 10.0, net, 0.0, None, "Cash", landed)

    day = lambda d: dt.datetime(2024, 1, d, 3, 0)
    return [
        line("T1", 1, "2024-01-01 08:00:00", 1, 10.0, day(2)),
        line("T1", 1, "2024-01-01 08:00:00", 1, 10.0, day(2)),
        line("T2", 1, "2024-01-02 08:00:00", 2, 20.0, day(3)),
        line("T2", 1, "2024-01-05 09:00:00", 3, 30.0, day(9)),
        line("T2", 1, "2024-01-03 09:00:00", 9, 90.0, day(12)),
        line("T3", 1, "2024-01-03 08:00:00", 1, -5.0, day(4)),
        line(None, 1, "2024-01-03 08:00:00", 1, 5.0, day(4)),
        line("T4", 2, None, 4, 40.0, day(15)),
    ]
