"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "raw_transactions", "raw_customers", "raw_flights", "raw_products", "raw_events",
    "routes", "promos", "cost_ratios", "category_prefs",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """One plain Python value per cell, whatever engine or pandas dtype held it."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, f"{float(v):.4f}")
        return (1, str(v))

    return tuple(part(v) for v in row)


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement, empty when equal."""
    left = spark_df.toPandas()
    right = duck(folder).execute(sql).fetchdf()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        common = [c for c in left.columns if c in right.columns]
        left, right = left[common], right[common]
    a, b = sorted(rows(left), key=_key), sorted(rows(right), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n   duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems
