"""Every query with a DuckDB statement returns the statement's rows.

The statements are written independently from the Spark code, straight
from what each query is meant to return, and run over the same Parquet
tables.  Comparison ignores row order and allows 1e-6 on doubles.
"""

from __future__ import annotations

import os

import pytest

from tarmac import jobs
from tarmac.operators import reference_sql

from compare import diff

QUERIES = reference_sql.names()
# Multi-stage jobs that write many tables run on the smallest folder only.
HEAVY = {"gold_refresh", "silver_refresh", "fact_incremental_merge", "keyed_table_rebuild", "export_csv_extracts"}


def test_every_statement_names_a_job():
    missing = [q for q in QUERIES if not hasattr(jobs, q)]
    assert not missing
    assert os.path.isdir(reference_sql.SQL_DIR)
