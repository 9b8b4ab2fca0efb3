"""Key checks over the silver tables and quality-gate rejects of the raw ones.

Parquet tables do not enforce keys, so declared keys are checked over the
data.  Each check pre-aggregates to one row per key value before anything
else, so a value carried by a large share of rows costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.times import parse_date
from tarmac.operators.silver import NORMAL, SILVER_KEYS

# Foreign key column of the fact -> (dimension table, its key, exempt values).
FOREIGN_KEYS = {
    "customer_id": ("dim_customers", "customer_id", []),
    "flight_id": ("dim_flights", "flight_id", []),
    "event_id": ("dim_events", "event_id", [NORMAL]),
    "product_sku": ("dim_products", "product_sku", []),
}


def key_check(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows, NULL keys, repeated key values and the rows carrying them."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    repeated = ~F.col("_null") & (F.col("_n") > 1)
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(repeated).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).withColumn("passed", (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0))


def check_primary_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """NULL and repeated primary keys of each table; one row per table."""
    keys = keys or SILVER_KEYS
    checks = [key_check(name, tables[name], key) for name, key in keys.items()]
    return reduce(DataFrame.unionByName, checks)


def orphan_check(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, dim_name: str, exempt: list[str]) -> DataFrame:
    """Fact lines whose non-NULL reference matches no dimension key exactly."""
    refs = fact.select(F.col(fk).alias("_ref")).filter(F.col("_ref").isNotNull())
    if exempt:
        refs = refs.filter(~F.col("_ref").isin(*exempt))
    per_value = refs.groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))
    known = dim.select(F.col(dim_key).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    flagged = per_value.join(known.withColumn("_known", F.lit(True)), "_ref", "left")
    orphan = F.col("_known").isNull()
    return flagged.agg(
        F.lit(fk).alias("fk_column"),
        F.lit(dim_name).alias("ref_table"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_values"),
    ).withColumn("passed", F.col("orphan_rows") == 0)


def check_foreign_keys(tables: dict[str, DataFrame], fact_name: str = "fact_transactions") -> DataFrame:
    """Orphan references of the fact into each dimension; NULL is never an orphan."""
    fact = tables[fact_name]
    checks = [
        orphan_check(fact, fk, tables[dim_name], dim_key, dim_name, exempt)
        for fk, (dim_name, dim_key, exempt) in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, checks)


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def rejection_reason(table: str) -> Column:
    """First failing quality gate of a raw row, NULL when it passes."""
    c = F.col
    if table == "raw_customers":
        return _reasons([("NULL_KEY", c("customer_id").isNull())])
    if table == "raw_products":
        return _reasons([
            ("NULL_KEY", c("product_sku").isNull()),
            ("BAD_PRICE", c("selling_price").isNull() | (c("selling_price") <= 0)),
        ])
    if table == "raw_flights":
        return _reasons([("NULL_KEY", c("flight_id").isNull())])
    if table == "raw_events":
        start, end = parse_date("start_date"), parse_date("end_date")
        return _reasons([
            ("NULL_KEY", c("event_id").isNull()),
            ("BAD_RANGE", start.isNull() | end.isNull() | (end < start)),
        ])
    if table == "raw_transactions":
        return _reasons([
            ("NULL_KEY", c("tx_id").isNull()),
            ("BAD_AMOUNT", c("net_amount").isNull() | (c("net_amount") < 0)),
        ])
    raise ValueError(f"no quality gates for {table}")


def rejected_rows(table: str, raw: DataFrame) -> DataFrame:
    """Raw rows failing a gate, with their first failing reason."""
    return raw.withColumn("reason", rejection_reason(table)).filter(F.col("reason").isNotNull())


def raw_quarantine(raw: dict[str, DataFrame]) -> DataFrame:
    """Rejected raw rows counted by table and reason."""
    counts = [
        rejected_rows(name, df).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
        .select(F.lit(name).alias("table_name"), "reason", "rejected_rows")
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def quarantine_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """All rejected raw rows in one table: name, reason and the row as JSON."""
    parts = [
        rejected_rows(name, df).select(
            F.lit(name).alias("table_name"),
            "reason",
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
        )
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)
