"""Sales at every level of drill-down, with distinct counts that hold at each.

A basket or buyer may fall into several groups of one level, so its counts
can't be added up from finer levels.  Lines are gathered by basket and by
buyer instead: each then names, once, the numbers of the groups of all levels
that it is in, and from there on counts are plain sums.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.joins import broadcast_if_small
from tarmac.functions.money import cents, from_cents
from tarmac.operators.silver import keep_first
from tarmac.session import stored

DIMENSIONS = ["sale_month", "category", "nationality", "airline"]
MEASURES = ["baskets", "buyers", "revenue", "units", "discount"]


def last_departures(flights: DataFrame) -> DataFrame:
    """One row per flight id: that of its latest departure; an unknown time counts as the earliest."""
    return keep_first(flights, ["flight_id"], [F.col("departure_timestamp").desc_nulls_last()])


def _levels() -> Column:
    """A row's group in each level, from all dimensions down to none."""
    kept = [set(some) for n in range(len(DIMENSIONS), -1, -1) for some in combinations(DIMENSIONS, n)]
    return F.array(*(
        F.struct(
            F.lit(",".join(d for d in DIMENSIONS if d in some)).alias("grouped_by"),
            *(F.when(F.lit(d in some), F.col(d)).alias(d) for d in DIMENSIONS),
        )
        for some in kept
    ))


def _at_all_levels(cells: DataFrame, *others: str) -> DataFrame:
    return cells.select(*others, F.explode(_levels()).alias("_level")).select(*others, "_level.*")


def _same_cell() -> Column:
    return reduce(and_, (F.col(d).eqNullSafe(F.col(f"_of_{d}")) for d in DIMENSIONS))


def _memberships(lines: DataFrame, key: str, groups_of: DataFrame, measure: str) -> DataFrame:
    """How many different values of ``key`` each numbered group has.

    Only keys and cell numbers are shuffled, once.  A key's groups are then
    merged as one short array, so no task holds 16 rows for each line.
    """
    cells = lines.where(F.col(key).isNotNull()).select(key, "_cell").repartition(key).distinct()
    merged = cells.join(groups_of, "_cell").groupBy(key).agg(F.array_distinct(F.flatten(F.collect_list("_groups"))).alias("_groups"))
    return merged.select(F.explode("_groups").alias("_group")).groupBy("_group").agg(F.count(F.lit(1)).alias(measure))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame, flights: DataFrame) -> DataFrame:
    """Baskets, buyers and revenue for all 16 subsets of month, category, nationality and airline.

    ``grouped_by`` names the dimensions of a row's level, joined by commas,
    and is empty for the grand total.  Other dimensions are NULL there; a
    value that is missing inside a level is a NULL group of its own.  Lines
    without a buyer count for baskets and amounts.  No lines give no rows.
    """
    joined = (
        fact.join(customers.select("customer_id", "nationality"), "customer_id", "left")
        .join(products.select("product_sku", "category"), "product_sku", "left")
        .join(last_departures(flights).select("flight_id", "airline"), "flight_id", "left")
    )
    lines = stored(
        joined.select(
            "tx_id",
            "customer_id",
            F.trunc("sale_date", "month").alias("sale_month"),
            *DIMENSIONS[1:],
            cents("net_amount").alias("revenue"),
            F.col("qty").alias("units"),
            cents("disc_amount").alias("discount"),
        ),
        "sales_cube",
    )
    groups = ["grouped_by", *DIMENSIONS]
    # Cells and groups are as many as there are combinations of values, however many lines there are.
    summed = lines.groupBy(*DIMENSIONS).agg(*(F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in MEASURES[2:]))
    cells = stored(summed.withColumn("_cell", F.monotonically_increasing_id()), "sales_cube_cells")
    levels = _at_all_levels(cells, "_cell", *MEASURES[2:])
    totals = levels.groupBy(*groups).agg(*(F.sum(m).alias(m) for m in MEASURES[2:]), F.collect_list("_cell").alias("_cells"))
    totals = stored(totals.withColumn("_group", F.monotonically_increasing_id()), "sales_cube_groups")
    groups_of = totals.select("_group", F.explode("_cells").alias("_cell")).groupBy("_cell").agg(F.collect_list("_group").alias("_groups"))
    groups_of = broadcast_if_small(groups_of)
    numbers = broadcast_if_small(cells.select("_cell", *(F.col(d).alias(f"_of_{d}") for d in DIMENSIONS)))
    placed = lines.join(numbers, _same_cell()).select("tx_id", "customer_id", "_cell")
    counted = totals.join(_memberships(placed, "tx_id", groups_of, "baskets"), "_group", "left").join(
        _memberships(placed, "customer_id", groups_of, "buyers"), "_group", "left"
    )
    return counted.select(
        *groups, *(F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES[:2]),
        from_cents("revenue").alias("revenue"), "units", from_cents("discount").alias("discount"),
    )
