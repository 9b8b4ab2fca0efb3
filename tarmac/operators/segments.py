"""Group customers by how they shop."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.money import cents, from_cents
from tarmac.session import stored

ROUNDS, SEED = 200, 7


def shopper_segments(fact: DataFrame, k: int = 5) -> DataFrame:
    """Every customer with a segment from 1 to ``k``, the one of the highest mean revenue first.

    Customers are compared by baskets, and by revenue, units and discount for
    each basket, on a logarithmic scale with equal spread.  k-means assigns
    each to the nearest centre.  NULL and negative amounts count as 0.  Where
    fewer than ``k`` customers differ, each kind is a segment.
    """
    amount = lambda c: F.sum(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)))
    customers = fact.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.countDistinct("tx_id").alias("baskets"), amount(cents("net_amount")).alias("_revenue"), amount(F.col("qty")).alias("units"), amount(cents("disc_amount")).alias("_discount")
    )
    customers = stored(customers, "shopper_segments")
    per_basket = lambda c, unit=1: F.log1p(F.col(c) / unit / F.col("baskets"))
    features = {"_a": F.log1p("baskets"), "_b": per_basket("_revenue", 100), "_c": per_basket("units"), "_d": per_basket("_discount", 100)}
    described = customers.select("*", *(f.alias(n) for n, f in features.items()))
    moments = described.agg(*(f(n).alias(f"{f.__name__}{n}") for n in features for f in (F.avg, F.stddev_pop))).first()
    scaled = [
        (F.col(n) - moments[f"avg{n}"]) / spread if (spread := moments[f"stddev_pop{n}"]) and spread > 1e-9 else F.lit(0.0) for n in features
    ]
    described = described.withColumn("features", array_to_vector(F.array(*scaled)))
    if described.isEmpty():
        return customers.select("customer_id", "baskets", from_cents("_revenue").alias("revenue"), "units", from_cents("_discount").alias("discount"), F.lit(1).alias("segment"))
    model = KMeans(k=k, seed=SEED, maxIter=ROUNDS, tol=1e-6, initSteps=5).fit(described.select("features"))
    found = model.transform(described)
    means = found.groupBy("prediction").agg(F.avg("_revenue").alias("_mean"))
    numbers = means.select("prediction", F.row_number().over(Window.orderBy(F.col("_mean").desc(), "prediction")).alias("segment"))  # at most k rows
    return found.join(F.broadcast(numbers), "prediction").select(
        "customer_id", "baskets", from_cents("_revenue").alias("revenue"), "units", from_cents("_discount").alias("discount"), "segment"
    )
