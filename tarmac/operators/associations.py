"""Which items, bought together, lead to a further item in the same basket."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_association_rules(
    fact: DataFrame, products: DataFrame, min_support: str = "0.001", min_confidence: str = "0.1"
) -> DataFrame:
    """Every rule from a set of items to one more item that reaches both limits.

    A basket is the set of its items.  ``basket_count`` baskets hold all items
    of the rule; at least ``min_support`` of all baskets must, and of those
    that hold the ``antecedent`` at least ``min_confidence``.  Both limits are
    decimal texts and compared exactly, so a rule that just meets one stays.
    Without baskets there are no rules.

    Frequent sets are grown from frequent ones (FP-growth), so a large basket
    of rarely bought items costs no more than its frequent ones.
    """
    lines = fact.select("tx_id", "product_sku").join(products.select("product_sku", "item").where("item IS NOT NULL"), "product_sku")
    baskets = lines.groupBy("tx_id").agg(F.collect_set("item").alias("items")).select("items").persist()
    n = baskets.count()
    least = max(1, math.ceil(Fraction(min_support) * n))
    # Half a basket below the limit, so that no rounding of the share moves the limit itself.
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / max(n, 1)), minConfidence=1.0).fit(baskets)
    found = model.freqItemsets.select(F.sort_array("items").alias("items"), "freq").persist()
    found.count()
    baskets.unpersist()

    split = found.where(F.size("items") > 1).select("items", F.col("freq").alias("basket_count"), F.explode("items").alias("consequent"))
    rules = split.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = found.select(F.col("items").alias("antecedent"), F.col("freq").alias("_before"))
    after = found.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_after"))
    limit = Fraction(min_confidence)
    whole = lambda c, times: F.col(c).cast("decimal(19,0)") * F.lit(times).cast("decimal(18,0)")
    joined = rules.join(before, "antecedent").join(after, "consequent")
    confidence = F.col("basket_count") / F.col("_before")
    return joined.where(whole("basket_count", limit.denominator) >= whole("_before", limit.numerator)).select(
        "antecedent", "consequent", "basket_count",
        (F.col("basket_count") / F.lit(float(n))).alias("support"),
        confidence.alias("confidence"),
        (F.col("basket_count").cast("double") * F.lit(float(n)) / (F.col("_before").cast("double") * F.col("_after").cast("double"))).alias("lift"),
    )
