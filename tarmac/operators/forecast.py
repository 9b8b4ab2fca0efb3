"""Forecast what each item will sell, from past sales and the departures known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days after which a day's sales count half as much as newer ones.
HALF_LIFE = 120


def item_demand_forecast(
    fact: DataFrame, products: DataFrame, flights: DataFrame, cut_date: str = "2024-12-01", horizon: int = 28
) -> DataFrame:
    """Daily units of every item sold before ``cut_date``, for ``horizon`` days from then on.

    Passengers buy before they fly, so an item's units follow the day's
    departures.  Each item's rate, units for a departure, is fitted to all
    days before the cut, recent ones weighing more; the forecast is that rate
    times the departures listed for the day.  Days without sales count as 0
    units.  Where no departures are listed for the horizon or the past, every
    day gets the item's weighted mean.
    """
    cut = F.lit(cut_date).cast("date")
    weight = F.pow(F.lit(0.5), F.datediff(cut, F.col("day")) / HALF_LIFE)
    departures = flights.where("departure_timestamp IS NOT NULL").groupBy(F.to_date("departure_timestamp").alias("day")).agg(F.count("*").alias("departures"))
    lines = fact.where(F.col("sale_date") < cut).select("product_sku", F.col("sale_date").alias("day"), F.coalesce("qty", F.lit(0)).alias("qty"))
    sales = lines.join(products.select("product_sku", "item").where("item IS NOT NULL"), "product_sku")
    items = sales.groupBy("item", "day").agg(F.sum("qty").alias("qty")).groupBy("item").agg(F.sum(F.col("qty") * weight).alias("units"))

    period = lines.agg(F.min("day").alias("first"))
    past = period.where("first IS NOT NULL").select(F.explode(F.sequence("first", F.date_sub(cut, 1))).alias("day"))
    past = past.join(departures, "day", "left").agg(F.sum(weight).alias("days"), F.sum(F.col("departures") * weight).alias("flown"))
    ahead = fact.sparkSession.range(horizon).select(F.date_add(cut, F.col("id").cast("int")).alias("day")).join(departures, "day", "left")
    planned = ahead.agg(F.sum("departures")).scalar()
    by_departure = F.coalesce("departures", F.lit(0)) / F.col("flown")
    share = F.when((F.col("flown") > 0) & (planned > 0), by_departure).otherwise(1 / F.col("days"))
    calendar = ahead.crossJoin(past).select(F.col("day").alias("forecast_date"), share.alias("share"))  # one row for each day of the horizon
    return items.crossJoin(F.broadcast(calendar)).select("item", "forecast_date", (F.col("units") * F.col("share")).alias("forecast_units"))
