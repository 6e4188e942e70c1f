"""How many units of each product will sell, for reordering stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.dates import as_date

BESTSELLER = 10  # products that sell so many times the mean are left out of what is typical


def item_demand_forecast(
    items: DataFrame, catalog: DataFrame, start: str | dt.date = "2025-01-18", horizon: int = 14, recent_days: int = 28
) -> DataFrame:
    """Units of each catalog product expected in the ``horizon`` days from ``start`` on.

    Most products sell a few units a month, so their last two weeks are
    mostly chance. Each product's share of sales is taken from the whole
    history before ``start`` and drawn towards that of a typical product, the
    more so the less the products differ beyond chance. Shares are then
    applied to the shop's sales of the last ``recent_days`` days, which follow
    the season. Bestsellers keep their own share.

    One row per catalog row; without any sales before ``start``, 0 units are
    expected. Units without a product id or of unlisted products don't count.
    """
    first = F.lit(as_date(start))
    units = F.coalesce(F.col("quantity"), F.lit(0))
    sold = (
        items.where(F.col("event_date") < first)
        .groupBy("item_id")
        .agg(
            F.sum(units).alias("_units"),
            F.sum(F.when(F.col("event_date") >= F.date_sub(first, recent_days), units)).alias("_recent"),
            F.min("event_date").alias("_since"),
        )
    )
    # From here on there is one row per catalog product, so windows over all of them are small.
    everything = Window.partitionBy()
    own = F.greatest(F.coalesce(F.col("_units"), F.lit(0)), F.lit(0)).cast("double")
    typical = F.when(F.col("_own") <= BESTSELLER * F.avg("_own").over(everything), F.col("_own"))
    trust = F.coalesce(F.try_divide(F.col("_variance") - F.col("_mean"), F.col("_variance")), F.lit(0.0))
    drawn = F.col("_mean") + F.greatest(trust, F.lit(0.0)) * (F.col("_own") - F.col("_mean"))
    days = F.least(F.lit(recent_days), F.datediff(first, F.min("_since").over(everything)))
    expected = F.greatest(F.sum("_recent").over(everything), F.lit(0)) / days * horizon
    return (
        catalog.select("item_id")
        .join(sold, "item_id", "left")
        .withColumn("_own", own)
        .withColumn("_typical", typical)
        .withColumns({"_mean": F.avg("_typical").over(everything), "_variance": F.var_pop("_typical").over(everything)})
        .withColumn("_drawn", F.when(F.col("_typical").isNull(), F.col("_own")).otherwise(drawn))
        .select(
            "item_id",
            F.coalesce(expected * F.try_divide(F.col("_drawn"), F.sum("_drawn").over(everything)), F.lit(0.0)).alias("forecast_units"),
        )
    )
