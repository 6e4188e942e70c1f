"""A copy of the event history that can be given to people outside the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.dates import parse_date
from clickmart.functions.params import param_string
from clickmart.functions.urls import page_path

OTHER = "<Other>"


def stand_in(value: Column, secret: str) -> Column:
    """A text that stands for ``value``: equal for equal values, and not to be worked out without ``secret``."""
    inner = F.sha2(F.concat(F.lit(f"{secret}/inner/"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}/outer/"), inner), 256)


def place_names(raw: DataFrame, least_visitors: int = 10) -> DataFrame:
    """One row per ``country`` and ``city`` as written, with the names under which they may be shown.

    Each place's browsers are made distinct before they are counted, so a
    place that most events come from is folded inside each task.
    """
    seen = raw.select(F.col("geo.country").alias("country"), F.col("geo.city").alias("city"), "user_pseudo_id").distinct()
    cities = seen.groupBy("country", "city").agg(F.count("user_pseudo_id").alias("city_visitors"))
    countries = seen.groupBy("country").agg(F.count_distinct("user_pseudo_id").alias("visitors")).withColumnRenamed("country", "_country")

    def shown(name: str, visitors: str) -> Column:
        return F.when(F.col(name).isNotNull() & (F.col(visitors) < least_visitors), OTHER).otherwise(F.col(name))

    return cities.join(countries, F.col("country").eqNullSafe(F.col("_country"))).select(
        "country", "city", shown("country", "visitors").alias("shown_country"), shown("city", "city_visitors").alias("shown_city")
    )


def shareable_events(raw: DataFrame, secret: str, least_visitors: int = 10) -> DataFrame:
    """One row per event, repeats included, without ids, free text and places few visitors come from.

    Browsers get stand-ins made with ``secret``. With the same secret a later
    copy has the same stand-ins, so copies can be joined; with a new one they
    can't. The secret becomes part of the query plan: where Spark's event logs
    are open to others, use it for one copy only. A country or city with fewer
    than ``least_visitors`` browsers is shown as ``<Other>``.
    """
    events = raw.select(
        parse_date("event_date").alias("event_date"),
        F.hour(F.timestamp_micros("event_timestamp")).alias("hour"),
        "event_name",
        stand_in(F.col("user_pseudo_id"), secret).alias("visitor"),
        page_path(param_string("page_location")).alias("page"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("_country"),
        F.col("geo.city").alias("_city"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
    )
    places = place_names(raw, least_visitors)
    here = F.col("_country").eqNullSafe(F.col("country")) & F.col("_city").eqNullSafe(F.col("city"))
    return events.join(places, here).select(
        "event_date",
        "hour",
        "event_name",
        "visitor",
        "page",
        "device_category",
        F.col("shown_country").alias("country"),
        F.col("shown_city").alias("city"),
        "revenue_usd",
    )
