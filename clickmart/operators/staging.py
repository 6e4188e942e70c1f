"""Staging: one flat row per delivered event.

Nine parameter lookups and eleven nested fields become columns; the raw
``items`` array is carried along for the item facts. Nothing is filtered and
``event_date`` stays the delivered text. The result is a lazy DataFrame (a
view, never stored), so each model that reads it gets its own pruned scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.params import param_int, param_string, param_text

STAGED_COLUMNS = [
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "ga_session_id",
    "ga_session_number",
    "engagement_time_msec",
    "session_engaged",
    "page_location",
    "page_title",
    "page_referrer",
    "param_item_id",
    "param_item_name",
    "transaction_id",
    "revenue_usd",
    "total_item_quantity",
    "items",
    "device_category",
    "operating_system",
    "browser",
    "country",
    "city",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
]


def staged_columns(guard: bool = True) -> list:
    """The staging projection as a list of column expressions."""
    return [
        F.col("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        param_int("ga_session_id", guard=guard).alias("ga_session_id"),
        param_int("ga_session_number", guard=guard).alias("ga_session_number"),
        param_int("engagement_time_msec", guard=guard).alias("engagement_time_msec"),
        param_text("session_engaged", guard=guard).alias("session_engaged"),
        param_string("page_location", guard=guard).alias("page_location"),
        param_string("page_title", guard=guard).alias("page_title"),
        param_string("page_referrer", guard=guard).alias("page_referrer"),
        param_string("item_id", guard=guard).alias("param_item_id"),
        param_string("item_name", guard=guard).alias("param_item_name"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("items"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("device.web_info.browser").alias("browser"),
        F.col("geo.country").alias("country"),
        F.col("geo.city").alias("city"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.name").alias("traffic_campaign"),
    ]


def stage_events(raw: DataFrame, guard: bool = True) -> DataFrame:
    """Flatten raw web events; a narrow projection with no shuffle."""
    return raw.select(*staged_columns(guard))


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
