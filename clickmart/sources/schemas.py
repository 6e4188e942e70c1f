"""Explicit schemas of the raw inputs and of the stored fact tables.

Every read passes one of these, so a day with an unusual shape (a missing
nested field, an all-NULL column, a text date that looks like a number) never
changes the types that downstream jobs see.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _strings(*names):
    return _struct(*[(n, StringType()) for n in names])


PARAM_VALUE = _struct(
    ("string_value", StringType()),
    ("int_value", LongType()),
    ("float_value", DoubleType()),
    ("double_value", DoubleType()),
)

EVENT_PARAM = _struct(("key", StringType()), ("value", PARAM_VALUE))

ITEM = _struct(
    ("item_id", StringType()),
    ("item_name", StringType()),
    ("item_brand", StringType()),
    ("item_variant", StringType()),
    ("item_category", StringType()),
    ("price_in_usd", DoubleType()),
    ("quantity", LongType()),
    ("item_revenue_in_usd", DoubleType()),
    ("item_refund_in_usd", DoubleType()),
    ("coupon", StringType()),
    ("item_list_name", StringType()),
)

ECOMMERCE = _struct(
    ("total_item_quantity", LongType()),
    ("purchase_revenue_in_usd", DoubleType()),
    ("purchase_revenue", DoubleType()),
    ("refund_value_in_usd", DoubleType()),
    ("shipping_value_in_usd", DoubleType()),
    ("tax_value_in_usd", DoubleType()),
    ("unique_items", LongType()),
    ("transaction_id", StringType()),
)

WEB_EVENTS = _struct(
    ("event_date", StringType()),
    ("event_timestamp", LongType()),
    ("event_name", StringType()),
    ("event_params", ArrayType(EVENT_PARAM, True)),
    ("user_id", StringType()),
    ("user_pseudo_id", StringType()),
    ("user_first_touch_timestamp", LongType()),
    (
        "device",
        _struct(
            ("category", StringType()),
            ("operating_system", StringType()),
            ("language", StringType()),
            ("web_info", _strings("browser", "browser_version")),
        ),
    ),
    ("geo", _strings("continent", "country", "region", "city")),
    ("traffic_source", _strings("name", "medium", "source")),
    ("stream_id", StringType()),
    ("platform", StringType()),
    ("ecommerce", ECOMMERCE),
    ("items", ArrayType(ITEM, True)),
    ("export_date", StringType()),
)

AUDIENCE = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("membership_start_timestamp_micros", LongType()),
    ("membership_expiry_timestamp_micros", LongType()),
    ("npa", BooleanType()),
)

USER_SNAPSHOTS = _struct(
    ("user_pseudo_id", StringType()),
    ("user_id", StringType()),
    ("stream_id", StringType()),
    (
        "user_info",
        _struct(
            ("last_active_timestamp", LongType()),
            ("user_first_touch_timestamp", LongType()),
            ("first_purchase_date", StringType()),
        ),
    ),
    ("device", _strings("category", "operating_system", "language")),
    ("geo", _strings("continent", "country", "region", "city")),
    ("audiences", ArrayType(AUDIENCE, True)),
    ("occurrence_date", StringType()),
    ("last_updated_date", StringType()),
)

ITEM_CATALOG = _struct(
    ("item_id", StringType()),
    ("item_name", StringType()),
    ("item_brand", StringType()),
    ("item_category", StringType()),
    ("item_category2", StringType()),
    ("item_variant", StringType()),
    ("list_price_usd", DoubleType()),
    ("currency", StringType()),
    ("is_active", BooleanType()),
    ("updated_at", TimestampType()),
)

AD_COSTS = _struct(
    ("report_date", DateType()),
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("network", StringType()),
    ("impressions", LongType()),
    ("clicks", LongType()),
    ("cost_micros", LongType()),
    ("currency", StringType()),
)

# Stored fact tables, in column order.
SESSIONS = _struct(
    ("event_date", DateType()),
    ("user_pseudo_id", StringType()),
    ("ga_session_id", LongType()),
    ("ga_session_number", LongType()),
    ("unique_event_types", LongType()),
    ("total_events", LongType()),
    ("max_engagement_time_msec", LongType()),
    ("is_engaged", LongType()),
    ("country", StringType()),
    ("device_category", StringType()),
    ("traffic_source", StringType()),
    ("traffic_medium", StringType()),
    ("session_start_ts", TimestampType()),
    ("is_bounced", BooleanType()),
    ("has_purchase", BooleanType()),
)

TRANSACTIONS = _struct(
    ("event_date", DateType()),
    ("transaction_id", StringType()),
    ("user_pseudo_id", StringType()),
    ("ga_session_id", LongType()),
    ("revenue_usd", DoubleType()),
    ("total_item_quantity", LongType()),
    ("country", StringType()),
    ("device_category", StringType()),
    ("traffic_source", StringType()),
    ("traffic_medium", StringType()),
)

ITEMS = _struct(
    ("event_date", DateType()),
    ("transaction_id", StringType()),
    ("user_pseudo_id", StringType()),
    ("ga_session_id", LongType()),
    ("item_id", StringType()),
    ("item_name", StringType()),
    ("item_category", StringType()),
    ("item_brand", StringType()),
    ("price_in_usd", DoubleType()),
    ("quantity", LongType()),
    ("item_revenue_in_usd", DoubleType()),
)

FUNNEL = _struct(
    ("event_date", DateType()),
    ("user_pseudo_id", StringType()),
    ("ga_session_id", LongType()),
    ("step_session_start", BooleanType()),
    ("step_view_item", BooleanType()),
    ("step_select_item", BooleanType()),
    ("step_add_to_cart", BooleanType()),
    ("step_begin_checkout", BooleanType()),
    ("step_add_payment_info", BooleanType()),
    ("step_purchase", BooleanType()),
)

DAILY_METRICS = _struct(
    ("event_date", DateType()),
    ("total_sessions", LongType()),
    ("bounced_sessions", LongType()),
    ("converting_sessions", LongType()),
    ("bounce_rate", DoubleType()),
    ("total_purchases", LongType()),
    ("total_revenue_usd", DoubleType()),
    ("total_items_purchased", LongType()),
    ("conversion_rate", DoubleType()),
    ("avg_order_value", DoubleType()),
)
