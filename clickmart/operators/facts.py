"""The five fact tables, as DataFrame -> DataFrame functions over staged events.

Sessions and funnel are grouped aggregates whose every measure is a partial
(map-side) aggregate, so a browser that sends a tenth of all rows is folded
down inside each task before the shuffle. Transactions and items are narrow
filters and projections with no shuffle. Daily metrics reduce both inputs to
one row per date before joining them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.dates import parse_date

SESSION_KEYS = ["event_date", "user_pseudo_id", "ga_session_id"]

# The seven shopping steps of the funnel, in dashboard order.
FUNNEL_STEPS = (
    "session_start",
    "view_item",
    "select_item",
    "add_to_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
)

# The staged columns that the fact tables are built from.
FACT_INPUTS = [
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "ga_session_id",
    "ga_session_number",
    "engagement_time_msec",
    "session_engaged",
    "transaction_id",
    "revenue_usd",
    "total_item_quantity",
    "items",
    "device_category",
    "country",
    "traffic_source",
    "traffic_medium",
]

# Merge key and within-day sort columns of each stored table.
MERGE_KEYS = {
    "fct_sessions": ["event_date", "user_pseudo_id", "ga_session_id"],
    "fct_transactions": ["event_date", "transaction_id"],
    "fct_items": ["event_date", "transaction_id", "item_id"],
    "fct_funnel": ["event_date", "user_pseudo_id", "ga_session_id"],
    "fct_daily_metrics": ["event_date"],
}
CLUSTER_COLUMNS = {
    "fct_sessions": ["event_date", "device_category"],
    "fct_transactions": ["event_date"],
    "fct_items": ["event_date", "item_name"],
    "fct_funnel": ["event_date"],
    "fct_daily_metrics": [],
}


def _any(pred) -> F.Column:
    """Whether some row satisfies ``pred``; a NULL predicate counts as false."""
    return F.coalesce(F.bool_or(pred), F.lit(False))


def build_sessions(staged: DataFrame, *more) -> DataFrame:
    """One row per (date, browser, session id); a midnight-crossing visit gives two.

    ``more`` are further aggregates to work out in the same pass.
    """
    name = F.col("event_name")
    return (
        staged.where(F.col("ga_session_id").isNotNull())
        .groupBy(parse_date("event_date").alias("event_date"), "user_pseudo_id", "ga_session_id")
        .agg(
            F.max("ga_session_number").alias("ga_session_number"),
            # collect_set keeps one shuffle; a distinct count beside max(string) needs two.
            F.size(F.collect_set(name)).cast("long").alias("unique_event_types"),
            F.count(F.lit(1)).alias("total_events"),
            F.max("engagement_time_msec").alias("max_engagement_time_msec"),
            _any(F.col("session_engaged") == "1").cast("long").alias("is_engaged"),
            F.max("country").alias("country"),
            F.max("device_category").alias("device_category"),
            F.max("traffic_source").alias("traffic_source"),
            F.max("traffic_medium").alias("traffic_medium"),
            F.min("event_timestamp").alias("session_start_ts"),
            (~_any(name != "session_start")).alias("is_bounced"),
            _any(name == "purchase").alias("has_purchase"),
            *more,
        )
    )


def join_session_parts(parts: DataFrame) -> DataFrame:
    """Whole sessions from rows that ``build_sessions`` gave for parts of their events.

    Each part also has ``names``, its set of event names, since numbers of
    different names can't be added up.
    """
    largest = ["max_engagement_time_msec", "is_engaged", "country", "device_category", "traffic_source", "traffic_medium"]
    return parts.groupBy(*SESSION_KEYS).agg(
        F.max("ga_session_number").alias("ga_session_number"),
        F.size(F.array_distinct(F.flatten(F.collect_list("names")))).cast("long").alias("unique_event_types"),
        F.sum("total_events").alias("total_events"),
        *[F.max(c).alias(c) for c in largest],
        F.min("session_start_ts").alias("session_start_ts"),
        F.bool_and("is_bounced").alias("is_bounced"),
        F.bool_or("has_purchase").alias("has_purchase"),
    )


def build_transactions(staged: DataFrame) -> DataFrame:
    """One row per purchase event with an order id and revenue; repeats are kept."""
    return staged.where(
        (F.col("event_name") == "purchase")
        & F.col("transaction_id").isNotNull()
        & F.col("revenue_usd").isNotNull()
    ).select(
        parse_date("event_date").alias("event_date"),
        "transaction_id",
        "user_pseudo_id",
        "ga_session_id",
        "revenue_usd",
        "total_item_quantity",
        "country",
        "device_category",
        "traffic_source",
        "traffic_medium",
    )


def build_items(staged: DataFrame) -> DataFrame:
    """One row per product line of each purchase event with an order id."""
    item = F.col("item")
    return (
        staged.where(
            (F.col("event_name") == "purchase")
            & F.col("transaction_id").isNotNull()
            & (F.array_size("items") > 0)
        )
        .select(
            parse_date("event_date").alias("event_date"),
            "transaction_id",
            "user_pseudo_id",
            "ga_session_id",
            F.explode("items").alias("item"),
        )
        .select(
            "event_date",
            "transaction_id",
            "user_pseudo_id",
            "ga_session_id",
            item.getField("item_id").alias("item_id"),
            item.getField("item_name").alias("item_name"),
            item.getField("item_category").alias("item_category"),
            item.getField("item_brand").alias("item_brand"),
            item.getField("price_in_usd").alias("price_in_usd"),
            item.getField("quantity").alias("quantity"),
            item.getField("item_revenue_in_usd").alias("item_revenue_in_usd"),
        )
    )


def build_funnel(staged: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Per session and date, one independent flag per shopping step reached."""
    name = F.col("event_name")
    return (
        staged.where(F.col("ga_session_id").isNotNull() & name.isin(*steps))
        .groupBy(parse_date("event_date").alias("event_date"), "user_pseudo_id", "ga_session_id")
        .agg(*[_any(name == s).alias(f"step_{s}") for s in steps])
    )


def daily_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions, bounced and converting sessions per date."""
    return sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.col("is_bounced")).alias("bounced_sessions"),
        F.count_if(F.col("has_purchase")).alias("converting_sessions"),
    )


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """Distinct orders, revenue and units per date."""
    return transactions.groupBy("event_date").agg(
        F.count_distinct("transaction_id").alias("total_purchases"),
        F.sum("revenue_usd").alias("total_revenue_usd"),
        F.sum("total_item_quantity").alias("total_items_purchased"),
    )


def build_daily_metrics(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per date with a session; revenue of dates without one is dropped.

    Both sides are reduced to one row per date before the join, so the join
    sees at most a few thousand rows whatever the data size, and Spark
    broadcasts the smaller side at run time.
    """
    s = daily_session_counts(sessions)
    r = daily_revenue(transactions)
    return s.join(r, "event_date", "left").select(
        "event_date",
        "total_sessions",
        "bounced_sessions",
        "converting_sessions",
        F.try_divide(F.col("bounced_sessions"), F.col("total_sessions")).alias("bounce_rate"),
        F.coalesce(F.col("total_purchases"), F.lit(0)).cast("long").alias("total_purchases"),
        F.coalesce(F.col("total_revenue_usd"), F.lit(0.0)).alias("total_revenue_usd"),
        F.coalesce(F.col("total_items_purchased"), F.lit(0)).cast("long").alias("total_items_purchased"),
        F.try_divide(F.col("total_purchases"), F.col("total_sessions")).alias("conversion_rate"),
        F.try_divide(F.col("total_revenue_usd"), F.nullif(F.col("total_purchases"), F.lit(0))).alias(
            "avg_order_value"
        ),
    )
