"""One table behind a dashboard whose filters can be combined at will."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("event_date", "country", "device_category", "traffic_medium")


def _subtotals(rows: DataFrame, *measures) -> DataFrame:
    """``measures`` for every subset of the dimensions; ``grouping`` tells a subtotal from a NULL value."""
    return rows.cube(*DIMENSIONS).agg(F.grouping_id().alias("grouping"), *measures)


def dashboard_cube(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Visits, visitors, orders and revenue for every mix of date, country, device and medium.

    ``level`` names the dimensions that a row is broken down by, '' for the
    grand total; the others are NULL. Visitors and orders are distinct counts,
    so each level counts them anew. Rows are first folded to one per visitor
    (or order) and mix of values: the sixteen levels multiply these only.
    """
    per_visitor = sessions.groupBy(*DIMENSIONS, "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("has_purchase").alias("converting")
    )
    visits = _subtotals(
        per_visitor,
        F.sum("sessions").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.sum("converting").alias("converting_sessions"),
    )
    per_order = transactions.withColumn("bought", F.col("event_date")).groupBy(*DIMENSIONS, "bought", "transaction_id").agg(
        F.sum("revenue_usd").alias("revenue")
    )
    orders = _subtotals(
        per_order, F.count_distinct("bought", "transaction_id").alias("purchases"), F.sum("revenue").alias("revenue_usd")
    )
    grand_total = sessions.sparkSession.range(1).select(F.lit((1 << len(DIMENSIONS)) - 1).cast("long").alias("grouping"))
    names = [F.when(F.col("grouping").bitwiseAND(1 << i) == 0, F.lit(name)) for i, name in enumerate(reversed(DIMENSIONS))]
    total = lambda name, zero: F.coalesce(F.sum(name), F.lit(zero)).alias(name)
    return (
        visits.unionByName(orders, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)  # has a row even without visits and orders
        .groupBy("grouping", *DIMENSIONS)
        .agg(*[total(name, 0) for name in ("sessions", "visitors", "converting_sessions", "purchases")], total("revenue_usd", 0.0))
        .withColumn("level", F.concat_ws(",", *reversed(names)))
        .select("level", *DIMENSIONS, "sessions", "visitors", "converting_sessions", "purchases", "revenue_usd")
    )
