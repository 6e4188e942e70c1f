"""The dashboard reports, each a function of one stored fact table.

Most of them read the daily metrics table, which holds one row per date, so
they cost nothing at any data size. The top-items report reads the item
facts; the funnel report aggregates the funnel table once and unpivots the
seven counts, instead of scanning it seven times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.facts import FUNNEL_STEPS


def kpi_revenue(daily: DataFrame) -> DataFrame:
    """Total revenue over all days, rounded to cents (halves away from zero)."""
    return daily.agg(F.round(F.sum("total_revenue_usd"), 2).alias("total_revenue_usd"))


def kpi_items(daily: DataFrame) -> DataFrame:
    """Total units purchased over all days."""
    return daily.agg(F.sum("total_items_purchased").cast("long").alias("total_items_purchased"))


def kpi_conversion(daily: DataFrame) -> DataFrame:
    """Overall conversion in percent: a ratio of sums, not a mean of daily rates."""
    rate = F.try_divide(F.sum("total_purchases"), F.sum("total_sessions"))
    return daily.agg(F.round(rate * 100, 2).alias("conversion_rate_pct"))


def kpi_avg_order_value(daily: DataFrame) -> DataFrame:
    """Total revenue over total (per-date distinct) purchases, rounded to cents."""
    value = F.try_divide(F.sum("total_revenue_usd"), F.nullif(F.sum("total_purchases"), F.lit(0)))
    return daily.agg(F.round(value, 2).alias("avg_order_value_usd"))


def kpi_bounced(daily: DataFrame) -> DataFrame:
    """Total bounced sessions over all days."""
    return daily.agg(F.sum("bounced_sessions").cast("long").alias("total_bounced_sessions"))


def top_items(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with most units, ties broken by name.

    Groups by the name as written; ids are ignored. Partial aggregation
    folds a product holding a seventh of all lines inside each task, and
    the final top-n is a bounded ``TakeOrderedAndProject``.
    """
    return (
        items.where(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(
            F.sum("quantity").cast("long").alias("total_quantity_purchased"),
            F.sum("item_revenue_in_usd").alias("total_item_revenue_usd"),
            F.count_distinct("transaction_id").alias("purchase_count"),
        )
        .orderBy(F.col("total_quantity_purchased").desc_nulls_last(), F.col("item_name"))
        .limit(n)
    )


def funnel_counts(funnel: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Sessions per step as ``(funnel_step, step_order, sessions)``, always one row per step."""
    counts = funnel.agg(*[F.count_if(F.col(f"step_{s}")).alias(s) for s in steps])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("funnel_step"),
                        F.lit(i).alias("step_order"),
                        F.col(s).cast("long").alias("sessions"),
                    )
                    for i, s in enumerate(steps, start=1)
                ]
            )
        ).alias("r")
    ).select("r.*")


def funnel_report(funnel: DataFrame) -> DataFrame:
    """Dashboard funnel: seven rows in step order; counts need not decrease."""
    return funnel_counts(funnel).orderBy("step_order")


def revenue_by_date(daily: DataFrame) -> DataFrame:
    """Daily revenue, distinct purchases and average order value, unrounded."""
    return daily.select("event_date", "total_revenue_usd", "total_purchases", "avg_order_value").orderBy(
        "event_date"
    )


def visits_by_date(daily: DataFrame) -> DataFrame:
    """Daily sessions (as visits) and bounced sessions."""
    return daily.select(
        "event_date", F.col("total_sessions").alias("total_visits"), "bounced_sessions"
    ).orderBy("event_date")


def conversion_by_date(daily: DataFrame) -> DataFrame:
    """Daily conversion rate in percent, two decimals; NULL stays NULL."""
    return daily.select(
        "event_date", F.round(F.col("conversion_rate") * 100, 2).alias("conversion_rate_pct")
    ).orderBy("event_date")


def weekly_funnel(funnel: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Sessions per funnel step and week (weeks start on Monday), with the rate from the step before.

    Flags are independent, as in the daily funnel, so a rate can exceed 1.
    One aggregate per week feeds all seven steps.
    """
    week = F.to_date(F.date_trunc("week", F.col("event_date"))).alias("week")
    counts = funnel.groupBy(week).agg(*[F.count_if(F.col(f"step_{s}")).alias(s) for s in steps])
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("funnel_step"),
                F.lit(i).alias("step_order"),
                F.col(s).cast("long").alias("sessions"),
                (F.try_divide(F.col(s), F.nullif(F.col(steps[i - 2]), F.lit(0))) if i > 1 else F.lit(None).cast("double")).alias(
                    "rate_from_previous"
                ),
            )
            for i, s in enumerate(steps, start=1)
        ]
    )
    return counts.select("week", F.explode(rows).alias("r")).select("week", "r.*")
