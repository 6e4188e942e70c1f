"""Visitor and buyer reports: activity, retention, value, RFM and purchase timing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.dates import as_date, month_start, parse_date
from clickmart.operators.ranking import calendar, global_row_number

PLACEHOLDER_ID = "(not set)"


def _active_days(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", parse_date("event_date").alias("d"))
        .distinct()
    )


def _rolling_distinct(active: DataFrame, days: int, name: str) -> DataFrame:
    """Per date, browsers active on that date or the ``days - 1`` before it.

    A browser active on day a counts on days a .. a+days-1. Each browser's
    active days are merged into runs whose covered ranges touch, and every
    run adds +1 where its range starts and -1 after it ends; a running sum
    over the (small) calendar then gives the count. No browser is repeated
    once per covered day.
    """
    w = Window.partitionBy("user_pseudo_id").orderBy("d")
    gap = F.datediff(F.col("d"), F.lag("d").over(w))
    runs = (
        active.withColumn("_new", F.when(gap.isNull() | (gap > days), 1).otherwise(0))
        .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_pseudo_id", "_run")
        .agg(F.min("d").alias("start"), F.max("d").alias("last"))
    )
    deltas = runs.select(F.col("start").alias("d"), F.lit(1).alias("delta")).unionByName(
        runs.select(F.date_add("last", days).alias("d"), F.lit(-1).alias("delta"))
    )
    return deltas.groupBy("d").agg(F.sum("delta").alias(f"_delta_{name}"))


def active_users(raw: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day active browsers for every date from the first to the last event's, gaps included."""
    active = _active_days(raw)
    period = raw.agg(parse_date(F.min("event_date")).alias("lo"), parse_date(F.max("event_date")).alias("hi"))
    days = period.select(
        F.explode(calendar(F.col("lo"), F.col("hi"))).alias("d")
    )
    dau = active.groupBy("d").agg(F.count(F.lit(1)).alias("dau"))
    series = (
        days.join(dau, "d", "left")
        .join(_rolling_distinct(active, 7, "wau"), "d", "left")
        .join(_rolling_distinct(active, 28, "mau"), "d", "left")
        .fillna(0)
    )
    # The calendar holds one row per day of the data, so this running sum is a small single-task window.
    run = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    mau = F.sum("_delta_mau").over(run)
    return series.select(
        F.col("d").alias("event_date"),
        F.col("dau").cast("long").alias("dau"),
        F.sum("_delta_wau").over(run).cast("long").alias("wau"),
        mau.cast("long").alias("mau"),
        F.try_divide(F.col("dau"), F.nullif(mau, F.lit(0))).alias("stickiness"),
    )


def retention_cohorts(staged: DataFrame) -> DataFrame:
    """Weekly cohorts by first session week, and how many return each later week."""
    week = F.to_date(F.date_trunc("week", parse_date("event_date")))
    weeks = (
        staged.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
        .select("user_pseudo_id", week.alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = weeks.join(cohorts, "user_pseudo_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        offsets.groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "week_offset",
            "cohort_size",
            "active",
            (F.col("active") / F.col("cohort_size")).alias("retention"),
        )
    )


def kept_orders(transactions: DataFrame) -> DataFrame:
    """One order per (browser, date, order id), keeping the largest revenue; placeholder ids dropped."""
    return (
        transactions.where(
            F.col("user_pseudo_id").isNotNull() & (F.col("transaction_id") != PLACEHOLDER_ID)
        )
        .groupBy("user_pseudo_id", "event_date", "transaction_id")
        .agg(F.max("revenue_usd").alias("revenue_usd"))
    )


def customer_value(transactions: DataFrame) -> DataFrame:
    """Per browser: orders (one per date and order id), revenue, first and last purchase day, average order value."""
    return (
        kept_orders(transactions)
        .groupBy("user_pseudo_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue_usd").alias("revenue_usd"),
            F.min("event_date").alias("first_purchase_date"),
            F.max("event_date").alias("last_purchase_date"),
        )
        .withColumn("avg_order_value", F.col("revenue_usd") / F.col("orders"))
    )


def rfm_segments(transactions: DataFrame, as_of: str | dt.date = "2025-01-31") -> DataFrame:
    """Recency, frequency and monetary quintile scores of purchasing browsers.

    Each score comes from the browser's position in a total order (ties by
    browser id), numbered with a distributed global rank rather than a
    single-partition window.
    """
    end = F.lit(as_date(as_of))
    base = customer_value(transactions).select(
        "user_pseudo_id",
        F.datediff(end, F.col("last_purchase_date")).cast("int").alias("recency_days"),
        "orders",
        "revenue_usd",
    ).checkpoint(eager=True)
    n = base.agg(F.count(F.lit(1)).alias("n")).scalar()

    def score(order, name):
        ranked = global_row_number(base, order, "_i")
        return ranked.select("user_pseudo_id", (5 - F.floor(F.col("_i") * 5 / n)).cast("int").alias(name))

    r = score([F.col("recency_days").asc(), F.col("user_pseudo_id").asc()], "r_score")
    f = score([F.col("orders").desc(), F.col("user_pseudo_id").asc()], "f_score")
    m = score([F.col("revenue_usd").desc(), F.col("user_pseudo_id").asc()], "m_score")
    return (
        base.join(r, "user_pseudo_id")
        .join(f, "user_pseudo_id")
        .join(m, "user_pseudo_id")
        .withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))
    )


def repeat_purchase_by_cohort(transactions: DataFrame) -> DataFrame:
    """Share of buyers who buy again, by first-purchase month, and days to the second order.

    Only the first two orders of each browser are needed; a
    ``row_number() <= 2`` filter lets Spark keep two rows per browser before
    the shuffle. The lower median is ``percentile_disc(0.5)``, whose state
    is one counter per distinct day count.
    """
    orders = kept_orders(transactions)
    w = Window.partitionBy("user_pseudo_id").orderBy("event_date", "transaction_id")
    firsts = orders.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    per_buyer = firsts.groupBy("user_pseudo_id").agg(
        F.min("event_date").alias("first_date"),
        F.max(F.when(F.col("_rn") == 2, F.col("event_date"))).alias("second_date"),
    )
    counts = orders.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_buyer.join(counts, "user_pseudo_id").select(
        month_start("first_date").alias("first_month"),
        (F.col("n") >= 2).alias("repeat"),
        F.datediff("second_date", "first_date").alias("days"),
    )
    return joined.groupBy("first_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("repeat").alias("repeat_buyers"),
        (F.count_if("repeat") / F.count(F.lit(1))).alias("repeat_rate"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days_to_second"),
    )


def time_to_first_purchase(sessions: DataFrame) -> DataFrame:
    """From first visit to first purchase, in sessions and days, per buying browser."""
    s = sessions.where(F.col("user_pseudo_id").isNotNull())
    firsts = s.groupBy("user_pseudo_id").agg(
        F.min("session_start_ts").alias("first_seen"),
        # Sessions starting at the same instant are ordered by date, so the pick is repeatable.
        F.min_by("event_date", F.struct("session_start_ts", "event_date")).alias("_first_date"),
        F.min(F.when(F.col("has_purchase"), F.col("session_start_ts"))).alias("first_buy"),
        F.min_by(
            F.when(F.col("has_purchase"), F.col("event_date")),
            F.when(F.col("has_purchase"), F.struct("session_start_ts", "event_date")),
        ).alias("_buy_date"),
    ).where(F.col("first_buy").isNotNull())
    counted = (
        s.join(firsts.select("user_pseudo_id", "first_buy"), "user_pseudo_id")
        .where(F.col("session_start_ts") <= F.col("first_buy"))
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("sessions_to_purchase"))
    )
    return firsts.join(counted, "user_pseudo_id").select(
        "user_pseudo_id",
        "first_seen",
        "first_buy",
        "sessions_to_purchase",
        F.datediff("_buy_date", "_first_date").cast("int").alias("days_to_purchase"),
    )
