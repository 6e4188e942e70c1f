"""Time-series reports over the daily metrics table.

The daily table holds one row per date, so its windows run over at most a
few thousand rows whatever the event volume; the windows below are
therefore ordered over the whole (tiny) table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.dates import as_date
from clickmart.operators.ranking import calendar



def _day() -> F.Column:
    return F.unix_date(F.col("event_date"))


def rolling_7day_metrics(daily: DataFrame, days: int = 7) -> DataFrame:
    """Sessions, purchases, revenue and conversion over the seven calendar days ending on each date."""
    w = Window.orderBy(_day()).rangeBetween(-(days - 1), 0)
    sessions = F.sum("total_sessions").over(w)
    purchases = F.sum("total_purchases").over(w)
    return daily.select(
        "event_date",
        sessions.cast("long").alias("sessions_7d"),
        purchases.cast("long").alias("purchases_7d"),
        F.sum("total_revenue_usd").over(w).alias("revenue_7d"),
        F.try_divide(purchases, sessions).alias("conversion_rate_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def week_over_week_change(daily: DataFrame) -> DataFrame:
    """Each day's sessions and revenue against the same weekday one week earlier."""
    prior = daily.select(
        F.date_add("event_date", 7).alias("event_date"),
        F.col("total_sessions").alias("_ps"),
        F.col("total_revenue_usd").alias("_pr"),
    )
    return daily.join(prior, "event_date", "left").select(
        "event_date",
        F.date_sub("event_date", 7).alias("prior_date"),
        (F.try_divide(F.col("total_sessions"), F.nullif(F.col("_ps"), F.lit(0))) - 1).alias("sessions_change"),
        (F.try_divide(F.col("total_revenue_usd"), F.nullif(F.col("_pr"), F.lit(0.0))) - 1).alias("revenue_change"),
    )


def _long_metrics(daily: DataFrame, metrics) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return daily.select("event_date", F.explode(rows).alias("r")).select("event_date", "r.metric", "r.value")


def daily_anomalies(
    daily: DataFrame, metrics=("total_sessions", "total_revenue_usd"), days: int = 28, min_days: int = 14, z: float = 3.0
) -> DataFrame:
    """Dates whose sessions or revenue lie ``z`` or more sample deviations from the prior ``days`` days."""
    long = _long_metrics(daily, metrics)
    w = Window.partitionBy("metric").orderBy(_day()).rangeBetween(-days, -1)
    base = long.select(
        "event_date",
        "metric",
        "value",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_stddev"),
        F.count("value").over(w).alias("_n"),
    ).where(F.col("_n") >= min_days)
    score = F.try_divide(F.col("value") - F.col("baseline_mean"), F.nullif(F.col("baseline_stddev"), F.lit(0.0)))
    return base.select(
        "event_date", "metric", "value", "baseline_mean", "baseline_stddev", score.alias("z")
    ).where(F.abs(F.col("z")) >= z)


def revenue_forecast(
    daily: DataFrame,
    train_until: str | dt.date = "2025-01-18",
    horizon: int = 14,
    coverage: float = 0.90,
) -> DataFrame:
    """Point forecasts and prediction intervals of sessions and revenue after ``train_until``.

    Sessions follow a weekly rhythm, so their forecast is the mean of the same
    weekday over the last two training weeks; revenue is noisy with little
    weekly shape, so its forecast is the mean of the last two training weeks.
    The interval scales the forecast by the ``coverage`` quantiles of
    actual/forecast ratios from replaying the same rule over the training
    history, which widens it as much as the history was erratic.
    """
    cutoff = as_date(train_until)
    train = daily.where(F.col("event_date") < F.lit(cutoff))
    long = _long_metrics(train, ("total_sessions", "total_revenue_usd")).withColumn("_day", _day()).withColumn(
        "_dow", F.dayofweek("event_date")
    )
    same_weekday = Window.partitionBy("metric", "_dow").orderBy("_day").rangeBetween(-14, -7)
    fortnight = Window.partitionBy("metric").orderBy("_day").rangeBetween(-14, -1)
    replay = long.select(
        "metric",
        "value",
        F.when(F.col("metric") == "total_sessions", F.avg("value").over(same_weekday))
        .otherwise(F.avg("value").over(fortnight))
        .alias("_fc"),
    ).where(F.col("_fc") > 0)
    lo_q, hi_q = (1 - coverage) / 2, 1 - (1 - coverage) / 2
    spread = replay.groupBy("metric").agg(
        F.percentile(F.col("value") / F.col("_fc"), lo_q).alias("_lo"),
        F.percentile(F.col("value") / F.col("_fc"), hi_q).alias("_hi"),
    )
    last_day = F.lit((cutoff - dt.timedelta(days=1)).toordinal() - dt.date(1970, 1, 1).toordinal())
    recent = long.where(F.col("_day") > last_day - 14)
    level = recent.groupBy("metric").agg(F.avg("value").alias("_level"))
    by_weekday = recent.groupBy("metric", "_dow").agg(F.avg("value").alias("_wd"))
    dates = (
        level.select("metric")
        .withColumn("forecast_date", F.explode(calendar(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=horizon - 1)))))
        .withColumn("_dow", F.dayofweek("forecast_date"))
    )
    point = F.when(F.col("metric") == "total_sessions", F.coalesce(F.col("_wd"), F.col("_level"))).otherwise(
        F.col("_level")
    )
    return (
        dates.join(level, "metric")
        .join(by_weekday, ["metric", "_dow"], "left")
        .join(spread, "metric")
        .select(
            "forecast_date",
            "metric",
            point.alias("forecast"),
            F.least(point, point * F.col("_lo")).alias("lower"),
            F.greatest(point, point * F.col("_hi")).alias("upper"),
        )
    )
