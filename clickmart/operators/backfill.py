"""Metrics of a past period, from the daily shards of just that period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import facts
from clickmart.operators.staging import stage_events
from clickmart.sources.readers import read_event_days


def metrics_of_days(
    spark: SparkSession, folder: str, first: str | dt.date, last: str | dt.date, prefix: str = "events_"
) -> DataFrame:
    """Daily metrics from ``first`` to ``last``, both included, read from the export's shards in ``folder``.

    Late events lie in the shard of their own date, so a day's shard holds all that
    is known of it and the rows equal those of a full build. To put
    them into a stored table, pass them to ``storage.replace_days``.
    """
    staged = stage_events(read_event_days(spark, folder, first, last, prefix))
    return facts.build_daily_metrics(facts.build_sessions(staged), facts.build_transactions(staged))
