"""Building the fact tables and checking them in the same run.

The declared checks need, per day, how many rows a table has and in how many
of them a column is NULL. The tasks that write a table count both, so a
failing day is known as soon as the table is stored and nothing is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.dates import as_date
from clickmart.operators import refresh
from clickmart.operators.checks import DECLARED_CHECKS
from clickmart.operators.staging import stage_events

REPORT_SCHEMA = "table_name string, column_name string, check_name string, event_date date, rows_checked bigint, failures bigint"
MOST_DAYS = 100_000  # 270 years; counts are exact up to this number of different days
NO_DAY = dt.date(9999, 12, 31)  # stands for rows without a date, since NULL means that a row isn't counted


def _rows_per_day(counted: Column) -> Column:
    """Rows per day among those that satisfy ``counted``, as one aggregate that can be observed during a write.

    Spark's frequent-item summary counts exactly as long as it has room for all items.
    """
    day = F.when(counted, F.coalesce("event_date", F.lit(NO_DAY)))
    return F.call_function("approx_top_k", day, F.lit(MOST_DAYS), F.lit(MOST_DAYS))


def _as_counts(items) -> dict[dt.date, int]:
    if len(items) >= MOST_DAYS:
        raise ValueError(f"more than {MOST_DAYS} different days in one table")
    return {row["item"]: row["count"] for row in items if row["item"] is not None}


def _report(check: tuple[str, str, str], rows: dict[dt.date, int], nulls: dict[dt.date, int]) -> list[tuple]:
    repeated = {day: int(count > 1 and day != NO_DAY) for day, count in rows.items()}
    failures = repeated if check[2] == "unique" else nulls
    return [(*check, None if day == NO_DAY else day, count, failures.get(day, 0)) for day, count in rows.items()]


def _staging_report(raw: DataFrame, checks) -> list[tuple]:
    """Checks of the staged events, which are never stored: one pass over the columns concerned."""
    columns = [column for _, column, _ in checks]
    nulls = [F.count_if(F.col(column).isNull()).alias(f"nulls_{i}") for i, column in enumerate(columns)]
    days = stage_events(raw).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), *nulls).collect()
    named = [(NO_DAY if day["event_date"] is None else as_date(day["event_date"]), day) for day in days]
    rows = {date: day["rows"] for date, day in named}
    return [line for i, check in enumerate(checks) for line in _report(check, rows, {date: day[f"nulls_{i}"] for date, day in named})]


def build_and_check(
    spark: SparkSession, raw: DataFrame, root: str, delivered_by: str | dt.date | None = None, checks=DECLARED_CHECKS
) -> DataFrame:
    """Rebuild the five fact tables under ``root`` and report every declared check per day.

    One row per check and day on which its table has rows: ``rows_checked``,
    and ``failures``, the rows whose column is NULL, or for the uniqueness of
    ``event_date`` 1 if the day is on several rows. Rows without a date are
    reported under a NULL day. Driver memory holds a few numbers per day.
    """
    of_table = {table: [check for check in checks if check[0] == table] for table in ("stg_events", *refresh.FACT_TABLES)}
    observed = {}
    for table in refresh.FACT_TABLES:
        nulls = [_rows_per_day(F.col(column).isNull()).alias(f"nulls_{i}") for i, (_, column, _) in enumerate(of_table[table])]
        observed[table] = (Observation(), [_rows_per_day(F.lit(True)).alias("rows"), *nulls])
    refresh.full_refresh(spark, raw, root, delivered_by, observed=observed)
    report = _staging_report(refresh.delivered(raw, delivered_by), of_table["stg_events"])
    for table, (observation, _) in observed.items():
        found = {name: _as_counts(items) for name, items in observation.get.items()}
        for i, check in enumerate(of_table[table]):
            report += _report(check, found.get("rows", {}), found.get(f"nulls_{i}", {}))
    return spark.createDataFrame(report, REPORT_SCHEMA)
