"""Repair of stored fact tables after late deliveries.

An incremental refresh looks back a few days. Events that arrive later than
that are missing from the stored tables until every day is built again. A
repair finds the days such events belong to and rebuilds only these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.dates import as_date, date_text
from clickmart.operators import facts
from clickmart.operators.refresh import (
    EVENT_BUILDERS,
    FACT_TABLES,
    FINISHED,
    TABLE_SCHEMAS,
    delivered,
    last_delivery,
    note_deliveries,
    open_run,
    read_fact,
    rebuild,
    table_location,
)
from clickmart.operators.staging import stage_events
from clickmart.operators.storage import is_complete, replace_days, touch

REPORT_SCHEMA = "table_name string, event_date date, rows_before bigint, rows_after bigint"


def days_delivered_after(raw: DataFrame, last: str | dt.date) -> list[str]:
    """Dates (``yyyyMMdd``) of events delivered after a day; as few as the calendar has days."""
    late = raw.where(F.col("export_date") > date_text(last)).select("event_date").distinct()
    return sorted(row["event_date"] for row in late.collect())


def rebuild_days(spark: SparkSession, staged: DataFrame, root: str, table: str, days: list[dt.date]) -> None:
    """Replace ``days`` of one stored fact table by what ``staged``, all events of these days, gives.

    Daily metrics come from the stored sessions and transactions, so these go first.
    """
    if table in EVENT_BUILDERS:
        built = EVENT_BUILDERS[table](staged)
    else:
        parts = (read_fact(spark, root, name).where(F.col("event_date").isin(days)) for name in ("fct_sessions", "fct_transactions"))
        built = facts.build_daily_metrics(*parts)
    columns = [field.name for field in TABLE_SCHEMAS[table].fields]
    replace_days(built.select(*columns), table_location(root, table), days, facts.CLUSTER_COLUMNS[table])


def rows_per_day(spark: SparkSession, root: str, tables: list[str], days: list[dt.date]) -> dict[tuple[str, dt.date], int]:
    """Stored rows of each table and day; Spark takes them from the files' footers."""
    found = {}
    for table in tables:
        rows = read_fact(spark, root, table).where(F.col("event_date").isin(days)).groupBy("event_date").count()
        found |= {(table, row["event_date"]): row["count"] for row in rows.collect()}
    return found


def repair_late_days(
    spark: SparkSession, raw: DataFrame, root: str, since: str | dt.date | None = None, delivered_by: str | dt.date | None = None
) -> DataFrame:
    """Rebuild every day that received events after ``since``, in all five tables below ``root``.

    ``since`` is the last delivery day that the stored tables cover; by
    default, what the last full refresh or repair noted. Delivery days must
    be complete when they are taken in. A day is rebuilt from all its events
    and replaced whole, so rows that share a key, or whose key has a NULL
    part, are neither doubled nor lost, and other days are left alone. Daily
    metrics are computed from the repaired sessions and transactions. A repair that
    stopped part-way is finished by calling it again. A table that is missing
    is built in full.

    Returns ``table_name``, ``event_date``, ``rows_before`` and ``rows_after``
    for each rebuilt day that a table has, or had, rows of.
    """
    since = since or last_delivery(spark, root)
    if since is None:
        raise ValueError(f"no finished build below {root} noted its deliveries: build the tables first, or pass since")
    raw = delivered(raw, delivered_by)
    texts = days_delivered_after(raw, since)
    if not texts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    last = raw.agg(F.max("export_date")).first()[0]
    days = [as_date(text) for text in texts]
    stored = [table for table in FACT_TABLES if is_complete(spark, table_location(root, table))]
    before = rows_per_day(spark, root, stored, days)
    run = open_run(spark, root, "repair", resume=False)
    staged = stage_events(raw.where(F.col("event_date").isin(texts)))
    for table in FACT_TABLES:
        if table not in stored:
            rebuild(spark, stage_events(raw), root, table)
            continue
        rebuild_days(spark, staged, root, table, days)
    note_deliveries(spark, run, last)
    touch(spark, f"{run}/{FINISHED}")
    after = rows_per_day(spark, root, list(FACT_TABLES), days)
    report = [(*key, before.get(key, 0), after.get(key, 0)) for key in sorted(before.keys() | after.keys())]
    return spark.createDataFrame(report, REPORT_SCHEMA)
