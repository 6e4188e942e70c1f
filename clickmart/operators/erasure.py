"""Deletion requests: removing customers from stored events, profiles and fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.dates import as_date
from clickmart.operators.refresh import FACT_TABLES, table_location
from clickmart.operators.repair import rebuild_days, rows_per_day
from clickmart.operators.staging import stage_events
from clickmart.operators.storage import replace_days, write_as_read
from clickmart.sources.readers import TABLE_SCHEMAS, read_mart

DAY_COLUMNS = {"web_events": "event_date", "user_snapshots": "occurrence_date"}
REPORT_SCHEMA = "table_name string, data_date date, rows_before bigint, rows_after bigint"


def store_source(df: DataFrame, root: str, table: str) -> None:
    """Store events or profiles by day below ``root``, where ``erase_customers`` expects them."""
    write_as_read(df, table_location(root, table), DAY_COLUMNS[table])


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Events or profiles as stored by ``store_source``."""
    return read_mart(spark, table_location(root, table), TABLE_SCHEMAS[table])


def _marked(rows: DataFrame, browsers: DataFrame, requested: Column) -> DataFrame:
    """``rows`` with ``asked`` (the customer made a request) and ``erased`` (so it is, or the browser is one of theirs).

    The browsers of the requests are few beside the events, which are therefore not shuffled to meet them.
    """
    theirs = F.broadcast(browsers.select(F.col("user_pseudo_id").alias("_browser")))
    asked = F.coalesce(requested, F.lit(False))
    return (
        rows.join(theirs, F.col("user_pseudo_id") == F.col("_browser"), "left")
        .withColumn("asked", asked)
        .withColumn("erased", asked | F.col("_browser").isNotNull())
        .drop("_browser")
    )


def _days_with(rows: DataFrame, day: str) -> dict[str, tuple[int, int]]:
    """Days that lose rows, each with its rows before and after; as few as the calendar has days."""
    counts = rows.groupBy(day).agg(F.count(F.lit(1)).alias("before"), F.count_if("erased").alias("lost")).where("lost > 0")
    return {row[day]: (row["before"], row["before"] - row["lost"]) for row in counts.collect()}


def erase_customers(spark: SparkSession, root: str, requested: Column) -> DataFrame:
    """Remove the customers whose ``user_id`` satisfies ``requested`` from every table stored below ``root``.

    Gone are all events and profiles with such an id, and all of browsers that ever
    occur with one. Other customers of a shared browser keep their rows elsewhere. Fact
    tables are rebuilt for the days that lose events; other days are not touched.

    An erasure that stopped part-way is finished by calling it again: fact
    tables come first, while the events still tell which days to correct, and the profiles
    that link a request to its browsers go last.

    Returns ``table_name``, ``data_date``, ``rows_before`` and ``rows_after`` of each day affected.
    """
    stored = {table: read_source(spark, root, table) for table in DAY_COLUMNS}
    pairs = [rows.where(requested).select("user_pseudo_id") for rows in stored.values()]
    browsers = pairs[0].unionByName(pairs[1]).where("user_pseudo_id IS NOT NULL").distinct().checkpoint()
    marked = {table: _marked(rows, browsers, requested) for table, rows in stored.items()}
    lost = {table: _days_with(marked[table], day) for table, day in DAY_COLUMNS.items()}
    report = [(table, as_date(day), *counts) for table, days in lost.items() for day, counts in days.items()]

    def replace(table: str, stays: Column) -> None:
        day, days = DAY_COLUMNS[table], list(lost[table])
        if days:
            kept = marked[table].where(F.col(day).isin(days) & stays).select(*stored[table].columns)
            replace_days(kept, table_location(root, table), days, day=day, as_read=True)
            spark.catalog.refreshByPath(table_location(root, table))

    texts = list(lost["web_events"])
    days = [as_date(text) for text in texts]
    if days:
        before = rows_per_day(spark, root, list(FACT_TABLES), days)
        staged = stage_events(marked["web_events"].where(F.col("event_date").isin(texts) & ~F.col("erased")))
        for table in FACT_TABLES:
            rebuild_days(spark, staged, root, table, days)
        after = rows_per_day(spark, root, list(FACT_TABLES), days)
        report += [(*key, count, after.get(key, 0)) for key, count in before.items()]
    replace("user_snapshots", ~F.col("erased") | F.col("asked"))
    replace("web_events", ~F.col("erased"))
    marked["user_snapshots"] = _marked(read_source(spark, root, "user_snapshots"), browsers, requested)
    replace("user_snapshots", ~F.col("erased"))
    return spark.createDataFrame(report, REPORT_SCHEMA)
