"""Keeping the five stored fact tables current.

``full_refresh`` rebuilds every table from the whole event history.
``incremental_refresh`` rebuilds only the as-of day and the days before it
inside the lookback window from the staged events, and upserts the result by
each table's merge key. Daily metrics are always computed from the *stored*
sessions and transactions after those are written, because the stored tables
may hold rows the current source no longer has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.dates import as_date, date_text
from clickmart.operators import facts
from clickmart.operators.staging import stage_events
from clickmart.operators.storage import (
    MergeResult,
    entries,
    is_complete,
    merge_days,
    path_exists,
    touch,
    write_table,
)
from clickmart.sources import schemas
from clickmart.sources.readers import read_mart

FACT_TABLES = ("fct_sessions", "fct_transactions", "fct_items", "fct_funnel", "fct_daily_metrics")
TABLE_SCHEMAS = {
    "fct_sessions": schemas.SESSIONS,
    "fct_transactions": schemas.TRANSACTIONS,
    "fct_items": schemas.ITEMS,
    "fct_funnel": schemas.FUNNEL,
    "fct_daily_metrics": schemas.DAILY_METRICS,
}
FINISHED = "_FINISHED"  # marks the folder of a run that has published every table
DELIVERED = "_DELIVERED_"  # followed by the last delivery day that a finished run took in for every event date
EVENT_BUILDERS = {
    "fct_sessions": facts.build_sessions,
    "fct_transactions": facts.build_transactions,
    "fct_items": facts.build_items,
    "fct_funnel": facts.build_funnel,
}


def table_location(root: str, table: str) -> str:
    """Folder of a stored fact table below ``root``."""
    return f"{root}/{table}"


def read_fact(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored fact table in its declared column order."""
    return read_mart(spark, table_location(root, table), TABLE_SCHEMAS[table])


def delivered(raw: DataFrame, delivered_by: str | dt.date | None) -> DataFrame:
    """Rows delivered on or before a day, to replay the export as it stood then."""
    if delivered_by is None:
        return raw
    return raw.where(F.col("export_date") <= date_text(delivered_by))


def lookback_cutoff(as_of: str | dt.date, days: int = 3) -> dt.date:
    """First day an incremental refresh rebuilds."""
    return as_date(as_of) - dt.timedelta(days=days)


def lookback_slice(
    raw: DataFrame, as_of: str | dt.date, days: int = 3, delivered_by=None
) -> DataFrame:
    """Staged events dated on or after ``as_of - days``, with no upper bound.

    The cutoff compares the raw ``yyyyMMdd`` text, which sorts like the date,
    so the filter reaches the Parquet scan instead of waiting for a parse.
    """
    cutoff = date_text(lookback_cutoff(as_of, days))
    return stage_events(delivered(raw, delivered_by).where(F.col("event_date") >= cutoff))


def daily_from_stored(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics computed from the stored session and transaction tables."""
    sessions = read_fact(spark, root, "fct_sessions")
    transactions = read_fact(spark, root, "fct_transactions")
    return facts.build_daily_metrics(sessions, transactions)


def full_refresh(
    spark: SparkSession, raw: DataFrame, root: str, delivered_by=None, tables=FACT_TABLES, observed=None, stage=stage_events
) -> DataFrame:
    """Rebuild the fact tables under ``root`` from every event and report rows per day.

    ``observed`` may map tables to what ``write_table`` is to observe of them.
    ``stage`` turns raw events into the staged ones that the tables are built
    from; a build that leaves some events out passes its own.

    Returns ``(table_name, event_date, row_count)`` read back from storage.
    The last delivery day is noted, so that ``repair.repair_late_days`` knows
    what came later.
    """
    run = open_run(spark, root, "rebuild", resume=False)
    raw = delivered(raw, delivered_by)
    last = raw.agg(F.max("export_date")).first()[0]
    staged = stage(raw)
    for table in tables:
        rebuild(spark, staged, root, table, (observed or {}).get(table))
    if set(tables) == set(FACT_TABLES):
        note_deliveries(spark, run, last)
    touch(spark, f"{run}/{FINISHED}")
    return stored_day_counts(spark, root, tables)


def note_deliveries(spark: SparkSession, run: str, last: str | None) -> None:
    """Note that a run took in all events delivered up to ``last``."""
    if last is not None:
        touch(spark, f"{run}/{DELIVERED}{last}")


def last_delivery(spark: SparkSession, root: str) -> str | None:
    """The last delivery day that the stored tables cover for every event date; None if no build noted one."""
    for run in reversed(entries(spark, f"{root}/_runs")):
        marks = entries(spark, f"{root}/_runs/{run}")
        noted = [mark.removeprefix(DELIVERED) for mark in marks if mark.startswith(DELIVERED)]
        if noted and FINISHED in marks:
            return noted[-1]
    return None


def rebuild(spark: SparkSession, staged: DataFrame, root: str, table: str, observed=None) -> None:
    """Replace one table by what all staged events give; daily metrics come from the stored tables."""
    built = daily_from_stored(spark, root) if table == "fct_daily_metrics" else EVENT_BUILDERS[table](staged)
    write_table(built, table_location(root, table), facts.CLUSTER_COLUMNS[table], observed=observed)


def open_run(spark: SparkSession, root: str, name: str, resume: bool = True) -> str:
    """The folder of a run called ``name``: the newest one if it stopped part-way, else a new one.

    Runs are numbered. A run that stopped is only taken up again while
    nothing has changed the tables since; after any later run or rebuild its
    staged copies are out of date, so it starts anew.
    """
    runs = f"{root}/_runs"
    earlier = [entry for entry in entries(spark, runs) if entry[:6].isdigit()]
    if resume and earlier and earlier[-1][7:] == name and not path_exists(spark, f"{runs}/{earlier[-1]}/{FINISHED}"):
        return f"{runs}/{earlier[-1]}"
    run = f"{runs}/{int(earlier[-1][:6]) + 1 if earlier else 1:06d}-{name}"
    touch(spark, f"{run}/_STARTED")
    return run


def stored_day_counts(spark: SparkSession, root: str, tables=FACT_TABLES) -> DataFrame:
    """Rows stored per table and day."""
    parts = [
        read_fact(spark, root, t)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "event_date", "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_refresh(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    as_of: str | dt.date,
    lookback_days: int = 3,
    delivered_by=None,
    run_id: str | None = None,
    on_step=None,
) -> list[MergeResult]:
    """Bring the tables under ``root`` up to date as of a day.

    A table that is missing, or whose first build was cut off, is built in
    full when its turn comes. Otherwise the table's source is built from the
    lookback slice and upserted by its merge key; a table whose stored key
    matches several source rows is left unchanged and reported as failed.

    A run that stopped part-way is taken up where it stopped by calling again
    with the same ``as_of`` (and ``run_id``). Once a run has finished, the
    next call is a new run, which picks up what was delivered since.
    """
    run = open_run(spark, root, run_id or date_text(as_of))
    staged = lookback_slice(raw, as_of, lookback_days, delivered_by)
    cutoff = lookback_cutoff(as_of, lookback_days)
    results = []
    for table in FACT_TABLES:
        if not is_complete(spark, table_location(root, table)):
            rebuild(spark, stage_events(delivered(raw, delivered_by)), root, table)
            results.append(MergeResult(table, "rebuilt", 0, "table was missing"))
            continue
        if table == "fct_daily_metrics":
            sessions = read_fact(spark, root, "fct_sessions").where(F.col("event_date") >= F.lit(cutoff))
            transactions = read_fact(spark, root, "fct_transactions").where(
                F.col("event_date") >= F.lit(cutoff)
            )
            source = facts.build_daily_metrics(sessions, transactions)
        else:
            source = EVENT_BUILDERS[table](staged)
        results.append(
            merge_days(
                spark,
                table,
                table_location(root, table),
                source,
                facts.MERGE_KEYS[table],
                TABLE_SCHEMAS[table],
                f"{run}/{table}",
                facts.CLUSTER_COLUMNS[table],
                on_step,
            )
        )
    touch(spark, f"{run}/{FINISHED}")
    return results

