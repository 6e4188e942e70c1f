"""Declared data checks on staging and the fact tables.

A check returns the offending rows; it passes when there are none. The
summary runs every declared check over whole tables with one aggregate pass
per table, so adding checks does not add scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.storage import touch

# (table, column, check) as declared for the pipeline's tables.
DECLARED_CHECKS = (
    ("stg_events", "event_date", "not_null"),
    ("stg_events", "event_name", "not_null"),
    ("fct_sessions", "event_date", "not_null"),
    ("fct_sessions", "ga_session_id", "not_null"),
    ("fct_transactions", "transaction_id", "not_null"),
    ("fct_transactions", "revenue_usd", "not_null"),
    ("fct_items", "item_name", "not_null"),
    ("fct_funnel", "event_date", "not_null"),
    ("fct_daily_metrics", "event_date", "not_null"),
    ("fct_daily_metrics", "event_date", "unique"),
)


class ChecksFailed(RuntimeError):
    """At least one declared check found offending rows."""


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _table_failures(name: str, df: DataFrame, checks) -> DataFrame:
    """All checks of one table in a single scan: NULL counts, then repeated values."""
    null_checks = [c for c in checks if c[2] == "not_null"]
    unique_checks = [c for c in checks if c[2] == "unique"]
    parts = []
    if null_checks:
        counts = df.agg(
            *[F.count_if(F.col(col).isNull()).alias(f"n{i}") for i, (_, col, _) in enumerate(null_checks)]
        )
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(col).alias("column_name"),
                                F.lit("not_null").alias("check_name"),
                                F.col(f"n{i}").alias("failures"),
                            )
                            for i, (_, col, _) in enumerate(null_checks)
                        ]
                    )
                ).alias("c")
            ).select("c.*")
        )
    for _, col, _ in unique_checks:
        parts.append(
            unique(df, col).agg(
                F.lit(col).alias("column_name"),
                F.lit("unique").alias("check_name"),
                F.count(F.lit(1)).alias("failures"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(name).alias("table_name"), "column_name", "check_name", "failures")


def run_checks(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per declared check: ``(table_name, column_name, check_name, failures, passed)``."""
    out = None
    for name in dict.fromkeys(c[0] for c in checks):
        part = _table_failures(name, tables[name], [c for c in checks if c[0] == name])
        out = part if out is None else out.unionByName(part)
    return out.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "passed", F.col("failures") == 0
    )


def mark_run(results: DataFrame, folder: str) -> DataFrame:
    """Leave ``_CHECKS_PASSED`` or ``_CHECKS_FAILED`` in the run's folder, for whatever publishes its tables."""
    failed = not results.where(~F.col("passed")).isEmpty()
    touch(results.sparkSession, f"{folder}/{'_CHECKS_FAILED' if failed else '_CHECKS_PASSED'}")
    return results


def assert_passed(results: DataFrame) -> DataFrame:
    """Raise ``ChecksFailed`` if any check failed; return the results otherwise."""
    failed = results.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name} ({r.failures})" for r in failed)
        raise ChecksFailed(f"data checks failed: {names}")
    return results


def staging_null_rows(staged: DataFrame) -> DataFrame:
    """Staged events breaking the staging not-null checks, with the failed check."""
    return staged.where(F.col("event_date").isNull() | F.col("event_name").isNull()).select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "ga_session_id",
        F.when(F.col("event_date").isNull(), "event_date").otherwise("event_name").alias("failed_check"),
    )

