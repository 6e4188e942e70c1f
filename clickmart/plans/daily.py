"""The scheduled daily run: refresh the fact tables, run the data checks, produce the dashboard."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import checks, refresh
from clickmart.operators.staging import stage_events
from clickmart.plans import reports


def dashboard(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten dashboard results over the stored fact tables."""
    daily = stored["fct_daily_metrics"]
    return {
        "kpi_revenue": reports.kpi_revenue(daily),
        "kpi_items": reports.kpi_items(daily),
        "kpi_conversion": reports.kpi_conversion(daily),
        "kpi_avg_order_value": reports.kpi_avg_order_value(daily),
        "kpi_bounced": reports.kpi_bounced(daily),
        "top_items": reports.top_items(stored["fct_items"]),
        "funnel_report": reports.funnel_report(stored["fct_funnel"]),
        "revenue_by_date": reports.revenue_by_date(daily),
        "visits_by_date": reports.visits_by_date(daily),
        "conversion_by_date": reports.conversion_by_date(daily),
    }


def daily_run(
    spark: SparkSession, raw: DataFrame, root: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Refresh the tables under ``root`` as of a day, check them, and summarise the dashboard.

    Missing tables are built in full, present ones refreshed incrementally.
    Returns one row per step: each table's refresh outcome
    (``refresh:<table>``), each declared check (``check:<table>.<column>:<check>``,
    with its failure count), each dashboard result (its row count, and its rows
    as JSON), the folder that keeps these results as tables, and a final
    ``run`` row that is ``failed`` when a refresh or a check failed. Checks
    read whole tables.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    outcome = refresh.incremental_refresh(spark, raw, root, as_of)
    stored = {t: refresh.read_fact(spark, root, t) for t in refresh.FACT_TABLES}
    checked = checks.run_checks({"stg_events": stage_events(raw), **stored}).cache()
    schema = "result string, rows long, value string"
    steps = spark.createDataFrame(
        [(f"refresh:{r.table}", int(r.days), r.status) for r in outcome], schema
    )
    steps = steps.unionByName(
        checked.select(
            F.concat_ws(":", F.lit("check"), F.concat_ws(".", "table_name", "column_name"), "check_name").alias("result"),
            F.col("failures").alias("rows"),
            F.when(F.col("passed"), "passed").otherwise("failed").alias("value"),
        )
    )
    folder = f"{root}/dashboard/{uuid.uuid4().hex[:12]}"
    for name, df in dashboard(stored).items():
        df.write.parquet(f"{folder}/{name}")
        kept = spark.read.parquet(f"{folder}/{name}")
        # ten products, seven steps or one row per day: few enough for one value
        rows = F.to_json(F.sort_array(F.collect_list(F.struct(*df.columns))))
        steps = steps.unionByName(kept.agg(F.lit(name).alias("result"), F.count(F.lit(1)).alias("rows"), rows.alias("value")))
    steps = steps.unionByName(spark.createDataFrame([("dashboard", 10, folder)], schema))
    failed = any(r.status == "failed" for r in outcome) or checked.where(~F.col("passed")).count() > 0
    status = spark.createDataFrame([("run", 0, "failed" if failed else "passed")], schema)
    return steps.unionByName(status)
