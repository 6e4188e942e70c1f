"""Approximate, one-pass summaries: distinct visitors, order-value percentiles, heavy-hitter pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.dates import month_start, parse_date
from clickmart.plans.traffic import page_views


def approx_daily_visitors(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct browsers and customers per day and for the whole period, in one pass.

    Each day keeps one theta sketch per column, and the period row unites the
    day sketches. A sketch holds up to 2^``lg_k`` values as they are, so small
    counts are exact; beyond that the standard error is about 0.8% at 14.
    """
    sketches = raw.groupBy(parse_date("event_date").alias("event_date")).agg(
        F.theta_sketch_agg("user_pseudo_id", lg_k).alias("v"), F.theta_sketch_agg("user_id", lg_k).alias("c")
    )
    # one row per day, stored so that both results read the events once
    sketches = sketches.checkpoint()
    whole = sketches.agg(F.theta_union_agg("v", lg_k).alias("v"), F.theta_union_agg("c", lg_k).alias("c"))
    both = sketches.unionByName(whole.select(F.lit(None).cast("date").alias("event_date"), "v", "c"))
    visitors, customers = (F.coalesce(F.theta_sketch_estimate(n), F.lit(0)).cast("long") for n in ("v", "c"))
    return both.select("event_date", visitors.alias("visitors"), customers.alias("customers"))


def approx_order_value_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of revenue per order, per month and overall.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error 1/``accuracy``) and returns actual values of the group; the
    monthly rows and the overall row come from one grouping-sets pass.
    """
    month = month_start("event_date").alias("month")
    q = F.percentile_approx("revenue_usd", [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.select(month, "revenue_usd")
        .rollup("month")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"), F.grouping("month").alias("_g"))
        .select(
            F.when(F.col("_g") == 0, F.col("month")).alias("month"),
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_pages(staged: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Every page with at least ``min_share`` of its day's views, with its views and rank.

    Views are counted per (day, page) with map-side partial aggregation, so
    a page holding a large share of views is one counter per task, not a hot
    key. Only the pages that pass, at most 1 / ``min_share`` a day, are ranked.
    """
    pv = page_views(staged).withColumn("event_date", parse_date("event_date"))
    counts = pv.groupBy("event_date", "page").agg(F.count(F.lit(1)).alias("views"))
    totals = counts.groupBy("event_date").agg(F.sum("views").alias("total"))
    often = counts.join(totals, "event_date").where(F.col("views") >= F.col("total") * min_share)
    order = Window.partitionBy("event_date").orderBy(F.col("views").desc(), "page")
    return often.select("event_date", "page", "views", F.row_number().over(order).cast("int").alias("rank"))
