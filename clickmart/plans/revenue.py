"""Refund and net-revenue reports; refunds arrive days later and outside sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.dates import parse_date
from clickmart.operators.facts import build_transactions
from clickmart.operators.staging import stage_events

PLACEHOLDER_ID = "(not set)"


def _refunds(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("event_name") == "refund")


def refund_summary(raw: DataFrame, transactions: DataFrame) -> DataFrame:
    """Daily refunds, the amount refunded, and how long after the purchase they came."""
    refunds = _refunds(raw).where(F.col("ecommerce.transaction_id").isNotNull()).select(
        parse_date("event_date").alias("event_date"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.refund_value_in_usd").alias("refund_usd"),
    )
    first_purchase = transactions.groupBy("transaction_id").agg(F.min("event_date").alias("_bought"))
    joined = refunds.join(first_purchase, "transaction_id", "left")
    return joined.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.coalesce(F.sum("refund_usd"), F.lit(0.0)).alias("refunded_usd"),
        F.count_if(F.col("_bought").isNotNull()).alias("matched"),
        F.avg(F.datediff("event_date", "_bought")).alias("mean_days_after_purchase"),
    )


def net_revenue_by_date(raw: DataFrame, transactions: DataFrame) -> DataFrame:
    """Gross revenue counting each order id once per day, refunds, and the net."""
    gross = (
        transactions.where(F.col("transaction_id") != PLACEHOLDER_ID)
        .groupBy("event_date", "transaction_id")
        .agg(F.max("revenue_usd").alias("revenue_usd"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue_usd").alias("gross_revenue_usd"))
    )
    refunds = (
        _refunds(raw)
        .dropDuplicates()
        .groupBy(parse_date("event_date").alias("event_date"))
        .agg(F.coalesce(F.sum("ecommerce.refund_value_in_usd"), F.lit(0.0)).alias("refunds_usd"))
    )
    both = gross.join(refunds, "event_date", "full_outer")
    g = F.coalesce(F.col("gross_revenue_usd"), F.lit(0.0))
    r = F.coalesce(F.col("refunds_usd"), F.lit(0.0))
    return both.select(
        "event_date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        g.alias("gross_revenue_usd"),
        r.alias("refunds_usd"),
        (g - r).alias("net_revenue_usd"),
    )


def late_revenue(raw: DataFrame, window_days: int = 3) -> DataFrame:
    """Per day, purchase revenue delivered inside and outside the incremental refresh window.

    A purchase row delivered more than ``window_days`` after its event date
    is not rebuilt by the daily incremental refresh; its revenue reaches the
    fact tables only with a full rebuild. Rows are the transaction rows
    (purchase, order id and revenue present), repeats included.
    """
    delay = F.datediff(parse_date("export_date"), parse_date("event_date"))
    late = delay > window_days
    rev = F.col("ecommerce.purchase_revenue_in_usd")
    rows = raw.where(
        (F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull() & rev.isNotNull()
    )
    return rows.groupBy(parse_date("event_date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.sum(rev).alias("revenue_usd"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, rev)), F.lit(0.0)).alias("late_revenue_usd"),
        F.try_divide(F.coalesce(F.sum(F.when(late, rev)), F.lit(0.0)), F.nullif(F.sum(rev), F.lit(0.0))).alias(
            "late_share"
        ),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def order_ledger(raw: DataFrame) -> DataFrame:
    """One row per order id: what was paid, what was refunded since, and where that leaves the order.

    A purchase sent again counts once, by its largest revenue, and a refund
    delivered again is left out whatever its delivery day. Purchases and
    refunds meet in one aggregate, which folds repeats inside each task.
    """
    named = F.col("transaction_id") != PLACEHOLDER_ID
    none = lambda kind: F.lit(None).cast(kind)
    purchases = build_transactions(stage_events(raw)).where(named).select(
        "transaction_id", F.col("event_date").alias("bought"), "revenue_usd", none("date").alias("returned"), none("double").alias("refund_usd")
    )
    refunds = (
        _refunds(raw).where(F.col("ecommerce.transaction_id").isNotNull())
        .drop("export_date")
        .distinct()
        .select(
            F.col("ecommerce.transaction_id").alias("transaction_id"),
            none("date").alias("bought"),
            none("double").alias("revenue_usd"),
            parse_date("event_date").alias("returned"),
            F.col("ecommerce.refund_value_in_usd").alias("refund_usd"),
        )
        .where(named)
    )
    orders = purchases.unionByName(refunds).groupBy("transaction_id").agg(
        F.count("bought").alias("purchase_rows"),
        F.min("bought").alias("purchase_date"),
        F.coalesce(F.max("revenue_usd"), F.lit(0.0)).alias("gross_usd"),
        F.coalesce(F.sum("refund_usd"), F.lit(0.0)).alias("refunded_usd"),
        F.max("returned").alias("last_refund_date"),
    )
    status = (
        F.when(F.col("purchase_rows") == 0, "no_purchase")
        .when(F.col("last_refund_date").isNull(), "paid")
        .when(F.col("net_usd") < 0.005, "refunded")
        .otherwise("part_refunded")
    )
    return orders.withColumn("net_usd", F.col("gross_usd") - F.col("refunded_usd")).withColumn("status", status)
