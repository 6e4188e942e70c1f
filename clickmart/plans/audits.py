"""Audits of the raw export and of the fact tables.

They expose the data problems that the fact tables deliberately keep:
late deliveries, repeated rows and orders, inconsistent order totals,
purchase events that the three purchase definitions treat differently,
parameter bags that would break staging, and crawler traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.dates import parse_date
from clickmart.functions.params import LOOKED_UP_KEYS
from clickmart.operators.facts import FACT_INPUTS, MERGE_KEYS
from clickmart.operators.staging import staged_columns
from clickmart.operators.storage import overwrite_days


def late_event_audit(raw: DataFrame, window_days: int = 3) -> DataFrame:
    """Events per (date, days between the event date and its delivery)."""
    delay = F.datediff(parse_date("export_date"), parse_date("event_date"))
    return (
        raw.groupBy(parse_date("event_date").alias("event_date"), delay.alias("delay_days"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_name") == "purchase").alias("purchase_events"),
        )
        .withColumn("outside_window", F.col("delay_days") > window_days)
    )


def revenue_reconciliation(transactions: DataFrame, items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders whose reported revenue or units disagree with the sum over their items."""
    keys = ["event_date", "transaction_id"]
    orders = transactions.groupBy(*keys).agg(
        F.sum("revenue_usd").alias("order_revenue_usd"),
        F.sum("total_item_quantity").alias("order_units"),
        F.lit(True).alias("_has_order"),
    )
    lines = items.groupBy(*keys).agg(
        F.sum("item_revenue_in_usd").alias("item_revenue_usd"),
        F.sum("quantity").alias("item_units"),
        F.lit(True).alias("_has_items"),
    )
    both = orders.join(lines, keys, "full_outer")
    revenue_off = F.coalesce(
        F.abs(F.col("order_revenue_usd") - F.col("item_revenue_usd")) > tolerance, F.lit(False)
    ) | (F.col("order_revenue_usd").isNull() != F.col("item_revenue_usd").isNull())
    units_off = ~F.col("order_units").eqNullSafe(F.col("item_units"))
    status = (
        F.when(F.col("_has_items").isNull(), "no_items")
        .when(F.col("_has_order").isNull(), "no_revenue_row")
        .when(revenue_off | units_off, "mismatch")
    )
    return both.select(
        *keys, "order_revenue_usd", "item_revenue_usd", "order_units", "item_units", status.alias("status")
    ).where(F.col("status").isNotNull())


def orphan_purchases(staged: DataFrame) -> DataFrame:
    """Purchase events per date, split by which purchase definitions count them."""
    tid = F.col("transaction_id")
    has_items = F.coalesce(F.array_size("items"), F.lit(0)) > 0
    return (
        staged.where(F.col("event_name") == "purchase")
        .groupBy(parse_date("event_date").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("purchase_events"),
            F.count_if(F.col("ga_session_id").isNull()).alias("no_session"),
            F.count_if(tid.isNull()).alias("no_transaction_id"),
            F.count_if(tid == "(not set)").alias("placeholder_id"),
            F.count_if(F.col("revenue_usd").isNull()).alias("no_revenue"),
            F.count_if(~has_items).alias("no_items"),
            F.count_if(F.col("ga_session_id").isNotNull()).alias("in_sessions"),
            F.count_if(tid.isNotNull() & F.col("revenue_usd").isNotNull()).alias("in_transactions"),
            F.count_if(tid.isNotNull() & has_items).alias("in_items"),
        )
    )


def distinct_events(raw: DataFrame) -> DataFrame:
    """One copy of each identical row (all columns, nested values included) and its copy count.

    Rows are spread by their time, which copies share, so they meet and are
    already together by day for ``store_distinct_events``: whole rows are
    shuffled once.
    """
    spread = raw.repartitionByRange("event_date", "event_timestamp")
    return spread.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def store_distinct_events(raw: DataFrame, path: str) -> DataFrame:
    """Write ``distinct_events`` by day into the new folder ``path`` and return them as stored."""
    distinct = distinct_events(raw)
    overwrite_days(distinct, path, laid_out=True)
    return raw.sparkSession.read.schema(distinct.schema).parquet(path)


def store_distinct_staged(raw: DataFrame, crawlers: DataFrame, path: str) -> DataFrame:
    """Stage one copy of each identical row, without the browsers of ``crawlers``, and store what the fact tables read.

    Rows are known by a SHA-256 fingerprint of all their columns, nested
    values included, so whole events need not be shuffled to find their copies.
    """
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns)), 256)).alias("fingerprint")
    rows = raw.select(*staged_columns(), fingerprint).select(*FACT_INPUTS, "fingerprint")
    # Spread first: rows that differ would only fill the memory of an aggregate before the shuffle.
    # A browser's day stays together, so that its sessions are short work later.
    distinct = rows.repartition("event_date", "user_pseudo_id").distinct().drop("fingerprint")
    kept = distinct.join(crawlers.select("user_pseudo_id"), "user_pseudo_id", "left_anti").select(*FACT_INPUTS)
    kept.write.parquet(path)
    return raw.sparkSession.read.schema(kept.schema).parquet(path)


def dedup_counts(distinct: DataFrame) -> DataFrame:
    """Per event date: rows in, distinct rows, duplicates and purchases among them.

    Reads the output of ``distinct_events`` (one row per distinct row with
    its copy count), which is far smaller than the raw events.
    """
    return distinct.groupBy("event_date").agg(
        F.sum("copies").cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.sum(F.col("copies") - 1).cast("long").alias("duplicates"),
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase", F.col("copies") - 1)), F.lit(0))
        .cast("long")
        .alias("purchases_dropped"),
    )


def param_key_conflicts(raw: DataFrame, keys=LOOKED_UP_KEYS) -> DataFrame:
    """Events whose bag repeats a key that staging reads, one row per such key."""
    bag_keys = F.col("event_params.key")
    counts = F.array(
        *[
            F.struct(
                F.lit(k).alias("param_key"),
                (F.size(bag_keys) - F.size(F.array_remove(bag_keys, F.lit(k)))).alias("occurrences"),
            )
            for k in keys
        ]
    )
    return (
        raw.where(F.size(bag_keys) > F.size(F.array_distinct(bag_keys)))
        .select("event_date", "event_timestamp", "user_pseudo_id", "event_name", F.explode(counts).alias("c"))
        .where(F.col("c.occurrences") > 1)
        .select(
            "event_date",
            "event_timestamp",
            "user_pseudo_id",
            "event_name",
            "c.param_key",
            F.col("c.occurrences").cast("long").alias("occurrences"),
        )
    )


def param_key_profile(raw: DataFrame) -> DataFrame:
    """Per parameter key: events carrying it, entries, repeats and value slots used.

    Per-event counts are computed inside each row with array functions, so
    only one small row per (event, key) reaches the final aggregate.
    """
    bag = F.col("event_params")

    def per_key(key):
        mine = F.filter(bag, lambda p: p["key"].eqNullSafe(key))
        slots = ("string_value", "int_value", "float_value", "double_value")

        def filled(slot):
            return F.size(F.filter(mine, lambda p: p["value"][slot].isNotNull()))

        def all_null(p):
            cond = F.lit(True)
            for s in slots:
                cond = cond & p["value"][s].isNull()
            return cond

        empty = F.size(F.filter(mine, all_null))
        return F.struct(
            key.alias("param_key"),
            F.size(mine).alias("n"),
            *[filled(s).alias(s) for s in slots],
            empty.alias("e"),
        )

    rows = raw.select(
        F.explode(F.transform(F.array_distinct(bag.getField("key")), per_key)).alias("c")
    ).select("c.*")
    totals = rows.groupBy("param_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("n").cast("long").alias("entries"),
        F.count_if(F.col("n") >= 2).alias("repeated_in_event"),
        F.sum("string_value").cast("long").alias("string_values"),
        F.sum("int_value").cast("long").alias("int_values"),
        F.sum("float_value").cast("long").alias("float_values"),
        F.sum("double_value").cast("long").alias("double_values"),
        F.sum("e").cast("long").alias("empty_values"),
    )
    distinct_strings = (
        raw.select(F.explode("event_params").alias("p"))
        .where(F.col("p.value.string_value").isNotNull())
        .groupBy(F.col("p.key").alias("param_key"))
        .agg(F.count_distinct("p.value.string_value").alias("distinct_string_values"))
    )
    joined = totals.join(
        distinct_strings, totals["param_key"].eqNullSafe(distinct_strings["param_key"]), "left"
    )
    return joined.select(
        totals["param_key"],
        "events",
        "entries",
        "repeated_in_event",
        "string_values",
        "int_values",
        "float_values",
        "double_values",
        "empty_values",
        F.coalesce(F.col("distinct_string_values"), F.lit(0)).cast("long").alias("distinct_string_values"),
    )


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Order ids on more than one transaction row, with the revenue the repeats add."""
    return (
        transactions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("event_date").alias("dates"),
            F.count_distinct("user_pseudo_id").alias("users"),
            F.sum("revenue_usd").alias("total_revenue_usd"),
            F.max("revenue_usd").alias("_max"),
        )
        .where(F.col("rows") > 1)
        .select(
            "transaction_id",
            "rows",
            "dates",
            "users",
            "total_revenue_usd",
            (F.col("total_revenue_usd") - F.col("_max")).alias("excess_revenue_usd"),
        )
    )


def key_collisions(table_name: str, df: DataFrame, keys) -> DataFrame:
    """Per date: merge-key values on two or more rows (NULL equal to NULL) and NULL-key rows."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null")
    )
    return (
        per_key.groupBy("event_date")
        .agg(
            F.count_if(F.col("n") > 1).alias("colliding_keys"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long").alias("extra_rows"),
            F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).cast("long").alias(
                "null_key_rows"
            ),
        )
        .where(F.col("colliding_keys") > 0)
        .select(F.lit(table_name).alias("table_name"), "event_date", "colliding_keys", "extra_rows", "null_key_rows")
    )


def merge_key_collisions(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and date, merge keys found on several rows, over all five fact tables."""
    out = None
    for name, df in tables.items():
        part = key_collisions(name, df, MERGE_KEYS[name])
        out = part if out is None else out.unionByName(part)
    return out


def sessions_midnight_split(sessions: DataFrame) -> DataFrame:
    """Visits that the date-keyed session table splits across dates."""
    first = F.min_by(F.struct("event_date", "is_bounced"), "event_date")
    per_visit = sessions.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
        F.sum("total_events").cast("long").alias("total_events"),
        first.getField("is_bounced").alias("first_part_bounced"),
        F.collect_list(F.struct("event_date", "has_purchase")).alias("_parts"),
    )
    later_purchase = F.exists(
        "_parts", lambda p: (p["event_date"] != F.col("first_date")) & p["has_purchase"]
    )
    return per_visit.where(F.col("dates") >= 2).select(
        "user_pseudo_id",
        "ga_session_id",
        "first_date",
        "last_date",
        "dates",
        "total_events",
        "first_part_bounced",
        F.coalesce(later_purchase, F.lit(False)).alias("purchase_after_midnight"),
    )


def bot_visitors(raw: DataFrame, day_threshold: int = 200, volume: int = 500, share: float = 0.95) -> DataFrame:
    """Crawler-like browsers: extreme daily volume, or many page views and nothing else."""
    per_day = (
        raw.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("event_name") == "page_view").alias("pv"),
            F.count_if(F.col("event_name") == "purchase").alias("buys"),
        )
    )
    per_browser = per_day.groupBy("user_pseudo_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("n").alias("max_events_per_day"),
        (F.sum("pv") / F.sum("n")).alias("page_view_share"),
        F.sum("buys").cast("long").alias("purchases"),
    )
    return per_browser.where(
        (F.col("max_events_per_day") >= day_threshold)
        | ((F.col("events") >= volume) & (F.col("page_view_share") >= share) & (F.col("purchases") == 0))
    )
