"""Runnable jobs: each takes a SparkSession and the folder holding the raw exports.

A job reads the tables it needs with explicit schemas, runs the library's
DataFrame functions and returns the result lazily (build and refresh jobs
write their tables first and return what they stored). Stored tables go to
a fresh folder below the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import secrets
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import config
from clickmart.operators import checked_build, checks, facts, order_lookup, refresh, session_recovery
from clickmart.operators.staging import as_view, stage_events
from clickmart.operators.storage import write_table
from clickmart.plans import (
    approx,
    audits,
    cube,
    customers,
    daily,
    demand,
    journeys,
    models,
    products,
    profiles,
    revenue,
    series,
    sharing,
    traffic,
)
from clickmart.plans import reports
from clickmart.sources.readers import read_table


class Inputs:
    """Lazily built inputs of one data folder; each property is a plan, not data."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = config.prepare(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("web_events")

    @cached_property
    def staged(self) -> DataFrame:
        return stage_events(self.raw)

    @cached_property
    def sessions(self) -> DataFrame:
        return facts.build_sessions(self.staged)

    @cached_property
    def transactions(self) -> DataFrame:
        return facts.build_transactions(self.staged)

    @cached_property
    def items(self) -> DataFrame:
        return facts.build_items(self.staged)

    @cached_property
    def funnel(self) -> DataFrame:
        return facts.build_funnel(self.staged)

    @cached_property
    def daily(self) -> DataFrame:
        return facts.build_daily_metrics(self.sessions, self.transactions)


def _stored(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Write a fact table to a fresh folder and return it as stored."""
    root = config.new_work_dir(spark, "marts")
    write_table(df, refresh.table_location(root, table), facts.CLUSTER_COLUMNS[table])
    return refresh.read_fact(spark, root, table)


# Staging and fact tables ---------------------------------------------------


def stage_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened events, exposed as the ``stg_events`` view; ``items`` is left out of the result."""
    staged = as_view(Inputs(spark, data_dir).staged, "stg_events")
    return staged.drop("items")


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and visitors per date and event name, asked in SQL of the ``stg_events`` view."""
    as_view(Inputs(spark, data_dir).staged, "stg_events")
    return spark.sql(
        "SELECT event_date, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors "
        "FROM stg_events GROUP BY event_date, event_name"
    )


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (date, browser, session id); a midnight-crossing visit gives two; written partitioned by day and read back."""
    return _stored(spark, "fct_sessions", Inputs(spark, data_dir).sessions)


def build_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase event with an order id and revenue; repeats are kept; written partitioned by day and read back."""
    return _stored(spark, "fct_transactions", Inputs(spark, data_dir).transactions)


def build_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product line of each purchase event with an order id; written partitioned by day and read back."""
    return _stored(spark, "fct_items", Inputs(spark, data_dir).items)


def build_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and date, one independent flag per shopping step reached; written partitioned by day and read back."""
    return _stored(spark, "fct_funnel", Inputs(spark, data_dir).funnel)


def build_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics computed from the stored session and transaction tables."""
    inputs = Inputs(spark, data_dir)
    root = config.new_work_dir(spark, "marts")
    refresh.full_refresh(
        spark, inputs.raw, root, tables=("fct_sessions", "fct_transactions", "fct_daily_metrics")
    )
    return refresh.read_fact(spark, root, "fct_daily_metrics")


def lookback_slice(spark: SparkSession, data_dir: str, as_of: str = "2025-01-21", days: int = 3) -> DataFrame:
    """The incremental source: staged events of the as-of day and the days before, as delivered by then."""
    staged = refresh.lookback_slice(Inputs(spark, data_dir).raw, as_of, days, delivered_by=as_of)
    return staged.select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id", "ga_session_id", "transaction_id", "revenue_usd"
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five fact tables and report rows stored per table and day."""
    inputs = Inputs(spark, data_dir)
    root = config.new_work_dir(spark, "marts")
    return refresh.full_refresh(spark, inputs.raw, root)


def recover_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all staged events with lost session ids filled in, and return those that had lost theirs.

    The stored table has the columns of staged events, so sessions, funnel
    and orders can be built from it. Rows stay in the order of the export.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{config.new_work_dir(spark, 'recovered')}/staged_events"
    session_recovery.recover_session_ids(inputs.raw).write.parquet(path)
    return spark.read.parquet(path).where("id_method is not null").select(
        "event_date",
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        F.col("ga_session_id").alias("recovered_session_id"),
        F.col("id_method").alias("method"),
    )


def daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run into a fresh table folder: build, check, then summarise the dashboard."""
    inputs = Inputs(spark, data_dir)
    return daily.daily_run(spark, inputs.raw, config.new_work_dir(spark, "marts"))


# Checks ----------------------------------------------------------------------


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact tables, run every declared check over what is stored, and mark the run passed or failed.

    One row per check: ``(table_name, column_name, check_name, failures, passed)``.
    """
    i = Inputs(spark, data_dir)
    root = config.new_work_dir(spark, "checked")
    refresh.full_refresh(spark, i.raw, root)
    stored = {table: refresh.read_fact(spark, root, table) for table in refresh.FACT_TABLES}
    return checks.mark_run(checks.run_checks({"stg_events": i.staged, **stored}).checkpoint(), root)


def check_while_writing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact tables and report every declared check per day, from counts taken while writing."""
    return checked_build.build_and_check(spark, Inputs(spark, data_dir).raw, config.new_work_dir(spark, "marts"))


def staging_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events breaking the staging not-null checks, with the failed check."""
    return checks.staging_null_rows(Inputs(spark, data_dir).staged)


def items_missing_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased-item rows without a product name: the item-name not-null check's offending rows."""
    return checks.not_null(Inputs(spark, data_dir).items, "item_name")


# Dashboard reports -----------------------------------------------------------


def kpi_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue over all days, rounded to cents (halves away from zero)."""
    return reports.kpi_revenue(Inputs(spark, data_dir).daily)


def kpi_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units purchased over all days."""
    return reports.kpi_items(Inputs(spark, data_dir).daily)


def kpi_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall conversion in percent: a ratio of sums, not a mean of daily rates."""
    return reports.kpi_conversion(Inputs(spark, data_dir).daily)


def kpi_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue over total (per-date distinct) purchases, rounded to cents."""
    return reports.kpi_avg_order_value(Inputs(spark, data_dir).daily)


def kpi_bounced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bounced sessions over all days."""
    return reports.kpi_bounced(Inputs(spark, data_dir).daily)


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` product names with most units, ties broken by name."""
    return reports.top_items(Inputs(spark, data_dir).items)


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard funnel: seven rows in step order; counts need not decrease."""
    return reports.funnel_report(Inputs(spark, data_dir).funnel)


def weekly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per funnel step and week (weeks start on Monday), with the rate from the step before."""
    return reports.weekly_funnel(Inputs(spark, data_dir).funnel)


def revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, distinct purchases and average order value, unrounded."""
    return reports.revenue_by_date(Inputs(spark, data_dir).daily)


def visits_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions (as visits) and bounced sessions."""
    return reports.visits_by_date(Inputs(spark, data_dir).daily)


def conversion_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion rate in percent, two decimals; NULL stays NULL."""
    return reports.conversion_by_date(Inputs(spark, data_dir).daily)


# Audits ----------------------------------------------------------------------


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (date, days between the event date and its delivery)."""
    return audits.late_event_audit(Inputs(spark, data_dir).raw)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose reported revenue or units disagree with the sum over their items."""
    i = Inputs(spark, data_dir)
    return audits.revenue_reconciliation(i.transactions, i.items)


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events per date, split by which purchase definitions count them."""
    return audits.orphan_purchases(Inputs(spark, data_dir).staged)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated events (with copy counts) as a table and report what was dropped per date."""
    i = Inputs(spark, data_dir)
    stored = audits.store_distinct_events(i.raw, config.new_work_dir(spark, "events_distinct"))
    return audits.dedup_counts(stored)


def param_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose bag repeats a key that staging reads, one row per such key."""
    return audits.param_key_conflicts(Inputs(spark, data_dir).raw)


def param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter key: events carrying it, entries, repeats and value slots used."""
    return audits.param_key_profile(Inputs(spark, data_dir).raw)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one transaction row, with the revenue the repeats add."""
    return audits.duplicate_transactions(Inputs(spark, data_dir).transactions)


def merge_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and date, merge keys found on several rows, over all five fact tables."""
    i = Inputs(spark, data_dir)
    return audits.merge_key_collisions(
        {
            "fct_sessions": i.sessions,
            "fct_transactions": i.transactions,
            "fct_items": i.items,
            "fct_funnel": i.funnel,
            "fct_daily_metrics": i.daily,
        }
    )


def sessions_midnight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that the date-keyed session table splits across dates."""
    return audits.sessions_midnight_split(Inputs(spark, data_dir).sessions)


def bot_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler-like browsers: extreme daily volume, or many page views and nothing else."""
    return audits.bot_visitors(Inputs(spark, data_dir).raw)


# Traffic and pages -----------------------------------------------------------


def sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions, bounces and converting sessions per device category."""
    return traffic.sessions_by_device(Inputs(spark, data_dir).sessions)


def traffic_source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounces, orders and revenue per traffic source and medium."""
    i = Inputs(spark, data_dir)
    return traffic.traffic_source_performance(i.sessions, i.transactions)


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and units by country, with each country's revenue share."""
    return traffic.country_revenue(Inputs(spark, data_dir).transactions)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions and conversions of first and returning visits, by session number."""
    return traffic.new_vs_returning(Inputs(spark, data_dir).sessions)


def engagement_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of engaged sessions and mean longest engagement time."""
    return traffic.engagement_by_date(Inputs(spark, data_dir).sessions)


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-step funnel per device category; every category gets all seven steps."""
    i = Inputs(spark, data_dir)
    return traffic.funnel_by_device(i.funnel, i.sessions)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions that added to cart or began checkout without purchasing."""
    return traffic.cart_abandonment(Inputs(spark, data_dir).funnel)


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounces and purchases by the page each session began on."""
    return traffic.landing_pages(Inputs(spark, data_dir).staged)


def page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, visitors, sessions and the usual title per page address."""
    return traffic.page_popularity(Inputs(spark, data_dir).staged)


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, session starts, sessions and visitors per referring host."""
    return traffic.referrer_hosts(Inputs(spark, data_dir).staged)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, session starts, purchases and visitors per hour of the shop's day."""
    return traffic.hourly_traffic(Inputs(spark, data_dir).staged)


def session_duration_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sessions, single-event sessions, and mean and longest session length."""
    return traffic.session_duration_by_date(Inputs(spark, data_dir).staged)


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common opening sequences of event names within sessions."""
    return traffic.top_paths(Inputs(spark, data_dir).staged)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict funnel: a step counts only once every earlier step was reached, by event time."""
    return traffic.ordered_funnel(Inputs(spark, data_dir).staged)


# Products and catalog --------------------------------------------------------


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, orders and distinct products per product category."""
    return products.category_revenue(Inputs(spark, data_dir).items)


def brand_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and revenue per brand and the brand's revenue rank in its month."""
    return products.brand_revenue_by_month(Inputs(spark, data_dir).items)


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products by revenue per id, named from the catalog (a fixed-size table)."""
    i = Inputs(spark, data_dir)
    return products.top_items_by_revenue(i.items, i.table("item_catalog"))


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids sold under several names, and names (trimmed, case-folded) shared by several ids."""
    return products.item_name_variants(Inputs(spark, data_dir).items)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown ids, inactive products still sold, and active products never sold."""
    i = Inputs(spark, data_dir)
    return products.catalog_coverage(i.items, i.table("item_catalog"))


def catalog_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: purchased lines priced away from the catalog list price, and the price ratio range."""
    i = Inputs(spark, data_dir)
    return products.catalog_price_deviation(i.items, i.table("item_catalog"))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events with an order id by number of product lines, with units and revenue."""
    return products.basket_size_distribution(Inputs(spark, data_dir).staged)


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: item views, add-to-cart events, orders bought in, and the view-to-purchase rate."""
    i = Inputs(spark, data_dir)
    return products.product_view_conversion(i.staged, i.items)


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with support, confidence and lift."""
    return products.item_pair_affinity(Inputs(spark, data_dir).items)


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ad spend against revenue of visitors first acquired by each paid campaign."""
    i = Inputs(spark, data_dir)
    return products.campaign_roas(i.staged, i.table("ad_costs"))


# Revenue ---------------------------------------------------------------------


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refunds, the amount refunded, and how long after the purchase they came."""
    i = Inputs(spark, data_dir)
    return revenue.refund_summary(i.raw, i.transactions)


def late_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, purchase revenue delivered inside and outside the incremental refresh window."""
    return revenue.late_revenue(Inputs(spark, data_dir).raw)


def net_revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue counting each order id once per day, refunds, and the net."""
    i = Inputs(spark, data_dir)
    return revenue.net_revenue_by_date(i.raw, i.transactions)


# Time series -----------------------------------------------------------------


def rolling_7day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, purchases, revenue and conversion over the seven calendar days ending on each date."""
    return series.rolling_7day_metrics(Inputs(spark, data_dir).daily)


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's sessions and revenue against the same weekday one week earlier."""
    return series.week_over_week_change(Inputs(spark, data_dir).daily)


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose sessions or revenue lie ``z`` or more sample deviations from the prior ``days`` days."""
    return series.daily_anomalies(Inputs(spark, data_dir).daily)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecasts and prediction intervals of sessions and revenue after ``train_until``."""
    return series.revenue_forecast(Inputs(spark, data_dir).daily)


# Customers -------------------------------------------------------------------


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, 7-day and 28-day active browsers for every date of the period, gaps included."""
    return customers.active_users(Inputs(spark, data_dir).raw)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first session week, and how many return each later week."""
    return customers.retention_cohorts(Inputs(spark, data_dir).staged)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per browser: orders (one per date and order id), revenue, first and last purchase day, average order value."""
    return customers.customer_value(Inputs(spark, data_dir).transactions)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of purchasing browsers."""
    return customers.rfm_segments(Inputs(spark, data_dir).transactions)


def repeat_purchase_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers who buy again, by first-purchase month, and days to the second order."""
    return customers.repeat_purchase_by_cohort(Inputs(spark, data_dir).transactions)


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """From first visit to first purchase, in sessions and days, per buying browser."""
    return customers.time_to_first_purchase(Inputs(spark, data_dir).sessions)


# Profiles and identity -------------------------------------------------------


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written as a table of a new folder, and read back."""
    path = f"{config.new_work_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visits, visitors, orders and revenue for every mix of date, country, device and medium."""
    i = Inputs(spark, data_dir)
    return _written(spark, "dashboard_cube", cube.dashboard_cube(i.sessions, i.transactions))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the periods of every browser's profile, to join events with the profile of their day."""
    return _written(spark, "profile_history", profiles.profile_history(Inputs(spark, data_dir).table("user_snapshots")))


def shareable_events(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Store a copy of the events for people outside the shop; without a ``secret`` a new one is made and forgotten."""
    return _written(spark, "shareable_events", sharing.shareable_events(Inputs(spark, data_dir).raw, secret or secrets.token_hex(32)))


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order table for finance, with refunds set against purchases."""
    return _written(spark, "order_ledger", revenue.order_ledger(Inputs(spark, data_dir).raw))


def find_order(spark: SparkSession, data_dir: str, transaction_id: str | None = None) -> DataFrame:
    """Store orders and items, and look up one order there; by default the one with the greatest id."""
    raw = Inputs(spark, data_dir).raw
    if transaction_id is None:
        named = (F.col("event_name") == "purchase") & (F.col("ecommerce.transaction_id") != revenue.PLACEHOLDER_ID)
        transaction_id = raw.where(named).agg(F.max("ecommerce.transaction_id")).first()[0]
    root = config.new_work_dir(spark, "marts")
    refresh.full_refresh(spark, raw, root, tables=("fct_transactions", "fct_items"))
    return order_lookup.find_order(spark, root, transaction_id)


def cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in carts, at today's list price."""
    inputs = Inputs(spark, data_dir)
    return products.cart_reminders(inputs.raw, inputs.table("item_catalog"))


def current_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into a stored profile table, one month of updates after the other, and return it."""
    snapshots = Inputs(spark, data_dir).table("user_snapshots")
    month = F.left("last_updated_date", F.lit(6))
    folder = config.new_work_dir(spark, "profiles")
    profile = None
    for (delivered,) in snapshots.select(month).distinct().sort(month).collect():
        profile = profiles.merge_profiles(spark, folder, snapshots.where(month.eqNullSafe(F.lit(delivered))))
    return profile if profile is not None else profiles.merge_profiles(spark, folder, snapshots)


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily members of each audience: browsers whose membership runs at that day's 12:00 UTC."""
    return profiles.audience_sizes(Inputs(spark, data_dir).table("user_snapshots"))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link browsers of one signed-in customer, transitively, under one person id."""
    i = Inputs(spark, data_dir)
    return profiles.identity_stitching(i.raw, i.table("user_snapshots"))


# Approximate summaries -------------------------------------------------------


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct browsers and customers per day and for the whole period."""
    return approx.approx_daily_visitors(Inputs(spark, data_dir).raw)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of revenue per order, per month and overall."""
    return approx.approx_order_value_quantiles(Inputs(spark, data_dir).transactions)


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed pages per day, with their view counts."""
    return approx.approx_top_pages(Inputs(spark, data_dir).staged)


# Journeys --------------------------------------------------------------------


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each order's revenue to channels by first touch, last touch and linear rules."""
    i = Inputs(spark, data_dir)
    return journeys.channel_attribution(i.raw, i.sessions, i.transactions)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit conversions and revenue to channels by their removal effect in a first-order Markov model."""
    i = Inputs(spark, data_dir)
    return journeys.markov_channel_attribution(i.raw, i.sessions, i.transactions)


def page_rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages in the navigation graph, with their distinct predecessors."""
    return journeys.page_rank_pages(Inputs(spark, data_dir).staged)


# Models ----------------------------------------------------------------------


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions from the split day on by their chance of purchasing; train on earlier ones."""
    i = Inputs(spark, data_dir)
    return models.purchase_propensity(i.staged, i.sessions)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalog products per browser: implicit-feedback ALS blended with product popularity."""
    i = Inputs(spark, data_dir)
    return models.item_recommendations(i.staged, i.items, i.table("item_catalog"))


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each catalog product expected in the next fourteen days, for reordering stock."""
    i = Inputs(spark, data_dir)
    return demand.item_demand_forecast(i.items, i.table("item_catalog"))


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of sessions by k-means over standardised activity measures."""
    i = Inputs(spark, data_dir)
    return models.session_clusters(i.staged, i.sessions)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a recent buyer does not come back within 30 days of the last purchase."""
    i = Inputs(spark, data_dir)
    return models.churn_risk(i.raw, i.transactions, i.table("user_snapshots"))
