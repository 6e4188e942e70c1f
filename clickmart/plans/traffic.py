"""Traffic, engagement, page and path reports over sessions and staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.dates import parse_date, shop_hour
from clickmart.functions.urls import page_path, url_host
from clickmart.operators.facts import FUNNEL_STEPS, SESSION_KEYS


def _session_events(staged: DataFrame) -> DataFrame:
    """Staged events that belong to a session, keyed like the session table."""
    return staged.where(F.col("ga_session_id").isNotNull()).withColumn("event_date", parse_date("event_date"))


def _session_key_complete() -> F.Column:
    return F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()


def sessions_by_device(sessions: DataFrame) -> DataFrame:
    """Daily sessions, bounces and converting sessions per device category."""
    return sessions.groupBy("event_date", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("is_bounced").alias("bounced"),
        F.count_if("has_purchase").alias("converting"),
        (F.count_if("is_bounced") / F.count(F.lit(1))).alias("bounce_rate"),
    )


def traffic_source_performance(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessions, bounces, orders and revenue per traffic source and medium."""
    keys = ["traffic_source", "traffic_medium"]
    s = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("is_bounced").alias("bounced_sessions"),
        F.count_if("has_purchase").alias("converting_sessions"),
    )
    t = transactions.groupBy(*keys).agg(
        F.count_distinct("event_date", "transaction_id").alias("purchases"),
        F.sum("revenue_usd").alias("revenue_usd"),
    ).select(F.col("traffic_source").alias("_ts"), F.col("traffic_medium").alias("_tm"), "purchases", "revenue_usd")
    cond = F.col("traffic_source").eqNullSafe(F.col("_ts")) & F.col("traffic_medium").eqNullSafe(F.col("_tm"))
    j = s.join(t, cond, "full_outer")
    sessions_n = F.coalesce(F.col("sessions"), F.lit(0))
    purchases = F.coalesce(F.col("purchases"), F.lit(0))
    on_sessions = F.col("sessions").isNotNull()
    return j.select(
        F.when(on_sessions, F.col("traffic_source")).otherwise(F.col("_ts")).alias("traffic_source"),
        F.when(on_sessions, F.col("traffic_medium")).otherwise(F.col("_tm")).alias("traffic_medium"),
        sessions_n.alias("sessions"),
        F.coalesce(F.col("bounced_sessions"), F.lit(0)).alias("bounced_sessions"),
        F.coalesce(F.col("converting_sessions"), F.lit(0)).alias("converting_sessions"),
        purchases.alias("purchases"),
        F.coalesce(F.col("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.try_divide(purchases, F.nullif(sessions_n, F.lit(0))).alias("conversion_rate"),
    )


def country_revenue(transactions: DataFrame) -> DataFrame:
    """Orders, revenue and units by country, with each country's revenue share.

    There is one row per country (a few hundred at most), so the grand
    total is a window over that small aggregate rather than a join.
    """
    per_country = transactions.groupBy("country").agg(
        F.count_distinct("event_date", "transaction_id").alias("orders"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.coalesce(F.sum("total_item_quantity"), F.lit(0)).cast("long").alias("units"),
    )
    total = F.sum("revenue_usd").over(Window.partitionBy())
    return per_country.select(
        "country",
        "orders",
        "revenue_usd",
        "units",
        F.try_divide(F.col("revenue_usd"), F.nullif(total, F.lit(0.0))).alias("revenue_share"),
    )


def new_vs_returning(sessions: DataFrame) -> DataFrame:
    """Daily sessions and conversions of first and returning visits, by session number."""
    n = F.col("ga_session_number")
    visitor_type = F.when(n == 1, "new").when(n > 1, "returning").otherwise("unknown")
    return sessions.groupBy("event_date", visitor_type.alias("visitor_type")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("is_bounced").alias("bounced"),
        F.count_if("has_purchase").alias("converting"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
    )


def engagement_by_date(sessions: DataFrame) -> DataFrame:
    """Daily share of engaged sessions and mean longest engagement time."""
    return sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_engaged") == 1).alias("engaged_sessions"),
        (F.count_if(F.col("is_engaged") == 1) / F.count(F.lit(1))).alias("engaged_rate"),
        F.avg("max_engagement_time_msec").alias("avg_max_engagement_msec"),
        F.count_if(F.col("max_engagement_time_msec").isNull()).alias("sessions_without_engagement"),
    )


def funnel_by_device(funnel: DataFrame, sessions: DataFrame) -> DataFrame:
    """Seven-step funnel per device category; every category gets all seven steps."""
    device = sessions.select(*SESSION_KEYS, "device_category")
    cond = None
    for k in SESSION_KEYS:
        c = funnel[k].eqNullSafe(device[k])
        cond = c if cond is None else cond & c
    joined = funnel.join(device, cond, "left").select(
        device["device_category"], *[funnel[f"step_{s}"] for s in FUNNEL_STEPS]
    )
    per_device = joined.groupBy("device_category").agg(
        *[F.count_if(F.col(f"step_{s}")).alias(s) for s in FUNNEL_STEPS]
    )
    steps = F.array(
        *[
            F.struct(F.lit(s).alias("funnel_step"), F.lit(i).alias("step_order"), F.col(s).alias("sessions"))
            for i, s in enumerate(FUNNEL_STEPS, start=1)
        ]
    )
    return per_device.select("device_category", F.explode(steps).alias("r")).select(
        "device_category", "r.funnel_step", "r.step_order", F.col("r.sessions").cast("long").alias("sessions")
    )


def cart_abandonment(funnel: DataFrame) -> DataFrame:
    """Daily sessions that added to cart or began checkout without purchasing."""
    cart, checkout, bought = F.col("step_add_to_cart"), F.col("step_begin_checkout"), F.col("step_purchase")
    return funnel.groupBy("event_date").agg(
        F.count_if(cart).alias("carts"),
        F.count_if(checkout).alias("checkouts"),
        F.count_if(cart & ~bought).alias("abandoned_carts"),
        F.count_if(checkout & ~bought).alias("abandoned_checkouts"),
        F.try_divide(F.count_if(cart & ~bought), F.nullif(F.count_if(cart), F.lit(0))).alias("abandonment_rate"),
    )


def landing_pages(staged: DataFrame) -> DataFrame:
    """Sessions, bounces and purchases by the page each session began on."""
    ev = _session_events(staged)
    first_page = F.min_by(
        F.col("page_location"),
        F.when(F.col("page_location").isNotNull(), F.struct("event_timestamp", "page_location")),
    )
    per_session = ev.groupBy(*SESSION_KEYS).agg(
        first_page.alias("landing_url"),
        (F.max(F.when(F.col("event_name") != "session_start", 1).otherwise(0)) == 0).alias("is_bounced"),
        (F.max(F.when(F.col("event_name") == "purchase", 1).otherwise(0)) == 1).alias("has_purchase"),
    )
    return per_session.groupBy(page_path("landing_url").alias("landing_path")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("is_bounced").alias("bounced"),
        F.count_if("has_purchase").alias("converting"),
    )


def page_views(staged: DataFrame) -> DataFrame:
    """Page-view events with the normalised page address."""
    return staged.where((F.col("event_name") == "page_view") & F.col("page_location").isNotNull()).withColumn(
        "page", page_path("page_location")
    )


def page_popularity(staged: DataFrame) -> DataFrame:
    """Views, visitors, sessions and the usual title per page address."""
    pv = page_views(staged)
    session_key = F.when(_session_key_complete(), F.struct(*SESSION_KEYS))
    per_page = pv.groupBy("page").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count_distinct(session_key).alias("sessions"),
    )
    titles = (
        pv.where(F.col("page_title").isNotNull())
        .groupBy("page", "page_title")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("page")
        .agg(F.min_by("page_title", F.struct((-F.col("n")).alias("neg"), F.col("page_title"))).alias("title"))
    )
    return per_page.join(titles, "page", "left").select("page", "views", "visitors", "sessions", "title")


def referrer_hosts(staged: DataFrame) -> DataFrame:
    """Events, session starts, sessions and visitors per referring host."""
    session_key = F.when(_session_key_complete(), F.struct(*SESSION_KEYS))
    return (
        staged.where(F.col("page_referrer").isNotNull())
        .groupBy(url_host("page_referrer").alias("referrer_host"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_name") == "session_start").alias("session_starts"),
            F.count_distinct(session_key).alias("sessions"),
            F.count_distinct("user_pseudo_id").alias("visitors"),
        )
    )


def hourly_traffic(staged: DataFrame) -> DataFrame:
    """Events, session starts, purchases and visitors per hour of the shop's day."""
    return staged.groupBy(shop_hour("event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "session_start").alias("session_starts"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
    )


def session_duration_by_date(staged: DataFrame) -> DataFrame:
    """Per day: sessions, single-event sessions, and mean and longest session length."""
    ev = _session_events(staged)
    per_session = ev.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        (
            (F.unix_micros(F.max("event_timestamp")) - F.unix_micros(F.min("event_timestamp"))) / F.lit(1e6)
        ).alias("duration_s"),
    )
    return per_session.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("n") == 1).alias("single_event_sessions"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def top_paths(staged: DataFrame, depth: int = 3, n: int = 20) -> DataFrame:
    """Most common opening sequences of event names within sessions.

    A ``row_number() <= depth`` filter lets Spark keep only the first few
    events of each session before the shuffle (a per-group limit), so a
    session with millions of events ships just ``depth`` rows.
    """
    ev = _session_events(staged).where(F.col("event_name").isNotNull())
    w = Window.partitionBy(*SESSION_KEYS).orderBy("event_timestamp", "event_name")
    ranked = ev.select(*SESSION_KEYS, "event_name", F.row_number().over(w).alias("rn"))
    heads = (
        ranked.where(F.col("rn") <= depth)
        .groupBy(*SESSION_KEYS)
        .agg(F.array_sort(F.collect_list(F.struct("rn", "event_name"))).alias("head"))
        .select(*SESSION_KEYS, F.array_join(F.transform("head", lambda x: x["event_name"]), " > ").alias("path"))
    )
    buys = ev.groupBy(*SESSION_KEYS).agg(F.max((F.col("event_name") == "purchase").cast("int")).alias("_buy"))
    return (
        heads.join(buys, _null_safe_on(heads, buys, SESSION_KEYS), "inner")
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_buy") == 1).alias("purchase_sessions"))
        .orderBy(F.col("sessions").desc(), "path")
        .limit(n)
    )


def ordered_funnel(staged: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Strict funnel: a step counts only once every earlier step was reached, by event time.

    Step k is reached at the earliest step-k event at or after the time step
    k-1 was reached. All steps share one shuffle of the step events by
    session; each adds a column with the time it was reached, and the columns
    are counted once at the end.
    """
    reached = _session_events(staged).where(F.col("event_name").isin(*steps)).select(
        *SESSION_KEYS, "event_name", "event_timestamp"
    )
    session = Window.partitionBy(*SESSION_KEYS)
    for order, step in enumerate(steps, start=1):
        is_next = F.col("event_name") == step
        if order > 1:
            is_next = is_next & (F.col("event_timestamp") >= F.col(f"_reached_{order - 1}"))
        reached = reached.withColumn(f"_reached_{order}", F.min(F.when(is_next, F.col("event_timestamp"))).over(session))
    times = [f"_reached_{order}" for order in range(1, len(steps) + 1)]
    counts = (
        reached.groupBy(*SESSION_KEYS)
        .agg(*(F.max(t).alias(t) for t in times))
        .agg(*(F.count(t).alias(t) for t in times))
    )
    rows = [
        F.struct(
            F.lit(step).alias("funnel_step"),
            F.lit(order).alias("step_order"),
            F.col(t).alias("sessions"),
            F.try_divide(F.col(t), F.nullif(F.col(times[0]), F.lit(0))).alias("step_rate"),
        )
        for order, (step, t) in enumerate(zip(steps, times, strict=True), start=1)
    ]
    return counts.select(F.inline(F.array(*rows))).orderBy("step_order")
