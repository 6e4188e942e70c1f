"""Journey reports: channel attribution and page importance in the navigation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.config import shared_root
from clickmart.functions.dates import parse_date
from clickmart.functions.params import param_int, param_string
from clickmart.operators.facts import SESSION_KEYS
from clickmart.operators.graph import page_rank
from clickmart.operators.ranking import global_row_number
from clickmart.plans.traffic import page_views

PLACEHOLDER_ID = "(not set)"
NO_CHANNEL = "(none)"


def _on(left: DataFrame, right: DataFrame, keys) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def session_channels(raw: DataFrame) -> DataFrame:
    """(source, medium) of each session from its session_start parameters; the largest pair wins."""
    starts = raw.where(F.col("event_name") == "session_start").select(
        parse_date("event_date").alias("event_date"),
        "user_pseudo_id",
        param_int("ga_session_id", guard=False).alias("ga_session_id"),
        F.struct(
            param_string("source", guard=False).alias("source"), param_string("medium", guard=False).alias("medium")
        ).alias("pair"),
    ).where(F.col("ga_session_id").isNotNull() & (F.col("pair.source").isNotNull() | F.col("pair.medium").isNotNull()))
    return starts.groupBy(*SESSION_KEYS).agg(F.max("pair").alias("pair")).select(
        *SESSION_KEYS,
        F.coalesce(F.col("pair.source"), F.lit(NO_CHANNEL)).alias("source"),
        F.coalesce(F.col("pair.medium"), F.lit(NO_CHANNEL)).alias("medium"),
    )


def channel_attribution(raw: DataFrame, sessions: DataFrame, transactions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Credit each order's revenue to channels by first touch, last touch and linear rules.

    An order's path is its buyer's sessions that started at or before the
    order's session, within ``lookback_days``. Time is cut into periods of
    that length, so an order meets only its buyer's sessions of two periods,
    however long the history; the three rules are read off the same path rows.
    """
    channels = session_channels(raw)
    visits = sessions.join(channels, _on(sessions, channels, SESSION_KEYS), "left").select(
        sessions["user_pseudo_id"],
        F.struct(sessions["session_start_ts"], sessions["event_date"], sessions["ga_session_id"]).alias("visit"),
        F.coalesce(channels["source"], F.lit(NO_CHANNEL)).alias("source"),
        F.coalesce(channels["medium"], F.lit(NO_CHANNEL)).alias("medium"),
    )
    orders = (
        transactions.where(
            F.col("user_pseudo_id").isNotNull()
            & F.col("ga_session_id").isNotNull()
            & (F.col("transaction_id") != PLACEHOLDER_ID)
        )
        .groupBy("event_date", "transaction_id")
        .agg(F.max_by(F.struct("user_pseudo_id", "ga_session_id", "revenue_usd"), "revenue_usd").alias("o"))
        .select("event_date", "transaction_id", "o.user_pseudo_id", "o.ga_session_id", "o.revenue_usd")
    )
    started = F.col("visit.session_start_ts")
    period = F.floor(F.unix_seconds(started) / (lookback_days * 86_400))
    buying = visits.select("user_pseudo_id", "visit.event_date", "visit.ga_session_id", started.alias("_order_start"), period.alias("_last_period"))
    placed = orders.join(buying, SESSION_KEYS).withColumn("_period", F.explode(F.array(F.col("_last_period") - 1, F.col("_last_period"))))
    order = Window.partitionBy("user_pseudo_id", "event_date", "transaction_id")
    path = (
        placed.join(visits.withColumn("_period", period), ["user_pseudo_id", "_period"])
        .where(started.between(F.col("_order_start") - F.make_dt_interval(F.lit(lookback_days)), F.col("_order_start")))
        .withColumns({"_n": F.count(F.lit(1)).over(order), "_first": F.min("visit").over(order), "_last": F.max("visit").over(order)})
    )

    def credited(share: F.Column) -> F.Column:
        return F.coalesce(F.sum(share), F.lit(0.0))

    revenue = F.col("revenue_usd")
    return path.groupBy("source", "medium").agg(
        credited(F.when(F.col("visit") == F.col("_first"), revenue)).alias("first_touch_usd"),
        credited(F.when(F.col("visit") == F.col("_last"), revenue)).alias("last_touch_usd"),
        credited(revenue / F.col("_n")).alias("linear_usd"),
    )


def navigation_edges(staged: DataFrame) -> DataFrame:
    """Weighted page-to-next-page edges from consecutive page views within sessions.

    Page views are numbered in one global order (session, time, page) by a
    distributed rank, so the next view of a session is simply the next
    number; pairing them is an even equi-join, however long a session is.
    """
    pv = page_views(staged).where(F.col("ga_session_id").isNotNull()).select(
        parse_date("event_date").alias("event_date"), "user_pseudo_id", "ga_session_id", "event_timestamp", "page"
    )
    order = [F.col(k).asc_nulls_first() for k in SESSION_KEYS] + [F.col("event_timestamp"), F.col("page")]
    numbered = global_row_number(pv, order, "_i")
    a = numbered.select(*SESSION_KEYS, F.col("page").alias("src"), F.col("_i"))
    b = numbered.select(*[F.col(k).alias(f"_n_{k}") for k in SESSION_KEYS], F.col("page").alias("dst"), (F.col("_i") - 1).alias("_i"))
    same = None
    for k in SESSION_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"_n_{k}"))
        same = c if same is None else same & c
    return (
        a.join(b, "_i")
        .where(same & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def page_rank_pages(staged: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank of pages in the navigation graph, with their distinct predecessors."""
    nodes = page_views(staged).select(F.col("page").alias("node")).distinct().checkpoint(eager=True)
    edges = navigation_edges(staged).checkpoint(eager=True)
    ranks = page_rank(nodes, edges, damping, tolerance)
    in_links = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    return ranks.join(in_links, "node", "left").select(
        F.col("node").alias("page"), "rank", F.coalesce(F.col("in_links"), F.lit(0)).cast("long").alias("in_links")
    )


def _state(kind: str, source: F.Column | None = None, medium: F.Column | None = None) -> F.Column:
    """A state of a journey: its start, one of its two ends, or a visit by a channel."""
    none = F.lit("")
    return F.struct(
        F.lit(kind).alias("kind"),
        (none if source is None else source).alias("source"),
        (none if medium is None else medium).alias("medium"),
    )


def journey_transitions(raw: DataFrame, sessions: DataFrame) -> DataFrame:
    """How often browsers' journeys move from one state to the next: ``src``, ``dst``, ``n``.

    A browser's journey is its sessions in time order, each the state of its
    channel, from ``start`` to ``bought`` at its first purchasing session, or
    to ``left`` when it never buys. Each step is a ``lead`` over the browser's
    sessions, so only one row per session moves.
    """
    channels = session_channels(raw)
    sess = sessions.where(F.col("user_pseudo_id").isNotNull())
    visited = _state("channel", *(F.coalesce(channels[c], F.lit(NO_CHANNEL)) for c in ("source", "medium")))
    labelled = sess.join(channels, _on(sess, channels, SESSION_KEYS), "left").select(
        *(sess[c] for c in ("user_pseudo_id", "session_start_ts", "event_date", "ga_session_id", "has_purchase")),
        visited.alias("channel"),
    )
    w = Window.partitionBy("user_pseudo_id").orderBy("session_start_ts", "event_date", "ga_session_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    bought_before = F.coalesce(F.max("has_purchase").over(earlier), F.lit(False))
    follows = F.when(F.col("has_purchase"), _state("bought")).otherwise(F.coalesce(F.lead("channel").over(w), _state("left")))
    steps = labelled.select(
        "channel", bought_before.alias("_bought_before"), F.lag("channel").over(w).isNull().alias("_opens"), follows.alias("_next")
    ).where(~F.col("_bought_before"))
    move = F.struct(F.col("channel").alias("src"), F.col("_next").alias("dst"))
    opening = F.struct(_state("start").alias("src"), F.col("channel").alias("dst"))
    moves = F.when(F.col("_opens"), F.array(opening, move)).otherwise(F.array(move))
    return steps.select(F.inline(moves)).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("n"))


def _followed_by(one: DataFrame, two: DataFrame) -> DataFrame:
    """The product of two sparse matrices with columns ``src``, ``dst``, ``p``."""
    second = two.select(F.col("src").alias("dst"), F.col("dst").alias("to"), F.col("p").alias("q"))
    return one.join(second, "dst").groupBy("src", F.col("to").alias("dst")).agg(F.sum(F.col("p") * F.col("q")).alias("p"))


def expected_visits(moves: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """(src, dst, p): how often a walk from ``src`` is at ``dst``, its first state counted.

    ``moves`` has the chance ``p`` of each move between states that a walk
    leaves in the end. Each round doubles the number of steps that count, and
    the rounds go on until no longer walk has a chance above ``tolerance``.
    """
    shared_root(moves.sparkSession)
    states = moves.select("src").union(moves.select("dst")).distinct()
    visits = states.select("src", F.col("src").alias("dst"), F.lit(1.0).alias("p")).checkpoint()
    jump = moves.select("src", "dst", "p").checkpoint()
    while not jump.where(F.col("p") > tolerance).isEmpty():
        further = visits.unionByName(_followed_by(visits, jump))
        visits = further.groupBy("src", "dst").agg(F.sum("p").alias("p")).checkpoint()
        jump = _followed_by(jump, jump).checkpoint()
    return visits


def markov_channel_attribution(raw: DataFrame, sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Credit conversions and revenue to channels by their removal effect in a first-order Markov model.

    Removing a channel loses the journeys that buy after a visit by it. Their
    chance is that of ever reaching the channel times that of buying from
    there on, and both follow from the expected visits of one model, so no
    model is built per channel. A channel's share of the conversions and of
    the revenue of converting browsers is its removal effect over the sum of
    all removal effects.
    """
    shared_root(raw.sparkSession)
    moves = journey_transitions(raw, sessions).checkpoint()
    leaving = moves.groupBy("src").agg(F.sum("n").alias("_out"))
    chances = moves.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("_out")).alias("p"))
    inner = chances.where(~F.col("dst.kind").isin("bought", "left"))
    visits = expected_visits(inner)
    buys = _followed_by(visits, chances.where(F.col("dst.kind") == "bought")).select("src", F.col("p").alias("buys")).checkpoint()
    from_start = visits.where(F.col("src.kind") == "start").select(F.col("dst").alias("src"), F.col("p").alias("seen"))
    returns = visits.where(F.col("src") == F.col("dst")).select("src", F.col("p").alias("returns"))
    base = buys.where(F.col("src.kind") == "start").select("buys").scalar()
    effects = (
        from_start.where(F.col("src.kind") == "channel")
        .join(returns, "src")
        .join(buys, "src", "left")
        .select(
            "src.source",
            "src.medium",
            F.coalesce(F.col("seen") / F.col("returns") * F.col("buys") / base, F.lit(0.0)).alias("removal_effect"),
        )
        .checkpoint()
    )
    conversions = moves.where(F.col("dst.kind") == "bought").agg(F.sum("n")).scalar()
    buyers = sessions.where(F.col("has_purchase") & F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id").distinct()
    revenue = transactions.join(buyers, "user_pseudo_id", "left_semi").agg(F.coalesce(F.sum("revenue_usd"), F.lit(0.0))).scalar()
    share = F.try_divide(F.col("removal_effect"), effects.agg(F.sum("removal_effect")).scalar())
    return effects.select(
        "source",
        "medium",
        "removal_effect",
        (share * conversions).alias("attributed_conversions"),
        (share * revenue).alias("attributed_revenue_usd"),
    )
