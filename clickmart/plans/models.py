"""Predictive jobs with Spark ML: purchase propensity, recommendations, segments, churn.

Features are built with DataFrame aggregates over the fact tables and staged
events; models are Spark ML estimators trained across the cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.config import shared_root
from clickmart.functions.dates import as_date, parse_date
from clickmart.operators.facts import SESSION_KEYS
from clickmart.operators.ranking import global_row_number

CHECKOUT_EVENTS = ("begin_checkout", "add_payment_info", "purchase")
BROWSE_EVENTS = (
    "session_start",
    "page_view",
    "view_item",
    "select_item",
    "add_to_cart",
    "view_item_list",
    "view_promotion",
    "scroll",
    "user_engagement",
    "add_shipping_info",
)


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on keys that can be null, and keep those of ``left``.

    The keys of ``right`` get names of their own: where it was made from
    ``left``, dropping them by reference would drop those of ``left`` instead.
    """
    theirs = {k: f"_right_{k}" for k in keys}
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in theirs.items()]
    return left.join(right.withColumnsRenamed(theirs), same, how).drop(*theirs.values())


def _probability(model: LogisticRegressionModel) -> F.Column:
    """The chance of label 1 for the column ``features``, from the fitted weights.

    The model's own ``transform`` sends its training summary to the executors, and with
    it the session, which cannot be sent once it has made an observation.
    """
    features = vector_to_array("features")
    margin = F.lit(model.intercept)
    for i, weight in enumerate(model.coefficients.toArray()):
        margin = margin + features[i] * F.lit(float(weight))
    return 1 / (1 + F.exp(-margin))


def session_features(staged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: behaviour before the first checkout-stage event, and the browser's history.

    Only events strictly before the session's first checkout, payment or
    purchase event count, so the features describe what is known while the
    visitor is still browsing; order fields of purchases are never read.
    """
    ev = staged.where(F.col("ga_session_id").isNotNull()).select(
        parse_date("event_date").alias("event_date"),
        "user_pseudo_id",
        "ga_session_id",
        "event_name",
        "event_timestamp",
        "engagement_time_msec",
        "page_location",
        "ga_session_number",
    )
    cutoff = (
        ev.where(F.col("event_name").isin(*CHECKOUT_EVENTS))
        .groupBy(*SESSION_KEYS)
        .agg(F.min("event_timestamp").alias("_cut"))
    )
    before = _null_safe_join(ev, cutoff, SESSION_KEYS, "left").where(
        F.col("_cut").isNull() | (F.col("event_timestamp") < F.col("_cut"))
    )
    counts = before.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("f_events"),
        F.max(F.coalesce(F.col("engagement_time_msec"), F.lit(0))).alias("f_engagement"),
        F.count_distinct("page_location").alias("f_pages"),
        F.max("ga_session_number").alias("f_session_number"),
        *[F.count_if(F.col("event_name") == e).alias(f"f_{e}") for e in BROWSE_EVENTS],
    )
    earlier = (
        Window.partitionBy("user_pseudo_id")
        .orderBy("session_start_ts", "event_date", "ga_session_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known = sessions.where(F.col("user_pseudo_id").isNotNull()).select(
        *SESSION_KEYS,
        "has_purchase",
        F.count(F.lit(1)).over(earlier).alias("f_prior_sessions"),
        F.count_if("has_purchase").over(earlier).alias("f_prior_purchases"),
    )
    # Sessions without a browser id have no history; together they would be one very large group.
    unknown = sessions.where(F.col("user_pseudo_id").isNull()).select(
        *SESSION_KEYS, "has_purchase", F.lit(0).alias("f_prior_sessions"), F.lit(0).alias("f_prior_purchases")
    )
    history = known.unionByName(unknown)
    return _null_safe_join(history, counts, SESSION_KEYS, "left").fillna(0)


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def purchase_propensity(staged: DataFrame, sessions: DataFrame, split: str | dt.date = "2025-01-01") -> DataFrame:
    """Score sessions from the split day on by their chance of purchasing; train on earlier ones."""
    shared_root(staged.sparkSession)
    feats = session_features(staged, sessions).checkpoint()  # the scaler, the model and the scores all read them
    cols = _feature_columns(feats)
    logged = feats.select(
        *SESSION_KEYS,
        F.col("has_purchase").cast("double").alias("label"),
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols],
    )
    assembled = VectorAssembler(inputCols=cols, outputCol="raw_features").transform(logged)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    cut = F.lit(as_date(split))
    train = assembled.where(F.col("event_date") < cut)
    scaler_model = scaler.fit(train)
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(scaler_model.transform(train))
    rest = scaler_model.transform(assembled.where(F.col("event_date") >= cut))
    return rest.select(*SESSION_KEYS, _probability(model).alias("score"))


def interactions(staged: DataFrame, items: DataFrame, before: str | dt.date) -> DataFrame:
    """Implicit feedback per (browser, item): views, carts and purchases, weighted by intent."""
    cut = F.lit(as_date(before))
    interest = staged.where(
        F.col("user_pseudo_id").isNotNull()
        & F.col("param_item_id").isNotNull()
        & F.col("event_name").isin("view_item", "add_to_cart")
        & (parse_date("event_date") < cut)
    ).select(
        "user_pseudo_id",
        F.col("param_item_id").alias("item_id"),
        F.when(F.col("event_name") == "add_to_cart", 3.0).otherwise(1.0).alias("w"),
        F.lit(0).alias("bought"),
    )
    bought = items.where(
        F.col("user_pseudo_id").isNotNull() & F.col("item_id").isNotNull() & (F.col("event_date") < cut)
    ).select("user_pseudo_id", "item_id", F.lit(5.0).alias("w"), F.lit(1).alias("bought"))
    return (
        interest.unionByName(bought)
        .groupBy("user_pseudo_id", "item_id")
        .agg(F.sum("w").alias("strength"), F.max("bought").alias("bought"))
    )


def _best_products(products: list[tuple[str, list[float], float]], n: int, at_once: int = 4_000_000):
    """A ``mapInPandas`` function giving each browser its ``n`` best of ``products`` (id, factors, bonus).

    The score is the product of both factors plus the bonus; of equal scores the earlier product wins. What a browser
    owns is left out. ``at_once`` bounds the scores held in memory.
    """
    ids = np.array([item for item, _, _ in products], dtype=object)
    factors = np.array([features for _, features, _ in products], dtype="float32")
    bonus = np.array([extra for _, _, extra in products])
    position = {item: i for i, item in enumerate(ids)}

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, at_once // max(1, len(ids)))
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = batch.iloc[start : start + step]
                scores = np.stack(rows["features"].to_numpy()).astype("float32") @ factors.T + bonus
                for i, owned in enumerate(rows["owned"]):
                    if owned is not None:
                        scores[i, [position[item] for item in owned if item in position]] = -np.inf
                last = max(0, len(ids) - n)
                least = np.partition(scores, last, axis=1)[:, last, None]
                row, column = np.nonzero((scores >= least) & (scores > -np.inf))
                score = scores[row, column]
                order = np.lexsort((column, -score, row))
                row, column, score = row[order], column[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                top = rank <= n
                yield pd.DataFrame({
                    "user_pseudo_id": rows["user_pseudo_id"].to_numpy()[row[top]],
                    "rank": rank[top].astype("int32"),
                    "item_id": ids[column[top]],
                    "score": score[top],
                })

    return best


def item_recommendations(
    staged: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    before: str | dt.date = "2025-01-15",
    n: int = 10,
    rank: int = 16,
    popularity_weight: float = 2.0,
) -> DataFrame:
    """Ten catalog products per browser: implicit-feedback ALS blended with product popularity.

    ALS (matrix factorisation over views, carts and purchases) gives each
    browser a preference for every catalog product; a popularity prior
    (log of the product's distinct buyers, scaled to 0..1) is added with
    ``popularity_weight`` so that sparse browsers still see what sells.
    Every catalog product is scored for every browser (the catalog is a
    fixed, small table), so the top ``n`` after dropping what the browser
    already bought is exact, not a truncated candidate list. Scores are worked
    out and ranked where a browser's factors lie, so only its best ``n`` leave the task. Browsers and
    products get dense integer ids from a distributed global rank.
    """
    shared_root(staged.sparkSession)  # makes sure a reliable checkpoint folder is set
    seen = interactions(staged, items, before).checkpoint()
    inter = seen.join(catalog.select("item_id"), "item_id")
    users = global_row_number(inter.select("user_pseudo_id").distinct(), [F.col("user_pseudo_id")], "uid")
    products = global_row_number(catalog.select("item_id").distinct(), [F.col("item_id")], "iid")
    data = inter.join(users, "user_pseudo_id").join(products, "item_id").select(
        F.col("uid").cast("int"), F.col("iid").cast("int"), "strength", "bought", "user_pseudo_id", "item_id"
    )
    als = ALS(
        rank=rank,
        maxIter=15,
        regParam=0.05,
        alpha=10.0,
        implicitPrefs=True,
        userCol="uid",
        itemCol="iid",
        ratingCol="strength",
        coldStartStrategy="drop",
        seed=7,
    )
    model = als.fit(data)
    bought = data.where(F.col("bought") == 1)
    buyers = bought.groupBy("iid").agg(F.count(F.lit(1)).alias("_buyers"))
    # One row per catalog product: the maximum is a small single-task window.
    prior = buyers.select(
        "iid", (F.log1p("_buyers") / F.log1p(F.max("_buyers").over(Window.partitionBy()))).alias("_prior")
    )
    # As many rows as the catalog has; every scoring task gets them.
    scored = model.itemFactors.join(products, F.col("id") == F.col("iid")).join(prior, "iid", "left").select(
        "item_id", "features", (F.lit(popularity_weight) * F.coalesce("_prior", F.lit(0.0))).alias("bonus")
    ).orderBy("iid").collect()
    browsers = (
        model.userFactors.join(users, F.col("id") == F.col("uid"))
        .join(bought.groupBy("user_pseudo_id").agg(F.collect_set("item_id").alias("owned")), "user_pseudo_id", "left")
        .select("user_pseudo_id", "features", "owned")
    )
    warm = browsers.mapInPandas(
        _best_products([tuple(row) for row in scored], n), "user_pseudo_id string, rank int, item_id string, score double"
    )
    # Browsers whose interactions touch no catalog product have no factors and
    # have bought nothing from the catalog: they get the best-selling products.
    cold = (
        seen.select("user_pseudo_id")
        .distinct()
        .join(users.select("user_pseudo_id"), "user_pseudo_id", "left_anti")
    )
    best = prior.join(products, "iid").select(
        "item_id", (F.lit(popularity_weight) * F.col("_prior")).alias("score")
    ).orderBy(F.col("score").desc(), "item_id").limit(n)
    # At most n rows: the list of best sellers is given to each cold browser.
    best_list = [(r.item_id, float(r.score)) for r in best.collect()]
    offers = F.array(
        *[
            F.struct(F.lit(i + 1).alias("rank"), F.lit(item).alias("item_id"), F.lit(score).alias("score"))
            for i, (item, score) in enumerate(best_list)
        ]
    )
    cold_recs = cold.select("user_pseudo_id", F.explode(offers).alias("o")).select(
        "user_pseudo_id", F.col("o.rank").cast("int").alias("rank"), "o.item_id", F.col("o.score").cast("double").alias("score")
    )
    return warm.unionByName(cold_recs)


def session_clusters(staged: DataFrame, sessions: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Behaviour segments of sessions by k-means over standardised activity measures."""
    shared_root(staged.sparkSession)
    ev = staged.where(F.col("ga_session_id").isNotNull()).withColumn("event_date", parse_date("event_date"))
    duration = ev.groupBy(*SESSION_KEYS).agg(
        ((F.unix_micros(F.max("event_timestamp")) - F.unix_micros(F.min("event_timestamp"))) / 1e6).alias(
            "duration_s"
        ),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.count_if(F.col("event_name") == "view_item").alias("item_views"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("carts"),
    )
    base = _null_safe_join(sessions, duration, SESSION_KEYS, "left").fillna(0)
    cols = ["total_events", "unique_event_types", "max_engagement_time_msec", "duration_s", "page_views", "item_views", "carts"]
    logged = base.select(
        *SESSION_KEYS,
        "is_bounced",
        "has_purchase",
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in cols],
        F.col("has_purchase").cast("double").alias("purchased"),
        F.col("is_bounced").cast("double").alias("bounced"),
    ).checkpoint()  # the scaler, the model and the result all read them
    vec = VectorAssembler(inputCols=[*cols, "purchased", "bounced"], outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select(*SESSION_KEYS, F.col("cluster").cast("int").alias("cluster"), "is_bounced", "has_purchase")


def churn_features(
    raw: DataFrame,
    transactions: DataFrame,
    snapshots: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    horizon_days: int = 30,
) -> DataFrame:
    """Buyers of the window with their last purchase day, features up to it, and the churn label."""
    lo, hi = F.lit(as_date(first)), F.lit(as_date(last))
    buys = transactions.where(
        F.col("user_pseudo_id").isNotNull() & (F.col("event_date") >= lo) & (F.col("event_date") <= hi)
    )
    per_buyer = buys.groupBy("user_pseudo_id").agg(
        F.max("event_date").alias("last_buy"),
        F.count(F.lit(1)).alias("f_orders_in_window"),
        F.sum("revenue_usd").alias("f_revenue_in_window"),
    )
    ev = raw.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", parse_date("event_date").alias("d"), "event_name"
    )
    joined = ev.join(per_buyer.select("user_pseudo_id", "last_buy"), "user_pseudo_id")
    past = joined.where(F.col("d") <= F.col("last_buy"))
    history = past.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("f_events"),
        F.count_distinct("d").alias("f_active_days"),
        F.datediff(F.max("last_buy"), F.min("d")).alias("f_tenure_days"),
        F.count_if(F.col("event_name") == "purchase").alias("f_purchase_events"),
        F.count_if(F.col("event_name") == "session_start").alias("f_sessions"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("f_carts"),
        F.count_if(F.col("d") > F.date_sub(F.col("last_buy"), 14)).alias("f_recent_events"),
    )
    future = (
        joined.where((F.col("d") > F.col("last_buy")) & (F.col("d") <= F.date_add(F.col("last_buy"), horizon_days)))
        .select("user_pseudo_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    snaps = (
        snapshots.where(F.col("user_pseudo_id").isNotNull())
        .join(per_buyer.select("user_pseudo_id", "last_buy"), "user_pseudo_id")
        .where(parse_date("last_updated_date") <= F.col("last_buy"))
        .groupBy("user_pseudo_id")
        .agg(
            F.count(F.lit(1)).alias("f_snapshots"),
            F.max(F.size("audiences")).alias("f_audiences"),
            F.max(F.col("user_id").isNotNull().cast("int")).alias("f_signed_in"),
        )
    )
    return (
        per_buyer.join(history, "user_pseudo_id", "left")
        .join(snaps, "user_pseudo_id", "left")
        .join(future, "user_pseudo_id", "left")
        .withColumn("label", F.when(F.col("_returned").isNull(), 1.0).otherwise(0.0))
        .drop("_returned")
        .fillna(0)
    )


def churn_risk(
    raw: DataFrame,
    transactions: DataFrame,
    snapshots: DataFrame,
    first: str | dt.date = "2024-11-15",
    last: str | dt.date = "2024-12-31",
    split: str | dt.date = "2024-12-16",
) -> DataFrame:
    """Chance that a recent buyer does not come back within 30 days of the last purchase."""
    feats = churn_features(raw, transactions, snapshots, first, last)
    cols = _feature_columns(feats)
    logged = feats.select(
        "user_pseudo_id", "last_buy", "label", *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols]
    )
    vec = VectorAssembler(inputCols=cols, outputCol="raw_features").transform(logged)
    cut = F.lit(as_date(split))
    train = vec.where(F.col("last_buy") < cut)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(maxIter=100, regParam=0.01).fit(scaler.transform(train))
    rest = scaler.transform(vec.where(F.col("last_buy") >= cut))
    return rest.select("user_pseudo_id", _probability(model).alias("churn_score"))
