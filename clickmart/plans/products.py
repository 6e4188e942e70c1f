"""Product, category, brand and catalog reports over the purchased-item facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.dates import month_start, parse_date
from clickmart.functions.params import param_string

PLACEHOLDER_ID = "(not set)"


def category_revenue(items: DataFrame) -> DataFrame:
    """Units, revenue, orders and distinct products per product category."""
    return items.groupBy("item_category").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("item_revenue_in_usd").alias("revenue_usd"),
        F.count_distinct("transaction_id").alias("orders"),
        F.count_distinct("item_id").alias("distinct_items"),
    )


def brand_revenue_by_month(items: DataFrame) -> DataFrame:
    """Monthly units and revenue per brand and the brand's revenue rank in its month.

    The rank window is partitioned by month over one row per brand, so it
    sorts at most a few thousand rows per month.
    """
    per_brand = items.groupBy(month_start("event_date").alias("month"), "item_brand").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("item_revenue_in_usd"), F.lit(0.0)).alias("revenue_usd"),
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue_usd").desc())
    return per_brand.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def _catalog_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("item_id", F.col("item_name").alias("catalog_name"))


def top_items_by_revenue(items: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Top products by revenue per id, named from the catalog (a fixed-size table)."""
    per_item = (
        items.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.sum("item_revenue_in_usd").alias("revenue_usd"),
            F.sum("quantity").cast("long").alias("units"),
            F.count_distinct("transaction_id").alias("orders"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last(), "item_id")
        .limit(n)
    )
    w = Window.orderBy(F.col("revenue_usd").desc_nulls_last(), "item_id")
    return per_item.join(_catalog_names(catalog), "item_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "item_id", "catalog_name", "revenue_usd", "units", "orders"
    )


def item_name_variants(items: DataFrame) -> DataFrame:
    """Ids sold under several names, and names (trimmed, case-folded) shared by several ids.

    ``shared_with`` counts other ids sharing one of the id's normalised
    names. For an id with one normalised name that is the name's id count
    minus one, with no join; only ids with several names are expanded, one
    row per (id, other id of its names), which grows linearly with the ids
    of those names rather than with the square of any group.
    """
    named = items.where(F.col("item_id").isNotNull() & F.col("item_name").isNotNull()).withColumn(
        "norm_name", F.lower(F.regexp_replace(F.col("item_name"), r"(?U)^\s+|\s+$", ""))
    )
    per_id = named.groupBy("item_id").agg(
        F.count_distinct("item_name").alias("raw_names"),
        F.count_distinct("norm_name").alias("norm_names"),
        F.count(F.lit(1)).alias("rows"),
    )
    id_norm = named.select("item_id", "norm_name").distinct()
    ids_per_norm = id_norm.groupBy("norm_name").agg(F.count(F.lit(1)).alias("ids"))
    single = (
        id_norm.join(ids_per_norm, "norm_name")
        .join(per_id.where(F.col("norm_names") == 1).select("item_id"), "item_id")
        .select("item_id", (F.col("ids") - 1).alias("shared_with"))
    )
    multi_ids = per_id.where(F.col("norm_names") > 1).select("item_id")
    mine = id_norm.join(multi_ids, "item_id")
    others = id_norm.select(F.col("norm_name"), F.col("item_id").alias("other_id"))
    multi = (
        mine.join(others, "norm_name")
        .where(F.col("other_id") != F.col("item_id"))
        .groupBy("item_id")
        .agg(F.count_distinct("other_id").alias("shared_with"))
    )
    shared = single.unionByName(multi)
    return (
        per_id.join(shared, "item_id", "left")
        .select(
            "item_id",
            "raw_names",
            "norm_names",
            F.coalesce(F.col("shared_with"), F.lit(0)).cast("long").alias("shared_with"),
            "rows",
        )
        .where((F.col("raw_names") >= 2) | (F.col("shared_with") > 0))
    )


def catalog_coverage(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unknown ids, inactive products still sold, and active products never sold."""
    sold = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")
    )
    listed = catalog.select("item_id", "is_active")
    both = sold.join(listed, "item_id", "full_outer")
    status = (
        F.when(F.col("is_active").isNull() & F.col("units").isNotNull(), "unknown")
        .when(F.col("units").isNotNull() & ~F.col("is_active"), "inactive_sold")
        .when(F.col("units").isNull() & F.col("is_active"), "never_sold")
    )
    return both.select("item_id", status.alias("status"), F.coalesce(F.col("units"), F.lit(0)).alias("units")).where(
        F.col("status").isNotNull()
    )


def catalog_price_deviation(items: DataFrame, catalog: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per product: purchased lines priced away from the catalog list price, and the price ratio range."""
    priced = items.where(F.col("item_id").isNotNull() & F.col("price_in_usd").isNotNull())
    listed = catalog.where(F.col("list_price_usd").isNotNull()).select("item_id", "list_price_usd")
    ratio = F.try_divide(F.col("price_in_usd"), F.col("list_price_usd"))
    return (
        priced.join(listed, "item_id")
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.abs(F.col("price_in_usd") - F.col("list_price_usd")) > tolerance).alias("off_price_lines"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def basket_size_distribution(staged: DataFrame) -> DataFrame:
    """Purchase events with an order id by number of product lines, with units and revenue."""
    lines = F.coalesce(F.array_size("items"), F.lit(0)).cast("int")
    return (
        staged.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
        .groupBy(lines.alias("lines"))
        .agg(
            F.count(F.lit(1)).alias("purchase_events"),
            F.coalesce(F.sum("total_item_quantity"), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
        )
    )


def product_view_conversion(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: item views, add-to-cart events, orders bought in, and the view-to-purchase rate."""
    name = F.col("event_name")
    interest = (
        staged.where(F.col("param_item_id").isNotNull() & name.isin("view_item", "add_to_cart"))
        .groupBy(F.col("param_item_id").alias("item_id"))
        .agg(
            F.count_if(name == "view_item").alias("views"),
            F.count_if(name == "add_to_cart").alias("carts"),
        )
    )
    bought = (
        items.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count_distinct("transaction_id").alias("purchases"))
    )
    both = interest.join(bought, "item_id", "full_outer")
    views = F.coalesce(F.col("views"), F.lit(0))
    purchases = F.coalesce(F.col("purchases"), F.lit(0))
    return both.select(
        "item_id",
        views.alias("views"),
        F.coalesce(F.col("carts"), F.lit(0)).alias("carts"),
        purchases.alias("purchases"),
        F.try_divide(purchases, F.nullif(views, F.lit(0))).alias("view_to_purchase"),
    )


def item_pair_affinity(items: DataFrame, min_together: int = 3) -> DataFrame:
    """Pairs of products bought in the same order, with support, confidence and lift.

    Baskets are the distinct item ids of each real order id (the shared
    placeholder id is not an order). Items in fewer than ``min_together``
    baskets cannot be in a qualifying pair, so they are dropped before pairs
    are formed; the pairs of one basket are bounded by its distinct items.
    """
    basket_items = (
        items.where(
            F.col("transaction_id").isNotNull()
            & (F.col("transaction_id") != PLACEHOLDER_ID)
            & F.col("item_id").isNotNull()
        )
        .select("transaction_id", "item_id")
        .distinct()
    )
    n_baskets = items.where(
        F.col("transaction_id").isNotNull() & (F.col("transaction_id") != PLACEHOLDER_ID) & F.col("item_id").isNotNull()
    ).agg(F.count_distinct("transaction_id").alias("n"))
    item_counts = basket_items.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"))
    frequent = item_counts.where(F.col("cnt") >= min_together)
    kept = basket_items.join(frequent.select("item_id"), "item_id")
    a = kept.select("transaction_id", F.col("item_id").alias("item_a"))
    b = kept.select("transaction_id", F.col("item_id").alias("item_b"))
    pairs = (
        a.join(b, "transaction_id")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_together)
    )
    ca = item_counts.select(F.col("item_id").alias("item_a"), F.col("cnt").alias("cnt_a"))
    cb = item_counts.select(F.col("item_id").alias("item_b"), F.col("cnt").alias("cnt_b"))
    n = n_baskets.select(F.col("n").cast("double")).scalar()
    return (
        pairs.join(ca, "item_a")
        .join(cb, "item_b")
        .select(
            "item_a",
            "item_b",
            "together",
            (F.col("together") / n).alias("support"),
            (F.col("together") / F.col("cnt_a")).alias("confidence_ab"),
            (F.col("together") * n / (F.col("cnt_a") * F.col("cnt_b"))).alias("lift"),
        )
    )


def campaign_roas(staged: DataFrame, ad_costs: DataFrame) -> DataFrame:
    """Daily ad spend against revenue of visitors first acquired by each paid campaign.

    Campaign names are trimmed and lower-cased on both sides. Ad-cost rows
    repeated for one (day, campaign id, network) are copies and count once.
    """
    campaign = F.lower(F.trim(F.col("campaign_name")))
    costs = (
        ad_costs.dropDuplicates(["report_date", "campaign_id", "network"])
        .groupBy("report_date", campaign.alias("campaign"))
        .agg(
            F.coalesce(F.sum(F.col("cost_micros") / F.lit(1e6)), F.lit(0.0)).alias("cost_usd"),
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
        )
    )
    paid = staged.where(
        (F.col("event_name") == "purchase")
        & F.col("transaction_id").isNotNull()
        & F.col("revenue_usd").isNotNull()
        & (F.col("traffic_medium") == "cpc")
    )
    revenue = paid.groupBy(
        parse_date("event_date").alias("report_date"),
        F.lower(F.trim(F.col("traffic_campaign"))).alias("campaign"),
    ).agg(
        F.count_distinct("transaction_id").alias("orders"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    on = costs["report_date"].eqNullSafe(revenue["report_date"]) & costs["campaign"].eqNullSafe(revenue["campaign"])
    both = costs.join(revenue, on, "full_outer")
    cost = F.coalesce(costs["cost_usd"], F.lit(0.0))
    rev = F.coalesce(revenue["revenue_usd"], F.lit(0.0))
    in_costs = costs["report_date"].isNotNull()
    return both.select(
        F.when(in_costs, costs["report_date"]).otherwise(revenue["report_date"]).alias("report_date"),
        F.when(in_costs, costs["campaign"]).otherwise(revenue["campaign"]).alias("campaign"),
        cost.alias("cost_usd"),
        F.coalesce(costs["clicks"], F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(revenue["orders"], F.lit(0)).cast("long").alias("orders"),
        rev.alias("revenue_usd"),
        F.try_divide(rev, F.nullif(cost, F.lit(0.0))).alias("roas"),
    )


def cart_reminders(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active products that a browser put in its cart and has not bought since.

    Cart events and purchases meet in one aggregate of latest times, so
    repeated deliveries change nothing and a browser with very many events is
    folded inside each task. The catalog has a fixed size and is broadcast.
    """
    at, never = F.timestamp_micros("event_timestamp"), F.lit(None).cast("timestamp")
    known = raw.where(F.col("user_pseudo_id").isNotNull())
    added = known.where("event_name = 'add_to_cart'").select(
        "user_pseudo_id", param_string("item_id").alias("item_id"), at.alias("added"), never.alias("bought")
    )
    bought = known.where("event_name = 'purchase'").select(
        "user_pseudo_id", F.explode("items.item_id").alias("item_id"), never.alias("added"), at.alias("bought")
    )
    latest = (
        added.unionByName(bought)
        .where("item_id is not null")
        .groupBy("user_pseudo_id", "item_id")
        .agg(F.max("added").alias("added_at"), F.max("bought").alias("bought_at"))
        .where("added_at is not null and (bought_at is null or added_at > bought_at)")
    )
    listed = catalog.where("is_active").select("item_id", "item_name", "list_price_usd")
    return latest.drop("bought_at").join(F.broadcast(listed), "item_id").select("user_pseudo_id", "item_id", "added_at", "item_name", "list_price_usd")
