"""Iterative graph algorithms as DataFrame joins and aggregates.

Each round is a join of the edge list with the current labels or ranks and
a grouped aggregate; rounds are cut from their lineage with a reliable
``checkpoint`` into the cluster's shared checkpoint folder, so a lost
executor costs one round, not the whole computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import shared_root


def connected_components(browsers: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every browser in a browser-customer graph.

    ``edges`` has columns ``(browser, customer)``. The label is the smallest
    browser id of the component (binary order). Each round moves labels two
    hops (browser -> customer -> browser) with ``min`` aggregates, which are
    combined map-side, so a customer shared by very many browsers costs one
    partial minimum per task. Rounds stop when no label changes.
    """
    shared_root(browsers.sparkSession)
    linked = edges.select("browser").distinct()
    labels = linked.select("browser", F.col("browser").alias("label")).checkpoint(eager=True)
    while True:
        per_customer = edges.join(labels, "browser").groupBy("customer").agg(F.min("label").alias("clabel"))
        offered = edges.join(per_customer, "customer").groupBy("browser").agg(F.min("clabel").alias("offer"))
        updated = (
            labels.join(offered, "browser", "left")
            .select(
                "browser",
                F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
                (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("_moved"),
            )
            .checkpoint(eager=True)
        )
        moved = updated.where(F.col("_moved")).isEmpty()
        labels = updated.drop("_moved")
        if moved:
            break
    unlinked = browsers.join(linked, "browser", "left_anti").select("browser", F.col("browser").alias("label"))
    return labels.unionByName(unlinked)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """PageRank of ``nodes(node)`` over weighted ``edges(src, dst, weight)``.

    rank(p) = (1-d)/N + d * (sum over in-edges of rank(q) * w(q,p) / out(q)
    + mass of pages without out-edges / N). Iterates until no rank moves by
    more than ``tolerance``. The dangling mass is a scalar subquery, so a
    round is one job plus a cheap max over the checkpointed result.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint(eager=True)
    )
    dangling = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti").checkpoint(eager=True)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    while True:
        spread = (
            transitions.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
            .withColumnRenamed("dst", "node")
        )
        dangling_mass = dangling.join(ranks, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        new_rank = F.lit((1 - damping) / n) + F.lit(damping) * (
            F.coalesce(F.col("_in"), F.lit(0.0)) + dangling_mass / F.lit(n)
        )
        updated = (
            ranks.join(spread, "node", "left")
            .select("node", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("_delta"))
            .checkpoint(eager=True)
        )
        biggest = updated.agg(F.max("_delta")).first()[0]
        ranks = updated.drop("_delta")
        if biggest is None or biggest <= tolerance:
            break
    return ranks
