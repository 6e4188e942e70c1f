"""Mixing sources to target weights without sorting documents.

Each source may give a share of the mix. A source that has more than its
target gives the documents whose hash lies below a threshold; one that has
less repeats its documents. Thresholds come from histograms: words summed by
source and hash bucket, then again within the one bucket where the target is
crossed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.config import shared_root
from clickmart.llm.columns import broadcast_if_few
from clickmart.operators.ranking import global_row_number

BUCKETS = 1024  # a histogram splits a source, or one of its buckets, into so many parts


def target_sizes(sources: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: shares of the whole by weight, at most ``most_repeats`` times the size.

    Sources take the weights in turn, in code point order with null last.
    What a capped source leaves is shared again by weight, until no target is
    above its cap. Each round sums the sources to one row.
    """
    ranked = global_row_number(sources, [F.col("source").isNull(), F.col("source")], "place")
    turn = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights)).cast("int"))
    weighed = ranked.select("source", "source_size", turn.alias("weight")).checkpoint()
    most = most_repeats * F.col("source_size")
    rate, capped = 0.0, -1
    while True:
        full = most <= rate * F.col("weight")
        row = weighed.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, most)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if not row["open"] or row["capped"] == capped:
            break
        capped, rate = row["capped"], (row["total"] - (row["fixed"] or 0)) / row["open"]
    return weighed.select("source", "source_size", F.least(most.cast("double"), rate * F.col("weight")).alias("target"))


def _place(doc_id: Column) -> Column:
    """A document's place in its source: a number below BUCKETS squared that only its id decides."""
    return F.pmod(F.xxhash64(doc_id), F.lit(BUCKETS * BUCKETS))


def _crossing(histogram: DataFrame, budget: str, bucket: str) -> DataFrame:
    """For each source, the bucket in which the running sum of sizes passes its budget, and the sum before it."""
    running = Window.partitionBy("source").orderBy(bucket)
    return (
        histogram.withColumn("through", F.sum("size").over(running))
        .where(F.col("through") > F.col(budget))
        .groupBy("source")
        .agg(F.min(F.struct(bucket, (F.col("through") - F.col("size")).alias("before"))).alias("at"))
        .select("source", f"at.{bucket}", "at.before")
    )


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``whole_passes`` and ``below``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. Every document of a
    source is taken ``whole_passes`` times, and those whose place is under
    ``below`` once more. The threshold is found in a histogram of at most
    1,024 buckets a source, refined within the bucket where it falls.
    """
    spark = sizes.sparkSession
    shared_root(spark)
    placed = sizes.select("source", "size", _place(F.col("doc_id")).alias("place"))
    coarse = (
        placed.groupBy("source", F.floor(F.col("place") / BUCKETS).alias("bucket")).agg(F.sum("size").alias("size")).checkpoint()
    )
    sources = coarse.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (
        target_sizes(sources, weights, most_repeats)
        .withColumn("whole_passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("budget", F.col("target") - F.col("whole_passes") * F.col("source_size"))
        .checkpoint()
    )
    crossed = _crossing(_by_source(coarse, targets.select("source", "budget")), "budget", "bucket")
    rest = _by_source(targets, crossed).select("source", "bucket", (F.col("budget") - F.col("before")).alias("rest")).checkpoint()
    fine = (
        _by_source(placed, rest)
        .where(F.floor(F.col("place") / BUCKETS) == F.col("bucket"))
        .groupBy("source", "rest", "bucket", "place")
        .agg(F.sum("size").alias("size"))
    )
    # the place at which the sum is nearest to the budget: the first one of which more than half lies beyond it
    running = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = (
        fine.withColumn("beyond", running - F.col("size") / 2 > F.col("rest"))
        .groupBy("source", "bucket")
        .agg(F.min(F.when(F.col("beyond"), F.col("place"))).alias("first_out"))
        .select("source", F.coalesce("first_out", (F.col("bucket") + 1) * BUCKETS).alias("below"))
    )
    return _by_source(targets, last, "left").select(
        "source", "source_size", "target", "whole_passes", F.coalesce("below", F.lit(0)).alias("below")
    )


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` on the source, where null is a source like any other."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, left["source"].eqNullSafe(other["_source"]), how).drop("_source")


def times_taken(doc_id: Column) -> Column:
    """How often the mix takes a document that stands beside its source's row of the plan."""
    return (F.col("whole_passes") + (_place(doc_id) < F.col("below")).cast("long")).cast("int")


def join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` beside the plan's row of their source."""
    return _by_source(docs, broadcast_if_few(plan))
