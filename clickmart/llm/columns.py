"""Column expressions the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"  # ASCII white space; everything else belongs to words
NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; no words for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def scratch_prefix(df: DataFrame) -> str:
    """A prefix for working columns that no column of ``df`` starts with."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def stored(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, and the shuffle files it took removed at once.

    Otherwise these stay on the executors' disks until the driver's JVM
    notices that nothing refers to them, which can take hours.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return df.select("*").checkpoint()  # a query of its own, which takes up the setting
    finally:
        conf.set(setting, before)


def broadcast_if_few(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` stored, and marked for broadcast if it has at most ``rows`` rows; else Spark joins it as it sees fit."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= rows else df


def deal_to_blocks(rows: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Split groups in which every visitor meets every resident, so that no task gets a large group whole.

    ``rows`` has ``id`` and ``resident`` (boolean). Both sides of a group are
    dealt to blocks of about ``block_rows``, and each pair of blocks becomes a
    group of its own, numbered by the new columns ``stay`` and ``come``.
    """
    full = (
        rows.groupBy(keys)
        .agg(F.count_if("resident").alias("stay"), F.count_if(~F.col("resident")).alias("come"))
        .select(*keys, *(F.ceil(F.col(n) / block_rows).cast("int").alias(n) for n in ("stay", "come")))
        .where("stay > 1 or come > 1")
    )
    stay, come = (F.greatest(F.coalesce(n, F.lit(1)), F.lit(1)) for n in ("stay", "come"))
    place = F.xxhash64("id")
    mine = F.when(F.col("resident"), F.pmod(place, stay)).otherwise(F.pmod(place, come))
    others = F.sequence(F.lit(0), F.when(F.col("resident"), come).otherwise(stay) - 1)
    return (
        rows.join(broadcast_if_few(full), keys, "left")
        .select(*rows.columns, mine.cast("int").alias("_mine"), F.explode(others).alias("_met"))
        .withColumn("stay", F.when(F.col("resident"), F.col("_mine")).otherwise(F.col("_met")))
        .withColumn("come", F.when(F.col("resident"), F.col("_met")).otherwise(F.col("_mine")))
        .drop("_mine", "_met")
    )
