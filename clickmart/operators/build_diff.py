"""What a changed build would change in the stored fact tables, before it replaces them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickmart.operators import facts
from clickmart.operators.refresh import FACT_TABLES, read_fact

KEY_COUNTS = ("keys_added", "keys_removed", "keys_repeated", "keys_compared")


def _differs(live: Column, new: Column, is_double: bool, tolerance: float) -> Column:
    unequal = ~live.eqNullSafe(new)
    return unequal & F.coalesce(F.abs(live - new) > tolerance, F.lit(True)) if is_double else unequal


def compare_tables(live: DataFrame, new: DataFrame, keys: list[str], tolerance: float = 1e-6) -> DataFrame:
    """One row per column outside ``keys``: how many keys come, go or repeat, and in how many the column changes.

    NULL parts of a key are equal. A key with several rows on either side can't be
    paired row by row, so it only counts as repeated. Both tables meet in one
    aggregate, which keeps one row of each side per key and so holds for any number of repeats.
    """
    values = [field for field in live.schema.fields if field.name not in keys]
    sides = live.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    row = F.struct(*[field.name for field in values])
    by_key = sides.groupBy(*keys).agg(
        F.count_if(~F.col("_new")).alias("n_live"),
        F.count_if("_new").alias("n_new"),
        F.first(F.when(~F.col("_new"), row), ignorenulls=True).alias("live"),
        F.first(F.when(F.col("_new"), row), ignorenulls=True).alias("new"),
    )
    n_live, n_new = F.col("n_live"), F.col("n_new")
    paired = (n_live == 1) & (n_new == 1)
    kinds = (n_live == 0, n_new == 0, (n_live > 0) & (n_new > 0) & ~paired, paired)
    changed = [
        F.count_if(paired & _differs(F.col("live")[f.name], F.col("new")[f.name], isinstance(f.dataType, DoubleType), tolerance))
        for f in values
    ]
    totals = by_key.agg(
        *[F.count_if(kind).alias(name) for name, kind in zip(KEY_COUNTS, kinds)],
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), n.alias("values_changed")) for f, n in zip(values, changed)]).alias("columns"),
    )
    return totals.select(F.explode("columns").alias("c"), *KEY_COUNTS).select("c.column_name", *KEY_COUNTS, "c.values_changed")


def compare_builds(spark: SparkSession, live_root: str, new_root: str) -> DataFrame:
    """``compare_tables`` for the five fact tables below two roots, by their merge keys; neither is changed."""
    parts = [
        compare_tables(read_fact(spark, live_root, table), read_fact(spark, new_root, table), facts.MERGE_KEYS[table])
        .select(F.lit(table).alias("table_name"), "*")
        for table in FACT_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
