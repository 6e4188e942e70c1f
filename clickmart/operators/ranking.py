"""Distributed global ranking and calendar helpers.

``global_row_number`` numbers all rows of a DataFrame in a total order
without moving them into one partition, as a window without
``partitionBy`` would. Rows are range-partitioned and sorted, each
partition numbers its own rows, and a small table of per-partition counts
(one row per partition) gives each partition its starting offset. The
sorted data is checkpointed first so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in the total order ``order`` (which must be unique)."""
    spark = df.sparkSession
    from clickmart.config import shared_root

    shared_root(spark)  # makes sure a reliable checkpoint folder is set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is a tiny single-task step.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def calendar(start: Column, end: Column) -> Column:
    """One date per day from ``start`` to ``end`` inclusive, as an array to explode."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
