"""Looking up single orders in the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.refresh import read_fact


def find_order(spark: SparkSession, root: str, transaction_id: str) -> DataFrame:
    """Every stored transaction and item row of one order, whatever its date; none for an unknown id.

    The id reaches the Parquet scan as a filter. Row groups whose value range, dictionary or
    Bloom filter rules it out are skipped, so of most files only the footer is read.
    """
    of_order = F.col("transaction_id") == F.lit(transaction_id)
    orders = read_fact(spark, root, "fct_transactions").where(of_order).select(
        F.lit("fct_transactions").alias("table_name"),
        "event_date",
        "user_pseudo_id",
        F.lit(None).cast("string").alias("item_id"),
        F.lit(None).cast("string").alias("item_name"),
        F.col("total_item_quantity").alias("quantity"),
        F.col("revenue_usd").alias("amount_usd"),
    )
    items = read_fact(spark, root, "fct_items").where(of_order).select(
        F.lit("fct_items").alias("table_name"),
        "event_date",
        "user_pseudo_id",
        "item_id",
        "item_name",
        "quantity",
        F.col("item_revenue_in_usd").alias("amount_usd"),
    )
    return orders.unionByName(items)
