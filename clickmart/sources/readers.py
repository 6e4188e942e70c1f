"""Readers for the raw exports and the stored fact tables.

All reads pass an explicit schema. Paths are arguments; nothing here knows
where a deployment keeps its data.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from clickmart.functions.dates import date_text
from clickmart.sources import schemas

TABLE_SCHEMAS = {
    "web_events": schemas.WEB_EVENTS,
    "user_snapshots": schemas.USER_SNAPSHOTS,
    "item_catalog": schemas.ITEM_CATALOG,
    "ad_costs": schemas.AD_COSTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw export table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export table (``web_events``, ``user_snapshots``, ...)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read every shard of the event export below ``path`` as one relation.

    ``path`` may be a file, a folder of shards or a glob such as
    ``.../events_*``; Spark lists and splits the files itself.
    """
    return spark.read.schema(schemas.WEB_EVENTS).parquet(path)


def read_event_days(
    spark: SparkSession, folder: str, first: str | dt.date, last: str | dt.date, prefix: str = "events_"
) -> DataFrame:
    """Read the daily shards from ``first`` to ``last``, both included, and touch no other.

    A shard is a file or folder called ``prefix`` and its day (``yyyyMMdd``),
    with or without ``.parquet``. Shards are chosen by name before Spark
    lists their files, so years of history cost one folder listing. Days without a
    shard have no rows.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    low, high = date_text(first), date_text(last)
    chosen = []
    for status in listed:
        day = status.getPath().getName().removesuffix(".parquet")
        if day.startswith(prefix) and low <= day.removeprefix(prefix) <= high and len(day) == len(prefix) + len(low):
            chosen.append(status.getPath().toString())
    if not chosen:
        return spark.createDataFrame([], schemas.WEB_EVENTS)
    return spark.read.schema(schemas.WEB_EVENTS).parquet(*sorted(chosen))


def read_mart(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored day-partitioned fact table in its declared column order.

    Spark puts partition columns last and would infer ``event_date`` from
    folder names; the explicit schema keeps its type and the select restores
    the declared order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])
