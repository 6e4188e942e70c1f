"""Browser profiles, audience sizes and identity stitching over the snapshot deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.dates import as_date, parse_date
from clickmart.operators.graph import connected_components
from clickmart.operators.storage import path_exists

_PROFILE_ORDER = ("last_updated_date", "occurrence_date", "last_active")


def profile_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows in profile shape, with typed dates and the audience count."""
    return snapshots.select(
        "user_pseudo_id",
        "user_id",
        parse_date("last_updated_date").alias("last_updated_date"),
        parse_date("occurrence_date").alias("occurrence_date"),
        F.timestamp_micros("user_info.last_active_timestamp").alias("last_active"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.size("audiences").cast("int").alias("audience_count"),
    )


def newest_profiles(rows: DataFrame) -> DataFrame:
    """One profile per browser: the newest update, ties by occurrence and last activity.

    ``max_by`` is a partial aggregate, so a browser with many snapshot rows is
    folded inside each task before the shuffle.
    """
    fields = [c for c in rows.columns if c != "user_pseudo_id"]
    newest = F.max_by(F.struct(*fields), F.struct(*_PROFILE_ORDER))
    return rows.groupBy("user_pseudo_id").agg(newest.alias("p")).select("user_pseudo_id", "p.*")


def profile_history(snapshots: DataFrame) -> DataFrame:
    """One row per browser and period in which its profile stayed the same.

    Of a day's snapshots the newest counts. ``valid_to`` is the day before the
    next period starts, NULL for the last one, so an event falls into the one
    period with ``event_date >= valid_from`` that has no end or ends on
    ``event_date`` or later. Repeated snapshots and their order don't matter.
    """
    profile = ("user_id", "country", "device_category", "language")
    rows = snapshots.select(
        "user_pseudo_id",
        parse_date("last_updated_date").alias("valid_from"),
        "occurrence_date",
        F.col("user_info.last_active_timestamp").alias("last_active"),
        "user_id",
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("device.language").alias("language"),
    )
    # folded inside each task first; the windows then see one row per browser and day
    newest = F.max(F.struct("occurrence_date", "last_active", *profile))
    days = rows.groupBy("user_pseudo_id", "valid_from").agg(newest.alias("newest"))
    days = days.select("user_pseudo_id", "valid_from", F.struct(*(f"newest.{name}" for name in profile)).alias("profile"))
    in_time = Window.partitionBy("user_pseudo_id").orderBy("valid_from")
    starts = days.withColumn("before", F.lag("profile").over(in_time)).where(~F.col("profile").eqNullSafe(F.col("before")))
    valid_to = F.date_sub(F.lead("valid_from").over(in_time), 1)
    return starts.select("user_pseudo_id", "valid_from", valid_to.alias("valid_to"), "profile.*")


PROFILE_SCHEMA = (
    "user_pseudo_id string, user_id string, last_updated_date date, occurrence_date date, "
    "last_active timestamp, country string, device_category string, audience_count int"
)


def merge_profiles(spark: SparkSession, path: str, delivery: DataFrame) -> DataFrame:
    """Upsert one snapshot delivery into the stored profile table at ``path``.

    A delivered row replaces the stored profile only when it is newer by the
    profile order; an older delivery changes nothing. The merged table is
    written to a new version folder and the newest complete version is what
    readers see, so a failed write never damages the stored table.
    """
    incoming = profile_rows(delivery)
    versions = f"{path}/versions"
    current = latest_version(spark, versions)
    if current is not None:
        stored = spark.read.schema(PROFILE_SCHEMA).parquet(current)
        incoming = stored.unionByName(incoming)
    merged = newest_profiles(incoming)
    target = f"{versions}/v{_next_version(current):08d}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(PROFILE_SCHEMA).parquet(target)


def latest_version(spark: SparkSession, versions: str) -> str | None:
    """Newest complete version folder below ``versions``, or None."""
    if not path_exists(spark, versions):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(versions)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    return done[-1] if done else None


def _next_version(current: str | None) -> int:
    if current is None:
        return 1
    return int(current.rstrip("/").rsplit("/v", 1)[1]) + 1


def _day_number(micros: F.Column, noon_offset: int) -> F.Column:
    """First unix day whose noon instant is at or after ``micros``."""
    day = 86_400_000_000
    return F.ceil((micros - F.lit(noon_offset)) / F.lit(day)).cast("int")


def audience_sizes(
    snapshots: DataFrame, first: str | dt.date = "2024-11-01", last: str | dt.date = "2025-01-31"
) -> DataFrame:
    """Daily members of each audience: browsers whose membership runs at that day's 12:00 UTC.

    Each delivered membership becomes the range of days whose noon it
    covers. A browser's overlapping ranges for one audience are merged, each
    merged range adds +1 on its first day and -1 after its last, and a
    running sum per audience yields the member count; only days where the
    count changes are materialised before the constant stretches are
    expanded into output rows.
    """
    lo = as_date(first)
    hi = as_date(last)
    epoch = dt.date(1970, 1, 1)
    lo_n, hi_n = (lo - epoch).days, (hi - epoch).days
    noon = 43_200_000_000
    m = snapshots.select("user_pseudo_id", F.explode("audiences").alias("a")).where(
        F.col("user_pseudo_id").isNotNull() & F.col("a.membership_start_timestamp_micros").isNotNull()
    )
    ranges = m.select(
        "user_pseudo_id",
        F.col("a.id").alias("audience_id"),
        F.col("a.name").alias("audience_name"),
        F.coalesce(F.col("a.npa"), F.lit(False)).alias("npa"),
        F.greatest(_day_number(F.col("a.membership_start_timestamp_micros"), noon), F.lit(lo_n)).alias("d0"),
        F.least(
            F.coalesce(_day_number(F.col("a.membership_expiry_timestamp_micros"), noon) - 1, F.lit(hi_n)),
            F.lit(hi_n),
        ).alias("d1"),
    ).where(F.col("d0") <= F.col("d1"))

    def members(df: DataFrame, name: str) -> DataFrame:
        keys = ["audience_id", "audience_name"]
        who = ["user_pseudo_id", *keys]
        w = Window.partitionBy(*who).orderBy("d0", "d1")
        reach = F.max("d1").over(w.rowsBetween(Window.unboundedPreceding, -1))
        runs = (
            df.select(*who, "d0", "d1")
            .withColumn("_new", F.when(reach.isNull() | (F.col("d0") > reach + 1), 1).otherwise(0))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*who, "_run")
            .agg(F.min("d0").alias("d0"), F.max("d1").alias("d1"))
        )
        deltas = (
            runs.select(*keys, F.col("d0").alias("d"), F.lit(1).alias("delta"))
            .unionByName(runs.select(*keys, (F.col("d1") + 1).alias("d"), F.lit(-1).alias("delta")))
            .groupBy(*keys, "d")
            .agg(F.sum("delta").alias("delta"))
        )
        per_aud = Window.partitionBy(*keys).orderBy("d")
        steps = deltas.select(
            *keys,
            "d",
            F.sum("delta").over(per_aud.rowsBetween(Window.unboundedPreceding, 0)).alias(name),
            F.lead("d").over(per_aud).alias("_next"),
        ).where(F.col(name) > 0)
        return steps.select(
            *keys,
            F.explode(F.sequence(F.col("d"), F.least(F.coalesce(F.col("_next") - 1, F.lit(hi_n)), F.lit(hi_n)))).alias(
                "d"
            ),
            name,
        )

    everyone = members(ranges, "members")
    npa = members(ranges.where(F.col("npa")), "npa_members")
    return (
        everyone.join(npa, ["audience_id", "audience_name", "d"], "left")
        .select(
            F.date_from_unix_date("d").alias("report_date"),
            "audience_id",
            "audience_name",
            F.col("members").cast("long").alias("members"),
            F.coalesce(F.col("npa_members"), F.lit(0)).cast("long").alias("npa_members"),
        )
    )


def identity_stitching(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Link browsers of one signed-in customer, transitively, under one person id.

    The browser-customer graph's connected components are found by label
    propagation (``operators.graph``); each browser's person id is the
    smallest browser id in its component.
    """
    def pairs(df):
        return df.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull()).select(
            F.col("user_pseudo_id").alias("browser"), F.col("user_id").alias("customer")
        )

    edges = pairs(events).unionByName(pairs(snapshots)).distinct()
    browsers = (
        events.select(F.col("user_pseudo_id").alias("browser"))
        .unionByName(snapshots.select(F.col("user_pseudo_id").alias("browser")))
        .where(F.col("browser").isNotNull())
        .distinct()
    )
    labels = connected_components(browsers, edges)
    customers = (
        edges.join(labels, "browser")
        .select("label", "customer")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("linked_customers"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_browsers"))
    return (
        labels.join(sizes, "label")
        .join(customers, "label", "left")
        .select(
            F.col("browser").alias("user_pseudo_id"),
            F.col("label").alias("person_id"),
            F.coalesce(F.col("linked_customers"), F.lit(0)).cast("long").alias("linked_customers"),
            F.col("component_browsers").cast("long").alias("component_browsers"),
        )
    )

