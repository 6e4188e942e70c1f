"""Day-partitioned Parquet fact tables: full writes, keyed merges, safe publishing.

A stored table is a Parquet folder partitioned by ``event_date``. Two write
paths exist:

* ``write_table`` replaces the whole table (first build or full refresh).
* ``merge_days`` upserts a source into the days it touches. The merged days
  are first written completely to a staging folder; only then do they replace
  the live days through a dynamic partition overwrite, which leaves every
  other day untouched. A marker file records each finished step, so a run
  that stops anywhere can be repeated with the same run folder and ends in
  the same state as an uninterrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F


# Columns by which single rows are looked up. Their files carry a Bloom filter,
# so that a lookup skips the row groups that don't hold the value.
LOOKUP_COLUMNS = ("transaction_id",)


@dataclass
class MergeResult:
    table: str
    status: str  # 'merged', 'resumed', 'skipped' or 'failed'
    days: int
    message: str = ""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(hadoop_conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, in order; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its _SUCCESS file exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def _laid_out(df: DataFrame, cluster_by, observed=None, day: str = "event_date") -> DataFrame:
    """Rows brought together by day and sorted by the cluster columns within each task.

    Adaptive execution splits a day that is larger than the advisory
    partition size over several tasks, and puts small days together, so the
    write makes files of about that size. The input is evaluated once.
    """
    order = [day, *[c for c in cluster_by if c != day]]
    rows = df.hint("rebalance", day)
    if observed:
        observation, columns = observed
        rows = rows.observe(observation, *columns)
    return rows.sortWithinPartitions(*order)


def _by_day(rows: DataFrame, mode: str, day: str = "event_date") -> DataFrameWriter:
    """A writer into day partitions, with Bloom filters on the lookup columns that ``rows`` has."""
    writer = rows.write.mode(mode).partitionBy(day)
    for column in set(LOOKUP_COLUMNS) & set(rows.columns):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    return writer.option("parquet.bloom.filter.adaptive.enabled", "true")  # sized by the values of each row group


def write_table(
    df: DataFrame, path: str, cluster_by=(), mode: str = "overwrite", observed=None, day: str = "event_date"
) -> None:
    """Write a table partitioned by its column ``day``, rows ordered by ``cluster_by`` within each day.

    ``observed`` is an ``Observation`` with its aggregate columns. They are
    worked out by the tasks that write the files, after the last shuffle, so
    each stored row counts once even if an executor is lost on the way.
    """
    _by_day(_laid_out(df, cluster_by, observed, day), mode, day).parquet(path)


def overwrite_days(
    df: DataFrame, path: str, cluster_by=(), laid_out: bool = False, observed=None, day: str = "event_date"
) -> None:
    """Replace only the days present in ``df``; all other days stay as they are.

    ``laid_out`` says the rows of a day are already together (as in a staged
    copy, which comes from day-partitioned files), so they are only sorted
    within each task instead of being shuffled again.
    """
    order = [day, *[c for c in cluster_by if c != day]]
    rows = df.sortWithinPartitions(*order) if laid_out else _laid_out(df, cluster_by, observed, day)
    _by_day(rows, "overwrite", day).option("partitionOverwriteMode", "dynamic").parquet(path)


def write_as_read(df: DataFrame, path: str, day: str = "event_date", mode: str = "overwrite", replace: bool = False) -> None:
    """Write wide rows into day partitions from the tasks that read them, neither shuffled nor sorted.

    Nested events take many times more room in a shuffle or a sort than in
    their files. Each task keeps a file open for every day it meets, so a day gets as many files as
    tasks that have rows of it. With ``replace``, days that ``df`` lacks stay as they are.
    """
    spark, setting = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "400")  # a task that meets more days sorts the rest of its rows
    try:
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if replace else "static").partitionBy(day).parquet(path)
    finally:
        spark.conf.set(setting, before)


def replace_days(df: DataFrame, path: str, days, cluster_by=(), day: str = "event_date", as_read: bool = False) -> None:
    """Replace the stored rows of ``days`` by those of ``df``, which has rows of these days only.

    A day for which ``df`` has no rows ends up empty. Spark swaps a day's files
    when all of them are written, and repeating the call gives the same
    tables, so a call that failed is simply made again. Which days came out
    is learned during the write, not by a second look at the rows. ``as_read``
    writes by ``write_as_read``, for wide rows that come from files of their day.
    """
    spark, seen = df.sparkSession, Observation()
    found = F.collect_set(day).alias("days")
    if as_read:
        write_as_read(df.observe(seen, found), path, day, replace=True)
    else:
        overwrite_days(df, path, cluster_by, observed=(seen, [found]), day=day)
    written = set(seen.get.get("days") or [])
    for emptied in sorted(set(days) - written):
        folder = f"{path}/{day}={emptied}"
        if path_exists(spark, folder):
            spark.createDataFrame([], df.drop(day).schema).write.mode("overwrite").parquet(folder)


def _key_match(left: DataFrame, right: DataFrame, keys, null_safe: bool):
    if not null_safe:
        return list(keys)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def ambiguous_keys(target: DataFrame, source: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """Stored keys that equal the key of two or more source rows.

    With plain equality a key with a NULL part never matches and can never
    be ambiguous; with ``null_safe`` NULL parts match each other.
    """
    candidates = source
    if not null_safe:
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        candidates = source.where(not_null)
    repeated = candidates.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    stored = target.select(*keys).distinct()
    return repeated.join(stored, _key_match(repeated, stored, keys, null_safe), "left_semi")


def upsert(target: DataFrame, source: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """Keyed upsert of ``source`` into ``target``; nothing is deleted.

    Stored rows without an equal source key stay. Every source row is
    emitted once per stored row it matches (so duplicate stored keys are all
    replaced) and once if it matches none. Callers check ``ambiguous_keys``
    first.
    """
    columns = target.columns
    source_keys = source.select(*keys)
    kept = target.join(source_keys, _key_match(target, source_keys, keys, null_safe), "left_anti")
    stored_keys = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = None
    for k in keys:
        left, right = source[k], stored_keys[f"_t_{k}"]
        c = left.eqNullSafe(right) if null_safe else left == right
        cond = c if cond is None else cond & c
    replaced = source.join(stored_keys, cond, "left")
    return kept.select(*columns).unionByName(replaced.select(*columns))


def read_days(spark: SparkSession, path: str, schema, days) -> DataFrame:
    """Stored rows of the given days (partition-pruned); empty when the table does not exist yet."""
    names = [f.name for f in schema.fields]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*names)
    return spark.read.schema(schema).parquet(path).select(*names).where(F.col("event_date").isin(days))


def merge_days(
    spark: SparkSession,
    table: str,
    path: str,
    source: DataFrame,
    keys,
    schema,
    run_dir: str,
    cluster_by=(),
    on_step=None,
    null_safe: bool = False,
    source_is_stored: bool = False,
) -> MergeResult:
    """Upsert ``source`` into the stored table at ``path``, rewriting only touched days.

    ``run_dir`` is this run's private folder for the table; repeating the
    call with the same folder resumes an interrupted merge. On an ambiguous
    match the table is left unchanged and the result says why.
    ``source_is_stored`` says the source already reads from stored files, so
    it is not copied first.
    """
    staged = f"{run_dir}/merged"
    published = f"{run_dir}/_PUBLISHED"
    made = []  # copies of this call, which go once the days are published
    notify = on_step or (lambda *_: None)
    if path_exists(spark, published):
        return MergeResult(table, "skipped", 0, "already published by this run")
    resumed = is_complete(spark, staged)
    days = []
    if not resumed:
        # Materialise the source once: the day list, the ambiguity check and
        # the upsert all read it, and an aggregate over raw events is too
        # costly to evaluate three times.
        if not source_is_stored:
            kept = f"{run_dir}/source"
            if not is_complete(spark, kept):
                source.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(kept)
                made.append(kept)
            source = spark.read.schema(schema).parquet(kept)
        # The days a source touches are few (the lookback window plus late
        # stragglers), so listing them on the driver is bounded.
        days = [r[0] for r in source.select("event_date").distinct().collect()]
        target = read_days(spark, path, schema, days)
        bad = ambiguous_keys(target, source, keys, null_safe)
        if not bad.isEmpty():
            sample = bad.select(*keys).limit(3).collect()
            return MergeResult(
                table, "failed", 0, f"stored keys match several source rows, e.g. {sample}"
            )
        merged = upsert(target, source, keys, null_safe)
        write_table(merged, staged, cluster_by)
        made.append(staged)
        notify(table, "staged")
    merged_days = spark.read.schema(schema).parquet(staged).select(*[f.name for f in schema.fields])
    overwrite_days(merged_days, path, cluster_by, laid_out=True)
    notify(table, "published")
    touch(spark, published)
    for folder in made:
        fs, p = _fs_path(spark, folder)
        fs.delete(p, True)
    return MergeResult(table, "resumed" if resumed else "merged", len(days))
