"""Full and incremental refresh, keyed upserts and resuming an interrupted run."""

import datetime as dt

import pytest
from fixture_events import event, frame, golden_rows
from pyspark.sql import functions as F

from clickmart.operators import refresh
from clickmart.operators.storage import upsert

D1, D2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)


def built(spark, root, rows=None):
    refresh.full_refresh(spark, frame(spark, rows or golden_rows()), root)


def sessions_on(spark, root, day):
    return refresh.read_fact(spark, root, "fct_sessions").where(F.col("event_date") == day).count()


def snapshot(spark, root, table):
    return sorted(tuple(r) for r in refresh.read_fact(spark, root, table).collect())


def test_full_refresh_reports_rows_per_day(spark, workdir):
    counts = refresh.full_refresh(spark, frame(spark, golden_rows()), workdir)
    got = {(r.table_name, r.event_date): r.row_count for r in counts.collect()}
    assert got[("fct_sessions", D1)] == 3 and got[("fct_sessions", D2)] == 3
    assert got[("fct_transactions", D1)] == 3 and got[("fct_transactions", dt.date(2021, 1, 3))] == 1
    assert ("fct_daily_metrics", dt.date(2021, 1, 3)) not in got


def test_refresh_over_same_source_changes_nothing(spark, workdir):
    built(spark, workdir)
    before = {t: snapshot(spark, workdir, t) for t in refresh.FACT_TABLES}
    results = refresh.incremental_refresh(spark, frame(spark, golden_rows()), workdir, "2021-01-05")
    assert {r.status for r in results} == {"merged"}
    assert {t: snapshot(spark, workdir, t) for t in refresh.FACT_TABLES} == before


def test_new_session_inside_window_is_added(spark, workdir):
    built(spark, workdir)
    rows = golden_rows() + [event(2, 15, 0, "u8", 800, "session_start")]
    refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05")
    assert sessions_on(spark, workdir, D2) == 4
    daily = refresh.read_fact(spark, workdir, "fct_daily_metrics").where(F.col("event_date") == D2).first()
    assert daily.total_sessions == 4


def test_new_session_before_window_waits(spark, workdir):
    built(spark, workdir)
    rows = golden_rows() + [event(1, 15, 0, "u8", 800, "session_start")]
    refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05")
    assert sessions_on(spark, workdir, D1) == 3


def test_rows_missing_from_source_stay(spark, workdir):
    built(spark, workdir)
    rows = [r for r in golden_rows() if r["event_name"] != "page_view"]  # drops event #9
    refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05")
    assert sessions_on(spark, workdir, D2) == 3


def test_ambiguous_match_fails_and_leaves_table(spark, workdir):
    built(spark, workdir)
    before = snapshot(spark, workdir, "fct_transactions")
    results = {r.table: r for r in refresh.incremental_refresh(spark, frame(spark, golden_rows()), workdir, "2021-01-04")}
    assert results["fct_transactions"].status == "failed"
    assert results["fct_items"].status == "failed"
    assert results["fct_sessions"].status == "merged"
    assert snapshot(spark, workdir, "fct_transactions") == before


def test_null_user_session_is_inserted_again(spark, workdir):
    rows = golden_rows() + [event(2, 16, 0, None, 900, "session_start")]
    built(spark, workdir, rows)
    refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05", run_id="a")
    refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05", run_id="b")
    nulls = refresh.read_fact(spark, workdir, "fct_sessions").where(F.col("user_pseudo_id").isNull()).count()
    assert nulls == 3


def test_upsert_semantics(spark):
    target = spark.createDataFrame([(1, "a", "t1"), (1, "a", "t2"), (2, None, "t3"), (3, "c", "t4")], "d int, k string, v string")
    source = spark.createDataFrame([(1, "a", "s1"), (2, None, "s2"), (4, "x", "s3"), (4, "x", "s4")], "d int, k string, v string")
    got = sorted(tuple(r) for r in upsert(target, source, ["d", "k"]).collect())
    assert got == sorted([
        (1, "a", "s1"), (1, "a", "s1"),  # both stored rows of the key replaced
        (2, None, "t3"), (2, None, "s2"),  # NULL key part never matches
        (3, "c", "t4"),
        (4, "x", "s3"), (4, "x", "s4"),  # duplicate new keys all inserted
    ])
    null_safe = sorted(tuple(r) for r in upsert(target, source, ["d", "k"], null_safe=True).collect())
    assert (2, None, "t3") not in null_safe and (2, None, "s2") in null_safe


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", [("fct_sessions", "staged"), ("fct_items", "published"), ("fct_daily_metrics", "staged")])
def test_interrupted_refresh_resumes(spark, workdir, stop_at):
    rows = golden_rows() + [event(2, 15, 0, "u8", 800, "session_start"), event(3, 9, 0, "u9", 901, "page_view")]
    uninterrupted = workdir + "/uninterrupted"
    built(spark, uninterrupted)
    refresh.incremental_refresh(spark, frame(spark, rows), uninterrupted, "2021-01-05")
    resumed = workdir + "/resumed"
    built(spark, resumed)

    def hook(table, step):
        if (table, step) == stop_at:
            raise Stop()

    with pytest.raises(Stop):
        refresh.incremental_refresh(spark, frame(spark, rows), resumed, "2021-01-05", on_step=hook)
    refresh.incremental_refresh(spark, frame(spark, rows), resumed, "2021-01-05")
    for table in refresh.FACT_TABLES:
        assert snapshot(spark, resumed, table) == snapshot(spark, uninterrupted, table)


def test_missing_table_is_rebuilt(spark, workdir):
    results = refresh.incremental_refresh(spark, frame(spark, golden_rows()), workdir, "2021-01-05")
    assert {r.status for r in results} == {"rebuilt"}
    assert sessions_on(spark, workdir, D1) == 3


def test_lookback_filter_reaches_the_scan(spark, workdir):
    path = workdir + "/raw"
    frame(spark, golden_rows()).write.parquet(path)
    from clickmart.sources.readers import read_events

    plan = refresh.lookback_slice(read_events(spark, path), "2021-01-05")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "event_date" in plan.split("PushedFilters")[1][:200]


def test_second_refresh_of_a_day_takes_new_deliveries(spark, workdir):
    built(spark, workdir)
    refresh.incremental_refresh(spark, frame(spark, golden_rows()), workdir, "2021-01-05")
    rows = golden_rows() + [event(2, 15, 0, "u8", 800, "session_start")]
    results = refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05")
    assert {r.status for r in results} == {"merged"}
    assert sessions_on(spark, workdir, D2) == 4


def test_full_rebuild_discards_an_unfinished_refresh(spark, workdir):
    built(spark, workdir)

    def stop(table, step):
        raise Stop()

    with pytest.raises(Stop):
        refresh.incremental_refresh(spark, frame(spark, golden_rows()), workdir, "2021-01-05", on_step=stop)
    rows = golden_rows() + [event(2, 15, 0, "u8", 800, "session_start")]
    built(spark, workdir, rows)
    refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05")
    assert sessions_on(spark, workdir, D2) == 4


def test_half_written_and_missing_tables_are_built_in_their_turn(spark, workdir):
    first = refresh.table_location(workdir, "fct_sessions")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{first}/event_date=2021-01-01")
    rows = golden_rows() + [event(2, 15, 0, "u8", 800, "session_start")]
    results = refresh.incremental_refresh(spark, frame(spark, rows), workdir, "2021-01-05")
    assert {r.status for r in results} == {"rebuilt"}
    daily = refresh.read_fact(spark, workdir, "fct_daily_metrics").where(F.col("event_date") == D2).first()
    assert daily.total_sessions == sessions_on(spark, workdir, D2) == 4


def test_large_day_is_written_by_several_tasks(spark, workdir):
    from clickmart.operators.storage import write_table

    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.lit(D1).alias("event_date"), F.xxhash64("id").alias("k"))
        write_table(rows, f"{workdir}/large", ["k"])
    finally:
        spark.conf.set(setting, before)
    files = spark.read.parquet(f"{workdir}/large").select("k", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    assert files.select("file").distinct().count() > 1
