"""Checks taken while writing, order lookups, backfills from daily shards and the dashboard cube. All events are made up."""

import datetime as dt

from fixture_events import event, frame, golden_rows, item

from clickmart.operators import facts, refresh
from clickmart.operators.backfill import metrics_of_days
from clickmart.operators.checked_build import build_and_check
from clickmart.operators.checks import run_checks
from clickmart.operators.order_lookup import find_order
from clickmart.operators.staging import stage_events
from clickmart.plans.cube import dashboard_cube


def test_counts_of_the_write_equal_checks_of_the_stored_tables(spark, workdir):
    raw = frame(spark, golden_rows() + [event(2, 8, 0, "u8", 800, None)])
    report = build_and_check(spark, raw, workdir).collect()
    stored = {table: refresh.read_fact(spark, workdir, table) for table in refresh.FACT_TABLES}
    summed = {}
    for r in report:
        key = (r.table_name, r.column_name, r.check_name)
        summed[key] = summed.get(key, 0) + r.failures
    assert summed == {(r[0], r[1], r[2]): r.failures for r in run_checks({"stg_events": stage_events(raw), **stored}).collect()}
    counts = {(r.table_name, r.event_date): r.row_count for r in refresh.stored_day_counts(spark, workdir).collect()}
    assert {(r.table_name, r.event_date): r.rows_checked for r in report if r.table_name != "stg_events"} == counts
    failed = {(r.table_name, r.column_name, r.event_date.day): r.failures for r in report if r.failures}
    assert failed == {("stg_events", "event_name", 2): 1, ("fct_items", "item_name", 1): 1}


def test_a_build_of_no_events_reports_nothing(spark, workdir):
    assert build_and_check(spark, frame(spark, []), f"{workdir}/none").count() == 0
    visits = build_and_check(spark, frame(spark, [event(1, 9, 0, "u1", 1, "page_view")]), f"{workdir}/no-orders").collect()
    assert "fct_items" not in {row.table_name for row in visits} and len(visits) == 6


def rows_scanned(df):
    """Rows that the scans of a collected query gave out, before Spark's own filter."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().get("numOutputRows").get().value() for i in range(leaves.size()))


def test_an_order_lookup_skips_files_without_the_order(spark, workdir):
    # ids are scattered over the days, so that value ranges alone rule out no file
    orders = [(n % 5 + 1, f"T{n * 7919 % 1000:03d}") for n in range(1000)]
    lines = [item("A", "Mug", 1.0, 1, 1.0), item("B", None, 2.0, None, None)]
    rows = [event(day, 9, 0, "u1", 1, "purchase", order=(name, 3.0, 2), items=lines) for day, name in orders]
    rows.append(event(6, 9, 0, None, 1, "purchase", order=("T500", 3.0, None), items=[]))
    refresh.full_refresh(spark, frame(spark, rows), workdir, tables=("fct_transactions", "fct_items"))
    found = find_order(spark, workdir, "T500")
    day = dt.date(2021, 1, next(day for day, name in orders if name == "T500"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("fct_items", day, "u1", "A", "Mug", 1, 1.0), ("fct_items", day, "u1", "B", None, None, None),
        ("fct_transactions", day, "u1", None, None, 2, 3.0), ("fct_transactions", dt.date(2021, 1, 6), None, None, None, None, 3.0),
    ], key=str)
    assert rows_scanned(found) <= 700  # one of five days in each table, of 3,001 rows
    assert find_order(spark, workdir, "T5000").collect() == [] and rows_scanned(find_order(spark, workdir, "T5000")) <= 600


def test_a_backfill_reads_only_the_days_of_its_period(spark, workdir):
    rows = golden_rows() + [event(1, 13, 0, None, 900, "session_start", export_day=20)]
    for day in (1, 2, 3):
        shard = f"{workdir}/events_2021010{day}" + (".parquet" if day == 2 else "")
        frame(spark, [r for r in rows if r["event_date"] == f"2021010{day}"]).write.parquet(shard)
    for name in ("events_20210104", "events_20201231", "events_intraday_20210102", "events_2021010"):
        with open(f"{workdir}/{name}", "w") as broken:
            broken.write("not a Parquet file")
    staged = stage_events(frame(spark, rows))
    daily = facts.build_daily_metrics(facts.build_sessions(staged), facts.build_transactions(staged))
    expected = sorted(map(tuple, daily.where("event_date <= '2021-01-02'").collect()))
    assert sorted(map(tuple, metrics_of_days(spark, workdir, "2021-01-01", "2021-01-02").collect())) == expected
    assert len(expected) == 2
    assert metrics_of_days(spark, workdir, "2022-01-01", "2022-01-31").collect() == []


def test_a_cube_of_nothing_has_a_grand_total(spark):
    staged = stage_events(frame(spark, []))
    cube = dashboard_cube(facts.build_sessions(staged), facts.build_transactions(staged)).collect()
    assert [tuple(row) for row in cube] == [("", None, None, None, None, 0, 0, 0, 0, 0.0)]
