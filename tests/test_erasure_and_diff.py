"""Deletion requests, and comparing two builds of the fact tables. All events, customers and profiles are made up."""

import pytest
from fixture_events import event, frame, golden_rows
from pyspark.sql import functions as F

from clickmart.operators import erasure, refresh
from clickmart.operators.build_diff import compare_builds, compare_tables
from clickmart.sources import schemas

REQUESTED = "user_id IN ('c7', 'c17')"


def profile(browser, user, day):
    row = dict.fromkeys(field.name for field in schemas.USER_SNAPSHOTS.fields)
    return row | {"user_pseudo_id": browser, "user_id": user, "occurrence_date": f"202101{day:02d}"}


def signed_in(row, user):
    return row | {"user_id": user}


def store(spark, root):
    events = golden_rows() + [
        signed_in(event(1, 14, 0, "u2", 201, "page_view"), "c7"),  # u2 belongs to c7 by its events
        signed_in(event(4, 14, 0, "shared", 1, "page_view"), "c8"),  # by a profile, c17 used this browser too
        signed_in(event(5, 14, 0, "own", 1, "page_view"), "c8"),  # the same c8 on a browser of their own stays
        signed_in(event(5, 15, 0, None, 2, "page_view"), "c7"),
        event(5, 16, 0, None, 3, "page_view"),
    ]
    profiles = [profile("u2", None, 1), profile("shared", "c17", 2), profile("shared", "c8", 3), profile("own", "c8", 3), profile(None, None, 3)]
    raw = frame(spark, events)
    erasure.store_source(raw, root, "web_events")
    erasure.store_source(spark.createDataFrame(profiles, schemas.USER_SNAPSHOTS), root, "user_snapshots")
    refresh.full_refresh(spark, raw, root)
    gone = {"u2", "shared"}
    return [e for e in events if e["user_pseudo_id"] not in gone and e["user_id"] != "c7"]


def facts_of(spark, root):
    return {t: sorted((tuple(r) for r in refresh.read_fact(spark, root, t).collect()), key=str) for t in refresh.FACT_TABLES}


def erase(spark, root):
    return erasure.erase_customers(spark, root, F.expr(REQUESTED))


def test_nothing_of_an_erased_customer_is_left(spark, workdir):
    root, rebuilt = f"{workdir}/stored", f"{workdir}/rebuilt"
    remaining = frame(spark, store(spark, root))
    refresh.full_refresh(spark, remaining, rebuilt)
    report = {(r.table_name, r.data_date.day): (r.rows_before, r.rows_after) for r in erase(spark, root).collect()}
    assert facts_of(spark, root) == facts_of(spark, rebuilt)
    assert sorted(erasure.read_source(spark, root, "web_events").collect(), key=str) == sorted(remaining.collect(), key=str)
    left = erasure.read_source(spark, root, "user_snapshots").select("user_pseudo_id", "user_id").collect()
    assert sorted(map(tuple, left), key=str) == [("own", "c8"), (None, None)]
    sources = {key: counts for key, counts in report.items() if not key[0].startswith("fct_")}
    assert sources == {
        ("web_events", 1): (9, 7), ("web_events", 4): (1, 0), ("web_events", 5): (3, 2),
        ("user_snapshots", 1): (1, 0), ("user_snapshots", 2): (1, 0), ("user_snapshots", 3): (3, 2),
    }
    assert report["fct_daily_metrics", 4] == (1, 0) and ("fct_sessions", 2) not in report
    assert erase(spark, root).count() == 0


@pytest.mark.parametrize("stop", [3, 6, 7], ids=["in the fact tables", "before the events", "before the last profiles"])
def test_an_erasure_that_stopped_is_finished_by_the_next(spark, workdir, monkeypatch, stop):
    root, rebuilt, calls = f"{workdir}/stored", f"{workdir}/rebuilt", []
    remaining = frame(spark, store(spark, root))
    refresh.full_refresh(spark, remaining, rebuilt)

    def counted(function):
        def call(*args, **kwargs):
            calls.append(args)
            if len(calls) == stop + 1:
                raise OSError("disk gone")
            return function(*args, **kwargs)

        return call

    monkeypatch.setattr(erasure, "rebuild_days", counted(erasure.rebuild_days))
    monkeypatch.setattr(erasure, "replace_days", counted(erasure.replace_days))
    with pytest.raises(OSError):
        erase(spark, root)
    monkeypatch.undo()
    erase(spark, root)
    assert facts_of(spark, root) == facts_of(spark, rebuilt)
    assert erasure.read_source(spark, root, "web_events").count() == remaining.count()
    assert erasure.read_source(spark, root, "user_snapshots").count() == 2


def test_every_key_counts_once_and_changes_are_found_by_column(spark):
    table = "day int, id string, text string, amount double"
    live = [(1, "same", "a", 1.0), (1, "text", "a", 1.0), (1, "null", None, None), (1, None, "a", 1.0), (1, "gone", "a", 1.0), (1, "twice", "a", 1.0)]
    new = [(1, "same", "a", 1.0 + 1e-9), (1, "text", "A", 1.1), (1, "null", None, 0.0), (1, None, "a", 1.0), (2, "new", "a", 1.0)] + [(1, "twice", "b", 2.0)] * 2
    found = compare_tables(spark.createDataFrame(live, table), spark.createDataFrame(new, table), ["day", "id"])
    assert sorted(map(tuple, found.collect())) == [("amount", 1, 1, 1, 4, 2), ("text", 1, 1, 1, 4, 1)]
    nothing = spark.createDataFrame([], table)
    assert {tuple(r)[1:] for r in compare_tables(nothing, nothing, ["day", "id"]).collect()} == {(0, 0, 0, 0, 0)}


def test_a_build_equals_itself(spark, workdir):
    refresh.full_refresh(spark, frame(spark, golden_rows()), workdir)
    rows = compare_builds(spark, workdir, workdir).collect()
    assert {r.table_name for r in rows} == set(refresh.FACT_TABLES)
    assert all(r.keys_added == r.keys_removed == r.values_changed == 0 for r in rows)
    assert {r.keys_repeated for r in rows if r.table_name == "fct_transactions"} == {1}  # T1 was sent twice
