"""Repair of stored tables after late deliveries, and recovery of lost session ids. All events are made up."""

import datetime as dt
import random

import pytest
from fixture_events import event, frame, golden_rows, param

from clickmart.operators import facts, refresh, repair
from clickmart.operators.session_recovery import recover_session_ids

DAY = {n: dt.date(2021, 1, n) for n in range(1, 8)}


def snapshot(spark, root):
    return {t: sorted((tuple(r) for r in refresh.read_fact(spark, root, t).collect()), key=str) for t in refresh.FACT_TABLES}


def late_rows():
    """Events of days 1 to 5 that arrive on day 20: a NULL browser, a repeated order, a new day and a changed session."""
    return [
        event(1, 10, 5, "u1", 100, "view_item", export_day=20),
        event(1, 13, 0, None, 900, "session_start", export_day=20),
        event(1, 10, 3, "u1", 100, "purchase", order=("T1", 30.0, 3), items=[], export_day=20),
        event(5, 9, 0, "u9", 950, "session_start", export_day=20),
    ]


def test_repaired_tables_equal_a_full_rebuild(spark, workdir):
    rows = golden_rows() + [event(1, 12, 30, None, 910, "session_start")]
    everything = frame(spark, rows + late_rows())
    repaired, rebuilt = f"{workdir}/repaired", f"{workdir}/rebuilt"
    refresh.full_refresh(spark, everything, repaired, delivered_by="2021-01-05")
    refresh.full_refresh(spark, everything, rebuilt)
    untouched = snapshot(spark, repaired)
    report = {(r.table_name, r.event_date): (r.rows_before, r.rows_after) for r in repair.repair_late_days(spark, everything, repaired).collect()}
    assert snapshot(spark, repaired) == snapshot(spark, rebuilt) != untouched
    assert report == {
        ("fct_sessions", DAY[1]): (4, 5), ("fct_sessions", DAY[5]): (0, 1),
        ("fct_transactions", DAY[1]): (3, 4), ("fct_items", DAY[1]): (5, 5),
        ("fct_funnel", DAY[1]): (4, 5), ("fct_funnel", DAY[5]): (0, 1),
        ("fct_daily_metrics", DAY[1]): (1, 1), ("fct_daily_metrics", DAY[5]): (0, 1),
    }


def test_a_second_repair_finds_nothing_to_do(spark, workdir):
    everything = frame(spark, golden_rows() + late_rows())
    refresh.full_refresh(spark, everything, workdir, delivered_by="2021-01-05")
    repair.repair_late_days(spark, everything, workdir)
    done = snapshot(spark, workdir)
    assert repair.repair_late_days(spark, everything, workdir).count() == 0
    again = repair.repair_late_days(spark, everything, workdir, since="2021-01-05")  # the same days once more
    assert all(r.rows_before == r.rows_after for r in again.collect()) and snapshot(spark, workdir) == done


def test_a_repair_that_stopped_is_finished_by_the_next(spark, workdir, monkeypatch):
    everything = frame(spark, golden_rows() + late_rows())
    stopped, rebuilt = f"{workdir}/stopped", f"{workdir}/rebuilt"
    refresh.full_refresh(spark, everything, rebuilt)
    refresh.full_refresh(spark, everything, stopped, delivered_by="2021-01-05")
    replace = repair.replace_days

    def failing(df, path, *rest):
        if path.endswith("fct_items"):
            raise OSError("disk gone")
        replace(df, path, *rest)

    monkeypatch.setattr(repair, "replace_days", failing)
    with pytest.raises(OSError):
        repair.repair_late_days(spark, everything, stopped)
    monkeypatch.undo()
    repair.repair_late_days(spark, everything, stopped)
    assert snapshot(spark, stopped) == snapshot(spark, rebuilt)


def test_a_day_without_rows_ends_up_empty_and_others_stay(spark, workdir):
    refresh.full_refresh(spark, frame(spark, golden_rows()), workdir)
    before = snapshot(spark, workdir)["fct_sessions"]
    none = refresh.read_fact(spark, workdir, "fct_sessions").limit(0)
    repair.replace_days(none, refresh.table_location(workdir, "fct_sessions"), [DAY[1], DAY[6]])
    assert snapshot(spark, workdir)["fct_sessions"] == [r for r in before if r[0] != DAY[1]]


def test_a_repair_needs_a_build(spark, workdir):
    with pytest.raises(ValueError, match="no finished build"):
        repair.repair_late_days(spark, frame(spark, golden_rows()), workdir)


def test_recovered_ids_equal_a_plain_search(spark):
    rng = random.Random(7)
    texts = ["77", "1" * 18, "1" * 19, "7a", "", " 7", "７", "7\n"]
    rows = []
    for _ in range(900):
        minute = rng.choice([0, 1, 2, 29, 30, 31, 59]) + 60 * rng.randint(0, 6)
        browser = rng.choice(["big"] * 5 + ["u1", "u2", None])
        kind = rng.random()
        extra = [param("ga_session_id", s=rng.choice(texts))] if kind < 0.1 else []
        session = rng.randint(1, 50) if 0.1 <= kind < 0.3 else None
        rows.append(event(rng.choice([1, 2]), minute // 60, minute % 60, browser, session, "page_view", params=extra))
    expected = []
    for row in rows:
        bag = {p["key"]: p["value"] for p in row["event_params"]}.get("ga_session_id")
        if bag and bag["int_value"] is not None:
            expected.append((row["event_timestamp"], row["user_pseudo_id"], bag["int_value"], None))
            continue
        sent, at = bag and bag["string_value"], row["event_timestamp"]
        if sent and len(sent) <= 18 and set(sent) <= set("0123456789"):
            expected.append((at, row["user_pseudo_id"], int(sent), "text"))
            continue
        near = [
            (other["event_timestamp"], p["value"]["int_value"])
            for other in rows
            if row["user_pseudo_id"] is not None and other["user_pseudo_id"] == row["user_pseudo_id"]
            for p in other["event_params"]
            if p["value"]["int_value"] is not None and abs(other["event_timestamp"] - at) <= 30 * 60 * 1_000_000
        ]
        before = max((x for x in near if x[0] <= at), default=None)
        after = min((x for x in near if x[0] > at), key=lambda x: (x[0], -x[1]), default=None)
        found, method = (before, "before") if before else (after, "after") if after else ((0, None), "none")
        expected.append((at, row["user_pseudo_id"], found[1], method))
    got = recover_session_ids(frame(spark, rows)).selectExpr("unix_micros(event_timestamp)", "user_pseudo_id", "ga_session_id", "id_method")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert {method for *_, method in expected} == {None, "text", "before", "after", "none"}
    assert recover_session_ids(frame(spark, [])).count() == 0


def test_a_purchase_without_session_id_joins_its_session(spark):
    rows = [event(1, 10, 0, "u1", 5, "session_start"), event(1, 10, 9, "u1", None, "purchase", order=("T1", 3.0, 1))]
    sessions = facts.build_sessions(recover_session_ids(frame(spark, rows))).collect()
    assert [(r.ga_session_id, r.total_events, r.has_purchase) for r in sessions] == [(5, 2, True)]
