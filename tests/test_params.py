"""Parameter-bag lookups: slots, missing keys, empty bags and repeated keys."""

import pytest
from fixture_events import event, frame, param
from pyspark.errors import PySparkException

from clickmart.operators import facts
from clickmart.operators.staging import stage_events


def staged_one(spark, **kw):
    return stage_events(frame(spark, [event(1, 10, 0, "u", None, "page_view", **kw)]))


def test_missing_and_wrong_slot_give_null(spark):
    row = staged_one(spark, params=[param("ga_session_id", s="123"), param("page_title", i=5)]).first()
    assert row.ga_session_id is None  # id sent in the string slot
    assert row.page_title is None  # value only in the integer slot
    assert row.page_location is None


def test_null_and_empty_bags(spark):
    rows = [event(1, 10, 0, "u", None, "page_view"), event(1, 10, 0, "u", None, "page_view")]
    rows[1]["event_params"] = None
    staged = stage_events(frame(spark, rows))
    assert [r.ga_session_id for r in staged.collect()] == [None, None]
    assert facts.build_sessions(staged).count() == 0


def test_session_engaged_text(spark):
    row = staged_one(spark, params=[param("session_engaged", s="true")]).first()
    assert row.session_engaged == "true"
    sessions = facts.build_sessions(
        stage_events(frame(spark, [event(1, 10, 0, "u", 1, "page_view", params=[param("session_engaged", s="true")])]))
    )
    assert sessions.first().is_engaged == 0


def test_repeated_unread_key_is_fine(spark):
    row = staged_one(spark, params=[param("debug_mode", i=1), param("debug_mode", i=1), param("page_title", s="t")]).first()
    assert row.page_title == "t"


def test_repeated_read_key_raises(spark):
    # Made up for the test: a deliberately broken bag.
    df = staged_one(spark, params=[param("page_title", s="a"), param("page_title", s="b")])
    with pytest.raises(PySparkException):
        df.select("page_title").collect()


def test_all_null_names_session_is_bounced(spark):
    rows = [event(1, 10, 0, "u", 7, None), event(1, 10, 5, "u", 7, None)]
    s = facts.build_sessions(stage_events(frame(spark, rows))).first()
    assert s.is_bounced and s.unique_event_types == 0 and s.total_events == 2


def test_bad_date_text_raises(spark):
    row = event(1, 10, 0, "u", 7, "page_view")
    row["event_date"] = "20210230"  # made up for the test: a date that does not exist
    with pytest.raises(Exception):
        facts.build_sessions(stage_events(frame(spark, [row]))).collect()


def test_stage_plan_has_no_shuffle(spark):
    plan = staged_one(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_staging_column_count(spark):
    assert len(staged_one(spark).columns) == 25
