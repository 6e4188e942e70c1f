"""Plan shapes: narrow models stay shuffle-free, the funnel report scans once, no Python in any plan."""

import pytest
from fixture_events import frame, golden_rows

from clickmart.operators import facts
from clickmart.operators.staging import stage_events
from clickmart.plans import reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("raw") / "events")
    frame(spark, golden_rows()).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def staged(spark, raw_path):
    from clickmart.sources.readers import read_events

    return stage_events(read_events(spark, raw_path))


def test_transactions_and_items_have_no_shuffle(staged):
    for df in (facts.build_transactions(staged), facts.build_items(staged)):
        assert "Exchange" not in plan_of(df)


def test_sessions_shuffle_once(staged):
    plan = plan_of(facts.build_sessions(staged))
    assert plan.count("Exchange hashpartitioning") == 1


def test_funnel_report_scans_once(staged):
    assert plan_of(reports.funnel_report(facts.build_funnel(staged))).count("FileScan") == 1


def test_session_scan_reads_only_needed_columns(staged):
    plan = plan_of(facts.build_sessions(staged))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "items" not in read_schema and "ecommerce" not in read_schema


def test_no_python_in_plans(staged):
    daily = facts.build_daily_metrics(facts.build_sessions(staged), facts.build_transactions(staged))
    for df in (daily, reports.top_items(facts.build_items(staged)), reports.kpi_conversion(daily)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
