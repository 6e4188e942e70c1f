"""Staging, fact tables, reports and checks on the hand-made twelve-event fixture."""

import datetime as dt

import pytest
from fixture_events import frame, golden_rows
from pyspark.sql import functions as F

from clickmart.operators import checks, facts
from clickmart.operators.staging import stage_events
from clickmart.plans import reports

D1, D2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)


@pytest.fixture(scope="module")
def built(spark):
    staged = stage_events(frame(spark, golden_rows()))
    sessions = facts.build_sessions(staged)
    transactions = facts.build_transactions(staged)
    return {
        "staged": staged,
        "sessions": sessions,
        "transactions": transactions,
        "items": facts.build_items(staged),
        "funnel": facts.build_funnel(staged),
        "daily": facts.build_daily_metrics(sessions, transactions),
    }


def test_staging_keeps_every_event(built):
    assert built["staged"].count() == 12
    row = built["staged"].where(F.col("event_name") == "page_view").first()
    assert row.session_engaged == "1"  # integer slot written as text
    assert row.ga_session_id == 300


def test_sessions(built):
    rows = {(r.event_date, r.user_pseudo_id): r for r in built["sessions"].collect()}
    assert len(rows) == 6
    u1 = rows[(D1, "u1")]
    assert (u1.unique_event_types, u1.total_events, u1.max_engagement_time_msec, u1.is_engaged) == (4, 5, 1200, 1)
    assert (u1.traffic_source, u1.traffic_medium) == ("search", "referral")  # independent maxima
    assert (u1.is_bounced, u1.has_purchase) == (False, True)
    u2 = rows[(D1, "u2")]
    assert (u2.max_engagement_time_msec, u2.is_engaged, u2.is_bounced) == (None, 0, True)
    assert rows[(D1, "u3")].is_bounced and not rows[(D2, "u3")].is_bounced  # midnight split
    assert rows[(D2, "u3")].is_engaged == 1
    assert not rows[(D2, "u4")].is_bounced and rows[(D2, "u4")].has_purchase


def test_transactions_items_funnel(built):
    assert built["transactions"].count() == 4
    assert built["items"].count() == 6
    assert built["funnel"].count() == 5


def test_daily_metrics(built):
    rows = {r.event_date: r for r in built["daily"].collect()}
    assert set(rows) == {D1, D2}
    d1, d2 = rows[D1], rows[D2]
    assert (d1.total_sessions, d1.bounced_sessions, d1.converting_sessions) == (3, 2, 1)
    assert d1.bounce_rate == pytest.approx(2 / 3)
    assert (d1.total_purchases, d1.total_revenue_usd, d1.total_items_purchased) == (2, 72.5, 7)
    assert d1.conversion_rate == pytest.approx(2 / 3) and d1.avg_order_value == 36.25
    assert (d2.total_sessions, d2.bounced_sessions, d2.converting_sessions) == (3, 0, 2)
    assert (d2.total_purchases, d2.total_revenue_usd, d2.total_items_purchased) == (0, 0.0, 0)
    assert d2.conversion_rate is None and d2.avg_order_value is None


def test_reports(built):
    daily = built["daily"]
    assert reports.kpi_revenue(daily).first()[0] == 72.5
    assert reports.kpi_items(daily).first()[0] == 7
    assert reports.kpi_conversion(daily).first()[0] == 33.33
    assert reports.kpi_avg_order_value(daily).first()[0] == 36.25
    assert reports.kpi_bounced(daily).first()[0] == 2
    assert [tuple(r) for r in reports.top_items(built["items"]).collect()] == [
        ("Mug", 5, 50.0, 2),
        ("Cap", 2, 20.0, 1),
    ]
    assert [r.sessions for r in reports.funnel_report(built["funnel"]).collect()] == [3, 1, 0, 1, 0, 0, 3]
    assert [tuple(r) for r in reports.revenue_by_date(daily).collect()] == [(D1, 72.5, 2, 36.25), (D2, 0.0, 0, None)]
    assert [tuple(r) for r in reports.visits_by_date(daily).collect()] == [(D1, 3, 2), (D2, 3, 0)]
    assert [tuple(r) for r in reports.conversion_by_date(daily).collect()] == [(D1, 66.67), (D2, None)]


def test_checks(built):
    tables = {
        "stg_events": built["staged"],
        "fct_sessions": built["sessions"],
        "fct_transactions": built["transactions"],
        "fct_items": built["items"],
        "fct_funnel": built["funnel"],
        "fct_daily_metrics": built["daily"],
    }
    results = {(r.table_name, r.column_name, r.check_name): r.failures for r in checks.run_checks(tables).collect()}
    assert len(results) == 10
    assert results.pop(("fct_items", "item_name", "not_null")) == 1
    assert set(results.values()) == {0}
    with pytest.raises(checks.ChecksFailed):
        checks.assert_passed(checks.run_checks(tables))


def test_empty_input(spark):
    staged = stage_events(frame(spark, []))
    sessions, transactions = facts.build_sessions(staged), facts.build_transactions(staged)
    daily = facts.build_daily_metrics(sessions, transactions)
    for report in (reports.kpi_revenue, reports.kpi_items, reports.kpi_conversion,
                   reports.kpi_avg_order_value, reports.kpi_bounced):
        assert [tuple(r) for r in report(daily).collect()] == [(None,)]
    assert [r.sessions for r in reports.funnel_report(facts.build_funnel(staged)).collect()] == [0] * 7
    assert reports.revenue_by_date(daily).count() == 0
