"""What the purchase model knows of a session, worked out by hand on made-up events."""

from fixture_events import event, frame, param

from clickmart.operators.facts import build_sessions
from clickmart.operators.staging import stage_events
from clickmart.plans.models import session_features


def test_only_what_is_known_before_checkout_counts(spark):
    def number(n):
        return [param("ga_session_number", i=n)]

    rows = [
        event(1, 9, 0, "u1", 1, "session_start", params=number(1)),
        event(1, 9, 5, "u1", 1, "purchase", order=("T1", 5.0, 1)),
        event(2, 9, 0, "u1", 2, "page_view", params=number(2)),
        event(2, 9, 1, "u1", 2, "begin_checkout", params=number(7)),  # comes with the checkout, so it is not known before
        event(2, 9, 2, "u1", 2, "page_view"),
        event(3, 9, 0, "u1", 3, "purchase", order=("T2", 5.0, 1)),
        event(4, 9, 0, "u1", 6, "page_view"),
        event(1, 9, 0, None, 4, "purchase", order=("T3", 5.0, 1)),
        event(2, 9, 0, None, 5, "page_view"),
    ]
    staged = stage_events(frame(spark, rows))
    got = {
        r.ga_session_id: (r.f_events, r.f_page_view, r.f_session_number, r.f_prior_sessions, r.f_prior_purchases)
        for r in session_features(staged, build_sessions(staged)).collect()
    }
    assert got == {1: (1, 0, 1, 0, 0), 2: (1, 1, 2, 1, 1), 3: (0, 0, 0, 2, 1), 4: (0, 0, 0, 0, 0), 5: (1, 1, 0, 0, 0), 6: (1, 1, 0, 3, 2)}
