"""Events delivered more than once, on made-up rows."""

from fixture_events import event, frame

from clickmart.operators import refresh
from clickmart.plans.audits import distinct_events, store_distinct_events, store_distinct_staged


def test_copies_are_stored_once_with_one_shuffle(spark, workdir):
    once, twice = event(1, 9, 0, "u1", 1, "page_view"), event(2, 9, 0, None, None, "purchase", order=("T1", 5.0, 1))
    same_time = event(2, 9, 0, "u2", None, "purchase", order=("T2", 5.0, 1))
    raw = frame(spark, [once, twice, same_time, twice])
    stored = store_distinct_events(raw, f"{workdir}/distinct")
    got = {(r.event_date, r.user_pseudo_id, r.ecommerce and r.ecommerce.transaction_id, r.copies) for r in stored.collect()}
    assert got == {("20210101", "u1", None, 1), ("20210102", None, "T1", 2), ("20210102", "u2", "T2", 1)}
    plan = distinct_events(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1


def test_a_build_can_leave_out_copies_and_crawlers(spark, workdir):
    twice, bot = event(1, 9, 0, "u1", 1, "page_view"), event(1, 9, 0, "bot", 1, "page_view")
    nobody = event(1, 9, 0, None, 1, "page_view")
    other_city = event(1, 9, 0, "u1", 1, "page_view")  # differs in a column that no fact table has
    other_city["geo"] = {"country": None, "city": "Elsewhere"}
    raw = frame(spark, [twice, twice, bot, nobody, other_city])
    crawlers = spark.createDataFrame([("bot",)], "user_pseudo_id string")
    refresh.full_refresh(spark, raw, f"{workdir}/new", stage=lambda rows: store_distinct_staged(rows, crawlers, f"{workdir}/kept"))
    sessions = refresh.read_fact(spark, f"{workdir}/new", "fct_sessions").collect()
    assert {(r.user_pseudo_id, r.total_events) for r in sessions} == {("u1", 2), (None, 1)}
