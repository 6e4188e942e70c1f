"""Shareable events, profile periods, the order ledger and cart reminders on small tables. All rows are made up."""

import datetime as dt
import random

from fixture_events import event, frame, item, param

from clickmart.plans.products import cart_reminders
from clickmart.plans.profiles import profile_history
from clickmart.plans.revenue import order_ledger
from clickmart.plans.sharing import shareable_events
from clickmart.sources import schemas


def test_rare_places_are_hidden_and_visitors_have_stand_ins(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(600):
        row = event(1, 10, 0, rng.choice([None, *(f"u{n}" for n in range(60))]), 1, "page_view", params=[param("page_location", s="HTTPS://Shop.com/A?user=5#x")])
        country = rng.choice([None, "Peru", "Peru", "Chile", "Fiji"])
        rows.append(row | {"geo": {"continent": None, "country": country, "region": None, "city": rng.choice([None, "Lima", "Arica", "Suva"])}})
    rows = [r for r in rows if r["geo"]["country"] != "Fiji" or r["user_pseudo_id"] in ("u1", "u2", None)]
    rows = [r for r in rows if r["geo"]["city"] != "Suva" or r["user_pseudo_id"] in {None, *(f"u{n}" for n in range(9))}]
    rows.append(event(1, 10, 0, "u1", 1, "page_view"))  # no geo at all

    def visitors(*place):
        found = [r for r in rows if all((r["geo"] or {}).get(k) == v for k, v in place)]
        return len({r["user_pseudo_id"] for r in found} - {None})

    expected = []
    for r in rows:
        country, city = (r["geo"] or {}).get("country"), (r["geo"] or {}).get("city")
        hide_country = country is not None and visitors(("country", country)) < 10
        hide_city = city is not None and visitors(("country", country), ("city", city)) < 10
        expected.append((r["user_pseudo_id"], "<Other>" if hide_country else country, "<Other>" if hide_city else city))
    shared = shareable_events(frame(spark, rows), "made-up secret").collect()
    names = {r.visitor for r in shared} - {None}
    assert len(names) == len({r["user_pseudo_id"] for r in rows} - {None}) and not any("u1" == name for name in names)
    assert sorted((r.visitor is None, r.country or "", r.city or "") for r in shared) == sorted((u is None, c or "", t or "") for u, c, t in expected)
    assert {r.page for r in shared} == {"https://shop.com/A", None}
    other = {r.visitor for r in shareable_events(frame(spark, rows), "another secret").collect()} - {None}
    assert not names & other
    assert shareable_events(frame(spark, []), "made-up secret").count() == 0


def snapshot(user, day, country, active=0, occurred="20240101"):
    return {
        "user_pseudo_id": user, "user_id": None, "stream_id": "s",
        "user_info": {"last_active_timestamp": active, "user_first_touch_timestamp": 0, "first_purchase_date": None},
        "device": {"category": "mobile", "operating_system": None, "language": None},
        "geo": country and {"continent": None, "country": country, "region": None, "city": None},
        "audiences": [], "occurrence_date": occurred, "last_updated_date": f"202401{day:02d}",
    }


def test_profiles_have_one_period_for_each_time_they_stay_the_same(spark):
    rows = [
        snapshot("a", 1, "Peru"), snapshot("a", 3, "Peru"), snapshot("a", 5, None), snapshot("a", 6, None),
        snapshot("a", 9, "Chile", active=1), snapshot("a", 9, "Peru", active=2), snapshot("b", 4, None),
    ]
    got = profile_history(spark.createDataFrame(rows[::-1] + rows, schemas.USER_SNAPSHOTS)).collect()
    day = lambda n: dt.date(2024, 1, n)
    assert sorted((r.user_pseudo_id, r.valid_from, r.valid_to, r.country) for r in got) == [
        ("a", day(1), day(4), "Peru"), ("a", day(5), day(8), None), ("a", day(9), None, "Peru"), ("b", day(4), None, None),
    ]


def refund(day, order, value, export_day):
    row = event(day, 9, 0, None, None, "refund", order=(order, None, None), export_day=export_day)
    return row | {"ecommerce": row["ecommerce"] | {"refund_value_in_usd": value}}


def test_refunds_are_set_against_orders_once(spark):
    buy = lambda order, value: event(1, 9, 0, "u", 1, "purchase", order=(order, value, 1))
    rows = [
        buy("A", 10.0), buy("A", 12.0), buy("B", 5.0), buy("C", 8.0), buy("(not set)", 1.0),
        refund(2, "B", 5.0, 3), refund(2, "B", 5.0, 4), refund(2, "C", 3.0, 3), refund(5, "C", None, 5), refund(2, "D", 2.0, 2),
    ]
    got = {r.transaction_id: (r.purchase_rows, r.gross_usd, r.refunded_usd, r.net_usd, r.status) for r in order_ledger(frame(spark, rows)).collect()}
    assert got == {
        "A": (2, 12.0, 0.0, 12.0, "paid"), "B": (1, 5.0, 5.0, 0.0, "refunded"),
        "C": (1, 8.0, 3.0, 5.0, "part_refunded"), "D": (0, 0.0, 2.0, -2.0, "no_purchase"),
    }


def test_reminders_are_for_what_was_not_bought_since(spark):
    cart = lambda user, minute, item_id: event(1, 10, minute, user, 1, "add_to_cart", params=[param("item_id", s=item_id)])
    buy = lambda user, minute, *ids: event(1, 10, minute, user, None, "purchase", items=[item(i, "x", 1.0, 1, 1.0) for i in ids])
    rows = [
        cart("u", 1, "A"), buy("u", 2, "A", "B"), cart("u", 3, "B"), cart("u", 4, "B"), cart("u", 5, "C"), buy("u", 5, "C"),
        cart("v", 1, "A"), cart("v", 1, "old"), cart("v", 1, "unknown"), cart(None, 1, "A"), event(1, 11, 0, "v", 1, "purchase"),
    ]
    listed = [("A", "Mug", 4.0, True), ("B", "Cap", None, True), ("C", "Pen", 1.0, True), ("old", "Hat", 1.0, False)]
    catalog = spark.createDataFrame(listed, "item_id string, item_name string, list_price_usd double, is_active boolean")
    got = cart_reminders(frame(spark, rows + rows), catalog).collect()
    assert sorted((r.user_pseudo_id, r.item_id, r.added_at.minute, r.list_price_usd) for r in got) == [("u", "B", 4, None), ("v", "A", 1, 4.0)]
