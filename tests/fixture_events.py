"""Hand-made raw events for the golden tests.

Twelve events over three days, with values worked out by hand: a repeated
purchase row, a purchase without a session, one with no revenue, one with no
order id, one with an empty item list, a visit crossing midnight and
`session_engaged` in both value slots. The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from clickmart.sources import schemas


def us(day: int, hh: int, mm: int) -> int:
    t = dt.datetime(2021, 1, day, hh, mm, tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def param(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": None}}


def item(item_id, name, price, qty, revenue, category=None, brand=None):
    return {
        "item_id": item_id, "item_name": name, "item_brand": brand, "item_variant": None,
        "item_category": category, "price_in_usd": price, "quantity": qty, "item_revenue_in_usd": revenue,
        "item_refund_in_usd": None, "coupon": None, "item_list_name": None,
    }


def event(day, hh, mm, user, session, name, *, params=(), order=None, items=None, source=None, medium=None,
          export_day=None):
    bag = list(params)
    if session is not None:
        bag.append(param("ga_session_id", i=session))
    ecommerce = None
    if order is not None:
        tid, revenue, qty = order
        ecommerce = {
            "total_item_quantity": qty, "purchase_revenue_in_usd": revenue, "purchase_revenue": revenue,
            "refund_value_in_usd": None, "shipping_value_in_usd": None, "tax_value_in_usd": None,
            "unique_items": None, "transaction_id": tid,
        }
    return {
        "event_date": f"202101{day:02d}",
        "event_timestamp": us(day, hh, mm),
        "event_name": name,
        "event_params": bag,
        "user_id": None,
        "user_pseudo_id": user,
        "user_first_touch_timestamp": None,
        "device": None,
        "geo": None,
        "traffic_source": {"name": None, "medium": medium, "source": source},
        "stream_id": "s1",
        "platform": "WEB",
        "ecommerce": ecommerce,
        "items": items,
        "export_date": f"202101{(export_day or day):02d}",
    }


MUG_CAP = [item("A", "Mug", 10.0, 2, 20.0), item("B", "Cap", 10.0, 1, 10.0)]


def golden_rows():
    return [
        event(1, 10, 0, "u1", 100, "session_start", source="search", medium="cpc"),
        event(1, 10, 1, "u1", 100, "view_item", source="blog", medium="referral",
              params=[param("engagement_time_msec", i=500), param("session_engaged", s="1")]),
        event(1, 10, 2, "u1", 100, "add_to_cart", params=[param("engagement_time_msec", i=1200)]),
        event(1, 10, 3, "u1", 100, "purchase", order=("T1", 30.0, 3), items=MUG_CAP),
        event(1, 10, 4, "u1", 100, "purchase", order=("T1", 30.0, 3), items=MUG_CAP),
        event(1, 11, 0, "u2", 200, "session_start"),
        event(1, 12, 0, "u7", None, "purchase", order=("T4", 12.5, 1), items=[item("C", None, 12.5, 1, 12.5)]),
        event(1, 23, 59, "u3", 300, "session_start"),
        event(2, 0, 1, "u3", 300, "page_view", params=[param("session_engaged", i=1)]),
        event(2, 9, 0, "u4", 400, "purchase", order=("T2", None, 1), items=[item("D", "Mug", 10.0, 1, 10.0)]),
        event(2, 9, 30, "u5", 500, "purchase", order=(None, 5.0, 1), items=[item("B", "Cap", 5.0, 1, 5.0)]),
        event(3, 8, 0, "u6", None, "purchase", order=("T3", 8.0, 1), items=[]),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)
