"""Iterative, ranking and windowed jobs checked against brute-force Python on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from fixture_events import event, frame, item, param
from pyspark.sql import functions as F

from clickmart.functions.urls import page_path, url_host
from clickmart.operators.graph import connected_components, page_rank
from clickmart.operators.ranking import global_row_number
from clickmart.operators.staging import stage_events
from clickmart.plans import approx, customers, products, profiles, traffic


def test_global_row_number(spark):
    rng = random.Random(1)
    rows = [(f"k{i:03d}", rng.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.i for r in global_row_number(df, [F.col("v").desc(), F.col("k")], "i", partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {k: i for i, (k, _) in enumerate(expected)}


def test_connected_components(spark):
    rng = random.Random(2)
    browsers = [f"b{i:02d}" for i in range(40)]
    edges = [(rng.choice(browsers), f"c{rng.randint(0, 14)}") for _ in range(30)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for b, c in edges:
        parent[find(b)] = find(c)
    groups = {}
    for b in browsers:
        groups.setdefault(find(b), []).append(b)
    expected = {b: min(groups[find(b)]) for b in browsers}
    labels = connected_components(
        spark.createDataFrame([(b,) for b in browsers], "browser string"),
        spark.createDataFrame(edges, "browser string, customer string"),
    )
    assert {r.browser: r.label for r in labels.collect()} == expected


def test_page_rank(spark):
    nodes = ["a", "b", "c", "d", "e"]  # e has no out-edges
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 3.0), ("c", "e", 1.0)]
    n = len(nodes)
    idx = {p: i for i, p in enumerate(nodes)}
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0) + w
    r = np.full(n, 1 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * sum(r[idx[p]] for p in nodes if p not in out) / n
        for s, d, w in edges:
            new[idx[d]] += 0.85 * r[idx[s]] * w / out[s]
        if np.abs(new - r).max() <= 1e-12:
            r = new
            break
        r = new
    got = page_rank(
        spark.createDataFrame([(p,) for p in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight double"),
        tolerance=1e-12,
    )
    ranks = {row.node: row.rank for row in got.collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    for p in nodes:
        assert ranks[p] == pytest.approx(r[idx[p]], abs=1e-9)


def test_active_users(spark):
    rng = random.Random(3)
    days = [dt.date(2024, 11, 1) + dt.timedelta(days=d) for d in range(60)]
    rows = []
    for u in range(25):
        for d in rng.sample(range(60), rng.randint(1, 12)):
            rows.append(event(1, 10, 0, f"u{u}", 1, "page_view"))
            rows[-1]["event_date"] = days[d].strftime("%Y%m%d")
    for day in ("20241028", "20250110"):  # events without a browser count as days of the period
        rows.append(event(1, 10, 0, None, 1, "page_view") | {"event_date": day})
    got = {r.event_date: r for r in customers.active_users(frame(spark, rows)).collect()}
    active = {}
    for r in rows:
        if r["user_pseudo_id"]:
            active.setdefault(dt.datetime.strptime(r["event_date"], "%Y%m%d").date(), set()).add(r["user_pseudo_id"])
    lo, hi = dt.date(2024, 10, 28), dt.date(2025, 1, 10)
    assert set(got) == {lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)}
    for day, row in got.items():
        def window(k):
            return set().union(*[active.get(day - dt.timedelta(days=i), set()) for i in range(k)])
        assert (row.dau, row.wau, row.mau) == (len(active.get(day, ())), len(window(7)), len(window(28)))


def test_audience_sizes(spark):
    rng = random.Random(4)
    day_us = 86_400_000_000
    base = int(dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    snaps = []
    for u in range(15):
        auds = []
        for _ in range(rng.randint(0, 4)):
            start = base + rng.randint(-5, 95) * day_us + rng.randint(0, day_us)
            expiry = None if rng.random() < 0.3 else start + rng.randint(0, 30) * day_us
            auds.append({"id": rng.randint(1, 2), "name": "A", "membership_start_timestamp_micros": start,
                         "membership_expiry_timestamp_micros": expiry, "npa": rng.random() < 0.5})
        snaps.append({"user_pseudo_id": f"u{u}", "user_id": None, "stream_id": "s",
                      "user_info": {"last_active_timestamp": 0, "user_first_touch_timestamp": 0, "first_purchase_date": None},
                      "device": {"category": None, "operating_system": None, "language": None}, "geo": None,
                      "audiences": auds, "occurrence_date": "20241101", "last_updated_date": "20241101"})
    from clickmart.sources import schemas

    got = {(r.report_date, r.audience_id): (r.members, r.npa_members)
           for r in profiles.audience_sizes(spark.createDataFrame(snaps, schemas.USER_SNAPSHOTS)).collect()}
    expected = {}
    for d in range(92):
        noon = base + d * day_us + day_us // 2
        day = dt.date(2024, 11, 1) + dt.timedelta(days=d)
        for aid in (1, 2):
            members, npa = set(), set()
            for s in snaps:
                for a in s["audiences"]:
                    if a["id"] == aid and a["membership_start_timestamp_micros"] <= noon and (
                        a["membership_expiry_timestamp_micros"] is None or noon < a["membership_expiry_timestamp_micros"]
                    ):
                        members.add(s["user_pseudo_id"])
                        if a["npa"]:
                            npa.add(s["user_pseudo_id"])
            if members:
                expected[(day, aid)] = (len(members), len(npa))
    assert got == expected


def strict_funnel(sessions):
    from clickmart.operators.facts import FUNNEL_STEPS

    counts = [0] * 7
    for evs in sessions.values():
        t = None
        for k, step in enumerate(FUNNEL_STEPS):
            times = [ts for name, ts in evs if name == step and (t is None or ts >= t)]
            if not times:
                break
            t = min(times)
            counts[k] += 1
    return counts


def test_ordered_funnel(spark):
    from clickmart.operators.facts import FUNNEL_STEPS

    rng = random.Random(5)
    rows, sessions = [], {}
    for s in range(60):
        for _ in range(rng.randint(1, 8)):
            name = rng.choice(FUNNEL_STEPS[:5] + ("page_view",))
            mm = rng.randint(0, 50)
            rows.append(event(1, 10, mm, f"u{s % 7}", s, name))
            sessions.setdefault(s, []).append((name, mm))
    got = traffic.ordered_funnel(stage_events(frame(spark, rows))).collect()
    assert [r.sessions for r in got] == strict_funnel(sessions)
    assert got[0].step_rate == (1.0 if got[0].sessions else None)


def test_top_paths(spark):
    rows = [
        event(1, 10, 0, "u1", 1, "session_start"), event(1, 10, 1, "u1", 1, "view_item"),
        event(1, 10, 2, "u1", 1, "purchase"), event(1, 10, 3, "u1", 1, "page_view"),
        event(1, 11, 0, "u2", 2, "session_start"), event(1, 11, 1, "u2", 2, "view_item"),
        event(1, 11, 2, "u2", 2, "add_to_cart"),
        event(1, 12, 0, "u3", 3, "session_start"),
        event(1, 12, 0, "u3", 3, "page_view"),  # tie on time: ordered by name
    ]
    got = {r.path: (r.sessions, r.purchase_sessions) for r in traffic.top_paths(stage_events(frame(spark, rows))).collect()}
    assert got == {
        "session_start > view_item > purchase": (1, 1),
        "session_start > view_item > add_to_cart": (1, 0),
        "page_view > session_start": (1, 0),
    }


def test_item_pairs(spark):
    rng = random.Random(6)
    rows, baskets = [], {}
    for t in range(80):
        chosen = rng.sample(["A", "B", "C", "D", "E"], rng.randint(1, 4))
        tid = f"T{t}" if t % 13 else "(not set)"
        rows.append(event(1, 10, 0, "u", 1, "purchase", order=(tid, 1.0, 1), items=[item(i, i, 1.0, 1, 1.0) for i in chosen]))
        if tid != "(not set)":
            baskets.setdefault(tid, set()).update(chosen)
    from clickmart.operators.facts import build_items

    got = {(r.item_a, r.item_b): r for r in products.item_pair_affinity(build_items(stage_events(frame(spark, rows)))).collect()}
    n = len(baskets)
    count = {i: sum(i in b for b in baskets.values()) for i in "ABCDE"}
    for a in "ABCDE":
        for b in "ABCDE":
            if a < b:
                together = sum(a in s and b in s for s in baskets.values())
                if together >= 3:
                    r = got.pop((a, b))
                    assert r.together == together and r.support == pytest.approx(together / n)
                    assert r.lift == pytest.approx(together * n / (count[a] * count[b]))
    assert not got


def test_small_distinct_counts_are_exact(spark):
    rows = [event(1 + i % 3, 10, 0, f"u{i % 17}", 1, "page_view") for i in range(200)]
    got = {r.event_date: r.visitors for r in approx.approx_daily_visitors(frame(spark, rows)).collect()}
    assert got[None] == 17
    assert got[dt.date(2021, 1, 1)] == len({i % 17 for i in range(200) if i % 3 == 0})


def test_url_helpers(spark):
    df = spark.createDataFrame(
        [("HTTPS://Shop.Example.COM/Path/X?q=1#f",), ("https://a.b:8080/p",), ("/relative?x",), ("mailto:x",), (None,)],
        "u string",
    )
    got = [tuple(r) for r in df.select(page_path("u"), url_host("u")).collect()]
    assert got == [
        ("https://shop.example.com/Path/X", "shop.example.com"),
        ("https://a.b:8080/p", "a.b"),
        ("/relative", ""),
        ("mailto:x", ""),
        (None, None),
    ]


def test_landing_pages_and_rfm(spark):
    rows = [
        event(1, 10, 0, "u1", 1, "session_start", params=[param("page_location", s="https://S.com/a?x=1")]),
        event(1, 10, 1, "u1", 1, "purchase", order=("T1", 10.0, 1), params=[param("page_location", s="https://s.com/b")]),
        event(1, 11, 0, "u2", 2, "session_start"),
        event(2, 11, 0, "u3", 3, "purchase", order=("T2", 30.0, 1)),
        event(3, 11, 0, "u3", 4, "purchase", order=("T3", 5.0, 1)),
    ]
    staged = stage_events(frame(spark, rows))
    got = {r.landing_path: (r.sessions, r.bounced, r.converting) for r in traffic.landing_pages(staged).collect()}
    assert got == {"https://s.com/a": (1, 0, 1), None: (3, 1, 2)}
    from clickmart.operators.facts import build_transactions

    rfm = {r.user_pseudo_id: r.segment for r in customers.rfm_segments(build_transactions(staged), "2021-01-31").collect()}
    # recency: u3 (day 3) before u1 (day 1); orders: u3 2, u1 1; revenue: u3 35, u1 10
    assert rfm == {"u3": "555", "u1": "333"}


def test_markov_attribution_matches_linear_solve(spark):
    from clickmart.operators.facts import build_sessions, build_transactions
    from clickmart.plans.journeys import markov_channel_attribution

    rng = random.Random(8)
    channels = [("google", "cpc"), ("news", "email"), ("blog", "referral")]
    rows, journeys = [], {}
    for u in range(30):
        path, bought = [], False
        for k in range(rng.randint(1, 4)):
            src, med = rng.choice(channels)
            sid = u * 10 + k
            rows.append(event(1 + k, 10, 0, f"u{u}", sid, "session_start",
                              params=[param("source", s=src), param("medium", s=med)]))
            path.append(f"{src} / {med}")
            if rng.random() < 0.3:
                rows.append(event(1 + k, 10, 5, f"u{u}", sid, "purchase", order=(f"T{sid}", 10.0, 1)))
                bought = True
                break
        journeys[u] = (path, bought)
    states = ["(start)"] + [f"{s} / {m}" for s, m in channels]
    counts = {}
    for path, bought in journeys.values():
        seq = ["(start)", *path, "(conversion)" if bought else "(null)"]
        for a, b in zip(seq, seq[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1

    def p_convert(removed):
        idx = {s: i for i, s in enumerate(states)}
        q = np.zeros((len(states), len(states)))
        r = np.zeros(len(states))
        for s in states:
            out = sum(n for (a, _), n in counts.items() if a == s)
            if not out or s == removed:
                continue
            for (a, b), n in counts.items():
                if a != s:
                    continue
                if b == "(conversion)":
                    r[idx[s]] += n / out
                elif b in idx and b != removed:
                    q[idx[s], idx[b]] += n / out
        return np.linalg.solve(np.eye(len(states)) - q, r)[0]

    base = p_convert(None)
    effects = {c: 1 - p_convert(c) / base for c in states[1:] if any(a == c for a, _ in counts)}
    conversions = sum(bought for _, bought in journeys.values())
    staged = stage_events(frame(spark, rows))
    got = {f"{r.source} / {r.medium}": r for r in markov_channel_attribution(
        frame(spark, rows), build_sessions(staged), build_transactions(staged)).collect()}
    assert set(got) == set(effects)
    total = sum(effects.values())
    for c, e in effects.items():
        assert got[c].removal_effect == pytest.approx(e, abs=1e-9)
        assert got[c].attributed_conversions == pytest.approx(conversions * e / total, abs=1e-6)


def _visit(day, hour, user, session, source, medium):
    return event(day, hour, 0, user, session, "session_start", params=[param("source", s=source), param("medium", s=medium)])


def test_markov_attribution_keeps_source_and_medium_apart(spark):
    from clickmart.operators.facts import build_sessions, build_transactions
    from clickmart.plans.journeys import markov_channel_attribution

    rows = [
        _visit(1, 9, "u1", 1, "news / daily", "email"),
        event(1, 9, 5, "u1", 1, "purchase", order=("T1", 40.0, 1)),
        _visit(1, 9, "u2", 2, "search", "cpc"),
    ]
    staged = stage_events(frame(spark, rows))
    got = markov_channel_attribution(frame(spark, rows), build_sessions(staged), build_transactions(staged)).collect()
    assert sorted(tuple(r) for r in got) == [("news / daily", "email", 1.0, 1.0, 40.0), ("search", "cpc", 0.0, 0.0, 0.0)]


def test_channel_attribution_worked_by_hand(spark):
    """u1 buys T1 (delivered twice) on its third visit and T2 on its first; a visit 31 days earlier doesn't count."""
    from clickmart.operators.facts import build_sessions, build_transactions
    from clickmart.plans.journeys import channel_attribution

    rows = [
        _visit(1, 0, "u1", 1, "search", "cpc"),
        event(1, 0, 5, "u1", 1, "purchase", order=("T2", 12.0, 1)),
        _visit(20, 8, "u1", 2, "news", "email"),
        _visit(31, 9, "u1", 3, None, None),
        event(31, 9, 5, "u1", 3, "purchase", order=("T1", 30.0, 1)),
        event(31, 9, 5, "u1", 3, "purchase", order=("T1", 30.0, 1)),
        _visit(31, 10, "u1", 4, "late", "ad"),
        _visit(20, 8, "u2", 5, "other", "ad"),
        event(20, 9, 0, None, 6, "purchase", order=("T3", 99.0, 1)),
        event(20, 9, 0, "u2", 5, "purchase", order=("(not set)", 99.0, 1)),
    ]
    staged = stage_events(frame(spark, rows))
    got = channel_attribution(frame(spark, rows), build_sessions(staged), build_transactions(staged)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("(none)", "(none)", 0.0, 30.0, 15.0),
        ("news", "email", 30.0, 0.0, 15.0),
        ("search", "cpc", 12.0, 12.0, 12.0),
    ]


def test_recommendations_cover_every_browser(spark):
    from clickmart.operators.facts import build_items
    from clickmart.plans.models import item_recommendations
    from clickmart.sources import schemas

    rng = random.Random(9)
    products = [f"P{i:02d}" for i in range(30)]
    catalog = spark.createDataFrame(
        [(p, p, "b", "c", "c2", None, 1.0, "USD", True, dt.datetime(2024, 1, 1)) for p in products], schemas.ITEM_CATALOG
    )
    rows = []
    for u in range(20):
        for _ in range(4):
            p = rng.choice(products)
            rows.append(event(1, 10, rng.randint(0, 59), f"u{u}", u, "view_item", params=[param("item_id", s=p)]))
        p = rng.choice(products)
        rows.append(event(2, 10, 0, f"u{u}", u, "purchase", order=(f"T{u}", 1.0, 1), items=[item(p, p, 1.0, 1, 1.0)]))
    rows.append(event(3, 10, 0, "cold", 99, "view_item", params=[param("item_id", s="NOT-IN-CATALOG")]))
    staged = stage_events(frame(spark, rows))
    recs = item_recommendations(staged, build_items(staged), catalog, before="2021-02-01", n=5, rank=4)
    got = {}
    for r in recs.collect():
        got.setdefault(r.user_pseudo_id, []).append((r.rank, r.item_id))
    assert set(got) == {f"u{u}" for u in range(20)} | {"cold"}
    bought = {r["user_pseudo_id"]: r["items"][0]["item_id"] for r in rows if r["event_name"] == "purchase"}
    for user, recs_of in got.items():
        assert sorted(rank for rank, _ in recs_of) == [1, 2, 3, 4, 5]
        ids = [i for _, i in recs_of]
        assert len(set(ids)) == 5 and set(ids) <= set(products)
        assert bought.get(user) not in ids
