"""Demand forecasts: against a plain Python version on made-up sales, and against what really sold."""

import datetime as dt
import os
import random
from statistics import mean, pvariance

from clickmart.operators.facts import build_items
from clickmart.operators.staging import stage_events
from clickmart.plans.demand import item_demand_forecast
from clickmart.sources.readers import read_table

START = dt.date(2025, 1, 18)
LINES = "event_date date, item_id string, quantity long"


def forecast(spark, lines, products, **options):
    catalog = spark.createDataFrame([(p,) for p in products], "item_id string")
    rows = item_demand_forecast(spark.createDataFrame(lines, LINES), catalog, START, **options).collect()
    assert len(rows) == len(products)
    return {r.item_id: r.forecast_units for r in rows}


def test_equals_a_plain_version(spark):
    rng = random.Random(5)
    products = [f"p{n}" for n in range(40)]
    odds = [40 if n == 0 else rng.choice([0, 1, 1, 4]) for n in range(40)]
    lines = [
        (START + dt.timedelta(rng.randint(-60, 10)), rng.choices(products, odds)[0], rng.choice([None, 1, 1, 2, 3])) for _ in range(900)
    ] + [(START - dt.timedelta(3), None, 50), (START - dt.timedelta(3), "unlisted", 50)]

    def sold(product, days):
        return sum(n or 0 for day, p, n in lines if p == product and 0 < (START - day).days <= days)

    units = {p: sold(p, 1000) for p in products}
    usual = [n for n in units.values() if n <= 10 * mean(units.values())]
    assert units["p0"] not in usual
    middle, spread = mean(usual), pvariance(usual)
    trust = max(0, (spread - middle) / spread)
    drawn = {p: middle + trust * (n - middle) if n in usual else n for p, n in units.items()}
    coming = sum(sold(p, 28) for p in products) / 28 * 14
    got = forecast(spark, lines, products)
    assert all(abs(got[p] - coming * drawn[p] / sum(drawn.values())) < 1e-9 for p in products)
    assert abs(sum(got.values()) - coming) < 1e-9


def test_no_sales_and_short_histories(spark):
    assert forecast(spark, [], ["a", "b"]) == {"a": 0, "b": 0}
    assert forecast(spark, [(START, "a", 9), (START - dt.timedelta(2), "b", None)], ["a", "b"]) == {"a": 0, "b": 0}
    assert forecast(spark, [(START - dt.timedelta(2), "a", 6)], ["a"]) == {"a": 42}  # three units a day
    assert forecast(spark, [(START - dt.timedelta(40), "a", 6)], ["a"]) == {"a": 0}
    assert forecast(spark, [(START - dt.timedelta(2), "a", 6)], []) == {}


def test_beats_repeating_the_last_two_weeks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lines = build_items(stage_events(read_table(spark, folder, "web_events"))).select("event_date", "item_id", "quantity").checkpoint()
    items = lines.toPandas()
    catalog = read_table(spark, folder, "item_catalog")

    def sold(first, last):
        period = items[(items.event_date >= first) & (items.event_date <= last)]
        return period.groupby("item_id").quantity.sum().to_dict()

    for start in (dt.date(2024, 12, 15), dt.date(2025, 1, 1), START):
        really = sold(start, start + dt.timedelta(13))
        before = sold(start - dt.timedelta(14), start - dt.timedelta(1))
        got = {r.item_id: r.forecast_units for r in item_demand_forecast(lines, catalog, start).collect()}
        assert min(got.values()) >= 0
        error, plain = (mean((guess.get(p, 0) - really.get(p, 0)) ** 2 for p in got) for guess in (got, before))
        assert error <= 0.8 * plain, (start, error, plain)
