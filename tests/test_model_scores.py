"""Scores of fitted models on made-up events."""

import pandas as pd
from fixture_events import event, frame
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickmart.operators.facts import build_sessions, build_transactions
from clickmart.operators.staging import stage_events
from clickmart.plans.models import _best_products, churn_risk, session_clusters
from clickmart.sources import schemas


def test_scores_in_a_session_that_has_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = [event(1, 9, n, f"u{n}", n, "purchase", order=(f"T{n}", 5.0 + n, 1)) for n in range(4)]
    rows += [event(2, 9, n, f"u{n}", 9, "page_view") for n in range(2)]
    rows += [event(5, 9, n, f"v{n}", n, "purchase", order=(f"V{n}", 5.0 + 10 * n, 1)) for n in range(2)]
    raw = frame(spark, rows)
    snapshots = spark.createDataFrame([], schemas.USER_SNAPSHOTS)
    scores = churn_risk(raw, build_transactions(stage_events(raw)), snapshots, "2021-01-01", "2021-01-06", "2021-01-04")
    by_browser = {r.user_pseudo_id: r.churn_score for r in scores.collect()}
    assert by_browser.keys() == {"v0", "v1"}
    assert 0 < by_browser["v0"] < by_browser["v1"] < 1  # those who spent less came back


def test_sessions_are_measured_once_for_their_clusters(spark):
    rows = [event(1 + n % 3, 9, n, f"u{n}", n, name) for n in range(6) for name in ("session_start", "page_view")[: 1 + n % 2]]
    staged = stage_events(frame(spark, rows))
    clusters = session_clusters(staged, build_sessions(staged), k=2)
    assert "Exchange" not in clusters._jdf.queryExecution().executedPlan().toString()
    assert len({(r.cluster, r.is_bounced) for r in clusters.collect()}) == 2 and clusters.count() == 6


def test_each_browser_gets_its_best_products_in_order():
    products = [("a", [1.0, 0.0], 0.0), ("b", [0.0, 1.0], 0.5), ("c", [1.0, 0.0], 0.0), ("d", [0.0, 0.0], 0.25)]
    browsers = pd.DataFrame({
        "user_pseudo_id": ["u1", "u2", "u3"],
        "features": [[1.0, 0.0], [1.0, 1.0], [0.0, 0.0]],
        "owned": [None, ["b", "gone"], ["a", "b", "c"]],
    })
    for at_once in (1, 100):  # one browser at a time, and all together
        found = pd.concat(_best_products(products, 2, at_once)(iter([browsers])))
        assert [tuple(row) for row in found.itertuples(index=False)] == [
            ("u1", 1, "a", 1.0), ("u1", 2, "c", 1.0), ("u2", 1, "a", 1.0), ("u2", 2, "c", 1.0), ("u3", 1, "d", 0.25),
        ]
