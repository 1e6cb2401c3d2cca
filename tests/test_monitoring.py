"""Monitoring: label alignment, window quality and alerts against SQL; KS against brute force."""

import numpy as np
import pytest

from attrition.operators import monitoring
from attrition.plans import monitoring as job
from tests.helpers import assert_same_rows, duck

CASES = [
    (job.label_alignment, job.LABEL_ALIGNMENT_SQL),
    (job.window_performance, job.WINDOW_PERFORMANCE_SQL),
    (job.performance_alerts, job.PERFORMANCE_ALERTS_SQL),
    (job.capacity_curve, job.CAPACITY_CURVE_SQL),
    (job.revenue_at_risk, job.REVENUE_AT_RISK_SQL),
    (job.feature_drift, job.FEATURE_DRIFT_SQL),
    (job.drift_report, job.DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql, tol=1e-6)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd), sql, tol=1e-6)


def _ks(a, b):
    a, b = np.sort(a), np.sort(b)
    pts = np.concatenate([a, b])
    fa = np.searchsorted(a, pts, side="right") / len(a)
    fb = np.searchsorted(b, pts, side="right") / len(b)
    return np.abs(fa - fb).max()


def test_ks_known_values_and_brute_force(spark):
    rng = np.random.default_rng(7)
    ref = [float(v) for v in range(1, 11)]
    groups = {
        "shift2": [float(v) for v in range(3, 13)],
        "shift1": [float(v) for v in range(2, 12)],
        "random": [float(v) for v in rng.integers(0, 15, 40)],
        "spread": [float(v) for v in rng.normal(5, 3, 25).round(1)],
    }
    ref_df = spark.createDataFrame([(v,) for v in ref] + [(None,)], "x double")
    cur_df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("random", None)], "g string, x double")
    got = {r["g"]: r["ks"] for r in monitoring.ks_by_group(ref_df, cur_df, ["x"], "g").collect()}
    assert got["shift2"] == pytest.approx(0.2)
    assert got["shift1"] == pytest.approx(0.1)
    flags = {r["g"]: r["data_drift_detected"] for r in monitoring.drift_flags(
        monitoring.ks_by_group(ref_df, cur_df, ["x"], "g"), ["x"], "g").collect()}
    assert flags["shift2"] and not flags["shift1"]
    for g in ("random", "spread"):
        assert got[g] == pytest.approx(_ks(np.array(ref), np.array(groups[g])), abs=1e-12)


def test_drift_report_has_every_window(spark, sf001):
    rows = job.drift_report(spark, sf001).collect()
    windows = {r["window_id"] for r in job.window_performance(spark, sf001).collect()}
    assert windows <= {r["window_id"] for r in rows}
    assert all(r["alert_level"] in ("ok", "warning", "critical") for r in rows)


def test_sketches_flag_what_exact_counts_flag(spark, sf001):
    from attrition.operators.drift_sketches import drifted_features

    exact = {(r["window_id"], r["feature"]): r["drifted"] for r in job.served_feature_drift(spark, sf001).collect()}
    assert {(r["window_id"], r["feature"]): r["drifted"] for r in job.drifted_served_features(spark, sf001).collect()} == exact
    # shifts of 0, exactly a tenth, and a little more or much more than that; "s" has one value only
    rows = spark.range(20_000).selectExpr("id % 10000 AS x", "int(id div 10000) AS half")
    reference = rows.where("half = 0").selectExpr("double(x) AS x", "1.0D AS s")
    shifts = {"a": 0, "b": 1000, "c": 1001, "d": 5000}
    current = None
    for name, shift in shifts.items():
        part = rows.where("half = 1").selectExpr(f"'{name}' AS g", f"double(x + {shift}) AS x", "1.0D AS s")
        current = part if current is None else current.unionByName(part)
    got = {(r["g"], r["feature"]): (r["drifted"], r["exact"]) for r in drifted_features(reference, current, ["x", "s"], "g").collect()}
    assert {k: v[0] for k, v in got.items()} == {(g, f): f == "x" and g in "cd" for g in shifts for f in "xs"}
    assert got["a", "x"][1] is got["d", "x"][1] is got["a", "s"][1] is False and got["b", "x"][1] is got["c", "x"][1] is True


def test_revenue_at_risk_counts_lost_customers_only(spark):
    from attrition.operators.scores import revenue_at_risk

    rows = [("w", 1, 0.9, 1), ("w", 2, 0.8, 0), ("w", 3, 0.5, 1), ("w", 4, 0.5, 1), ("w", 5, float("nan"), 1), ("v", 1, 0.2, 0)]
    matched = spark.createDataFrame(rows, "window_id string, customer_id long, score double, label int")
    spend = spark.createDataFrame([(1, 10.1), (2, 99.0), (3, 20.2), (None, 7.0)], "customer_id long, spend double")
    got = sorted(map(tuple, revenue_at_risk(matched, spend, [0.5, 0.75]).collect()))
    assert got == [
        ("v", 0.5, 1, 0.0, 0.0, 0.0, 0), ("v", 0.75, 1, 0.0, 0.0, 0.0, 0),
        ("w", 0.5, 2, 30.3, 10.1, 0.3333, 1), ("w", 0.75, 3, 30.3, 30.3, 1.0, 1),
    ]
    assert revenue_at_risk(matched.limit(0), spend, [0.5]).collect() == []
