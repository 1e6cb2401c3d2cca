import datetime as dt

import numpy as np
import pytest

from attrition.operators.orders import labelled_snapshots
from attrition.operators.scores import outreach_list
from attrition.plans import monitoring, orders, served_scores
from attrition.schema import BEHAVIOUR_FEATURES
from attrition.sources.tables import read_table
from tests.helpers import assert_same_rows, duck


@pytest.fixture(params=["odd", "sf001"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_labelled_snapshots_equal_sql(spark, tables):
    con = duck(tables)
    for t in ("orders", "lineitem"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    assert_same_rows(orders.labelled_snapshots_from_orders(spark, tables), con, orders.LABELLED_SNAPSHOTS_FROM_ORDERS_SQL)


def test_behaviour_trends_equal_sql(spark, tables):
    con = duck(tables)
    con.execute(f"CREATE VIEW orders AS SELECT * FROM '{tables}/orders.parquet'")
    trends = orders.behaviour_trends_from_orders(spark, tables)
    assert_same_rows(trends, con, orders.BEHAVIOUR_TRENDS_FROM_ORDERS_SQL)
    keys = ["snapshot_date", "customer_id"]
    training = orders.labelled_snapshots_from_orders(spark, tables)
    assert trends.select(*keys).exceptAll(training.select(*keys)).isEmpty() and trends.count() == training.count()


def test_snapshot_edges_by_hand(spark):
    day = lambda *x: dt.datetime(*x)
    rows = [
        (1, 7, day(2020, 1, 1), 10.0),  # 90 days before 31 March: April is the first snapshot
        (2, 7, day(2020, 1, 2), 5.0),  # exactly 90 days before 1 April: counts
        (3, 7, day(2020, 3, 31, 12), float("nan")),
        (4, 7, day(2020, 5, 1), None),  # exactly 30 days after 1 April: too late to count as coming back
        (5, None, day(2020, 3, 1), 1.0),
        (6, 8, None, 1.0),
    ]
    placed = spark.createDataFrame(rows, "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz, o_totalprice double")
    items = [(2, "R", day(2020, 2, 1)), (2, "R", day(2020, 2, 1)), (3, "R", day(2020, 4, 1)), (3, "N", day(2020, 1, 1))]
    lines = spark.createDataFrame(items, "l_orderkey long, l_returnflag string, l_shipdate timestamp_ntz")
    got = [tuple(r) for r in labelled_snapshots(placed, lines).collect()]
    assert got == [(dt.date(2020, 4, 1), 7, 2, 5.0, 2.5, 1, 0, 0, True)]
    assert labelled_snapshots(placed.limit(0), lines).collect() == []


def test_outreach_list_equals_sql(spark, tables):
    assert_same_rows(served_scores.outreach_list(spark, tables), duck(tables), served_scores.OUTREACH_LIST_SQL)


def test_a_tie_at_the_cut_goes_by_customer(spark):
    rows = [("w", k, 0.5) for k in range(9, 0, -1)] + [("w", 10, 0.9), ("w", 11, None), ("w", 12, float("nan")), ("v", 1, 0.1)]
    listed = outreach_list(spark.createDataFrame(rows, "window_id string, customer_id long, score double"))
    assert sorted(map(tuple, listed.collect())) == [("v", 1, 1, 0.1), ("w", 1, 10, 0.9), ("w", 2, 1, 0.5)]


def test_served_feature_drift_by_brute_force(spark, tables):
    served = read_table(spark, tables, "served_features").distinct().toPandas()
    found = monitoring.served_feature_drift(spark, tables).collect()
    assert len(found) == served["window_id"].nunique() * len(BEHAVIOUR_FEATURES)
    for row in found:
        ours, theirs = (np.sort(served[served["window_id"] == w][row["feature"]].dropna()) for w in (row["window_id"], "2026-01"))
        at = np.r_[ours, theirs]
        ks = np.abs(np.searchsorted(ours, at, "right") / len(ours) - np.searchsorted(theirs, at, "right") / len(theirs)).max()
        assert (row["n_current"], row["n_reference"]) == (len(ours), len(theirs))
        assert row["ks"] == pytest.approx(ks, abs=6e-5) and row["drifted"] == (ks > 0.1)
