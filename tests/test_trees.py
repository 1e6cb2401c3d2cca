"""Tree-ensemble scoring, TreeSHAP and split counts on the stored model and small made-up trees."""

import dataclasses
import itertools
import math

import numpy as np
import pytest
from attrition.plans import customers as job
from attrition.schema import BEHAVIOUR_FEATURES
from tests.helpers import assert_same_rows, duck


def _tiny(spark):
    # Two made-up trees over the first three features, with a null-going-right split.
    f0, f1, f2 = BEHAVIOUR_FEATURES[:3]
    rows = [
        ("m", 0, 0, None, None, None, None, None, -0.5, 100.0),
        ("m", 1, 0, f0, 1.0, 1, 2, True, None, 100.0),
        ("m", 1, 1, f1, 0.5, 3, 4, False, None, 60.0),
        ("m", 1, 2, None, None, None, None, None, 0.8, 40.0),
        ("m", 1, 3, None, None, None, None, None, -0.2, 20.0),
        ("m", 1, 4, f2, 2.0, 5, 6, True, None, 40.0),
        ("m", 1, 5, None, None, None, None, None, 0.1, 30.0),
        ("m", 1, 6, None, None, None, None, None, 0.6, 10.0),
        ("m", 2, 0, f1, 0.2, 1, 2, True, None, 100.0),
        ("m", 2, 1, None, None, None, None, None, 0.3, 25.0),
        ("m", 2, 2, f0, 3.0, 3, 4, False, None, 75.0),
        ("m", 2, 3, None, None, None, None, None, -0.4, 50.0),
        ("m", 2, 4, None, None, None, None, None, 0.2, 25.0),
    ]
    schema = (
        "model_version string, tree_id int, node_id int, feature string, threshold double, left_child int, "
        "right_child int, missing_left boolean, leaf_value double, cover double"
    )
    return spark.createDataFrame(rows, schema)


def _expected_value(m, x, known):
    """Cover-weighted tree value when only the features in ``known`` are observed."""

    def walk(i):
        if m.feat[i] < 0:
            return m.value[i]
        f = m.feat[i]
        if f in known:
            v = x[f]
            left = m.miss_left[i] if math.isnan(v) else v <= m.thr[i]
            return walk(m.left[i] if left else m.right[i])
        lc, rc = m.left[i], m.right[i]
        return (m.cover[lc] * walk(lc) + m.cover[rc] * walk(rc)) / (m.cover[lc] + m.cover[rc])

    return sum(walk(r) for r in m.roots)


def test_split_counts_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(job.split_count_importance(spark, d), duck(d), job.SPLIT_COUNT_IMPORTANCE_SQL)


def test_explanations_add_up_to_scores(spark, sf0001):
    scores = {r["customer_id"]: r["display_score"] for r in job.score_customers(spark, sf0001).collect()}
    for r in job.explain_customers(spark, sf0001, top_n=12).collect():
        total = r["expected_value"] + sum(t["shap_value"] for t in r["top_factors"])
        assert round(1 / (1 + math.exp(-total)), 4) == pytest.approx(r["display_score"], abs=1e-4)
        if r["customer_id"] is not None:
            assert scores[r["customer_id"]] == pytest.approx(r["display_score"], abs=1e-4)


def test_explaining_a_subset_equals_the_full_rows(spark, sf0001):
    full = {r["customer_id"]: r for r in job.explain_customers(spark, sf0001).collect() if r["customer_id"] is not None}
    wanted = sorted(full)[:5]
    ids = spark.createDataFrame([(i,) for i in wanted], "customer_id long")
    some = {r["customer_id"]: r for r in job.explain_customers(spark, sf0001, customer_ids=ids).collect()}
    assert sorted(some) == wanted
    for i in wanted:
        assert some[i]["top_factors"] == full[i]["top_factors"]
