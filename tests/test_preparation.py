"""Snapshot preparation: window flags, medians, one-hot, split, segments, risk and features."""

import pytest
from pyspark.sql import functions as F

from attrition.operators import preparation as prep
from attrition.plans import customers as job
from attrition.schema import BEHAVIOUR_FEATURES
from tests.helpers import assert_same_rows, duck


def test_window_flags(spark):
    df = spark.createDataFrame([(90,), (91,), (None,), (-5,)], "Last_Purchase_Days_Ago long")
    rows = prep.window_flags(df).collect()
    assert [r["_no_purchase_in_window"] for r in rows] == [0, 1, 0, 0]
    assert [r["_recency_clipped"] for r in rows] == [90, 90, None, 0]
    assert all(r["_obs_window_days"] == 90 and r["_pred_window_days"] == 30 for r in rows)
    with pytest.raises(ValueError):
        prep.window_flags(df, observation_days=10)
    with pytest.raises(ValueError):
        prep.window_flags(df, prediction_days=120)


def test_median_interpolates_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    assert prep.fit_medians(df, ["x"]) == {"x": 2.5}
    filled = prep.impute(df, {"x": 2.5}).collect()
    assert [r["x"] for r in filled][-2:] == [2.5, 2.5]


def test_segment_edges_and_codes(spark):
    tenure = [0, 2, 3, 999, 1000, None]
    df = spark.createDataFrame([(t, 50, 50) for t in tenure], "Years_as_Customer long, Num_of_Purchases long, Last_Purchase_Days_Ago long")
    codes = [r["tenure_segment_enc"] for r in prep.segment(df).collect()]
    assert codes == [-1, 0, 1, 3, -1, -1]


def test_literal_frames_segments_and_risk(spark):
    rows = [(1, 10, 10), (5, 50, 50), (15, 90, 200), (1, 5, 300), (15, 100, 10)]
    df = spark.createDataFrame(rows, "Years_as_Customer long, Num_of_Purchases long, Last_Purchase_Days_Ago long")
    got = [(r["tenure_segment"], r["engagement_segment"], r["recency_segment"], r["risk_score_heuristic"]) for r in prep.segment(df).collect()]
    assert got == [
        ("new", "low", "active", 0.4),
        ("early", "high", "warm", 0.0),
        ("veteran", "vip", "dormant", 0.4),
        ("new", "low", "dormant", 1.0),
        ("veteran", "vip", "active", 0.0),
    ]


def test_feature_values(spark):
    pop = {"median_purchases_per_year": 5.0, "median_spend": 1000.0, "median_recency": 100.0, "satisfaction_ceiling": 5.0}
    cols = "Years_as_Customer double, Num_of_Purchases double, Total_Spend double, Num_of_Returns double, Num_of_Support_Contacts double, Satisfaction_Score double, Last_Purchase_Days_Ago double"
    rows = [(2, 20, 3000, 5, 0, 3, 73), (0, 0, 0, 3, 2, 5, 0), (1, 100, 500, 0, 4, 1, 365), (20, 1, 100, 0, 0, 5, 365)]
    want = [
        [1500, 10, 0.25, 0, 2, 3, 0.73, 2, 2, 6000, 0, 1],
        [0, 1, 1, 2, 0.2, 0, 0, 0, 0, 0, 0, 0],
        [500, 100, 0, 0.04, 20, 0.5, 3.65, 20, 4, 10000, 16, 0],
        [5, 0.05, 0, 0, 0.01, 0.1, 3.65, 0.1, 0, 10, 0, 0],
    ]
    got = prep.add_features(spark.createDataFrame([tuple(map(float, r)) for r in rows], cols), pop).select(*BEHAVIOUR_FEATURES).collect()
    for g, w in zip(got, want):
        assert list(g) == pytest.approx(w, rel=1e-5, abs=1e-5)


def test_text_levels_keep_every_level(spark):
    values = ["Male", " male", "FEMALE", None, "  ", "a once-seen free text answer", "x" * 500, "x" * 499 + "y"]
    rows = spark.createDataFrame(list(enumerate(values)), "Customer_ID long, Gender string")
    got = {r["Customer_ID"]: r["level"] for r in prep.text_levels(rows, ["Gender"]).collect()}
    assert got == {0: "male", 1: "male", 2: "female", 5: values[5], 6: values[6], 7: values[7]}


def test_split_is_complete_disjoint_and_stable(spark, sf001):
    df = job.snapshot(spark, sf001)
    tagged = prep.assign_split(df)
    counts = {r["split"]: r["count"] for r in tagged.groupBy("split").count().collect()}
    assert sum(counts.values()) == df.count()
    assert counts["train"] > counts["validation"] > 0 and counts["test"] > 0
    again = prep.assign_split(df.repartition(7))
    assert tagged.exceptAll(again).count() == 0


def test_prepared_features_have_no_nulls_for_labelled_rows(spark, sf001):
    df = job.customer_features(spark, sf001).where(F.col("Target_Churn").isNotNull())
    for c in BEHAVIOUR_FEATURES:
        assert df.where(F.col(c).isNull()).count() == 0, c


@pytest.mark.parametrize("fn,sql", [
    (job.customer_text_levels, job.CUSTOMER_TEXT_LEVELS_SQL),
    (job.outreach_capacity, job.OUTREACH_CAPACITY_SQL),
    (job.validate_customers, job.VALIDATE_CUSTOMERS_SQL),
    (job.segment_loss_rates, job.SEGMENT_LOSS_RATES_SQL),
    (job.customer_features, job.CUSTOMER_FEATURES_SQL),
    (job.score_customers, job.SCORE_CUSTOMERS_SQL),
    (job.model_evaluation, job.MODEL_EVALUATION_SQL),
], ids=["levels", "outreach", "validate", "segments", "features", "scores", "evaluation"])
def test_customer_jobs_match_sql(spark, sf001, odd, fn, sql):
    for d in (sf001, odd):
        assert_same_rows(fn(spark, d), duck(d), sql)


def test_strict_record_checks(spark):
    # Made-up customer records, one deliberately out of range, for this test.
    cols = "Age long, Annual_Income double, Total_Spend double, Years_as_Customer long, Num_of_Purchases long, " \
           "Average_Transaction_Amount double, Num_of_Returns long, Num_of_Support_Contacts long, " \
           "Satisfaction_Score long, Last_Purchase_Days_Ago long, Gender string"
    rows = [
        (30, 10.0, 5.0, 1, 1, 5.0, 0, 0, 3, 10, " Male"),
        (150, None, 5.0, 1, 1, 5.0, 0, 0, 6, -1, "FEMALE"),
    ]
    df = spark.createDataFrame(rows, cols)
    got = [r["v"] for r in df.select(prep.customer_violations(df, strict=True).alias("v")).collect()]
    assert got[0] == ["range:Gender"]
    assert got[1] == ["range:Age", "missing:Annual_Income", "range:Satisfaction_Score", "range:Last_Purchase_Days_Ago"]
    lenient = [r["v"] for r in df.select(prep.customer_violations(df).alias("v")).collect()]
    assert lenient == [[], ["range:Satisfaction_Score", "range:Last_Purchase_Days_Ago"]]


def test_exact_split_sizes_and_keys_together(spark, sf001):
    df = job.snapshot(spark, sf001)
    tagged = prep.assign_split_exact(df)
    n_keys = df.select("Customer_ID").distinct().count()
    sizes = {r["split"]: r["n"] for r in tagged.select("Customer_ID", "split").distinct().groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert sizes["train"] == int(n_keys * 0.8) and sizes["validation"] == int(n_keys * 0.1)
    assert sum(sizes.values()) == n_keys
    assert tagged.count() == df.count()
    assert tagged.groupBy("Customer_ID").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
    again = prep.assign_split_exact(df.repartition(5))
    assert tagged.exceptAll(again).count() == 0
