import pytest

# Ten scored rows with known metric values.
IDS = list(range(1, 11))
SCORES = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
LABELS = [1, 0, 1, 1, 0, 1, 0, 0, 1, 0]


@pytest.fixture
def scored(spark):
    rows = [("w1", i, s, y) for i, s, y in zip(IDS, SCORES, LABELS)]
    # a second group, identical but shifted ids, to check grouping
    rows += [("w2", i + 100, s, y) for i, s, y in zip(IDS, SCORES, LABELS)]
    return spark.createDataFrame(rows, "window_id string, customer_id long, score double, label int")


def test_exact_percentiles(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from attrition.operators.ranking import exact_percentiles

    rng = np.random.default_rng(11)
    vals = rng.normal(0, 1, 500).round(2).tolist() + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    qs = [0.0, 0.1, 0.5, 0.75, 1.0]
    got = exact_percentiles(df, {"x": F.col("x")}, qs)["x"]
    clean = np.array([v for v in vals if v is not None and not np.isnan(v)])
    assert got == pytest.approx(list(np.percentile(clean, [q * 100 for q in qs])), abs=1e-12)
