"""PSI on reference deciles: identical, shifted, out-of-range and constant inputs."""

import pytest

from attrition.operators import distribution


def _psi(spark, ref, cur):
    rows = [("ref", float(v)) for v in ref] + [("cur", float(v)) for v in cur]
    df = spark.createDataFrame(rows, "window_id string, score double")
    edges = distribution.reference_edges(df.where("window_id = 'ref'"))
    out = {r["window_id"]: r for r in distribution.psi_by_group(df, edges, "ref").collect()}
    return out["cur"]["psi"], edges, df


def test_psi_cases(spark):
    base = list(range(1, 21))
    assert _psi(spark, base, base)[0] == 0.0
    assert _psi(spark, base, list(range(1, 11)))[0] == pytest.approx(6.1030)
    psi, edges, df = _psi(spark, base, base + [100] * 20)
    assert psi == 0.0
    out = {r["window_id"]: r for r in distribution.out_of_range_by_group(df, edges).collect()}
    assert (out["cur"]["below"], out["cur"]["above"], out["cur"]["share_out"]) == (0, 20, 0.5)
    assert _psi(spark, base, [100] * 5)[0] == pytest.approx(11.5128)
    psi, edges, _ = _psi(spark, [3] * 10, [1, 2, 3])
    assert edges == [3.0] and psi == 0.0
