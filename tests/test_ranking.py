"""The range-split running sum against a plain sorted cumulative sum, on random groups and ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from attrition.operators.ranking import running_sums

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5), st.integers(0, 10_000), st.integers(0, 3)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: r[2],
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, descending=st.booleans(), range_rows=st.sampled_from([1, 3, 1000]))
def test_running_sums_match_sorted_cumsum(spark, rows, descending, range_rows):
    df = spark.createDataFrame(rows, "g string, k long, tie long, v long").repartition(3)
    got = {
        (r["g"], r["tie"]): r["cum_v"]
        for r in running_sums(df, ["g"], "k", ["v"], descending=descending, tie_cols=["tie"], range_rows=range_rows).collect()
    }
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: ((-r[1] if descending else r[1]), r[2]))
        total = 0
        for _, _, tie, v in ordered:
            total += v
            assert got[(g, tie)] == total
