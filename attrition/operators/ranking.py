"""Distributed running sums and top-k cuts.

A ``Window.orderBy`` without a partition sends every row to one task.  Here
the sort key is first cut into ranges at approximate quantiles (a few doubles
fixed as literals), each range is summed, the small table of range totals is
turned into offsets, and each row's running sum is its offset plus a running
sum inside its own range.  The edges only balance the work; the result is
exact.  Equal keys always share a range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.session import materialize


# Rows that one task sorts; the number of ranges follows from it.
RANGE_ROWS = 100_000


def range_edges(df: DataFrame, key: str, range_rows: int = RANGE_ROWS) -> list[float]:
    """Keys that cut ``df`` into ranges of about ``range_rows`` rows; none for a smaller table."""
    n_ranges = -(-df.count() // range_rows)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    edges = df.where(F.col(key).isNotNull()).approxQuantile(key, probs, 0.25 / n_ranges) if n_ranges > 1 else []
    out: list[float] = []
    for e in edges:
        if e is not None and (not out or e > out[-1]):
            out.append(float(e))
    return out


def with_range(df: DataFrame, key: str, edges: list[float], descending: bool, out: str = "_range") -> DataFrame:
    """Tag rows with the range of their key, numbered in the sort direction."""
    if not edges:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_key"
    bucketizer = Bucketizer(
        splits=[float("-inf"), *edges, float("inf")], inputCol=tmp, outputCol=out, handleInvalid="keep"
    )
    tagged = bucketizer.transform(df.withColumn(tmp, F.col(key).cast("double"))).drop(tmp)
    r = F.col(out).cast("int")
    return tagged.withColumn(out, (F.lit(len(edges)) - r) if descending else r)


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    key: str,
    value_cols: list[str],
    descending: bool = True,
    tie_cols: list[str] | None = None,
    range_rows: int = RANGE_ROWS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group up to and including this one.

    Rows are ordered by ``key`` (descending by default) then ``tie_cols``
    ascending; with no tie columns, keys should be distinct within a group.
    """
    tie_cols = tie_cols or []
    edges = range_edges(df, key, range_rows)
    tagged = with_range(df, key, edges, descending)
    part = [*group_cols, "_range"]
    totals = tagged.groupBy(*part).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    order: list[Column] = [F.col(key).desc() if descending else F.col(key).asc()] + [F.col(c).asc() for c in tie_cols]
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(offsets, part, "left")
    return joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(f"{prefix}{v}") for v in value_cols]
    )


def _ranked_percentiles(long: DataFrame, qs: list[float]) -> dict[str, list[float | None]]:
    """Exact interpolated percentiles from value counts and distributed running counts.

    For ``n`` values the q-th percentile sits at 0-based position ``(n - 1) q``;
    it interpolates the values at the floor and ceiling ranks.  Only the
    per-name totals and the few rows holding those ranks reach the driver.
    """
    counts = materialize(long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    totals = {r["name"]: r["n"] for r in counts.groupBy("name").agg(F.sum("cnt").alias("n")).collect()}
    if not totals:
        return {}
    cum = running_sums(counts, ["name"], "value", ["cnt"], descending=False)
    wanted: dict[str, set[int]] = {}
    for name, n in totals.items():
        for q in qs:
            h = (n - 1) * q
            wanted.setdefault(name, set()).update({int(h // 1), int(-(-h // 1))})
    cond = None
    for name, ranks in wanted.items():
        for r in ranks:
            c = (F.col("name") == name) & (F.col("cum_cnt") - F.col("cnt") <= r) & (F.col("cum_cnt") > r)
            cond = c if cond is None else cond | c
    rows = cum.where(cond).select("name", "value", "cnt", "cum_cnt").collect()

    def value_at(name: str, r: int) -> float:
        for row in rows:
            if row["name"] == name and row["cum_cnt"] - row["cnt"] <= r < row["cum_cnt"]:
                return float(row["value"])
        raise AssertionError("rank not found")

    out: dict[str, list[float | None]] = {}
    for name, n in totals.items():
        vals = []
        for q in qs:
            h = (n - 1) * q
            lo, hi = int(h // 1), int(-(-h // 1))
            a, b = value_at(name, lo), value_at(name, hi)
            vals.append(a + (h - lo) * (b - a))
        out[name] = vals
    return out


def exact_percentiles(df: DataFrame, exprs: dict[str, Column], qs: list[float]) -> dict[str, list[float | None]]:
    """Exact interpolated percentiles of each expression, missing values and NaN ignored.

    Values are counted and then ranked with range-split running sums, so no task holds a
    whole column, whatever the number of distinct values.
    """
    clean = [F.when(~F.isnan(e.cast("double")), e.cast("double")).alias(name) for name, e in exprs.items()]
    if not clean:
        return {}
    long = df.select(*clean).unpivot([], list(exprs), "name", "value").where(F.col("value").isNotNull())
    return {name: [None] * len(qs) for name in exprs} | _ranked_percentiles(long, qs)
