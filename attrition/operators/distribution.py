"""Score-distribution monitoring: population stability index, out-of-range counts
and approximate deciles.

Bin edges are a handful of doubles computed by one aggregate over the
reference window and embedded in the plan as literals, so the per-window
binning is a single narrow projection plus one partial aggregation per
window; nothing row-sized reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.exprs import round_half_up
from attrition.operators.ranking import exact_percentiles

PSI_EPS = 1e-6


def reference_edges(ref_scores: DataFrame, col: str = "score", n_bins: int = 10) -> list[float]:
    """Interpolated 0th..100th percentiles of the reference scores in steps of 1/n_bins, repeats removed.

    Exact: scores served to 4 places have at most 10,001 distinct values and
    use ``percentile``; unrounded scores are ranked instead (see
    :func:`attrition.operators.ranking.exact_percentiles`).
    """
    qs = [i / n_bins for i in range(n_bins + 1)]
    values = exact_percentiles(ref_scores.where(F.col(col).isNotNull()), {"p": F.col(col)}, qs)["p"]
    if not values or any(v is None for v in values):
        return []
    edges: list[float] = []
    for v in values:
        if not edges or v != edges[-1]:
            edges.append(float(v))
    return edges


def bin_of(value: Column, edges: list[float]) -> Column:
    """Index of the bin ``[e_i, e_{i+1})`` holding ``value`` (the last bin closed); NULL outside."""
    if len(edges) < 2:
        return F.lit(None).cast("int")
    idx = F.lit(0)
    for e in edges[1:-1]:
        idx = idx + (value >= F.lit(e)).cast("int")
    return F.when((value >= F.lit(edges[0])) & (value <= F.lit(edges[-1])), idx)


def psi_by_group(
    scores: DataFrame,
    edges: list[float],
    reference_group: str,
    group_col: str = "window_id",
    col: str = "score",
) -> DataFrame:
    """PSI of every group's scores against ``reference_group`` on the given edges.

    Scores outside the edges are dropped from counts and totals.  Per bin,
    share = count / (total + 1e-6) with a zero share raised to 1e-6, and
    PSI = sum((cur - ref) * ln(cur / ref)) rounded to 4 places.  Fewer than
    two edges give 0.
    """
    n_bins = max(len(edges) - 1, 0)
    v = F.col(col).cast("double")
    b = bin_of(v, edges)
    aggs = [
        F.count(F.lit(1)).alias("n_current"),
        F.count(b).alias("n_in_range"),
    ] + [F.count_if(b == i).alias(f"c{i}") for i in range(n_bins)]
    per_group = scores.groupBy(group_col).agg(*aggs)
    if n_bins == 0:
        return per_group.select(group_col, F.lit(0.0).alias("psi"), "n_current", "n_in_range")
    # One row per group after the aggregate (a window id: monthly, so a few
    # hundred at most): the reference row is found with a window over that
    # tiny table instead of a second pass over the scores.
    everyone = Window.partitionBy()
    ref = {
        i: F.max(F.when(F.col(group_col) == reference_group, F.col(f"c{i}"))).over(everyone) for i in range(n_bins)
    }
    ref_total = F.max(F.when(F.col(group_col) == reference_group, F.col("n_in_range"))).over(everyone)

    def share(count: Column, total: Column) -> Column:
        s = F.coalesce(count, F.lit(0)).cast("double") / (F.coalesce(total, F.lit(0)).cast("double") + F.lit(PSI_EPS))
        return F.when(s == 0, F.lit(PSI_EPS)).otherwise(s)

    psi = F.lit(0.0)
    for i in range(n_bins):
        cur = share(F.col(f"c{i}"), F.col("n_in_range"))
        rf = share(ref[i], ref_total)
        psi = psi + (cur - rf) * F.log(cur / rf)
    return per_group.select(group_col, round_half_up(psi, 4).alias("psi"), "n_current", "n_in_range")


def out_of_range_by_group(scores: DataFrame, edges: list[float], group_col: str = "window_id", col: str = "score") -> DataFrame:
    """Scores below the lowest edge, above the highest, and their share of each group."""
    v = F.col(col).cast("double")
    if edges:
        below = F.count_if(v < F.lit(edges[0]))
        above = F.count_if(v > F.lit(edges[-1]))
    else:
        below = F.lit(0).cast("long")
        above = F.lit(0).cast("long")
    return (
        scores.groupBy(group_col)
        .agg(below.alias("below"), above.alias("above"), F.count(F.lit(1)).alias("n"))
        .select(group_col, "below", "above", ((F.col("below") + F.col("above")) / F.col("n")).alias("share_out"))
    )


def approx_deciles(scores: DataFrame, group_col: str = "window_id", col: str = "score", accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th..90th percentiles per group, one row per (group, q).

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost is
    one partial aggregation; rank error is at most 1/accuracy of the count.
    """
    qs = [round(i / 10, 1) for i in range(1, 10)]
    q_arr = F.array(*[F.lit(q) for q in qs])
    return (
        scores.groupBy(group_col)
        .agg(F.percentile_approx(F.col(col).cast("double"), qs, accuracy).alias("vals"))
        .select(group_col, F.explode(F.arrays_zip(q_arr.alias("q"), F.col("vals").alias("value"))).alias("z"))
        .select(group_col, F.col("z.q").alias("q"), F.col("z.value").alias("value"))
    )
