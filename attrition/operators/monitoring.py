"""Model monitoring: late labels, per-window quality, baseline alerts and feature drift.

Labels arrive weeks after scoring, so quality is measured by joining resolved
scores to resolved outcomes on (window_id, customer_id).  Drift compares each
window's feature distributions with a reference by the two-sample
Kolmogorov-Smirnov statistic, computed exactly from value counts with
distributed running sums (no sort of a whole feature in one task, and the
reference is never copied per window).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.exprs import round_half_up
from attrition.operators import metrics
from attrition.operators.ranking import running_sums
from attrition.session import materialize


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One label per (window_id, customer_id): the latest non-null ``churned`` by observed_at.

    A correction is a later row with the other label, so the latest wins;
    equal times keep the churned label.  Exact repeats collapse.
    """
    best = F.max(F.struct("observed_at", F.col("churned").cast("int").alias("label"))).alias("best")
    return (
        outcomes.where(F.col("churned").isNotNull())
        .groupBy("window_id", "customer_id")
        .agg(best)
        .select("window_id", "customer_id", F.col("best.label").alias("label"), F.col("best.observed_at").alias("observed_at"))
    )


def align_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores paired with labels on (window_id, customer_id); unmatched sides keep NULLs."""
    return scores.select("window_id", "customer_id", "score").join(
        labels.select("window_id", "customer_id", "label"), ["window_id", "customer_id"], "full"
    )


def alignment_counts(aligned: DataFrame) -> DataFrame:
    """Per window: scored pairs, labelled pairs, matched pairs, and each side left unmatched."""
    has_s = F.col("score").isNotNull()
    has_l = F.col("label").isNotNull()
    return aligned.groupBy("window_id").agg(
        F.count_if(has_s).alias("scored"),
        F.count_if(has_l).alias("labelled"),
        F.count_if(has_s & has_l).alias("matched"),
        F.count_if(has_s & ~has_l).alias("scored_without_label"),
        F.count_if(~has_s & has_l).alias("label_without_score"),
    )


def window_performance(matched: DataFrame, capacity_pct: float = 0.20) -> DataFrame:
    """Per window: pairs, lost customers, ROC-AUC, average precision and captured rate, to 4 places."""
    table = metrics.score_table(matched, ["window_id"])
    rank = metrics.ranking_metrics(table, ["window_id"])
    ccr = metrics.captured_rate(matched, table, ["window_id"], capacity_pct)
    return rank.join(ccr, "window_id", "full").select(
        "window_id",
        (F.col("n_pos") + F.col("n_neg")).alias("n_scored"),
        F.col("n_pos").alias("n_lost"),
        round_half_up("roc_auc", 4).alias("roc_auc"),
        round_half_up("pr_auc", 4).alias("pr_auc"),
        round_half_up("captured_rate", 4).alias("ccr_at_20pct"),
        F.lit(float(capacity_pct)).alias("capacity_pct"),
    )


QUALITY_METRICS = ["roc_auc", "pr_auc", "ccr_at_20pct"]


# Baseline tables up to this many rows are broadcast to the metrics they judge.
MAX_BROADCAST_BASELINES = 10_000


def performance_alerts(performance: DataFrame, baselines: DataFrame, alerts_only: bool = True) -> DataFrame:
    """Windows whose metric fell below its baseline by more than the allowed drop.

    The performance table is unpivoted to (window, metric, value) and joined
    to the baselines, one row per metric; the baseline table is broadcast
    after its row count is checked (it holds one row per metric).
    """
    long = performance.unpivot("window_id", QUALITY_METRICS, "metric", "current_value")
    base = baselines.select("metric", "baseline_value", "alert_drop")
    if base.count() <= MAX_BROADCAST_BASELINES:
        base = F.broadcast(base)
    drop = F.col("baseline_value") - F.col("current_value")
    out = long.join(base, "metric").select(
        "window_id",
        "metric",
        "baseline_value",
        "current_value",
        drop.alias("drop"),
        F.col("alert_drop").alias("threshold"),
        F.coalesce(drop > F.col("alert_drop"), F.lit(False)).alias("alert"),
    )
    out = out.withColumn(
        "message",
        F.when(
            F.col("alert"),
            F.format_string(
                "%s fell from %.4f to %.4f in window %s (drop %.4f, allowed %.4f)",
                "metric",
                "baseline_value",
                "current_value",
                "window_id",
                "drop",
                "threshold",
            ),
        ),
    )
    return out.where("alert") if alerts_only else out


def long_values(df: DataFrame, features: list[str], group_cols: list[str]) -> DataFrame:
    """(group columns, feature, value) for every value that is not missing."""
    cast = [F.col(f).cast("double").alias(f) for f in features]
    long = df.select(*group_cols, *cast).unpivot(group_cols or [], features, "feature", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(df: DataFrame, features: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Rows per (group, feature, value), missing values dropped: the distribution as a small table.

    Stored for the training rows, this is the drift reference; KS then never
    needs the training rows again.
    """
    group_cols = group_cols or []
    return (
        long_values(df, features, group_cols)
        .groupBy(*group_cols, "feature", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def ks_by_group(reference: DataFrame, current: DataFrame, features: list[str], group_col: str) -> DataFrame:
    """Two-sample KS statistic of each feature, each group of ``current`` against ``reference`` rows."""
    return ks_from_counts(value_counts(reference, features), value_counts(current, features, [group_col]), group_col)


def ks_from_counts(reference_counts: DataFrame, current_counts: DataFrame, group_col: str, threshold: str = "0.10") -> DataFrame:
    """Two-sample KS statistic from value counts (``feature, value, cnt``; current also by group).

    ``drifted`` says whether it exceeds ``threshold``, compared exactly as a ratio of counts.

    With ``n`` reference and ``m`` current values, and ``R``/``C`` the counts
    at or below a value, the statistic is ``max |R m - C n| / (n m)`` over the
    jump points.  Between two current values ``C`` is constant and ``R`` only
    grows, so checking each current value ``v`` both at ``v`` and just below
    it covers every reference jump as well; only current rows are examined.
    """
    ref = reference_counts.select("feature", "value", F.col("cnt").alias("ref_cnt"))
    cur = current_counts.select(group_col, "feature", "value", F.col("cnt").alias("cur_cnt"))
    # Value counts are much smaller than the rows; write them once, since the
    # running sums below take quantiles of them before ranking them.
    ref, cur = materialize(ref), materialize(cur)
    n = ref.groupBy("feature").agg(F.sum("ref_cnt").alias("n"))
    m = cur.groupBy(group_col, "feature").agg(F.sum("cur_cnt").alias("m"))

    both = ref.select(
        F.lit(None).cast("string").alias(group_col), "feature", "value", "ref_cnt", F.lit(0).cast("long").alias("cur_cnt"), F.lit(0).alias("is_cur")
    ).unionByName(
        cur.select(group_col, "feature", "value", F.lit(0).cast("long").alias("ref_cnt"), "cur_cnt", F.lit(1).alias("is_cur"))
    )
    # Reference rows sort first at equal values, so a current row sees R(v) including v.
    ref_cum = running_sums(both, ["feature"], "value", ["ref_cnt"], descending=False, tie_cols=["is_cur"])
    at_v = ref.select("feature", "value", F.col("ref_cnt").alias("ref_at_v"))
    cur_rows = (
        ref_cum.where(F.col("is_cur") == 1)
        .join(at_v, ["feature", "value"], "left")
        .select(
            group_col,
            "feature",
            "value",
            "cur_cnt",
            F.col("cum_ref_cnt").alias("ref_le"),
            (F.col("cum_ref_cnt") - F.coalesce(F.col("ref_at_v"), F.lit(0))).alias("ref_lt"),
        )
    )
    cur_cum = running_sums(cur_rows, [group_col, "feature"], "value", ["cur_cnt"], descending=False)
    joined = cur_cum.join(n, "feature").join(m, [group_col, "feature"])
    nn, mm = F.col("n").cast(metrics.COUNT), F.col("m").cast(metrics.COUNT)
    le = F.abs(F.col("ref_le").cast(metrics.COUNT) * mm - F.col("cum_cur_cnt").cast(metrics.COUNT) * nn)
    lt = F.abs(F.col("ref_lt").cast(metrics.COUNT) * mm - (F.col("cum_cur_cnt") - F.col("cur_cnt")).cast(metrics.COUNT) * nn)
    return (
        joined.groupBy(group_col, "feature")
        .agg(F.max(F.greatest(le, lt)).alias("d"), F.first("n").alias("n"), F.first("m").alias("m"))
        .select(
            group_col, "feature", (F.col("d").cast("double") / (nn * mm).cast("double")).alias("ks"),
            "n", "m", (F.col("d") > F.lit(Decimal(threshold)) * nn * mm).alias("drifted"),
        )
    )


def drift_flags(ks: DataFrame, features: list[str], group_col: str) -> DataFrame:
    """Per group: KS by feature (4 places), the drifted features in order, and whether there are any."""
    pos = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    drifted = F.col("drifted")
    return ks.groupBy(group_col).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", round_half_up("ks", 4)))).alias("feature_ks"),
        F.transform(
            F.array_sort(F.collect_list(F.when(drifted, F.struct(pos.alias("p"), F.col("feature").alias("f"))))),
            lambda s: s["f"],
        ).alias("drifted_features"),
        F.bool_or(drifted).alias("data_drift_detected"),
    )


def feature_drift_by_window(values: DataFrame, features: list[str], stored: DataFrame) -> DataFrame:
    """KS of every window's features against a stored reference distribution (``feature, value, cnt``).

    Every window and feature has a row; without values on either side ``ks`` is null.
    """
    current = materialize(value_counts(values, features, ["window_id"]))
    known = F.array(*[F.lit(f) for f in features])
    every = values.select("window_id").distinct().select("window_id", F.explode(known).alias("feature"))
    here = current.groupBy("window_id", "feature").agg(F.sum("cnt").alias("n_current"))
    there = stored.groupBy("feature").agg(F.sum("cnt").alias("n_reference"))
    ks = ks_from_counts(stored, current, "window_id").select("window_id", "feature", "ks", "drifted")
    return (
        every.join(here, ["window_id", "feature"], "left")
        .join(there, "feature", "left")
        .join(ks, ["window_id", "feature"], "left")
        .select(
            "window_id",
            "feature",
            F.coalesce("n_reference", F.lit(0)).alias("n_reference"),
            F.coalesce("n_current", F.lit(0)).alias("n_current"),
            round_half_up("ks", 4).alias("ks"),
            F.coalesce("drifted", F.lit(False)).alias("drifted"),
        )
    )


def alert_level(concept: Column, data: Column) -> Column:
    """critical on concept drift, else warning on data drift, else ok."""
    return F.when(concept, F.lit("critical")).when(data, F.lit("warning")).otherwise(F.lit("ok"))
