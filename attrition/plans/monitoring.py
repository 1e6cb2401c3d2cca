"""Monitoring jobs: label alignment, per-window model quality, baseline alerts,
feature drift of incoming requests and the per-window drift report.

Quality joins ``served_scores`` (resolved) to ``churn_outcomes`` (resolved)
on (window_id, customer_id).  Feature drift compares the numeric columns of
valid scoring requests, per month of sending, with the labelled training
rows of the customer snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.exprs import round_half_up, utc_month
from attrition.operators import distribution, drift_sketches, monitoring, preparation, scores, trees
from attrition.operators import requests as request_ops
from attrition.plans.customers import SNAPSHOT_CTES_SQL, snapshot, training_rows
from attrition.plans.requests import REQUESTS_TO_CUSTOMERS_SQL
from attrition.plans.served_scores import REFERENCE_WINDOW, SCORE_PSI_SQL, resolved_scores
from attrition.schema import BEHAVIOUR_FEATURES
from attrition.session import checkpoint_root, materialize
from attrition.sources.sinks import read_drift_reference, read_performance_history, write_drift_reference, write_performance_history
from attrition.sources.tables import read_table, table_path
from attrition.streaming.labels import LabelStreams, resolved_pairs
from attrition.streaming.replay import new_run_folder

# Snapshot columns compared for drift: every numeric column except the key.
DRIFT_FEATURES = [
    "Age",
    "Annual_Income",
    "Total_Spend",
    "Years_as_Customer",
    "Num_of_Purchases",
    "Average_Transaction_Amount",
    "Num_of_Returns",
    "Num_of_Support_Contacts",
    "Satisfaction_Score",
    "Last_Purchase_Days_Ago",
]
PSI_THRESHOLD = 0.20
CCR_THRESHOLD = 0.08


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes = read_table(spark, tables_dir, "churn_outcomes").select("window_id", "customer_id", "churned", "observed_at")
    return monitoring.latest_outcomes(outcomes)


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    aligned = monitoring.align_labels(resolved_scores(spark, tables_dir), _labels(spark, tables_dir))
    return aligned.where(F.col("score").isNotNull() & F.col("label").isNotNull())


def label_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: scored pairs, labelled pairs, matched, and the unmatched on each side."""
    return monitoring.alignment_counts(monitoring.align_labels(resolved_scores(spark, tables_dir), _labels(spark, tables_dir)))


def streamed_label_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts from matching scores and outcomes as two streams, in which outcomes come weeks later."""
    sources = table_path(tables_dir, "served_scores"), table_path(tables_dir, "churn_outcomes")
    streams = LabelStreams(spark, *sources, new_run_folder(spark, "labels"))
    streams.run()
    streams.close()
    return monitoring.alignment_counts(resolved_pairs(streams.matched()))


def window_performance(spark: SparkSession, tables_dir: str, capacity_pct: float = 0.20) -> DataFrame:
    """ROC-AUC, average precision and captured rate of served scores once labels arrived."""
    return monitoring.window_performance(materialize(_matched(spark, tables_dir)), capacity_pct)


def performance_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store each window's quality and return the stored history in order, with the change since the window before.

    The history lies in ``folder`` or else in a new one below the shared checkpoint folder.  Running
    the job again when more labels have arrived replaces the windows it evaluates.
    """
    folder = folder or f"{checkpoint_root(spark)}/performance-history-{uuid.uuid4().hex}"
    write_performance_history(window_performance(spark, tables_dir), folder)
    in_turn = Window.orderBy("window_id")  # one row per window
    changes = [round_half_up(F.col(m) - F.lag(m).over(in_turn), 4).alias(f"{m}_change") for m in monitoring.QUALITY_METRICS]
    return read_performance_history(spark, folder).drop("evaluated_at").select("*", *changes)


CAPACITIES = [0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50]


def capacity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and outreach capacity (5% to 50%): customers contacted, lost customers reached and their share.

    Customers are taken by served score, highest first, ties by customer id;
    only scored customers whose label has arrived count.
    """
    from attrition.operators import metrics

    matched = materialize(_matched(spark, tables_dir))
    table = metrics.score_table(matched, ["window_id"])
    curve = metrics.captured_rates(matched, table, ["window_id"], CAPACITIES)
    return curve.select(
        "window_id",
        "capacity_pct",
        F.col("capacity_rows").alias("contacted"),
        F.col("captured").alias("lost_reached"),
        round_half_up("captured_rate", 4).alias("captured_rate"),
    )


def revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and outreach capacity: the spend of lost customers and how much of it contacting them could protect.

    Total spend only grows, so a customer with several snapshot rows counts with the highest.
    """
    spend = snapshot(spark, tables_dir).groupBy(F.col("Customer_ID").alias("customer_id")).agg(F.max("Total_Spend").alias("spend"))
    return scores.revenue_at_risk(materialize(_matched(spark, tables_dir)), spend, CAPACITIES)


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each window's served scores at every distinct score."""
    from attrition.operators import metrics

    matched = materialize(_matched(spark, tables_dir))
    return metrics.pr_curve(metrics.score_table(matched, ["window_id"]), ["window_id"])


def performance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where a quality metric fell below its deployment baseline by more than allowed."""
    baselines = read_table(spark, tables_dir, "metric_baselines")
    return monitoring.performance_alerts(window_performance(spark, tables_dir), baselines)


def _request_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "score_requests").select(*request_ops.REQUEST_COLUMNS)
    valid = request_ops.requests_to_customers(request_ops.first_deliveries(requests))
    return valid.withColumn("window_id", utc_month("event_time"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS statistic of each numeric column: valid requests of each month against training customers."""
    reference = training_rows(preparation.assign_split(snapshot(spark, tables_dir)))
    current = _request_customers(spark, tables_dir)
    ks = monitoring.ks_by_group(reference, current, DRIFT_FEATURES, "window_id")
    return ks.select(
        "window_id",
        "feature",
        round_half_up("ks", 4).alias("ks"),
        "drifted",
        F.col("n").alias("n_reference"),
        F.col("m").alias("n_current"),
    )


def served_feature_drift(spark: SparkSession, tables_dir: str, reference_window: str = REFERENCE_WINDOW) -> DataFrame:
    """Drift of the model's own inputs: each window's served features against the stored reference.

    The reference window's distribution is written once below the shared checkpoint folder
    and read from there, as a deployed check would.
    """
    served = read_table(spark, tables_dir, "served_features").select("window_id", "customer_id", "logged_at", *BEHAVIOUR_FEATURES)
    served = served.distinct()
    folder = f"{checkpoint_root(spark)}/drift-reference-{uuid.uuid4().hex}"
    write_drift_reference(monitoring.value_counts(served.where(F.col("window_id") == reference_window), BEHAVIOUR_FEATURES), [], folder)
    stored, _ = read_drift_reference(spark, folder)
    return monitoring.feature_drift_by_window(served, BEHAVIOUR_FEATURES, stored)


def drifted_served_features(spark: SparkSession, tables_dir: str, reference_window: str = REFERENCE_WINDOW) -> DataFrame:
    """Which of the model's inputs have drifted since the reference window, from quantile sketches.

    The flags equal those of :func:`served_feature_drift`, mostly without counting a feature's values.
    """
    served = read_table(spark, tables_dir, "served_features").select("window_id", "customer_id", "logged_at", *BEHAVIOUR_FEATURES).distinct()
    reference = served.where(F.col("window_id") == reference_window)
    return drift_sketches.drifted_features(reference, served, BEHAVIOUR_FEATURES, "window_id").drop("exact")


def risk_shift_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which inputs move served risk: each feature's mean effect on the score per window, and its change.

    Effects are TreeSHAP values of the stored model in log-odds.  They add up to how far the
    window's mean score lies from the model's expected one.
    """
    served = read_table(spark, tables_dir, "served_features").select("window_id", "customer_id", "logged_at", *BEHAVIOUR_FEATURES)
    model = trees.load_ensemble(read_table(spark, tables_dir, "model_trees"), missing_left=False)
    effects = trees.mean_effects(served.distinct(), model, "window_id")
    before = F.lag("mean_effect").over(Window.partitionBy("feature").orderBy("window_id"))
    return effects.withColumn("change", F.col("mean_effect") - before)


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored window: score PSI, captured-rate drop against the baseline, feature drift, alert level."""
    latest = resolved_scores(spark, tables_dir).select("window_id", "score")
    edges = distribution.reference_edges(latest.where(F.col("window_id") == F.lit(REFERENCE_WINDOW)))
    psi = distribution.psi_by_group(latest, edges, REFERENCE_WINDOW).select("window_id", F.col("psi").alias("score_psi"))
    perf = window_performance(spark, tables_dir).select("window_id", F.col("ccr_at_20pct").alias("ccr_current"))
    # One row: the baseline table holds each metric once.
    row = (
        read_table(spark, tables_dir, "metric_baselines")
        .where(F.col("metric") == "ccr_at_20pct")
        .agg(F.max("baseline_value").alias("v"))
        .first()
    )
    ccr_baseline = F.lit(row["v"] if row is not None else None).cast("double")
    reference = training_rows(preparation.assign_split(snapshot(spark, tables_dir)))
    ks = monitoring.ks_by_group(reference, _request_customers(spark, tables_dir), DRIFT_FEATURES, "window_id")
    flags = monitoring.drift_flags(ks, DRIFT_FEATURES, "window_id")
    drop = F.col("ccr_baseline") - F.col("ccr_current")
    concept = (F.col("score_psi") > F.lit(PSI_THRESHOLD)) | F.coalesce(drop > F.lit(CCR_THRESHOLD), F.lit(False))
    data = F.coalesce(F.col("data_drift_detected"), F.lit(False))
    report = (
        psi.join(perf, "window_id", "left")
        .withColumn("ccr_baseline", ccr_baseline)
        .join(flags, "window_id", "left")
        .select(
            "window_id",
            "score_psi",
            "ccr_current",
            "ccr_baseline",
            drop.alias("ccr_drop"),
            concept.alias("concept_drift_detected"),
            F.coalesce(F.col("feature_ks"), F.create_map().cast("map<string,double>")).alias("feature_ks"),
            F.coalesce(F.col("drifted_features"), F.array().cast("array<string>")).alias("drifted_features"),
            data.alias("data_drift_detected"),
            monitoring.alert_level(concept, data).alias("alert_level"),
        )
    )
    return report.withColumn(
        "summary",
        F.format_string(
            "window %s: %s; score PSI %.4f; %d drifted features",
            "window_id",
            "alert_level",
            "score_psi",
            F.size("drifted_features"),
        ),
    )


# Exact statements of what the jobs above return, in DuckDB SQL over views named like the tables.
_RESOLVED = """
s AS (SELECT window_id, customer_id, score FROM served_scores WHERE score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY window_id, customer_id
                                 ORDER BY scored_at DESC, score DESC, model_version DESC) = 1),
o AS (SELECT window_id, customer_id, CAST(churned AS INTEGER) AS label FROM churn_outcomes
      WHERE churned IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY window_id, customer_id
                                 ORDER BY observed_at DESC, CAST(churned AS INTEGER) DESC) = 1)
"""

LABEL_ALIGNMENT_SQL = f"""
WITH {_RESOLVED},
a AS (SELECT coalesce(s.window_id, o.window_id) AS window_id, s.score, o.label
      FROM s FULL JOIN o ON s.window_id = o.window_id AND s.customer_id = o.customer_id)
SELECT window_id,
       count(*) FILTER (WHERE score IS NOT NULL) AS scored,
       count(*) FILTER (WHERE label IS NOT NULL) AS labelled,
       count(*) FILTER (WHERE score IS NOT NULL AND label IS NOT NULL) AS matched,
       count(*) FILTER (WHERE score IS NOT NULL AND label IS NULL) AS scored_without_label,
       count(*) FILTER (WHERE score IS NULL AND label IS NOT NULL) AS label_without_score
FROM a GROUP BY 1
"""

WINDOW_PERFORMANCE_SQL = f"""
WITH {_RESOLVED},
m AS (SELECT s.window_id, s.customer_id, s.score, o.label FROM s JOIN o USING (window_id, customer_id)),
r AS (SELECT *, rank() OVER (PARTITION BY window_id ORDER BY score)
                + (count(*) OVER (PARTITION BY window_id, score) - 1) / 2.0 AS midrank,
             row_number() OVER (PARTITION BY window_id ORDER BY score DESC, customer_id) AS rn
      FROM m),
t AS (SELECT window_id, count(*) AS n, sum(label) AS p, count(*) - sum(label) AS q,
             sum(midrank) FILTER (WHERE label = 1) AS pos_ranks,
             greatest(1, CAST(floor(count(*) * 0.2) AS BIGINT)) AS k
      FROM r GROUP BY 1),
d AS (SELECT window_id, score, sum(label) AS pos, count(*) - sum(label) AS neg FROM m GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
      FROM d WINDOW w AS (PARTITION BY window_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
ap AS (SELECT c.window_id, sum(c.pos * (c.tp / (c.tp + c.fp))) AS ap_num FROM c GROUP BY 1),
cap AS (SELECT r.window_id, sum(r.label) AS hit FROM r JOIN t USING (window_id) WHERE r.rn <= t.k GROUP BY 1)
SELECT t.window_id, t.n AS n_scored, CAST(t.p AS BIGINT) AS n_lost,
       CASE WHEN t.p > 0 AND t.q > 0
            THEN floor((t.pos_ranks - t.p * (t.p + 1) / 2.0) / (t.p * t.q) * 10000 + 0.5) / 10000 END AS roc_auc,
       CASE WHEN t.p > 0 THEN floor(ap.ap_num / t.p * 10000 + 0.5) / 10000 END AS pr_auc,
       CASE WHEN t.p > 0 THEN floor(cap.hit / t.p * 10000 + 0.5) / 10000 ELSE 0.0 END AS ccr_at_20pct,
       CAST(0.2 AS DOUBLE) AS capacity_pct
FROM t JOIN ap USING (window_id) JOIN cap USING (window_id)
"""

_CHANGES_SQL = ", ".join(
    f"floor(({m} - lag({m}) OVER (ORDER BY window_id)) * 10000 + 0.5) / 10000 AS {m}_change" for m in monitoring.QUALITY_METRICS
)
PERFORMANCE_HISTORY_SQL = f"SELECT *, {_CHANGES_SQL} FROM ({WINDOW_PERFORMANCE_SQL})"

CAPACITY_CURVE_SQL = f"""
WITH {_RESOLVED},
m AS (SELECT s.window_id, s.customer_id, s.score, o.label FROM s JOIN o USING (window_id, customer_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY score DESC, customer_id) AS rn FROM m),
t AS (SELECT window_id, count(*) AS n, sum(label) AS p FROM m GROUP BY 1),
c AS (SELECT t.*, unnest([0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50]::DOUBLE[]) AS capacity_pct FROM t),
k AS (SELECT *, greatest(1, CAST(floor(n * capacity_pct) AS BIGINT)) AS contacted FROM c)
SELECT k.window_id, k.capacity_pct, k.contacted,
       CAST(coalesce(sum(r.label), 0) AS BIGINT) AS lost_reached,
       CASE WHEN k.p > 0 THEN floor(coalesce(sum(r.label), 0) / k.p * 10000 + 0.5) / 10000 ELSE 0.0 END
         AS captured_rate
FROM k LEFT JOIN r ON r.window_id = k.window_id AND r.rn <= k.contacted
GROUP BY k.window_id, k.capacity_pct, k.contacted, k.p
"""

REVENUE_AT_RISK_SQL = f"""
WITH {_RESOLVED},
v AS (SELECT Customer_ID AS customer_id, CAST(max(Total_Spend) FILTER (WHERE NOT isnan(Total_Spend)) AS DECIMAL(20, 2)) AS spend
      FROM churn_snapshot GROUP BY 1),
m AS (SELECT s.window_id, s.customer_id, s.score, o.label, v.spend
      FROM s JOIN o USING (window_id, customer_id) LEFT JOIN v USING (customer_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY score DESC, customer_id) AS contact_rank,
             count(*) OVER (PARTITION BY window_id) AS n FROM m),
c AS (SELECT r.*, unnest([0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50]::DOUBLE[]) AS capacity_pct FROM r),
k AS (SELECT *, greatest(1, CAST(floor(n * capacity_pct) AS BIGINT)) AS contacted FROM c),
t AS (SELECT window_id, capacity_pct, contacted,
             CAST(coalesce(sum(spend) FILTER (WHERE label = 1), 0) AS DOUBLE) AS lost_spend,
             CAST(coalesce(sum(spend) FILTER (WHERE label = 1 AND contact_rank <= contacted), 0) AS DOUBLE) AS spend_reached,
             count(*) FILTER (WHERE label = 1 AND spend IS NULL) AS lost_without_spend
      FROM k GROUP BY 1, 2, 3)
SELECT window_id, capacity_pct, contacted, lost_spend, spend_reached,
       CASE WHEN lost_spend > 0 THEN floor(spend_reached / lost_spend * 10000 + 0.5) / 10000 ELSE 0.0 END AS spend_share,
       lost_without_spend
FROM t
"""

PERFORMANCE_ALERTS_SQL = f"""
WITH p AS ({WINDOW_PERFORMANCE_SQL}),
l AS (UNPIVOT p ON roc_auc, pr_auc, ccr_at_20pct INTO NAME metric VALUE current_value)
SELECT l.window_id, l.metric, b.baseline_value, l.current_value,
       b.baseline_value - l.current_value AS "drop", b.alert_drop AS threshold, true AS alert,
       format('{{}} fell from {{:.4f}} to {{:.4f}} in window {{}} (drop {{:.4f}}, allowed {{:.4f}})',
              l.metric, b.baseline_value, l.current_value, l.window_id,
              b.baseline_value - l.current_value, b.alert_drop) AS message
FROM l JOIN metric_baselines b USING (metric)
WHERE b.baseline_value - l.current_value > b.alert_drop
"""

_DRIFT_COLUMNS_SQL = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DRIFT_FEATURES)

FEATURE_DRIFT_SQL = f"""
WITH {SNAPSHOT_CTES_SQL},
req AS ({REQUESTS_TO_CUSTOMERS_SQL}),
ref_rows AS (SELECT {_DRIFT_COLUMNS_SQL} FROM t WHERE split = 'train' AND Target_Churn IS NOT NULL),
cur_rows AS (SELECT strftime(event_time, '%Y-%m') AS window_id, {_DRIFT_COLUMNS_SQL} FROM req),
ref_long AS (UNPIVOT ref_rows ON {", ".join(DRIFT_FEATURES)} INTO NAME feature VALUE value),
cur_long AS (UNPIVOT cur_rows ON {", ".join(DRIFT_FEATURES)} INTO NAME feature VALUE value),
ref_c AS (SELECT feature, value, count(*) AS rc FROM ref_long WHERE NOT isnan(value) GROUP BY 1, 2),
cur_c AS (SELECT window_id, feature, value, count(*) AS cc FROM cur_long WHERE NOT isnan(value) GROUP BY 1, 2, 3),
pts AS (SELECT w.window_id, r.feature, r.value, r.rc, 0 AS cc
        FROM ref_c r JOIN (SELECT DISTINCT window_id, feature FROM cur_c) w USING (feature)
        UNION ALL SELECT window_id, feature, value, 0, cc FROM cur_c),
agg AS (SELECT window_id, feature, value, sum(rc) AS rc, sum(cc) AS cc FROM pts GROUP BY 1, 2, 3),
cum AS (SELECT *, sum(rc) OVER w AS rr, sum(cc) OVER w AS cr,
               sum(rc) OVER p AS n, sum(cc) OVER p AS m
        FROM agg
        WINDOW w AS (PARTITION BY window_id, feature ORDER BY value ROWS UNBOUNDED PRECEDING),
               p AS (PARTITION BY window_id, feature)),
ks AS (SELECT window_id, feature, max(abs(rr / n - cr / m)) AS ks, max(n) AS n, max(m) AS m
       FROM cum WHERE n > 0 AND m > 0 GROUP BY 1, 2)
SELECT window_id, feature, floor(ks * 10000 + 0.5) / 10000 AS ks, ks > 0.1 AS drifted,
       CAST(n AS BIGINT) AS n_reference, CAST(m AS BIGINT) AS n_current
FROM ks
"""

_DRIFT_ORDER_SQL = ", ".join(f"'{f}'" for f in DRIFT_FEATURES)

DRIFT_REPORT_SQL = f"""
WITH psi AS ({SCORE_PSI_SQL}),
perf AS ({WINDOW_PERFORMANCE_SQL}),
fd AS ({FEATURE_DRIFT_SQL}),
base AS (SELECT max(baseline_value) AS b FROM metric_baselines WHERE metric = 'ccr_at_20pct'),
flags AS (SELECT window_id,
                 map_from_entries(list(struct_pack(k := feature, v := ks))) AS feature_ks,
                 list(feature ORDER BY list_position([{_DRIFT_ORDER_SQL}], feature)) FILTER (WHERE drifted)
                   AS drifted_features,
                 bool_or(drifted) AS data_drift
          FROM fd GROUP BY 1),
rep AS (SELECT psi.window_id, psi.psi AS score_psi, perf.ccr_at_20pct AS ccr_current, base.b AS ccr_baseline,
               base.b - perf.ccr_at_20pct AS ccr_drop,
               psi.psi > 0.2 OR coalesce(base.b - perf.ccr_at_20pct > 0.08, false) AS concept_drift_detected,
               coalesce(flags.feature_ks, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS feature_ks,
               coalesce(flags.drifted_features, []::VARCHAR[]) AS drifted_features,
               coalesce(flags.data_drift, false) AS data_drift_detected
        FROM psi LEFT JOIN perf USING (window_id) LEFT JOIN flags USING (window_id), base)
SELECT *, CASE WHEN concept_drift_detected THEN 'critical' WHEN data_drift_detected THEN 'warning' ELSE 'ok' END
            AS alert_level,
       printf('window %s: %s; score PSI %.4f; %d drifted features', window_id,
              CASE WHEN concept_drift_detected THEN 'critical' WHEN data_drift_detected THEN 'warning' ELSE 'ok' END,
              score_psi, len(drifted_features)) AS summary
FROM rep
"""
