"""Jobs over the ``served_scores`` table: current scores, prediction records, CRM
tier counts, batch summaries, trajectories, tier migration and score drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import distribution, scores
from attrition.sources.tables import read_table


def resolved_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served scores with reruns and repeats resolved: one row per (window, customer)."""
    served = read_table(spark, tables_dir, "served_scores").select(*scores.SCORE_COLUMNS)
    return scores.latest_served_scores(served)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.prediction_records(resolved_scores(spark, tables_dir))


def latest_served_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current score per (window, customer): reruns and exact repeats resolved."""
    return resolved_scores(spark, tables_dir)


def prediction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current scores as prediction records: display score, label at 0.35, risk tier."""
    return _records(spark, tables_dir)


def risk_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per tier in each scoring batch, for sizing the CRM outreach queues."""
    return scores.risk_tier_counts(_records(spark, tables_dir))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring batch: rows scored, high-risk rows and their rate, last scoring time."""
    return scores.batch_summary(_records(spark, tables_dir))


def customer_score_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's score change and tier move from one scored window to their next."""
    return scores.customer_score_trajectory(_records(spark, tables_dir))


def tier_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between tiers from each month to the next calendar month."""
    return scores.tier_migration_matrix(_records(spark, tables_dir))


def current_customer_scores(spark: SparkSession, tables_dir: str, table_folder: str | None = None) -> DataFrame:
    """The current score per customer, built by merging each window's scores as it lands.

    Windows are merged one at a time, oldest first, into a
    :class:`attrition.sources.sinks.CurrentScoreTable` (a fresh one below the
    shared checkpoint folder unless ``table_folder`` is given); the merge is an
    order-free maximum, so reloading a window changes nothing.
    """
    import uuid

    from attrition.session import checkpoint_root
    from attrition.sources.sinks import CurrentScoreTable

    latest = resolved_scores(spark, tables_dir)
    folder = table_folder or f"{checkpoint_root(spark)}/tables/current_scores-{uuid.uuid4().hex}"
    table = CurrentScoreTable(spark, folder)
    windows = sorted(r["window_id"] for r in latest.select("window_id").distinct().collect())
    for w in windows:
        table.merge(latest.where(F.col("window_id") == F.lit(w)))
    current = table.read()
    if current is None:
        return scores.upsert_current_scores(None, latest)
    return current


def outreach_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to contact in each window: the fifth of its customers with the highest scores, in order."""
    return scores.outreach_list(resolved_scores(spark, tables_dir))


# The window whose scores others are compared with.
REFERENCE_WINDOW = "2026-01"


def score_psi(spark: SparkSession, tables_dir: str, reference_window: str = REFERENCE_WINDOW) -> DataFrame:
    """PSI of each window's scores against the reference window's deciles."""
    latest = resolved_scores(spark, tables_dir).select("window_id", "score")
    edges = distribution.reference_edges(latest.where(F.col("window_id") == F.lit(reference_window)))
    return distribution.psi_by_group(latest, edges, reference_window)


def psi_out_of_range_counts(spark: SparkSession, tables_dir: str, reference_window: str = REFERENCE_WINDOW) -> DataFrame:
    """Scores each window places outside the reference range, which PSI cannot see."""
    latest = resolved_scores(spark, tables_dir).select("window_id", "score")
    edges = distribution.reference_edges(latest.where(F.col("window_id") == F.lit(reference_window)))
    return distribution.out_of_range_by_group(latest, edges)


def approx_score_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score deciles per window from a mergeable sketch, for cheap drift bins."""
    return distribution.approx_deciles(resolved_scores(spark, tables_dir).select("window_id", "score"))


def approx_distinct_customers_per_window(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of customers scored and customers requesting, per window.

    Both sides are reduced to one sketch row per window before the join, so the
    join is between two tables of a few rows.
    """
    from attrition.functions.exprs import utc_month

    scored = (
        read_table(spark, tables_dir, "served_scores")
        .groupBy("window_id")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("scored_customers"))
    )
    requesting = (
        read_table(spark, tables_dir, "score_requests")
        .where(F.col("customer_id").isNotNull())
        .groupBy(utc_month("event_time").alias("window_id"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("requesting_customers"))
    )
    return scored.join(requesting, "window_id", "left").select(
        "window_id",
        "scored_customers",
        F.coalesce(F.col("requesting_customers"), F.lit(0)).cast("long").alias("requesting_customers"),
    )


# Exact statements of what the jobs above return, in DuckDB SQL over views named like the tables.
LATEST_SERVED_SCORES_SQL = """
SELECT window_id, customer_id, score, model_version, scored_at
FROM served_scores
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_id, customer_id
                           ORDER BY scored_at DESC, score DESC, model_version DESC) = 1
"""

PREDICTION_RECORDS_SQL = f"""
WITH latest AS ({LATEST_SERVED_SCORES_SQL})
SELECT window_id, customer_id, score,
       floor(score * 10000 + 0.5) / 10000 AS display_score,
       CAST(score >= 0.35 AS INTEGER) AS flagged,
       CAST(0.35 AS DOUBLE) AS threshold_used,
       CASE WHEN score >= 0.65 THEN 'high' WHEN score >= 0.35 THEN 'medium' ELSE 'low' END AS risk_tier,
       model_version, scored_at
FROM latest
"""

RISK_TIER_COUNTS_SQL = f"""
WITH r AS ({PREDICTION_RECORDS_SQL})
SELECT window_id, model_version, risk_tier, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY window_id, model_version) AS share
FROM r GROUP BY window_id, model_version, risk_tier
"""

BATCH_SUMMARY_SQL = f"""
WITH r AS ({PREDICTION_RECORDS_SQL})
SELECT window_id, model_version, count(*) AS total_scored,
       count(*) FILTER (WHERE risk_tier = 'high') AS total_high_risk,
       coalesce(floor(count(*) FILTER (WHERE risk_tier = 'high') / count(*) * 10000 + 0.5) / 10000, 0.0)
         AS high_risk_rate,
       max(scored_at) AS scored_at
FROM r GROUP BY window_id, model_version
"""

CUSTOMER_SCORE_TRAJECTORY_SQL = f"""
WITH r AS ({PREDICTION_RECORDS_SQL})
SELECT window_id, customer_id, score,
       lag(window_id) OVER w AS prev_window_id,
       lag(score) OVER w AS prev_score,
       score - lag(score) OVER w AS delta,
       lag(risk_tier) OVER w AS prev_tier,
       risk_tier
FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY window_id)
"""

TIER_MIGRATION_MATRIX_SQL = f"""
WITH r AS ({PREDICTION_RECORDS_SQL})
SELECT a.window_id AS from_window, b.window_id AS to_window,
       a.risk_tier AS from_tier, b.risk_tier AS to_tier, count(*) AS customers
FROM r a JOIN r b
  ON a.customer_id = b.customer_id
 AND b.window_id = strftime(CAST(a.window_id || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m')
GROUP BY 1, 2, 3, 4
"""

CURRENT_CUSTOMER_SCORES_SQL = f"""
WITH latest AS ({LATEST_SERVED_SCORES_SQL})
SELECT customer_id, window_id, score,
       CASE WHEN score >= 0.65 THEN 'high' WHEN score >= 0.35 THEN 'medium' ELSE 'low' END AS risk_tier,
       model_version, scored_at
FROM latest
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY window_id DESC, scored_at DESC, score DESC, model_version DESC) = 1
"""

_PSI_BINNED = f"""
latest AS ({LATEST_SERVED_SCORES_SQL}),
ref AS (SELECT min(window_id) AS w FROM latest),
q AS (
  SELECT coalesce(list_sort(list_distinct(
           quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e
  FROM latest WHERE window_id = (SELECT w FROM ref)),
binned AS (
  SELECT l.window_id, l.score, q.e,
         CASE WHEN len(q.e) >= 2 AND l.score >= q.e[1] AND l.score <= q.e[len(q.e)]
              THEN len(list_filter(q.e[2:len(q.e) - 1], lambda x: x <= l.score)) END AS b
  FROM latest l, q)
"""

SCORE_PSI_SQL = f"""
WITH {_PSI_BINNED},
tot AS (SELECT window_id, count(*) AS n_current, count(b) AS n_in_range FROM binned GROUP BY 1),
bins AS (SELECT unnest(range(0, greatest(len(e) - 1, 0))) AS b FROM q),
cnt AS (SELECT window_id, b, count(*) AS c FROM binned WHERE b IS NOT NULL GROUP BY 1, 2),
sh AS (
  SELECT t.window_id, bins.b,
         coalesce(cnt.c, 0) / (t.n_in_range + 1e-6) AS s
  FROM tot t CROSS JOIN bins LEFT JOIN cnt ON cnt.window_id = t.window_id AND cnt.b = bins.b),
sh2 AS (SELECT window_id, b, CASE WHEN s = 0 THEN 1e-6 ELSE s END AS s FROM sh),
psi AS (
  SELECT c.window_id, sum((c.s - r.s) * ln(c.s / r.s)) AS p
  FROM sh2 c JOIN sh2 r ON r.b = c.b AND r.window_id = (SELECT w FROM ref)
  GROUP BY 1)
SELECT t.window_id, coalesce(floor(p.p * 10000 + 0.5) / 10000, 0.0) AS psi, t.n_current, t.n_in_range
FROM tot t LEFT JOIN psi p USING (window_id)
"""

PSI_OUT_OF_RANGE_COUNTS_SQL = f"""
WITH {_PSI_BINNED}
SELECT window_id,
       count(*) FILTER (WHERE len(e) > 0 AND score < e[1]) AS below,
       count(*) FILTER (WHERE len(e) > 0 AND score > e[len(e)]) AS above,
       (count(*) FILTER (WHERE len(e) > 0 AND score < e[1])
        + count(*) FILTER (WHERE len(e) > 0 AND score > e[len(e)])) / count(*) AS share_out
FROM binned GROUP BY window_id
"""

OUTREACH_LIST_SQL = f"""
WITH latest AS ({LATEST_SERVED_SCORES_SQL}),
ranked AS (
  SELECT window_id, row_number() OVER (PARTITION BY window_id ORDER BY score DESC, customer_id) AS contact_rank,
         customer_id, score, count(*) OVER (PARTITION BY window_id) AS n
  FROM latest WHERE score IS NOT NULL AND NOT isnan(score))
SELECT window_id, contact_rank, customer_id, score FROM ranked WHERE contact_rank <= greatest(1, n // 5)
"""
