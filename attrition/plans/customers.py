"""Jobs over the ``churn_snapshot`` table: domain checks, prepared features,
heuristic outreach reach, scoring and explanation with the stored ensemble,
and model evaluation on held-out customers.

Every job starts from the same preparation: exact repeats dropped, NaN read
as missing, a stable hash split (80/10/10 by key), fitted state learned from
labelled training rows only and applied to all rows in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.exprs import risk_tier, round_half_up
from attrition.operators import metrics, preparation, trees
from attrition.session import materialize
from attrition.schema import BEHAVIOUR_FEATURES, DEFAULT_THRESHOLD, KEY, LABEL, SNAPSHOT_COLUMNS
from attrition.sources.tables import files_fingerprint, read_table, table_path


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer snapshot with NaN as missing and exact repeat rows dropped."""
    df = read_table(spark, tables_dir, "churn_snapshot").select(*SNAPSHOT_COLUMNS)
    nan_free = {
        f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(nan_free).dropDuplicates()


def training_rows(split_tagged: DataFrame) -> DataFrame:
    """Rows that may teach the model: training split, with a label."""
    return split_tagged.where((F.col("split") == "train") & F.col(LABEL).isNotNull())


def prepare(customers: DataFrame) -> tuple[preparation.PreparedState, DataFrame]:
    """Split, fit on labelled training rows, and apply the fitted state to every row."""
    tagged = preparation.assign_split(customers)
    state = preparation.fit_preparation(training_rows(tagged))
    return state, preparation.apply_preparation(tagged, state)


_FITTED: dict[tuple, preparation.PreparedState] = {}


def fitted_state(spark: SparkSession, tables_dir: str) -> preparation.PreparedState:
    """The preparation state fitted on the snapshot's labelled training rows.

    Fitted once per snapshot in an application and reused by every job over
    it; a change to the snapshot's files (names, sizes, modification times)
    fits again.
    """
    path = table_path(tables_dir, "churn_snapshot")
    key = (spark.sparkContext.applicationId, path, files_fingerprint(spark, path))
    state = _FITTED.get(key)
    if state is None:
        state = preparation.fit_preparation(training_rows(preparation.assign_split(snapshot(spark, tables_dir))))
        _FITTED[key] = state
    return state


def prepared_snapshot(spark: SparkSession, tables_dir: str) -> tuple[preparation.PreparedState, DataFrame]:
    """The fitted state and every snapshot row prepared with it."""
    state = fitted_state(spark, tables_dir)
    return state, preparation.apply_preparation(preparation.assign_split(snapshot(spark, tables_dir)), state)


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_snapshot(spark, tables_dir)[1]


def _ensemble(spark: SparkSession, tables_dir: str) -> trees.Ensemble:
    return trees.load_ensemble(read_table(spark, tables_dir, "model_trees"))


def validate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows with their out-of-domain columns (satisfaction, recency, tenure, purchases)."""
    df = snapshot(spark, tables_dir)
    return df.select(KEY, preparation.customer_violations(df).alias("violations")).withColumn(
        "valid", F.size("violations") == 0
    )


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's split, window lengths and flags, segments, heuristic risk, twelve features and label."""
    df = _prepared(spark, tables_dir)
    seg = [c for name, _, _ in preparation.SEGMENTS for c in (name, f"{name}_enc")]
    return df.select(
        KEY,
        "split",
        "_obs_window_days",
        "_pred_window_days",
        "_no_purchase_in_window",
        "_recency_clipped",
        *seg,
        "risk_score_heuristic",
        *BEHAVIOUR_FEATURES,
        LABEL,
    )


def outreach_capacity(spark: SparkSession, tables_dir: str, capacity_pct: float = 0.20) -> DataFrame:
    """Contacting the top 20% by heuristic risk: what share of each split's lost customers is reached?

    Customers are ranked by the heuristic risk descending, then key ascending;
    rows without key or label cannot be contacted or judged and are left out.
    """
    df = _prepared(spark, tables_dir).where(F.col(KEY).isNotNull() & F.col(LABEL).isNotNull())
    scored = materialize(
        df.select(
            "split",
            F.col(KEY).alias("customer_id"),
            F.col("risk_score_heuristic").alias("score"),
            F.col(LABEL).alias("label"),
        )
    )
    table = metrics.score_table(scored, ["split"])
    ccr = metrics.captured_rate(scored, table, ["split"], capacity_pct)
    sizes = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("lost_customers")
    )
    return sizes.join(ccr, "split").select(
        "split",
        "customers",
        "lost_customers",
        F.col("capacity_rows").alias("contacted"),
        round_half_up(F.col("captured_rate"), 4).alias("captured_rate"),
    )


def segment_loss_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, lost customers and loss rate per segment of each kind, over labelled customers of every split.

    One row per (segment kind, label); customers without a segment (tenure
    or recency of 0, or out of range) are reported under a NULL label.
    """
    df = _prepared(spark, tables_dir).where(F.col(LABEL).isNotNull())
    kinds = [name for name, _, _ in preparation.SEGMENTS]
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("segment")) for k in kinds]))
    return (
        df.select(pairs.alias("p"), F.col(LABEL).alias("label"), "risk_score_heuristic")
        .groupBy(F.col("p.kind").alias("segment_kind"), F.col("p.segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("label").cast("long").alias("lost_customers"),
            round_half_up(F.avg("label"), 4).alias("loss_rate"),
            round_half_up(F.avg("risk_score_heuristic"), 4).alias("mean_heuristic_risk"),
        )
    )


def _scored(spark: SparkSession, tables_dir: str) -> tuple[trees.Ensemble, DataFrame]:
    model = _ensemble(spark, tables_dir)
    df = trees.with_margin(_prepared(spark, tables_dir), model)
    return model, df.withColumn("score", trees.score_column("margin"))


def score_customers(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Prediction records for every snapshot customer from the stored ensemble."""
    model, df = _scored(spark, tables_dir)
    s = F.col("score")
    return df.select(
        F.col(KEY).alias("customer_id"),
        "split",
        "score",
        round_half_up(s, 4).alias("display_score"),
        (s >= F.lit(threshold)).cast("int").alias("flagged"),
        F.lit(float(threshold)).alias("threshold_used"),
        risk_tier(s).alias("risk_tier"),
        F.lit(model.version).alias("model_version"),
    )


def explain_customers(
    spark: SparkSession, tables_dir: str, top_n: int = 5, customer_ids: DataFrame | None = None
) -> DataFrame:
    """Score and top contributing features (TreeSHAP, log-odds) for snapshot customers.

    Every customer by default; with ``customer_ids`` (a frame with a
    ``customer_id`` column) only those, filtered by a semi join before any
    explanation work is done.
    """
    model = _ensemble(spark, tables_dir)
    df = _prepared(spark, tables_dir).select(KEY, *BEHAVIOUR_FEATURES)
    if customer_ids is not None:
        df = df.join(customer_ids.select(F.col("customer_id").alias(KEY)), KEY, "left_semi")
    explained = trees.with_shap(df, model)
    return explained.select(
        F.col(KEY).alias("customer_id"),
        round_half_up(trees.score_column("margin"), 4).alias("display_score"),
        "expected_value",
        trees.top_factors("shap_values", model.features, top_n).alias("top_factors"),
        F.lit(model.version).alias("model_version"),
    )


def customer_text_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot encoding of the snapshot's text columns in long form, every level kept."""
    levels = preparation.text_levels(snapshot(spark, tables_dir), ["Gender", "Promotion_Response"])
    return levels.withColumnRenamed(KEY, "customer_id")


def model_evaluation(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The thirteen evaluation fields of the stored ensemble on each split's labelled customers."""
    _, df = _scored(spark, tables_dir)
    scored = df.where(F.col(LABEL).isNotNull()).select(
        "split", F.col(KEY).alias("customer_id"), "score", F.col(LABEL).alias("label")
    )
    return metrics.evaluation_report(materialize(scored), ["split"], threshold=threshold)


def split_count_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model's features ranked by how many splits use them."""
    return trees.split_count_importance(read_table(spark, tables_dir, "model_trees"))


# Exact statements of what the jobs above return, in DuckDB SQL over views named like the tables.
SPLIT_COUNT_IMPORTANCE_SQL = """
WITH f AS (
  SELECT * FROM (VALUES
    ('feat_spend_per_year', 0), ('feat_purchases_per_year', 1), ('feat_return_rate', 2),
    ('feat_support_per_purchase', 3), ('feat_purchases_vs_population', 4),
    ('feat_spend_vs_population', 5), ('feat_recency_vs_population', 6),
    ('feat_recency_anomaly', 7), ('feat_satisfaction_gap', 8), ('feat_value_risk_proxy', 9),
    ('feat_support_pressure', 10), ('feat_support_silence', 11)) AS t(feature, pos)),
s AS (SELECT DISTINCT model_version, tree_id, node_id, feature FROM model_trees WHERE feature IS NOT NULL),
c AS (SELECT feature, count(*) AS n FROM s GROUP BY 1),
j AS (SELECT f.feature, f.pos, coalesce(c.n, 0) AS importance FROM f LEFT JOIN c USING (feature))
SELECT feature, importance,
       coalesce(floor(importance / (SELECT count(*) FROM s) * 10000 + 0.5) / 10000, 0.0) AS importance_pct,
       CAST(row_number() OVER (ORDER BY importance DESC, pos) AS INTEGER) AS rank
FROM j
"""

# Snapshot rows (NaN as missing, repeats dropped), their split, the training medians of
# tenure, recency and purchases, and those three columns imputed (y, r, p); a CTE list.
SNAPSHOT_CTES_SQL = """
s AS (SELECT DISTINCT Customer_ID, Age, Gender,
             CASE WHEN NOT isnan(Annual_Income) THEN Annual_Income END AS Annual_Income,
             CASE WHEN NOT isnan(Total_Spend) THEN Total_Spend END AS Total_Spend,
             Years_as_Customer, Num_of_Purchases,
             CASE WHEN NOT isnan(Average_Transaction_Amount) THEN Average_Transaction_Amount END
               AS Average_Transaction_Amount,
             Num_of_Returns, Num_of_Support_Contacts, Satisfaction_Score, Last_Purchase_Days_Ago,
             Email_Opt_In, Promotion_Response, Target_Churn
      FROM churn_snapshot),
b AS (SELECT *, ('0x' || substr(md5('42:' || coalesce(CAST(Customer_ID AS VARCHAR), '')), 1, 8))::BIGINT % 100
                AS bucket FROM s),
t AS (SELECT *, CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 90 THEN 'validation' ELSE 'test' END AS split
      FROM b),
m AS (SELECT quantile_cont(Years_as_Customer, 0.5) AS my,
             quantile_cont(Last_Purchase_Days_Ago, 0.5) AS mr,
             quantile_cont(Num_of_Purchases, 0.5) AS mp
      FROM t WHERE split = 'train' AND Target_Churn IS NOT NULL),
i AS (SELECT t.*, coalesce(CAST(Years_as_Customer AS DOUBLE), m.my) AS y,
             coalesce(CAST(Last_Purchase_Days_Ago AS DOUBLE), m.mr) AS r,
             coalesce(CAST(Num_of_Purchases AS DOUBLE), m.mp) AS p
      FROM t, m)
"""

OUTREACH_CAPACITY_SQL = f"""
WITH {SNAPSHOT_CTES_SQL},
h AS (SELECT split, Customer_ID, CAST(Target_Churn AS INTEGER) AS label,
             ((CAST(0.0 AS DOUBLE) + CASE WHEN y <= 2 THEN CAST(0.4 AS DOUBLE) ELSE 0.0 END)
              + CASE WHEN r > 180 THEN CAST(0.4 AS DOUBLE) ELSE 0.0 END)
              + CASE WHEN p < 10 THEN CAST(0.2 AS DOUBLE) ELSE 0.0 END AS risk
      FROM i WHERE Customer_ID IS NOT NULL AND Target_Churn IS NOT NULL),
k AS (SELECT split, count(*) AS customers, sum(label) AS lost_customers,
             greatest(1, CAST(floor(count(*) * 0.2) AS BIGINT)) AS contacted FROM h GROUP BY 1),
ranked AS (SELECT h.*, row_number() OVER (PARTITION BY split ORDER BY risk DESC, Customer_ID) AS rn FROM h)
SELECT k.split, k.customers, CAST(k.lost_customers AS BIGINT) AS lost_customers, k.contacted,
       CASE WHEN k.lost_customers > 0
            THEN floor(sum(ranked.label) FILTER (WHERE ranked.rn <= k.contacted) / k.lost_customers * 10000 + 0.5) / 10000
            ELSE 0.0 END AS captured_rate
FROM k JOIN ranked USING (split)
GROUP BY k.split, k.customers, k.lost_customers, k.contacted
"""

SEGMENT_LOSS_RATES_SQL = f"""
WITH {SNAPSHOT_CTES_SQL},
g AS (SELECT CAST(Target_Churn AS INTEGER) AS label,
             ((CAST(0.0 AS DOUBLE) + CASE WHEN y <= 2 THEN CAST(0.4 AS DOUBLE) ELSE 0.0 END)
              + CASE WHEN r > 180 THEN CAST(0.4 AS DOUBLE) ELSE 0.0 END)
              + CASE WHEN p < 10 THEN CAST(0.2 AS DOUBLE) ELSE 0.0 END AS risk,
             CASE WHEN y > 0 AND y <= 2 THEN 'new' WHEN y > 2 AND y <= 5 THEN 'early'
                  WHEN y > 5 AND y <= 10 THEN 'mature' WHEN y > 10 AND y <= 999 THEN 'veteran' END AS tenure_segment,
             CASE WHEN r > 0 AND r <= 30 THEN 'active' WHEN r > 30 AND r <= 90 THEN 'warm'
                  WHEN r > 90 AND r <= 180 THEN 'cold' WHEN r > 180 AND r <= 999 THEN 'dormant' END AS recency_segment,
             CASE WHEN p > 0 AND p <= 10 THEN 'low' WHEN p > 10 AND p <= 30 THEN 'medium'
                  WHEN p > 30 AND p <= 70 THEN 'high' WHEN p > 70 AND p <= 999 THEN 'vip' END AS engagement_segment
      FROM i WHERE Target_Churn IS NOT NULL),
u AS (SELECT 'tenure_segment' AS segment_kind, tenure_segment AS segment, label, risk FROM g
      UNION ALL SELECT 'recency_segment', recency_segment, label, risk FROM g
      UNION ALL SELECT 'engagement_segment', engagement_segment, label, risk FROM g)
SELECT segment_kind, segment, count(*) AS customers, CAST(sum(label) AS BIGINT) AS lost_customers,
       floor(avg(label) * 10000 + 0.5) / 10000 AS loss_rate,
       floor(avg(risk) * 10000 + 0.5) / 10000 AS mean_heuristic_risk
FROM u GROUP BY 1, 2
"""

# Medians of the other feature inputs on labelled training rows, every row imputed
# (spend, ret, con, sat) with floors of tenure and purchases (tt, nn), and the population
# statistics of the imputed training rows; continues SNAPSHOT_CTES_SQL.
FITTED_CTES_SQL = """
m2 AS (SELECT quantile_cont(Total_Spend, 0.5) AS ms, quantile_cont(Num_of_Returns, 0.5) AS mret,
              quantile_cont(Num_of_Support_Contacts, 0.5) AS mc, quantile_cont(Satisfaction_Score, 0.5) AS msat
       FROM t WHERE split = 'train' AND Target_Churn IS NOT NULL),
j AS (SELECT i.*, coalesce(Total_Spend, m2.ms) AS spend, coalesce(CAST(Num_of_Returns AS DOUBLE), m2.mret) AS ret,
             coalesce(CAST(Num_of_Support_Contacts AS DOUBLE), m2.mc) AS con,
             coalesce(CAST(Satisfaction_Score AS DOUBLE), m2.msat) AS sat,
             CASE WHEN y < 1 THEN 1.0 ELSE y END AS tt, CASE WHEN p < 1 THEN 1.0 ELSE p END AS nn
      FROM i, m2),
pop AS (SELECT quantile_cont(p / tt, 0.5) AS mppy, quantile_cont(r, 0.5) AS mrec, quantile_cont(spend, 0.5) AS mspend
        FROM j WHERE split = 'train' AND Target_Churn IS NOT NULL)
"""


def anomaly_cte_sql(name: str, source: str) -> str:
    """A CTE adding purchases per year, satisfaction gap and the clamped recency anomaly."""
    return f"""{name} AS (SELECT {source}.*, nn / tt AS ppy, 5 - sat AS gap,
             CASE WHEN r / (365.0 / CASE WHEN nn / tt < 0.1 THEN 0.1 ELSE nn / tt END) < 0 THEN 0.0
                  WHEN r / (365.0 / CASE WHEN nn / tt < 0.1 THEN 0.1 ELSE nn / tt END) > 20 THEN 20.0
                  ELSE r / (365.0 / CASE WHEN nn / tt < 0.1 THEN 0.1 ELSE nn / tt END) END AS anomaly
      FROM {source})"""


# The twelve features from imputed inputs and the population statistics ``pop``.
FEATURE_COLUMNS_SQL = """
       spend / tt AS feat_spend_per_year,
       ppy AS feat_purchases_per_year,
       CASE WHEN ret / nn < 0 THEN 0.0 WHEN ret / nn > 1 THEN 1.0 ELSE ret / nn END AS feat_return_rate,
       con / nn AS feat_support_per_purchase,
       ppy / (pop.mppy + 1e-6) AS feat_purchases_vs_population,
       spend / (pop.mspend + 1e-6) AS feat_spend_vs_population,
       r / (pop.mrec + 1e-6) AS feat_recency_vs_population,
       anomaly AS feat_recency_anomaly,
       gap AS feat_satisfaction_gap,
       spend * anomaly AS feat_value_risk_proxy,
       con * gap AS feat_support_pressure,
       CASE WHEN con = 0 AND gap > 0 THEN 1.0 ELSE 0.0 END AS feat_support_silence
"""

CUSTOMER_FEATURES_SQL = f"""
WITH {SNAPSHOT_CTES_SQL}, {FITTED_CTES_SQL},
{anomaly_cte_sql("f", "j")}
SELECT Customer_ID, split,
       90 AS _obs_window_days, 30 AS _pred_window_days,
       CASE WHEN Last_Purchase_Days_Ago > 90 THEN 1 ELSE 0 END AS _no_purchase_in_window,
       CASE WHEN Last_Purchase_Days_Ago < 0 THEN 0 WHEN Last_Purchase_Days_Ago > 90 THEN 90
            ELSE Last_Purchase_Days_Ago END AS _recency_clipped,
       CASE WHEN y > 0 AND y <= 2 THEN 'new' WHEN y > 2 AND y <= 5 THEN 'early'
            WHEN y > 5 AND y <= 10 THEN 'mature' WHEN y > 10 AND y <= 999 THEN 'veteran' END AS tenure_segment,
       CASE WHEN y > 0 AND y <= 2 THEN 0 WHEN y > 2 AND y <= 5 THEN 1
            WHEN y > 5 AND y <= 10 THEN 2 WHEN y > 10 AND y <= 999 THEN 3 ELSE -1 END AS tenure_segment_enc,
       CASE WHEN r > 0 AND r <= 30 THEN 'active' WHEN r > 30 AND r <= 90 THEN 'warm'
            WHEN r > 90 AND r <= 180 THEN 'cold' WHEN r > 180 AND r <= 999 THEN 'dormant' END AS recency_segment,
       CASE WHEN r > 0 AND r <= 30 THEN 0 WHEN r > 30 AND r <= 90 THEN 1
            WHEN r > 90 AND r <= 180 THEN 2 WHEN r > 180 AND r <= 999 THEN 3 ELSE -1 END AS recency_segment_enc,
       CASE WHEN p > 0 AND p <= 10 THEN 'low' WHEN p > 10 AND p <= 30 THEN 'medium'
            WHEN p > 30 AND p <= 70 THEN 'high' WHEN p > 70 AND p <= 999 THEN 'vip' END AS engagement_segment,
       CASE WHEN p > 0 AND p <= 10 THEN 0 WHEN p > 10 AND p <= 30 THEN 1
            WHEN p > 30 AND p <= 70 THEN 2 WHEN p > 70 AND p <= 999 THEN 3 ELSE -1 END AS engagement_segment_enc,
       ((CAST(0.0 AS DOUBLE) + CASE WHEN y <= 2 THEN CAST(0.4 AS DOUBLE) ELSE 0.0 END)
        + CASE WHEN r > 180 THEN CAST(0.4 AS DOUBLE) ELSE 0.0 END)
        + CASE WHEN p < 10 THEN CAST(0.2 AS DOUBLE) ELSE 0.0 END AS risk_score_heuristic,
{FEATURE_COLUMNS_SQL},
       CAST(Target_Churn AS INTEGER) AS Target_Churn
FROM f, pop
"""

_FEATURE_VALUE_SQL = "CASE n.feature " + " ".join(
    f"WHEN '{f}' THEN c.{f}" for f in BEHAVIOUR_FEATURES
) + " END"

def scored_ctes_sql(features_sql: str) -> str:
    """CTEs walking every stored tree for each row of ``features_sql``; ``margin`` holds the sums."""
    return f"""
c AS (SELECT row_number() OVER () AS rid, * FROM ({features_sql})),
nodes AS (SELECT DISTINCT ON (tree_id, node_id) * FROM model_trees),
n AS (SELECT a.*,
             a.feature IS NOT NULL AND a.threshold IS NOT NULL
             AND EXISTS (SELECT 1 FROM nodes l WHERE l.tree_id = a.tree_id AND l.node_id = a.left_child)
             AND EXISTS (SELECT 1 FROM nodes r WHERE r.tree_id = a.tree_id AND r.node_id = a.right_child) AS is_split
      FROM nodes a),
walk AS (
  SELECT c.rid, n.tree_id, n.node_id FROM c, n WHERE n.node_id = 0
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN {_FEATURE_VALUE_SQL} IS NULL
              THEN CASE WHEN coalesce(n.missing_left, true) THEN n.left_child ELSE n.right_child END
              WHEN {_FEATURE_VALUE_SQL} <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id JOIN c ON c.rid = w.rid
  WHERE n.is_split),
margin AS (SELECT w.rid, list_reduce(list(coalesce(n.leaf_value, 0.0) ORDER BY w.tree_id), lambda a, b: a + b) AS m
           FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
           WHERE NOT n.is_split GROUP BY 1)
"""


_SCORED_CTES = scored_ctes_sql(CUSTOMER_FEATURES_SQL)

SCORE_CUSTOMERS_SQL = f"""
WITH RECURSIVE {_SCORED_CTES},
version AS (SELECT max(model_version) AS v FROM model_trees)
SELECT c.Customer_ID AS customer_id, c.split, 1 / (1 + exp(-margin.m)) AS score,
       floor(1 / (1 + exp(-margin.m)) * 10000 + 0.5) / 10000 AS display_score,
       CAST(1 / (1 + exp(-margin.m)) >= 0.35 AS INTEGER) AS flagged,
       CAST(0.35 AS DOUBLE) AS threshold_used,
       CASE WHEN 1 / (1 + exp(-margin.m)) >= 0.65 THEN 'high'
            WHEN 1 / (1 + exp(-margin.m)) >= 0.35 THEN 'medium' ELSE 'low' END AS risk_tier,
       version.v AS model_version
FROM c JOIN margin USING (rid), version
"""

MODEL_EVALUATION_SQL = f"""
WITH RECURSIVE {_SCORED_CTES},
sc AS (SELECT c.split, c.Customer_ID AS customer_id, 1 / (1 + exp(-margin.m)) AS score, c.Target_Churn AS label
       FROM c JOIN margin USING (rid) WHERE c.Target_Churn IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY split ORDER BY score)
                + (count(*) OVER (PARTITION BY split, score) - 1) / 2.0 AS midrank,
             row_number() OVER (PARTITION BY split ORDER BY score DESC, customer_id) AS rn
      FROM sc),
t AS (SELECT split, count(*) AS n, sum(label) AS p, count(*) - sum(label) AS q,
             sum(midrank) FILTER (WHERE label = 1) AS pos_ranks,
             greatest(1, CAST(floor(count(*) * 0.2) AS BIGINT)) AS k,
             count(*) FILTER (WHERE score >= 0.35 AND label = 1) AS tp35,
             count(*) FILTER (WHERE score < 0.35 AND label = 1) AS fn35,
             count(*) FILTER (WHERE score >= 0.35 AND label = 0) AS fp35
      FROM r GROUP BY 1),
d AS (SELECT split, score, sum(label) AS pos, count(*) - sum(label) AS neg FROM sc GROUP BY 1, 2),
cu AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
       FROM d WINDOW w AS (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
best AS (SELECT cu.split, sum(cu.pos * (cu.tp / (cu.tp + cu.fp))) AS ap_num,
                arg_max(cu.score, [5.0 * cu.tp / (4.0 * t.p + cu.tp + cu.fp), -cu.score]) AS best_score
         FROM cu JOIN t USING (split) GROUP BY 1),
cap AS (SELECT r.split, sum(r.label) AS hit FROM r JOIN t USING (split) WHERE r.rn <= t.k GROUP BY 1),
pr AS (SELECT t.*, CASE WHEN tp35 + fp35 > 0 THEN tp35 / (tp35 + fp35) ELSE 0.0 END AS prec,
              CASE WHEN tp35 + fn35 > 0 THEN tp35 / (tp35 + fn35) ELSE 0.0 END AS rec FROM t)
SELECT pr.split,
       CASE WHEN pr.p > 0 AND pr.q > 0
            THEN floor((pr.pos_ranks - pr.p * (pr.p + 1) / 2.0) / (pr.p * pr.q) * 10000 + 0.5) / 10000 END AS roc_auc,
       CASE WHEN pr.p > 0 THEN floor(best.ap_num / pr.p * 10000 + 0.5) / 10000 END AS pr_auc,
       CAST(0.35 AS DOUBLE) AS threshold,
       floor(prec * 10000 + 0.5) / 10000 AS precision_lost,
       floor(rec * 10000 + 0.5) / 10000 AS recall_lost,
       floor(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END * 10000 + 0.5) / 10000
         AS f1_lost,
       pr.tp35 AS true_positives, pr.fn35 AS false_negatives, pr.fp35 AS false_positives,
       CASE WHEN pr.p > 0 THEN floor(cap.hit / pr.p * 10000 + 0.5) / 10000 ELSE 0.0 END AS captured_rate,
       CAST(0.2 AS DOUBLE) AS capacity_pct_used,
       best.best_score AS optimal_threshold,
       CAST(2.0 AS DOUBLE) AS fbeta_beta
FROM pr JOIN best USING (split) JOIN cap USING (split)
"""

VALIDATE_CUSTOMERS_SQL = """
SELECT Customer_ID,
       list_filter([
         CASE WHEN Satisfaction_Score < 1 OR Satisfaction_Score > 5 THEN 'range:Satisfaction_Score' END,
         CASE WHEN Last_Purchase_Days_Ago < 0 THEN 'range:Last_Purchase_Days_Ago' END,
         CASE WHEN Years_as_Customer < 0 THEN 'range:Years_as_Customer' END,
         CASE WHEN Num_of_Purchases < 0 THEN 'range:Num_of_Purchases' END], lambda x: x IS NOT NULL) AS violations,
       len(list_filter([
         CASE WHEN Satisfaction_Score < 1 OR Satisfaction_Score > 5 THEN 'range:Satisfaction_Score' END,
         CASE WHEN Last_Purchase_Days_Ago < 0 THEN 'range:Last_Purchase_Days_Ago' END,
         CASE WHEN Years_as_Customer < 0 THEN 'range:Years_as_Customer' END,
         CASE WHEN Num_of_Purchases < 0 THEN 'range:Num_of_Purchases' END], lambda x: x IS NOT NULL)) = 0 AS valid
FROM (SELECT DISTINCT * FROM churn_snapshot)
"""

CUSTOMER_TEXT_LEVELS_SQL = """
WITH pairs AS (
  SELECT Customer_ID AS customer_id, 'Gender' AS "column", lower(trim(Gender, ' ')) AS level FROM churn_snapshot
  UNION ALL
  SELECT Customer_ID, 'Promotion_Response', lower(trim(Promotion_Response, ' ')) FROM churn_snapshot)
SELECT DISTINCT customer_id, "column", level FROM pairs WHERE level != ''
"""
