"""Customer-snapshot preparation: observation-window flags, cleaning, splitting,
segmentation and the twelve behavioural features.

Fitted state (medians, population statistics) is learned by
one aggregate each over the training rows and held as a small dict of
literals; applying it is a single projection, so the same plan runs on batch
and streaming frames without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.exprs import clamp
from attrition.operators.ranking import exact_percentiles, running_sums
from attrition.schema import BEHAVIOUR_FEATURES, KEY, LABEL

RECENCY = "Last_Purchase_Days_Ago"
TENURE = "Years_as_Customer"
PURCHASES = "Num_of_Purchases"
SPEND = "Total_Spend"
RETURNS = "Num_of_Returns"
CONTACTS = "Num_of_Support_Contacts"
SATISFACTION = "Satisfaction_Score"
EPS = 1e-6
SATISFACTION_CEILING = 5

_NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


# ---------------------------------------------------------------- observation window


def window_flags(df: DataFrame, observation_days: int = 90, prediction_days: int = 30) -> DataFrame:
    """Add the window lengths, a no-purchase-in-window flag and the clipped recency.

    The flag is 1 when recency exceeds the observation window (missing gives
    0); the clipped recency is clamped to [0, observation] and stays missing.
    Both are skipped when the recency column is absent.
    """
    if observation_days < 30:
        raise ValueError("observation window must be at least 30 days")
    if not 7 <= prediction_days <= 90:
        raise ValueError("prediction window must be between 7 and 90 days")
    cols = {
        "_obs_window_days": F.lit(observation_days),
        "_pred_window_days": F.lit(prediction_days),
    }
    if RECENCY in df.columns:
        r = F.col(RECENCY)
        cols["_no_purchase_in_window"] = F.when(r > observation_days, 1).otherwise(0)
        cols["_recency_clipped"] = clamp(r, 0, observation_days)
    return df.withColumns(cols)


# ---------------------------------------------------------------- cleaning


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def fit_medians(df: DataFrame, columns: list[str] | None = None, accuracy: int | None = None) -> dict[str, float]:
    """Interpolated median of each numeric column, ignoring missing values and NaN.

    Exact by default (see :func:`attrition.operators.ranking.exact_percentiles`,
    which ranks columns with many distinct values instead of buffering them);
    pass ``accuracy`` to use a ``percentile_approx`` sketch of bounded size.
    """
    columns = columns if columns is not None else numeric_columns(df)
    return _medians(df, {c: F.col(c) for c in columns}, accuracy)


def _medians(df: DataFrame, exprs: dict[str, Column], accuracy: int | None) -> dict[str, float | None]:
    if not exprs:
        return {}
    if accuracy is None:
        return {k: v[0] for k, v in exact_percentiles(df, exprs, [0.5]).items()}
    clean = {k: F.when(~F.isnan(e.cast("double")), e.cast("double")) for k, e in exprs.items()}
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(k) for k, c in clean.items()]).first()
    return {k: (None if row[k] is None else float(row[k])) for k in exprs}


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill missing numeric values with the fitted medians; fitted columns that are absent are skipped."""
    cols = {}
    for c, m in medians.items():
        if c in df.columns and m is not None:
            x = F.col(c).cast("double")
            cols[c] = F.coalesce(F.when(~F.isnan(x), x), F.lit(m))
    return df.withColumns(cols) if cols else df


def encode_booleans(df: DataFrame) -> DataFrame:
    """Every boolean column becomes 0/1 (missing stays missing)."""
    cols = {f.name: F.col(f.name).cast("int") for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)}
    return df.withColumns(cols) if cols else df


def normalized_text(c: str | Column) -> Column:
    """Text compared for levels: trimmed and lower-cased; empty is missing."""
    x = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(x != "", x)


def text_levels(df: DataFrame, columns: list[str], key: str = KEY) -> DataFrame:
    """One-hot encoding in long form: a row (key, column, level) where the indicator is 1.

    Every level is kept, however rare or long, and none needs to be known beforehand.  Missing
    and blank values have no row.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), normalized_text(c).alias("level")) for c in columns])
    return df.select(key, F.explode(pairs).alias("_pair")).select(key, "_pair.*").where(F.col("level").isNotNull()).distinct()


def split_bucket(key: str = KEY, seed: int = 42) -> Column:
    """A stable 0..99 bucket from the key's MD5, independent of partitioning and row order."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100


def assign_split(df: DataFrame, key: str = KEY, seed: int = 42, test_size: float = 0.2, val_size: float = 0.1) -> DataFrame:
    """Tag each row train, validation or test by its key's hash bucket.

    ``test_size`` is held out in total and ``val_size`` of it goes to
    validation, so the defaults give 80/10/10.  All rows of one key share a
    split, so repeated keys never leak across.
    """
    held = round(test_size * 100)
    val = round(val_size * 100)
    b = split_bucket(key, seed)
    split = F.when(b < 100 - held, "train").when(b < 100 - held + val, "validation").otherwise("test")
    return df.withColumn("split", split)


def split_hash(key: str = KEY, seed: int = 42) -> Column:
    """A stable 32-bit order of keys from their MD5, independent of partitioning."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def assign_split_exact(
    df: DataFrame, key: str = KEY, seed: int = 42, test_size: float = 0.2, val_size: float = 0.1
) -> DataFrame:
    """Tag rows with exact split sizes over distinct keys, in hash order.

    Distinct keys are ordered by their hash (then the key), numbered with the
    range-split running sum, and the first ``floor(n (1 - test_size))`` are
    train, the next ``floor(n val_size)`` validation and the rest test.  All
    rows of a key share its split; the tags join back on the key.
    """
    keys = df.select(key).distinct().select(key, split_hash(key, seed).alias("_h"), F.lit(1).alias("_one"))
    n = keys.count()
    n_train = int(n * (1 - test_size))
    n_val = int(n * val_size)
    ranked = running_sums(keys, [], "_h", ["_one"], descending=False, tie_cols=[key], prefix="cum")
    pos = F.col("cum_one")
    tags = ranked.select(
        key,
        F.when(pos <= n_train, "train").when(pos <= n_train + n_val, "validation").otherwise("test").alias("split"),
    )
    return df.join(tags, df[key].eqNullSafe(tags[key]), "left").drop(tags[key])


# ---------------------------------------------------------------- segments

# Segment edges: bins are open on the left and closed on the right.
TENURE_BINS = [(0, 2, "new"), (2, 5, "early"), (5, 10, "mature"), (10, 999, "veteran")]
RECENCY_BINS = [(0, 30, "active"), (30, 90, "warm"), (90, 180, "cold"), (180, 999, "dormant")]
ENGAGEMENT_BINS = [(0, 10, "low"), (10, 30, "medium"), (30, 70, "high"), (70, 999, "vip")]
SEGMENTS = [
    ("tenure_segment", TENURE, TENURE_BINS),
    ("recency_segment", RECENCY, RECENCY_BINS),
    ("engagement_segment", PURCHASES, ENGAGEMENT_BINS),
]


def _segment(c: Column, bins) -> tuple[Column, Column]:
    label = None
    code = None
    for i, (lo, hi, name) in enumerate(bins):
        cond = (c > lo) & (c <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        code = F.when(cond, F.lit(i)) if code is None else code.when(cond, F.lit(i))
    return label, code.otherwise(F.lit(-1))


def heuristic_risk(df: DataFrame) -> Column:
    """0.4 for tenure of at most 2 years, 0.4 for recency above 180 days, 0.2 for under 10 purchases."""
    risk = F.lit(0.0)
    if TENURE in df.columns:
        risk = risk + F.when(F.col(TENURE) <= 2, 0.4).otherwise(0.0)
    if RECENCY in df.columns:
        risk = risk + F.when(F.col(RECENCY) > 180, 0.4).otherwise(0.0)
    if PURCHASES in df.columns:
        risk = risk + F.when(F.col(PURCHASES) < 10, 0.2).otherwise(0.0)
    return risk


def segment(df: DataFrame) -> DataFrame:
    """Tenure, recency and engagement segments with 0..3 codes (-1 for none), plus the heuristic risk."""
    cols = {}
    for name, src, bins in SEGMENTS:
        if src in df.columns:
            label, code = _segment(F.col(src), bins)
            cols[name] = label
            cols[f"{name}_enc"] = code
    cols["risk_score_heuristic"] = heuristic_risk(df)
    return df.withColumns(cols)


# ---------------------------------------------------------------- features


def _floor1(c: Column) -> Column:
    return F.when(c < 1, F.lit(1.0)).otherwise(c.cast("double"))


def fit_population(df: DataFrame, accuracy: int | None = None) -> dict[str, float]:
    """The population medians that the features compare with, on imputed training rows."""
    exprs = {
        "median_purchases_per_year": F.col(PURCHASES) / _floor1(F.col(TENURE)),
        "median_recency": F.col(RECENCY).cast("double"),
        "median_spend": F.col(SPEND).cast("double"),
    }
    return _medians(df, exprs, accuracy) | {"satisfaction_ceiling": float(SATISFACTION_CEILING)}


def feature_columns(pop: dict[str, float]) -> dict[str, Column]:
    """The twelve features as expressions; missing inputs give missing outputs except the last."""
    t = _floor1(F.col(TENURE))
    n = _floor1(F.col(PURCHASES))
    r = F.col(RECENCY).cast("double")
    spend = F.col(SPEND).cast("double")
    contacts = F.col(CONTACTS).cast("double")
    ppy = n / t
    gap = F.lit(pop.get("satisfaction_ceiling", SATISFACTION_CEILING)) - F.col(SATISFACTION).cast("double")
    rate = F.when(ppy < 0.1, F.lit(0.1)).otherwise(ppy)
    anomaly = clamp(r / (F.lit(365.0) / rate), 0.0, 20.0)

    def lit(name: str) -> Column:
        v = pop.get(name)
        return F.lit(v if v is not None else 0.0)

    cols = {
        "feat_spend_per_year": spend / t,
        "feat_purchases_per_year": ppy,
        "feat_return_rate": clamp(F.col(RETURNS).cast("double") / n, 0.0, 1.0),
        "feat_support_per_purchase": contacts / n,
        "feat_purchases_vs_population": ppy / (lit("median_purchases_per_year") + F.lit(EPS)),
        "feat_spend_vs_population": spend / (lit("median_spend") + F.lit(EPS)),
        "feat_recency_vs_population": r / (lit("median_recency") + F.lit(EPS)),
        "feat_recency_anomaly": anomaly,
        "feat_satisfaction_gap": gap,
        "feat_value_risk_proxy": spend * anomaly,
        "feat_support_pressure": contacts * gap,
        "feat_support_silence": F.when((contacts == 0) & (gap > 0), 1.0).otherwise(0.0),
    }
    assert list(cols) == BEHAVIOUR_FEATURES
    return cols


def add_features(df: DataFrame, pop: dict[str, float]) -> DataFrame:
    return df.withColumns(feature_columns(pop))


# ---------------------------------------------------------------- the chain


@dataclass
class PreparedState:
    """Everything learned from training rows; small enough to embed as literals."""

    medians: dict[str, float] = field(default_factory=dict)
    population: dict[str, float] = field(default_factory=dict)
    observation_days: int = 90
    prediction_days: int = 30

    def to_dict(self) -> dict:
        return {
            "medians": self.medians,
            "population": self.population,
            "observation_days": self.observation_days,
            "prediction_days": self.prediction_days,
        }

    @classmethod
    def from_dict(cls, d: dict) -> "PreparedState":
        return cls(**d)


def label_int(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col(LABEL).cast("int")) if LABEL in df.columns else df


def fit_preparation(train: DataFrame, observation_days: int = 90, prediction_days: int = 30, accuracy: int | None = None) -> PreparedState:
    """Learn medians and population statistics from training rows only."""
    windowed = window_flags(train, observation_days, prediction_days)
    # Medians come from the raw columns: the window columns are derived before
    # imputation and keep their gaps.
    medians = fit_medians(train, accuracy=accuracy)
    pop = fit_population(impute(windowed, medians), accuracy=accuracy)
    return PreparedState(medians, pop, observation_days, prediction_days)


def apply_preparation(df: DataFrame, state: PreparedState) -> DataFrame:
    """Window flags, imputation, 0/1 booleans and label, segments, then the features.

    The key is carried through untouched and never imputed.
    """
    out = window_flags(df, state.observation_days, state.prediction_days)
    out = impute(out, state.medians)
    out = encode_booleans(label_int(out))
    out = segment(out)
    return add_features(out, state.population)


# ---------------------------------------------------------------- domain checks

# Inclusive domains of snapshot columns: (column, low, high); None is unbounded.
CUSTOMER_DOMAINS = [
    (SATISFACTION, 1, 5),
    (RECENCY, 0, None),
    (TENURE, 0, None),
    (PURCHASES, 0, None),
]
# The stricter rule set for records arriving one by one.
STRICT_DOMAINS = [
    ("Age", 0, 120),
    ("Annual_Income", 0, None),
    (SPEND, 0, None),
    (TENURE, 0, None),
    (PURCHASES, 0, None),
    ("Average_Transaction_Amount", 0, None),
    (RETURNS, 0, None),
    (CONTACTS, 0, None),
    (SATISFACTION, 1, 5),
    (RECENCY, 0, None),
]


def customer_violations(df: DataFrame, strict: bool = False) -> Column:
    """Out-of-domain columns of a customer row, as ``range:<column>`` strings in rule order.

    The default rules are satisfaction in 1..5 and recency, tenure and
    purchases not negative; missing values pass (imputation fills them).
    ``strict`` checks every numeric column, requires them to be present
    (``missing:<column>``) and requires a male, female or other gender.
    """
    rules = STRICT_DOMAINS if strict else CUSTOMER_DOMAINS
    checks = []
    for name, lo, hi in rules:
        if name not in df.columns:
            if strict:
                checks.append(F.lit(f"missing:{name}"))
            continue
        x = F.col(name).cast("double")
        bad = x < F.lit(float(lo))
        if hi is not None:
            bad = bad | (x > F.lit(float(hi)))
        if strict:
            checks.append(F.when(x.isNull() | F.isnan(x), F.lit(f"missing:{name}")).when(bad, F.lit(f"range:{name}")))
        else:
            checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f"range:{name}")))
    if strict and "Gender" in df.columns:
        g = F.lower(F.col("Gender"))
        checks.append(F.when(g.isNull(), F.lit("missing:Gender")).when(~g.isin("male", "female", "other"), F.lit("range:Gender")))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))
