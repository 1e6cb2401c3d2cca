"""Column names, types and fixed domain constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Customer snapshot columns, in export order, with their Spark types.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Customer_ID", T.LongType()),
    ("Age", T.LongType()),
    ("Gender", T.StringType()),
    ("Annual_Income", T.DoubleType()),
    ("Total_Spend", T.DoubleType()),
    ("Years_as_Customer", T.LongType()),
    ("Num_of_Purchases", T.LongType()),
    ("Average_Transaction_Amount", T.DoubleType()),
    ("Num_of_Returns", T.LongType()),
    ("Num_of_Support_Contacts", T.LongType()),
    ("Satisfaction_Score", T.LongType()),
    ("Last_Purchase_Days_Ago", T.LongType()),
    ("Email_Opt_In", T.BooleanType()),
    ("Promotion_Response", T.StringType()),
    ("Target_Churn", T.BooleanType()),
]
SNAPSHOT_COLUMNS: list[str] = [name for name, _ in SNAPSHOT_FIELDS]
SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])

KEY = "Customer_ID"
LABEL = "Target_Churn"

# Scoring-request payload fields, in validation order, with the JSON kind each must have.
REQUEST_FIELDS: list[tuple[str, str]] = [
    ("customer_id", "integer"),
    ("age", "integer"),
    ("gender", "text"),
    ("annual_income", "number"),
    ("total_spend", "number"),
    ("years_as_customer", "integer"),
    ("num_of_purchases", "integer"),
    ("average_transaction_amount", "number"),
    ("num_of_returns", "integer"),
    ("num_of_support_contacts", "integer"),
    ("satisfaction_score", "integer"),
    ("last_purchase_days_ago", "integer"),
    ("email_opt_in", "boolean"),
    ("promotion_response", "text"),
]

# Inclusive numeric domains that differ from the default "at least 0".
REQUEST_RANGES: dict[str, tuple[int, int]] = {"age": (0, 120), "satisfaction_score": (1, 5)}
# Accepted genders, compared case-insensitively; surrounding spaces are not removed.
GENDERS: tuple[str, ...] = ("male", "female", "other")

# The twelve behavioural features, in the order the model consumes them.
BEHAVIOUR_FEATURES: list[str] = [
    "feat_spend_per_year",
    "feat_purchases_per_year",
    "feat_return_rate",
    "feat_support_per_purchase",
    "feat_purchases_vs_population",
    "feat_spend_vs_population",
    "feat_recency_vs_population",
    "feat_recency_anomaly",
    "feat_satisfaction_gap",
    "feat_value_risk_proxy",
    "feat_support_pressure",
    "feat_support_silence",
]

# Risk tiers on the unrounded score: at least 0.65 is high, at least 0.35 medium, else low.
TIER_HIGH = 0.65
TIER_MEDIUM = 0.35
# Decision threshold used until a tuned one is supplied.
DEFAULT_THRESHOLD = 0.35
