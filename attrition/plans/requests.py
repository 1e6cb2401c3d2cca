"""Jobs over the ``score_requests`` table: payload validation, request-to-customer
mapping, batch de-duplication, failure reasons and top requesters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import requests as ops
from attrition.sources.requests import validate_requests
from attrition.sources.tables import read_table, spread


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests").select(*ops.REQUEST_COLUMNS)


def validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row with its payload's failure reasons and a valid flag."""
    return validate_requests(spread(_requests(spark, tables_dir)))


def first_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch de-duplication: each request_id once, at its earliest delivery, with its delivery count."""
    return ops.first_deliveries(_requests(spark, tables_dir))


def requests_to_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests as snapshot-shaped rows, ready for the scoring pipeline."""
    return ops.requests_to_customers(ops.first_deliveries(_requests(spark, tables_dir)))


def rejection_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily failure-reason counts per channel, to find broken senders."""
    return ops.rejection_reasons_daily(ops.first_deliveries(_requests(spark, tables_dir)))


def top_requesting_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest requesting customers per month, exposing probes and hot keys."""
    return ops.top_requesters(ops.first_deliveries(_requests(spark, tables_dir)))


def explain_score_requests(spark: SparkSession, tables_dir: str, top_n: int = 5) -> DataFrame:
    """Score and top contributing features (TreeSHAP, log-odds) for every valid scoring request.

    Requests are de-duplicated to their first delivery, shaped as customers,
    prepared with the state fitted on the snapshot's training customers and
    explained against the stored ensemble.
    """
    from pyspark.sql import functions as F

    from attrition.functions.exprs import round_half_up
    from attrition.operators import preparation, trees
    from attrition.plans.customers import fitted_state
    from attrition.schema import BEHAVIOUR_FEATURES

    state = fitted_state(spark, tables_dir)
    model = trees.load_ensemble(read_table(spark, tables_dir, "model_trees"))
    customers = ops.requests_to_customers(ops.first_deliveries(_requests(spark, tables_dir)))
    prepared = preparation.apply_preparation(customers, state).select(
        "request_id", F.col("Customer_ID").alias("customer_id"), *BEHAVIOUR_FEATURES
    )
    explained = trees.with_shap(prepared, model)
    return explained.select(
        "request_id",
        "customer_id",
        round_half_up(trees.score_column("margin"), 4).alias("display_score"),
        "expected_value",
        trees.top_factors("shap_values", model.features, top_n).alias("top_factors"),
        F.lit(model.version).alias("model_version"),
    )


# Exact statements of what the jobs above return, in DuckDB SQL over views named like the tables.
_INTEGER_FIELDS = [
    "customer_id", "age", "years_as_customer", "num_of_purchases", "num_of_returns",
    "num_of_support_contacts", "satisfaction_score", "last_purchase_days_ago",
]
_FIELD_KINDS = [
    ("customer_id", "integer"), ("age", "integer"), ("gender", "text"), ("annual_income", "number"),
    ("total_spend", "number"), ("years_as_customer", "integer"), ("num_of_purchases", "integer"),
    ("average_transaction_amount", "number"), ("num_of_returns", "integer"),
    ("num_of_support_contacts", "integer"), ("satisfaction_score", "integer"),
    ("last_purchase_days_ago", "integer"), ("email_opt_in", "boolean"), ("promotion_response", "text"),
]
_TYPE_SETS = {
    "integer": "('UBIGINT', 'BIGINT')",
    "number": "('UBIGINT', 'BIGINT', 'DOUBLE')",
    "boolean": "('BOOLEAN')",
    "text": "('VARCHAR')",
}


def _reason_sql(name: str, kind: str) -> str:
    t = f"json_type(j, '$.{name}')"
    x = f"TRY_CAST(json_extract(j, '$.{name}') AS DOUBLE)"
    if name == "age":
        rng = f"NOT coalesce({x} BETWEEN 0 AND 120, false)"
    elif name == "satisfaction_score":
        rng = f"NOT coalesce({x} BETWEEN 1 AND 5, false)"
    elif kind in ("integer", "number"):
        rng = f"NOT coalesce({x} >= 0, false)"
    elif name == "gender":
        rng = f"lower(json_extract_string(j, '$.{name}')) NOT IN ('male', 'female', 'other')"
    else:
        rng = "false"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 'missing:{name}' "
        f"WHEN {t} NOT IN {_TYPE_SETS[kind]} THEN 'type:{name}' "
        f"WHEN {rng} THEN 'range:{name}' END"
    )


_REASONS_SQL = (
    "CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN ['malformed'] ELSE list_filter(["
    + ", ".join(_reason_sql(n, k) for n, k in _FIELD_KINDS)
    + "], lambda r: r IS NOT NULL) END"
)

VALIDATE_SCORE_REQUESTS_SQL = f"""
WITH r AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM score_requests)
SELECT request_id, received_at, {_REASONS_SQL} AS reasons, len({_REASONS_SQL}) = 0 AS valid
FROM r
"""

FIRST_SCORE_REQUESTS_SQL = """
SELECT request_id, received_at, event_time, customer_id, channel, payload,
       count(*) OVER (PARTITION BY request_id) AS deliveries
FROM score_requests
QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY received_at, event_time, customer_id NULLS FIRST, channel, payload) = 1
"""

REQUESTS_TO_CUSTOMERS_SQL = f"""
WITH f AS ({FIRST_SCORE_REQUESTS_SQL}),
r AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM f)
SELECT request_id, received_at, event_time,
       CAST(json_extract(j, '$.customer_id') AS BIGINT) AS Customer_ID,
       CAST(json_extract(j, '$.age') AS BIGINT) AS Age,
       json_extract_string(j, '$.gender') AS Gender,
       CAST(json_extract(j, '$.annual_income') AS DOUBLE) AS Annual_Income,
       CAST(json_extract(j, '$.total_spend') AS DOUBLE) AS Total_Spend,
       CAST(json_extract(j, '$.years_as_customer') AS BIGINT) AS Years_as_Customer,
       CAST(json_extract(j, '$.num_of_purchases') AS BIGINT) AS Num_of_Purchases,
       CAST(json_extract(j, '$.average_transaction_amount') AS DOUBLE) AS Average_Transaction_Amount,
       CAST(json_extract(j, '$.num_of_returns') AS BIGINT) AS Num_of_Returns,
       CAST(json_extract(j, '$.num_of_support_contacts') AS BIGINT) AS Num_of_Support_Contacts,
       CAST(json_extract(j, '$.satisfaction_score') AS BIGINT) AS Satisfaction_Score,
       CAST(json_extract(j, '$.last_purchase_days_ago') AS BIGINT) AS Last_Purchase_Days_Ago,
       CAST(json_extract(j, '$.email_opt_in') AS BOOLEAN) AS Email_Opt_In,
       json_extract_string(j, '$.promotion_response') AS Promotion_Response
FROM r
WHERE len({_REASONS_SQL}) = 0
"""

REJECTION_REASONS_DAILY_SQL = f"""
WITH f AS ({FIRST_SCORE_REQUESTS_SQL}),
r AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM f),
e AS (SELECT CAST(received_at AS DATE) AS day, channel, unnest({_REASONS_SQL}) AS reason FROM r)
SELECT day, channel, reason, count(*) AS requests FROM e GROUP BY 1, 2, 3
"""

TOP_REQUESTING_CUSTOMERS_SQL = f"""
WITH f AS ({FIRST_SCORE_REQUESTS_SQL}),
c AS (SELECT strftime(event_time, '%Y-%m') AS month, customer_id, count(*) AS requests
      FROM f WHERE customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY requests DESC, customer_id) AS rank,
             requests / sum(requests) OVER (PARTITION BY month) AS share FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, customer_id, requests, share FROM r WHERE rank <= 10
"""
