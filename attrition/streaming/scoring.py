"""Scoring requests as they arrive: validate, shape as customers, prepare, score.

Every step is a projection or filter, so the same plan runs on a stream
and on a table; the fitted preparation state and the stored ensemble enter
the plan as literals.  Invalid requests go to their own output with their
reasons, so a broken sender never blocks scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.exprs import risk_tier, round_half_up
from attrition.operators import preparation, trees
from attrition.schema import DEFAULT_THRESHOLD, KEY
from attrition.sources.requests import PARSED, payload_to_customer_columns, request_reasons, with_parsed_payload


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with their parsed payload and validation reasons."""
    return with_parsed_payload(requests).withColumn("reasons", request_reasons(PARSED))


def rejected_requests(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0).select("request_id", "received_at", "channel", "reasons")


def score_requests(
    checked: DataFrame,
    state: preparation.PreparedState,
    model: trees.Ensemble,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Prediction records for valid requests, from the fitted preparation and the ensemble."""
    customers = checked.where(F.size("reasons") == 0).select(
        "request_id", "received_at", *payload_to_customer_columns(PARSED)
    )
    prepared = preparation.apply_preparation(customers, state)
    scored = trees.with_margin(prepared, model).withColumn("score", trees.score_column("margin"))
    s = F.col("score")
    return scored.select(
        "request_id",
        "received_at",
        F.col(KEY).alias("customer_id"),
        "score",
        round_half_up(s, 4).alias("display_score"),
        (s >= F.lit(threshold)).cast("int").alias("flagged"),
        F.lit(float(threshold)).alias("threshold_used"),
        risk_tier(s).alias("risk_tier"),
        F.lit(model.version).alias("model_version"),
    )
