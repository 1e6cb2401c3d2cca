"""Operators over scoring requests: de-duplication of redeliveries, failure reasons
per day, and the heaviest requesters per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.exprs import utc_day, utc_month
from attrition.sources.requests import PARSED, payload_to_customer_columns, request_reasons, with_parsed_payload

REQUEST_COLUMNS = ["request_id", "received_at", "event_time", "customer_id", "channel", "payload"]


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-received delivery, plus ``deliveries`` (all rows).

    Ties on received_at fall to the smallest remaining fields, so the choice is
    deterministic.  Keyed on request_id, which is near-unique, so no key is hot.
    """
    first = F.min(F.struct(*REQUEST_COLUMNS[1:])).alias("first")
    return (
        requests.groupBy("request_id")
        .agg(first, F.count(F.lit(1)).alias("deliveries"))
        .select("request_id", *[F.col(f"first.{c}").alias(c) for c in REQUEST_COLUMNS[1:]], "deliveries")
    )


def requests_to_customers(firsts: DataFrame) -> DataFrame:
    """Valid first deliveries as snapshot-shaped customer rows (no label column)."""
    parsed = with_parsed_payload(firsts).withColumn("_valid", F.size(request_reasons(PARSED)) == 0)
    return parsed.where("_valid").select("request_id", "received_at", "event_time", *payload_to_customer_columns(PARSED))


def rejection_reasons_daily(firsts: DataFrame) -> DataFrame:
    """Requests per UTC day of arrival, channel and failure reason."""
    return (
        with_parsed_payload(firsts)
        .select(
            utc_day("received_at").alias("day"),
            "channel",
            F.explode(request_reasons(PARSED)).alias("reason"),
        )
        .groupBy("day", "channel", "reason")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def top_requesters(firsts: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` customers with most requests per UTC month of event_time, with their share.

    Counting is a partial aggregate, so a probe customer sending a third of all
    requests costs one row per input partition.  Ranking runs in two exact
    steps: the top ``k`` inside each of ``spread`` hash buckets of a month, then
    the top ``k`` of those few candidates, so no task sorts a whole month.
    """
    counts = (
        firsts.where(F.col("customer_id").isNotNull())
        .groupBy(utc_month("event_time").alias("month"), "customer_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    order = [F.col("requests").desc(), F.col("customer_id").asc()]
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(spread))
    local = Window.partitionBy("month", "bucket").orderBy(*order)
    candidates = (
        counts.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(local))
        .where(F.col("r") <= k)
    )
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order))).where(
        F.col("rank") <= k
    )
    totals = counts.groupBy("month").agg(F.sum("requests").alias("month_requests"))
    return ranked.join(totals, "month").select(
        "month",
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "requests",
        (F.col("requests") / F.col("month_requests")).alias("share"),
    )
