"""Streaming jobs over the ``score_requests`` table, replayed as a stream in arrival order.

Each job replays the whole table through the checkpointed stages of
:class:`attrition.streaming.replay.RequestStreams` into a run folder below
``spark.checkpoint.dir``, closes the stream with a heartbeat, and returns the
sink as a table.  Stage 1 (first deliveries) is shared by every job over the
same source files in one application, as a production deployment would run
it once and attach several monitors; any change to the source files (names,
sizes, modification times) starts a fresh replay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.plans.customers import (
    FEATURE_COLUMNS_SQL,
    FITTED_CTES_SQL,
    SNAPSHOT_CTES_SQL,
    anomaly_cte_sql,
    scored_ctes_sql,
)
from attrition.plans.requests import _REASONS_SQL, REQUESTS_TO_CUSTOMERS_SQL
from attrition.session import checkpoint_root
from attrition.sources.tables import files_fingerprint, table_path
from attrition.streaming import requests as rs
from attrition.streaming.replay import RequestStreams, new_run_folder


_SHARED: dict[tuple, RequestStreams] = {}


def _replayed(spark: SparkSession, tables_dir: str, name: str) -> RequestStreams:
    source = table_path(tables_dir, "score_requests")
    key = (spark.sparkContext.applicationId, checkpoint_root(spark), source, files_fingerprint(spark, source))
    streams = _SHARED.get(key)
    if streams is None:
        streams = RequestStreams(spark, source, new_run_folder(spark, "requests"))
        streams.run_first_deliveries()
        streams.close()
        _SHARED[key] = streams
    return streams


def dedupe_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request_id once, at its earliest delivery, with the number of deliveries."""
    return _replayed(spark, tables_dir, "dedupe").deduplicated()


def request_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New requests and validation failures per arrival hour and channel."""
    streams = _replayed(spark, tables_dir, "volume")
    streams.run_monitor("volume", rs.hourly_volume)
    return streams.monitor("volume").select("hour_start", "channel", "requests", "rejected", "reject_rate")


def late_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: new requests, late (over 5 minutes) and very late (over a day), worst delay."""
    streams = _replayed(spark, tables_dir, "delays")
    streams.run_monitor("delays", rs.hourly_delays)
    return streams.monitor("delays").select("hour_start", "requests", "late", "very_late", "max_delay_s")


def event_time_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New requests per hour of send time, with two hours of lateness allowed."""
    streams = _replayed(spark, tables_dir, "event_hours")
    streams.run_monitor("event_hours", rs.event_time_hourly)
    return streams.monitor("event_hours").select("hour_start", "requests")


def score_request_stream(spark: SparkSession, tables_dir: str, rejects: list | None = None) -> DataFrame:
    """Prediction records for each new valid request, scored in the stream by the stored ensemble.

    Preparation is fitted on the labelled training customers of the snapshot
    and enters the streaming plan as literals, like the ensemble.  Invalid
    requests go to a second sink with their reasons; pass a list as
    ``rejects`` to receive that sink as a frame.
    """
    from attrition.operators import trees
    from attrition.plans.customers import fitted_state
    from attrition.sources.tables import read_table
    from attrition.streaming import scoring

    state = fitted_state(spark, tables_dir)
    model = trees.load_ensemble(read_table(spark, tables_dir, "model_trees"))
    streams = _replayed(spark, tables_dir, "scores")

    def new_requests(deliveries: DataFrame) -> DataFrame:
        return scoring.checked_requests(deliveries.where(F.col("request_id").isNotNull() & F.col("is_first")))

    run = uuid.uuid4().hex
    outputs = {f"scores-{run}": lambda c: scoring.score_requests(c, state, model), f"rejects-{run}": scoring.rejected_requests}
    streams.run_outputs(f"scores-{run}", new_requests, outputs)
    if rejects is not None:
        rejects.append(streams.output(f"rejects-{run}"))
    return streams.output(f"scores-{run}")


# Exact statements of what the jobs above return, in DuckDB SQL over views named like the tables.
_FIRST = """
f AS (SELECT request_id, received_at, event_time, customer_id, channel, payload,
             count(*) OVER (PARTITION BY request_id) AS deliveries
      FROM score_requests
      QUALIFY row_number() OVER (PARTITION BY request_id
                ORDER BY received_at, event_time, customer_id NULLS FIRST, channel, payload) = 1)
"""

DEDUPE_SCORE_REQUESTS_SQL = f"WITH {_FIRST} SELECT * FROM f"

REQUEST_VOLUME_HOURLY_SQL = f"""
WITH {_FIRST},
r AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM f),
v AS (SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, channel,
             len({_REASONS_SQL}) > 0 AS rejected FROM r)
SELECT hour_start, channel, count(*) AS requests, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE rejected) / count(*) AS reject_rate
FROM v GROUP BY 1, 2
"""

LATE_REQUEST_COUNTS_SQL = f"""
WITH {_FIRST},
d AS (SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
             (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM f)
SELECT hour_start, count(*) AS requests,
       count(*) FILTER (WHERE delay > 300) AS late,
       count(*) FILTER (WHERE delay > 86400) AS very_late,
       max(delay) AS max_delay_s
FROM d GROUP BY 1
"""

_REQUEST_FEATURES_SQL = f"""
WITH {SNAPSHOT_CTES_SQL}, {FITTED_CTES_SQL},
rq AS ({REQUESTS_TO_CUSTOMERS_SQL}),
rj AS (SELECT rq.*, coalesce(CAST(Years_as_Customer AS DOUBLE), m.my) AS y,
              coalesce(CAST(Last_Purchase_Days_Ago AS DOUBLE), m.mr) AS r,
              coalesce(CAST(Num_of_Purchases AS DOUBLE), m.mp) AS p,
              coalesce(Total_Spend, m2.ms) AS spend, coalesce(CAST(Num_of_Returns AS DOUBLE), m2.mret) AS ret,
              coalesce(CAST(Num_of_Support_Contacts AS DOUBLE), m2.mc) AS con,
              coalesce(CAST(Satisfaction_Score AS DOUBLE), m2.msat) AS sat
       FROM rq, m, m2),
rk AS (SELECT *, CASE WHEN y < 1 THEN 1.0 ELSE y END AS tt, CASE WHEN p < 1 THEN 1.0 ELSE p END AS nn FROM rj),
{anomaly_cte_sql("rf", "rk")}
SELECT request_id, received_at, Customer_ID, {FEATURE_COLUMNS_SQL}
FROM rf, pop
"""

SCORE_REQUEST_STREAM_SQL = f"""
WITH RECURSIVE {scored_ctes_sql(_REQUEST_FEATURES_SQL)},
version AS (SELECT max(model_version) AS v FROM model_trees)
SELECT c.request_id, c.received_at, c.Customer_ID AS customer_id, 1 / (1 + exp(-margin.m)) AS score,
       floor(1 / (1 + exp(-margin.m)) * 10000 + 0.5) / 10000 AS display_score,
       CAST(1 / (1 + exp(-margin.m)) >= 0.35 AS INTEGER) AS flagged,
       CAST(0.35 AS DOUBLE) AS threshold_used,
       CASE WHEN 1 / (1 + exp(-margin.m)) >= 0.65 THEN 'high'
            WHEN 1 / (1 + exp(-margin.m)) >= 0.35 THEN 'medium' ELSE 'low' END AS risk_tier,
       version.v AS model_version
FROM c JOIN margin USING (rid), version
"""
