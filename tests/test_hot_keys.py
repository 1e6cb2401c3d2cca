"""One key holding a third of all rows: results stay exact and independent of partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from attrition.plans import requests as request_jobs
from attrition.plans import served_scores as score_jobs
from tests.helpers import assert_same_rows, duck


def _write_tables(spark, folder):
    # Made-up served scores and requests for this test: customer 7 (a monitoring probe)
    # holds a third of the served rows, and request 5 is delivered a third of the time.
    base = dt.datetime(2026, 1, 1)
    served = []
    for i in range(3000):
        hot = i % 3 == 0
        served.append((
            f"2026-0{1 + i % 4}",
            7 if hot else 100 + i % 500,
            round((i * 37 % 1000) / 1000, 4),
            "m1",
            base + dt.timedelta(minutes=i),
        ))
    spark.createDataFrame(served, "window_id string, customer_id long, score double, model_version string, scored_at timestamp").repartition(5).write.parquet(f"{folder}/served_scores.parquet")
    payload = '{"customer_id":1,"age":30}'
    requests = []
    for i in range(1500):
        rid = 5 if i % 3 == 0 else 1000 + i
        requests.append((rid, base + dt.timedelta(seconds=i), base, 7 if i % 2 else 9, "probe", payload))
    spark.createDataFrame(requests, "request_id long, received_at timestamp, event_time timestamp, customer_id long, channel string, payload string").repartition(4).write.parquet(f"{folder}/score_requests.parquet")
    return folder


def test_hot_keys_match_sql(spark, scratch):
    folder = _write_tables(spark, scratch)
    con = duck(folder)
    cases = [
        (score_jobs.latest_served_scores, score_jobs.LATEST_SERVED_SCORES_SQL),
        (score_jobs.customer_score_trajectory, score_jobs.CUSTOMER_SCORE_TRAJECTORY_SQL),
        (score_jobs.tier_migration_matrix, score_jobs.TIER_MIGRATION_MATRIX_SQL),
        (request_jobs.first_score_requests, request_jobs.FIRST_SCORE_REQUESTS_SQL),
        (request_jobs.top_requesting_customers, request_jobs.TOP_REQUESTING_CUSTOMERS_SQL),
    ]
    for fn, sql in cases:
        assert_same_rows(fn(spark, folder), con, sql)
    hot = request_jobs.first_score_requests(spark, folder).where(F.col("request_id") == 5).first()
    assert hot["deliveries"] == 500


def test_hot_keys_under_other_partitioning(spark, scratch):
    folder = _write_tables(spark, scratch)
    default = sorted(map(tuple, score_jobs.latest_served_scores(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        other = sorted(map(tuple, score_jobs.latest_served_scores(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert default == other
