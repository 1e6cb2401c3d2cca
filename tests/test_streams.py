"""Request streams: exact results, any micro-batch boundaries, restarts, and the lateness bound."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from attrition.plans import request_streams as job
from attrition.streaming import requests as rs
from attrition.streaming.replay import RequestStreams
from tests.helpers import assert_same_rows, duck


def _staged(spark, tables_dir, folder, chunks=5):
    """The request table cut into files in arrival order, written one after another."""
    df = spark.read.parquet(os.path.join(tables_dir, "score_requests.parquet"))
    # A small table: one ordered window is fine here to cut it into chunks.
    ordered = df.withColumn("_r", F.ntile(chunks).over(Window.orderBy("received_at", "request_id")))
    for i in range(1, chunks + 1):
        ordered.where(F.col("_r") == i).drop("_r").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


@pytest.mark.parametrize("fn,sql", [
    (job.dedupe_score_requests, job.DEDUPE_SCORE_REQUESTS_SQL),
    (job.request_volume_hourly, job.REQUEST_VOLUME_HOURLY_SQL),
    (job.late_request_counts, job.LATE_REQUEST_COUNTS_SQL),
    (job.score_request_stream, job.SCORE_REQUEST_STREAM_SQL),
], ids=["dedupe", "volume", "delays", "scores"])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd), sql)


def test_batches_and_restarts_give_the_batch_result(spark, sf0001, scratch):
    source = _staged(spark, sf0001, f"{scratch}/source")
    streams = RequestStreams(spark, source, f"{scratch}/run", max_files_per_trigger=1)
    # Stop after the files present, then restart twice from the same checkpoint.
    streams.run_first_deliveries()
    streams.run_first_deliveries()
    streams.run_monitor("delays", rs.hourly_delays)
    streams.close()
    streams.run_monitor("delays", rs.hourly_delays)
    streams.run_monitor("delays", rs.hourly_delays)
    con = duck(sf0001)
    assert_same_rows(streams.deduplicated(), con, job.DEDUPE_SCORE_REQUESTS_SQL)
    assert_same_rows(streams.monitor("delays"), con, job.LATE_REQUEST_COUNTS_SQL)


def test_event_time_counts_respect_the_lateness_bound(spark, sf001):
    got = {r["hour_start"]: r["requests"] for r in job.event_time_hourly_counts(spark, sf001).collect()}
    con = duck(sf001)
    bounds = con.sql(f"""
        WITH {job._FIRST},
        o AS (SELECT *, max(event_time) OVER (ORDER BY received_at, request_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM f)
        SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS h,
               count(*) FILTER (WHERE seen IS NULL OR event_time >= seen - INTERVAL 2 HOUR) AS must,
               count(*) AS total
        FROM o GROUP BY 1""").fetchall()
    for h, must, total in bounds:
        n = got.get(h.replace(tzinfo=None), 0)
        assert must <= n <= total, (h, must, n, total)
    assert sum(got.values()) <= sum(t for _, _, t in bounds)


def test_late_and_repeated_requests_are_neither_lost_nor_counted_twice(spark, scratch):
    """Requests made up for the test: files out of order, a redelivery after 40 days, and a request with a third of all rows."""
    days = [("2026-06-01", [1, 2]), ("2026-06-02", [3, 9, 9, 9]), ("2026-01-01", [4]), ("2026-07-11", [1, 9, 5])]
    streams = None
    for k, (day, ids) in enumerate(days):
        rows = spark.createDataFrame([(i,) for i in ids], "request_id long").selectExpr(
            "request_id", f"TIMESTAMP'{day}' AS received_at", f"TIMESTAMP'{day}' AS event_time", "7L AS customer_id", "'probe' AS channel", "'{}' AS payload"
        )
        rows.coalesce(1).write.parquet(f"{scratch}/source/part-{k}")
        streams = RequestStreams(spark, f"{scratch}/source", f"{scratch}/run", max_files_per_trigger=1)
        streams.run_first_deliveries()
    streams.close()
    got = {r["request_id"]: (str(r["received_at"])[:10], r["deliveries"]) for r in streams.deduplicated().collect()}
    assert got == {1: ("2026-06-01", 2), 2: ("2026-06-01", 1), 3: ("2026-06-02", 1), 4: ("2026-01-01", 1), 5: ("2026-07-11", 1), 9: ("2026-06-02", 4)}
    assert streams.deliveries().where("is_first").count() == len(got)
    streams._store(spark.createDataFrame([], rs.REQUEST_SCHEMA), 0)  # a batch that runs again
    assert streams.deliveries().where("is_first").count() == len(got)


def test_only_batches_that_may_hold_an_id_are_read(spark, scratch):
    streams = RequestStreams(spark, f"{scratch}/none", f"{scratch}/run")

    def batch(first, last):
        ids = spark.range(first, last).selectExpr("id AS request_id", "TIMESTAMP'2026-01-01' AS received_at", "TIMESTAMP'2026-01-01' AS event_time")
        return ids.selectExpr("*", "1L AS customer_id", "'probe' AS channel", "'{}' AS payload")

    for number in range(6):
        streams._store(batch(number * 1000, number * 1000 + 999).union(batch(10_000 + number, 10_001 + number)), number)
    folders = [f"{n:012d}" for n in range(6)]

    def read_for(ids):
        return [path.rpartition("/")[2] for path in streams._may_hold(ids, ["start", *folders])]

    assert read_for(batch(9000, 9001)) == ["start"]
    assert read_for(batch(1500, 1501)) == ["start", folders[1]]
    assert read_for(batch(10_002, 10_003).union(batch(0, 1))) == ["start", folders[0], folders[2]]
    assert set(read_for(batch(0, 6000))) == {"start", *folders}
    assert read_for(batch(0, 0)) == ["start"]
    streams._store(batch(1999, 2001).union(batch(7000, 7003)), 6)  # 1999 and 7000 to 7002 are new
    assert streams.deliveries().where("is_first").count() == 6004


def _requests(spark, first, last, payload="'{}'"):
    """Requests made up for the test."""
    ids = spark.range(first, last).selectExpr("id AS request_id", "TIMESTAMP'2026-01-01' AS received_at", "TIMESTAMP'2026-01-01' AS event_time")
    return ids.selectExpr("*", "1L AS customer_id", "'probe' AS channel", f"{payload} AS payload")


def test_outputs_keep_no_prepared_rows(spark, scratch):
    streams = RequestStreams(spark, f"{scratch}/none", f"{scratch}/run")
    streams._store(_requests(spark, 0, 10), 0)
    kept = []

    def build(prepared):
        kept.append(prepared.storageLevel.useMemory or prepared.storageLevel.useDisk)
        return prepared.select("request_id")

    streams.run_outputs("ids", lambda batch: batch, {"a": build, "b": build})
    assert kept and not any(kept)
    assert streams.output("a").count() == streams.output("b").count() == 10


@pytest.mark.parametrize("few", [True, False])
def test_only_repeated_requests_are_sorted(spark, few):
    batch = _requests(spark, 0, 100).union(_requests(spark, 5, 7))
    repeated = rs.repeated_ids(batch, _requests(spark, 6, 9))
    assert {r["request_id"]: r["is_first"] for r in repeated.collect()} == {5: True, 6: False, 7: False, 8: False}
    stored = rs.batch_deliveries(batch, repeated, few)
    got = {r["request_id"]: (r["deliveries"], r["is_first"]) for r in stored.collect()}
    assert got == {i: (2 if i in (5, 6) else 1, i not in (6, 7, 8)) for i in range(100)} and stored.count() == 100
