"""Scores and late outcomes matched as streams."""

import pytest

from attrition.plans import monitoring
from attrition.streaming.labels import STORED_OUTCOMES, SCORE_SCHEMA, LabelStreams, resolved_pairs
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_streams_give_the_batch_result(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(monitoring.streamed_label_alignment(spark, folder), duck(folder), monitoring.LABEL_ALIGNMENT_SQL)


def test_scores_wait_for_late_outcomes_and_come_out_alone_in_the_end(spark, scratch):
    def scores(name, *rows):
        typed = spark.createDataFrame([(w, c, s, "v", t) for w, c, s, t in rows], SCORE_SCHEMA.replace("timestamp", "string"))
        typed.withColumn("scored_at", typed["scored_at"].cast("timestamp")).coalesce(1).write.parquet(f"{scratch}/scores/{name}")

    def outcomes(name, *rows):
        typed = spark.createDataFrame(list(rows), STORED_OUTCOMES.replace("timestamp", "string"))
        typed.withColumn("observed_at", typed["observed_at"].cast("timestamp")).coalesce(1).write.parquet(f"{scratch}/outcomes/{name}")

    def pairs():
        return {(r["window_id"], r["customer_id"]): (r["score"], r["label"]) for r in resolved_pairs(streams.matched()).collect()}

    scores("a", ("2026-01", 1, 0.9, "2026-01-31"), ("2026-01", 2, 0.2, "2026-01-31"), ("2026-01", 1, 0.7, "2026-02-02"))
    outcomes("a", ("2025-12", 5, True, "2026-01-30"))
    streams = LabelStreams(spark, f"{scratch}/scores", f"{scratch}/outcomes", f"{scratch}/run", wait="60 days", disorder="5 days")
    streams.run()
    assert pairs() == {}
    outcomes("b", ("2026-01", 1, False, "2026-03-02"), ("2026-01", 1, True, "2026-03-04"), ("2026-01", 3, None, "2026-03-04"))
    streams.run()  # goes on from the checkpoint
    assert pairs() == {("2026-01", 1): (0.7, 1)}
    streams.close("2026-04-20")
    assert pairs() == {("2026-01", 1): (0.7, 1), ("2026-01", 2): (0.2, None), ("2025-12", 5): (None, 1)}
