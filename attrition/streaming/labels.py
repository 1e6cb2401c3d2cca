"""Matching served scores with the outcomes that arrive weeks later, both as streams.

A score waits for its outcome, and an outcome for a score that comes late; Spark keeps both in
state until the watermarks show that nothing can match them any more, and then emits them alone.
Rescored customers and corrected outcomes give several matches; :func:`resolved_pairs` keeps the
newest score and the newest outcome of each customer and window, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.streaming.replay import run_available
from attrition.streaming.requests import END_OF_INPUT, stream_parquet

SCORE_SCHEMA = "window_id string, customer_id long, score double, model_version string, scored_at timestamp"
STORED_OUTCOMES = "window_id string, customer_id long, churned boolean, observed_at timestamp"
OUTCOME_SCHEMA = "window_id string, customer_id long, label int, observed_at timestamp"
#: Tables of rows that hold nothing but a time, one for each stream.
TIMES = [("score_times", SCORE_SCHEMA, "scored_at"), ("outcome_times", OUTCOME_SCHEMA, "observed_at")]
PAIRS = ["window_id", "customer_id"]


def matched_stream(scores: DataFrame, outcomes: DataFrame, wait: str = "400 days", disorder: str = "40 days") -> DataFrame:
    """Every score with every outcome of its customer and window, and those that found none.

    ``scores`` hold ``SCORE_SCHEMA``, ``outcomes`` ``OUTCOME_SCHEMA``;
    rows without a customer only move the time on.  An outcome may come up to ``wait`` before or
    after its score, and rows of either stream up to ``disorder`` out of order.
    """
    s = scores.withWatermark("scored_at", disorder)
    o = outcomes.select(F.col("window_id").alias("o_window"), F.col("customer_id").alias("o_customer"), "label", "observed_at")
    o = o.withWatermark("observed_at", disorder)
    same = (F.col("window_id") == F.col("o_window")) & (F.col("customer_id") == F.col("o_customer"))
    limit = F.expr(f"INTERVAL '{wait.split()[0]}' DAY")
    in_time = (F.col("observed_at") >= F.col("scored_at") - limit) & (F.col("observed_at") <= F.col("scored_at") + limit)
    return s.join(o, same & in_time, "full_outer").select(
        F.coalesce("window_id", "o_window").alias("window_id"), F.coalesce("customer_id", "o_customer").alias("customer_id"),
        "score", "model_version", "scored_at", "label", "observed_at",
    )


def resolved_pairs(matched: DataFrame) -> DataFrame:
    """One row per customer and window: (window_id, customer_id, score, label), null where one is missing."""
    newest_score = F.max(F.when(F.col("score").isNotNull(), F.struct("scored_at", "score", "model_version")))
    newest_label = F.max(F.when(F.col("label").isNotNull(), F.struct("observed_at", "label")))
    pairs = matched.where(F.col("customer_id").isNotNull()).groupBy(*PAIRS).agg(newest_score.alias("s"), newest_label.alias("o"))
    return pairs.select(*PAIRS, "s.score", "o.label")


class LabelStreams:
    """Two sources and the table of their matches, below one run folder.

    ``run`` matches what has arrived and stops; a later call goes on from there.  ``close`` marks
    the end of both streams, after which whatever still waits comes out unmatched.
    """

    def __init__(self, spark: SparkSession, scores: str, outcomes: str, run_folder: str, wait: str = "400 days", disorder: str = "40 days"):
        self.spark, self.scores, self.outcomes, self.folder = spark, scores, outcomes, run_folder.rstrip("/")
        self.wait, self.disorder = wait, disorder
        for name, schema, _ in TIMES:
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.folder}/{name}")

    def run(self) -> None:
        scores = stream_parquet(self.spark, self.scores, SCORE_SCHEMA).where("score IS NOT NULL")
        outcomes = stream_parquet(self.spark, self.outcomes, STORED_OUTCOMES).where("churned IS NOT NULL")
        outcomes = outcomes.select(*PAIRS, F.col("churned").cast("int").alias("label"), "observed_at")
        beats = {name: self.spark.readStream.schema(schema).parquet(f"{self.folder}/{name}") for name, schema, _ in TIMES}
        matched = matched_stream(scores.unionByName(beats["score_times"]), outcomes.unionByName(beats["outcome_times"]), self.wait, self.disorder)
        sink = matched.writeStream.format("parquet").outputMode("append").option("path", f"{self.folder}/matched")
        run_available(sink.option("checkpointLocation", f"{self.folder}/checkpoint"))

    def close(self, at: str = END_OF_INPUT) -> None:
        """Let both streams know that nothing from before ``at`` will come any more."""
        for name, schema, time in TIMES:
            beat = self.spark.range(1).select(F.to_timestamp(F.lit(at)).alias(time))
            empty = self.spark.createDataFrame([], schema)
            empty.unionByName(beat, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}")
        self.run()

    def matched(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/matched")
