"""Operators over served scores: resolving reruns, prediction records, tier counts,
batch summaries, per-customer trajectories and tier migration.

Served scores arrive per monthly window.  A (window, customer) pair can be
rescored later, or repeated exactly; everything downstream works on one
current score per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.exprs import next_month_key, risk_tier, round_half_up
from attrition.operators.ranking import running_sums
from attrition.schema import DEFAULT_THRESHOLD
from attrition.session import materialize

SCORE_COLUMNS = ["window_id", "customer_id", "score", "model_version", "scored_at"]


def latest_served_scores(served: DataFrame) -> DataFrame:
    """One row per (window_id, customer_id) with a non-null score.

    Keeps the latest ``scored_at``; equal times keep the higher score (then the
    greater model version, so the choice never depends on row order).  A hash
    aggregate with map-side partial aggregation, so a hot customer costs one
    partial row per input partition rather than one task holding all its rows.
    """
    best = F.max(F.struct("scored_at", "score", "model_version")).alias("best")
    return (
        served.where(F.col("score").isNotNull())
        .groupBy("window_id", "customer_id")
        .agg(best)
        .select(
            "window_id",
            "customer_id",
            F.col("best.score").alias("score"),
            F.col("best.model_version").alias("model_version"),
            F.col("best.scored_at").alias("scored_at"),
        )
    )


def prediction_records(latest: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Prediction records from resolved scores.

    ``display_score`` is the score to 4 places for display; the label and tier use
    the unrounded ``score``.  A pure projection: no shuffle.
    """
    s = F.col("score")
    return latest.select(
        "window_id",
        "customer_id",
        "score",
        round_half_up(s, 4).alias("display_score"),
        (s >= F.lit(threshold)).cast("int").alias("flagged"),
        F.lit(float(threshold)).alias("threshold_used"),
        risk_tier(s).alias("risk_tier"),
        "model_version",
        "scored_at",
    )


def risk_tier_counts(records: DataFrame) -> DataFrame:
    """Customers per (window, model version, tier) and their share of the batch.

    The per-batch total comes from a window over the already aggregated rows
    (at most three per batch), so it adds no pass over the records.
    """
    counts = records.groupBy("window_id", "model_version", "risk_tier").agg(F.count(F.lit(1)).alias("customers"))
    batch = Window.partitionBy("window_id", "model_version")
    return counts.select(
        "window_id",
        "model_version",
        "risk_tier",
        "customers",
        (F.col("customers") / F.sum("customers").over(batch)).alias("share"),
    )


def batch_summary(records: DataFrame) -> DataFrame:
    """Rows scored, high-tier rows, their rate to 4 places and the latest scoring time per batch."""
    return (
        records.groupBy("window_id", "model_version")
        .agg(
            F.count(F.lit(1)).alias("total_scored"),
            F.count_if(F.col("risk_tier") == "high").alias("total_high_risk"),
            F.max("scored_at").alias("scored_at"),
        )
        .select(
            "window_id",
            "model_version",
            "total_scored",
            "total_high_risk",
            F.coalesce(round_half_up(F.col("total_high_risk") / F.col("total_scored"), 4), F.lit(0.0)).alias(
                "high_risk_rate"
            ),
            "scored_at",
        )
    )


def customer_score_trajectory(records: DataFrame) -> DataFrame:
    """Each record with the customer's previous scored window, score, change and tiers.

    Partitioned by customer: after resolution a customer has at most one row per
    window, so no partition grows beyond the number of windows.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("window_id")
    prev = F.lag(F.struct("window_id", "score", "risk_tier")).over(by_customer)
    return (
        records.select("window_id", "customer_id", "score", "risk_tier", prev.alias("prev"))
        .select(
            "window_id",
            "customer_id",
            "score",
            F.col("prev.window_id").alias("prev_window_id"),
            F.col("prev.score").alias("prev_score"),
            (F.col("score") - F.col("prev.score")).alias("delta"),
            F.col("prev.risk_tier").alias("prev_tier"),
            "risk_tier",
        )
    )


def tier_migration_matrix(records: DataFrame) -> DataFrame:
    """Customers moving from each tier in a month to each tier in the next calendar month.

    An equi-join on (customer, month) pairs each record with the same
    customer's record one month later; both sides shuffle on customer_id.
    """
    src = records.select(
        F.col("customer_id"),
        F.col("window_id").alias("from_window"),
        next_month_key("window_id").alias("to_window"),
        F.col("risk_tier").alias("from_tier"),
    )
    dst = records.select(
        F.col("customer_id"),
        F.col("window_id").alias("to_window"),
        F.col("risk_tier").alias("to_tier"),
    )
    return (
        src.join(dst, ["customer_id", "to_window"], "inner")
        .groupBy("from_window", "to_window", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def upsert_current_scores(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge resolved scores into the one-row-per-customer current table.

    The surviving row per customer has the greatest window_id, then the latest
    scored_at, then the higher score.  The rule is a maximum, so merging
    windows in any order, or one window twice, yields the same table.
    """
    cols = ["customer_id", "window_id", "score", "model_version", "scored_at"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    best = F.max(F.struct("window_id", "scored_at", "score", "model_version")).alias("best")
    merged = rows.groupBy("customer_id").agg(best)
    return merged.select(
        "customer_id",
        F.col("best.window_id").alias("window_id"),
        F.col("best.score").alias("score"),
        risk_tier(F.col("best.score")).alias("risk_tier"),
        F.col("best.model_version").alias("model_version"),
        F.col("best.scored_at").alias("scored_at"),
    )


def outreach_list(latest: DataFrame, share: float = 0.2) -> DataFrame:
    """The customers to contact per window: the ``share`` with the highest scores, ranked without ties.

    Distinct scores are counted first, which gives every score its first rank; only customers
    at scores within reach are then ranked by id inside their score, in ranges, so that
    neither a window nor a large tie is sorted in one task.
    """
    scored = latest.where(F.col("score").isNotNull() & ~F.isnan("score")).select("window_id", "customer_id", "score")
    counts = materialize(scored.groupBy("window_id", "score").agg(F.count("*").alias("cnt")))
    sizes = counts.groupBy("window_id").agg(F.greatest(F.lit(1), F.floor(F.sum("cnt") * F.lit(share))).alias("places"))
    reached = (
        running_sums(counts, ["window_id"], "score", ["cnt"])
        .join(sizes, "window_id")
        .select("window_id", "score", (F.col("cum_cnt") - F.col("cnt")).alias("above"), "places")
        .where("above < places")
    )
    listed = scored.join(reached, ["window_id", "score"]).withColumn("one", F.lit(1))
    ranked = running_sums(listed, ["window_id", "score"], "customer_id", ["one"], descending=False)
    rank = F.col("above") + F.col("cum_one")
    return ranked.where(rank <= F.col("places")).select("window_id", rank.alias("contact_rank"), "customer_id", "score")


def revenue_at_risk(matched: DataFrame, spend: DataFrame, capacities: list[float]) -> DataFrame:
    """Per window and capacity: what lost customers used to spend, and the part of it that outreach reaches.

    ``matched`` holds scores with their labels, ``spend`` one row per ``customer_id``.  Lost
    customers without a known spend count as 0; ``lost_without_spend`` says how many there are.
    One ranking, for the largest capacity, serves all of them.  Sums are exact to the cent.
    """
    matched = matched.where(~F.isnan("score"))
    pair = ["window_id", "customer_id"]
    ranks = outreach_list(matched, max(capacities)).select(*pair, "contact_rank")
    amount = F.col("spend").try_cast("decimal(20,2)").alias("spend")
    lost = matched.where("label = 1").select(*pair).join(ranks, pair, "left").join(spend.select("customer_id", amount), "customer_id", "left")

    sizes = materialize(matched.groupBy("window_id").agg(F.count("*").alias("customers")))  # one row per window
    places = [F.greatest(F.lit(1), F.floor(F.col("customers") * F.lit(float(c)))) for c in capacities]
    sums = lost.join(F.broadcast(sizes), "window_id").groupBy("window_id").agg(
        F.sum("spend").alias("lost"),
        F.count_if(F.col("spend").isNull()).alias("unknown"),
        F.array(*[F.sum(F.when(F.col("contact_rank") <= k, F.col("spend"))) for k in places]).alias("reached"),
    )
    each = F.posexplode(F.array(*[F.struct(F.lit(float(c)).alias("capacity_pct"), k.alias("contacted")) for c, k in zip(capacities, places)]))
    all_lost, reached = (F.coalesce(c.cast("double"), F.lit(0.0)) for c in (F.col("lost"), F.col("reached")[F.col("at")]))
    return sizes.select("window_id", each.alias("at", "cut")).join(sums, "window_id", "left").select(
        "window_id",
        "cut.capacity_pct",
        "cut.contacted",
        all_lost.alias("lost_spend"),
        reached.alias("spend_reached"),
        F.coalesce(round_half_up(F.try_divide(reached, all_lost), 4), F.lit(0.0)).alias("spend_share"),
        F.coalesce("unknown", F.lit(0)).alias("lost_without_spend"),
    )
