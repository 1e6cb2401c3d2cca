"""Training rows from dated orders: behaviour before a date, and whether the customer stayed away after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOK_BACK_DAYS = 90
LOOK_AHEAD_DAYS = 30


def snapshot_dates(orders: DataFrame) -> list:
    """First days of months with a full look-back and look-ahead inside the orders (a few per year)."""
    row = orders.agg(F.min("o_orderdate").alias("lo"), F.max("o_orderdate").alias("hi")).select(
        F.expr(f"date_trunc('MONTH', lo + INTERVAL {LOOK_BACK_DAYS} DAYS - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH").alias("first"),
        F.expr(f"date_trunc('MONTH', hi - INTERVAL {LOOK_AHEAD_DAYS} DAYS)").alias("last"),
    )
    months = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    found = row.select(months.alias("months")).first()["months"]
    return found or []


def _dated(orders: DataFrame) -> DataFrame:
    """Orders with a customer and a date; ``price`` is null where it is missing or NaN."""
    dated = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    price = F.nanvl("o_totalprice", F.lit(None).cast("double"))
    return dated.withColumn("o_orderdate", F.col("o_orderdate").cast("timestamp_ntz")).withColumn("price", price)


def _days_since(start: str) -> Column:
    """Whole days of 24 hours up to the snapshot ``at``, which is a midnight."""
    return (F.date_diff("at", start) - (F.date_trunc("DAY", start) < F.col(start)).cast("int")).cast("long")


def labelled_snapshots(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per snapshot date and customer with an order in the 90 days before it.

    Each order goes to the few snapshot dates whose look-back or look-ahead it falls into, so
    the work grows with the orders, not with customers times dates.  Orders without a
    customer or a date are ignored; a missing price counts as 0.
    """
    dated = _dated(orders)
    months = F.expr(
        f"filter(sequence(date_trunc('MONTH', o_orderdate - INTERVAL {LOOK_AHEAD_DAYS} DAYS), "
        f"o_orderdate + INTERVAL {LOOK_BACK_DAYS} DAYS, INTERVAL 1 MONTH), "
        f"s -> s > o_orderdate - INTERVAL {LOOK_AHEAD_DAYS} DAYS AND s <= o_orderdate + INTERVAL {LOOK_BACK_DAYS} DAYS)"
    )
    dates = snapshot_dates(dated)
    within = F.col("at").between(F.lit(dates[0]), F.lit(dates[-1])) if dates else F.lit(False)
    returned = lineitem.where("l_returnflag = 'R'").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.min("l_shipdate").alias("returned_at"))
    near = (
        dated.join(returned, "o_orderkey", "left")
        .select("o_custkey", "o_orderdate", "returned_at", F.coalesce("price", F.lit(0.0)).alias("price"), F.explode(months).alias("at"))
        .where(within)
    )
    before = F.col("o_orderdate") < F.col("at")
    spent = (
        near.groupBy("at", "o_custkey")
        .agg(
            F.count_if(before).alias("purchases"),
            F.sum(F.when(before, F.col("price"))).alias("total_spend"),
            F.count_if(before & (F.col("returned_at") < F.col("at"))).alias("returns"),
            F.max(F.when(before, F.col("o_orderdate"))).alias("last"),
            F.count_if(~before).alias("later"),
        )
        .where("purchases > 0")
    )
    first = dated.groupBy("o_custkey").agg(F.min("o_orderdate").alias("first"))

    return spent.join(first, "o_custkey").select(
        F.to_date("at").alias("snapshot_date"),
        F.col("o_custkey").alias("customer_id"),
        "purchases",
        "total_spend",
        (F.col("total_spend") / F.col("purchases")).alias("average_amount"),
        "returns",
        _days_since("last").alias("days_since_last_purchase"),
        F.floor(_days_since("first") / 365).alias("years_as_customer"),
        (F.col("later") == 0).alias("lost"),
    )


STRETCH_DAYS = 30
#: An order is of high value when it costs this much more than the customer's mean.
ABOVE_MEAN = 0.001


def behaviour_trends(orders: DataFrame) -> DataFrame:
    """Orders and spend in the three 30-day stretches before each snapshot date, latest first.

    ``days_since_high_value`` counts the days since the customer's last order above the mean of all
    their earlier ones.  What came before is kept per customer and month, so a snapshot looks at
    months, and at the orders of one of them, however many orders a customer has.
    """
    dated = _dated(orders)
    dates = snapshot_dates(dated)
    within = F.col("at").between(F.lit(dates[0]), F.lit(dates[-1])) if dates else F.lit(False)
    months = F.expr(
        f"filter(sequence(date_trunc('MONTH', o_orderdate), o_orderdate + INTERVAL {LOOK_BACK_DAYS} DAYS, INTERVAL 1 MONTH), s -> s > o_orderdate)"
    )
    near = dated.select("o_custkey", "o_orderdate", F.coalesce("price", F.lit(0.0)).alias("price"), F.explode(months).alias("at")).where(within)
    stretches = LOOK_BACK_DAYS // STRETCH_DAYS
    edge = [F.expr(f"at - INTERVAL {k * STRETCH_DAYS} DAYS") for k in range(stretches + 1)]
    inside = [(F.col("o_orderdate") >= edge[k]) & (F.col("o_orderdate") < edge[k - 1]) for k in range(1, stretches + 1)]
    counts = [F.count_if(c).alias(f"orders_{k}") for k, c in enumerate(inside, 1)]
    spends = [F.sum(F.when(c, F.col("price")).otherwise(0.0)).alias(f"spend_{k}") for k, c in enumerate(inside, 1)]
    snapshots = near.groupBy("at", "o_custkey").agg(*counts, *spends)

    priced = dated.where("price IS NOT NULL").withColumn("month", F.date_trunc("MONTH", "o_orderdate").cast("timestamp_ntz"))
    monthly = priced.groupBy("o_custkey", "month").agg(F.sum("price").alias("sum"), F.count("*").alias("n"), F.max("price").alias("top"))
    keys = ["at", "o_custkey"]
    earlier = snapshots.select(*keys).join(monthly, "o_custkey").where("month < at")
    known = earlier.groupBy(*keys).agg((F.sum("sum") / F.sum("n") + ABOVE_MEAN).alias("bar"), F.collect_list(F.struct("month", "top")).alias("months"))
    latest = F.array_max(F.filter("months", lambda m: m["top"] > F.col("bar")))["month"]
    high = known.select(*keys, "bar", latest.alias("month")).join(priced, ["o_custkey", "month"]).where("price > bar")
    last = high.groupBy(*keys).agg(F.max("o_orderdate").alias("last"))
    return snapshots.join(last, keys, "left").select(
        F.to_date("at").alias("snapshot_date"),
        F.col("o_custkey").alias("customer_id"),
        *[f"orders_{k}" for k in range(1, stretches + 1)],
        *[f"spend_{k}" for k in range(1, stretches + 1)],
        F.round(F.col("spend_1") - F.col("spend_2"), 2).alias("spend_change"),
        _days_since("last").alias("days_since_high_value"),
    )
