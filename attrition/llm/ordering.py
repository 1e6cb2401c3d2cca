"""Positions of rows within sorted groups, where one group may hold most of the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.session import materialize


def positioned(
    rows: DataFrame,
    group: str,
    order: list[Column],
    size: Column | None = None,
    nulls_last: bool = False,
    describe: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Adds to each row its ``position`` in its ``group``, from 0 in ``order``, and facts about the group.

    The facts are ``group_number`` (gapless from 0 in the order of the groups, null first or last),
    ``group_rows``, ``group_size`` (the sum of ``size``) and whatever columns ``describe`` adds to
    the table of these facts, one row per group.  Null is a group like any other, and equal rows
    get positions of their own.

    Rows are sorted in ranges that may cut a group, and equal keys, anywhere.  A small table with
    one row per range and group carries positions and facts back, so no task holds a whole group.
    """
    named = rows.withColumn("_size", size if size is not None else F.lit(0)).withColumn("_copy", F.monotonically_increasing_id())
    sort = [F.asc_nulls_last(group) if nulls_last else F.asc_nulls_first(group), *order, F.asc("_copy")]
    # the rows are read once for the limits of the ranges and once more to deal them
    ranged = materialize(materialize(named).repartitionByRange(*sort).sortWithinPartitions(*sort))
    placed = ranged.withColumn("_range", F.spark_partition_id()).withColumn("_line", F.monotonically_increasing_id())

    pieces = placed.groupBy("_range", F.col(group).alias("_group")).agg(
        F.count("*").alias("_rows"), F.sum("_size").alias("_sum"), F.min("_line").alias("_first")
    )
    pieces = materialize(pieces)
    ranges = pieces.groupBy("_range").agg(
        F.min_by("_group", "_first").alias("_from"), F.max_by("_group", "_first").alias("_to"), F.count("*").alias("_groups")
    )
    in_turn = Window.orderBy("_range")
    goes_on = F.lag("_range").over(in_turn).isNotNull() & F.col("_from").eqNullSafe(F.lag("_to").over(in_turn))
    ranges = ranges.withColumn("_goes_on", goes_on.cast("int"))
    begun = F.sum(F.col("_groups") - F.col("_goes_on")).over(in_turn) - F.col("_groups")
    ranges = ranges.select("_range", begun.alias("_begun"))
    number = F.col("_begun") + F.row_number().over(Window.partitionBy("_range").orderBy("_first")) - 1
    whole = Window.partitionBy("group_number")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = materialize(
        pieces.join(ranges, "_range")
        .withColumn("group_number", number)
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumn("group_rows", F.sum("_rows").over(whole))
        .withColumn("group_size", F.sum("_sum").over(whole))
    )
    groups = describe(pieces.select("group_number", "group_rows", "group_size").distinct())
    facts = pieces.select("_range", "_group", "_first", "_before", "group_number").join(groups, "group_number")
    facts = facts.withColumnRenamed("_range", "_in")
    return (
        placed.join(facts, (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn("position", F.col("_line") - F.col("_first") + F.col("_before"))
        .select(*rows.columns, "position", *groups.columns)
    )
