"""Mixing sources to target weights by repeating or leaving out whole documents.

A source that is to give 1.4 times its words takes each of its documents once and a second time
with probability 0.4.  Dependent rounding settles those probabilities: two open documents pass
words from one to the other, at random but fairly, until one of them is certainly in or out.  The
words expected from a source never change on the way, so it misses its target by less than the
one document that is left at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.ordering import positioned
from attrition.session import materialize
from attrition.sources.tables import read_table

WEIGHTS = [5.0, 2.0, 1.0]
MOST_COPIES = 3.0
#: Documents that one step settles among themselves; each step leaves one of them open.
BLOCK = 128
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: list[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` and ``ratio`` (target by size) to sources (``group_number``, ``group_size``).

    The sources share the size of all by weight; ``weights`` repeat in the order of the sources.  No
    target exceeds ``most`` times its source's size: what it can't take goes to the others by weight.
    """
    weight = F.lit(weights)[(F.col("group_number") % len(weights)).cast("int")]
    sources = materialize(sources.withColumn("weight", weight).withColumn("cap", F.col("group_size") * F.lit(most)))
    level, full = 0.0, -1
    while True:
        # what a weight of 1 gets when the sources that are full at the last level stay full
        is_full = F.col("weight") * F.lit(level) >= F.col("cap")
        row = sources.agg(
            F.sum("group_size").alias("all"),
            F.sum(F.when(is_full, F.col("cap"))).alias("taken"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("open"),
            F.count_if(is_full).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        level, full = ((row["all"] or 0) - (row["taken"] or 0.0)) / row["open"], row["full"]
    target = F.least(F.col("cap"), F.col("weight") * F.lit(level))
    ratio = F.when(F.col("group_size") > 0, F.least(target / F.col("group_size"), F.lit(most))).otherwise(0.0)
    return sources.withColumn("target", target).withColumn("ratio", ratio).drop("weight", "cap")


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _chance(*keys: Column) -> Column:
    """A number from 0 to below 1 that depends on ``keys`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(2**53))


def _document(d: Column, share: Column) -> Column:
    return F.struct(d["place"].alias("place"), d["key"].alias("key"), d["size"].alias("size"), share.alias("share"))


def _pass_on(state: Column, other: Column) -> Column:
    """Let the open document and another one pass words until one of them is settled."""
    one = state["open"]
    gain = F.least(one["size"] * (1 - one["share"]), other["size"] * other["share"])
    loss = F.least(one["size"] * one["share"], other["size"] * (1 - other["share"]))
    chance = _chance(one["place"], other["place"])

    def moved(words: Column) -> Column:
        return F.struct(_document(one, one["share"] + words / one["size"]).alias("a"), _document(other, other["share"] - words / other["size"]).alias("b"))

    def settle(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        first = F.abs(a["share"] - F.round(a["share"])) <= F.abs(b["share"] - F.round(b["share"]))
        closed, left = F.when(first, a).otherwise(b), F.when(first, b).otherwise(a)
        return F.struct(left.alias("open"), F.concat(state["closed"], F.array(closed)).alias("closed"))

    return _bind(_bind(F.when(chance * (gain + loss) < loss, gain).otherwise(-loss), moved), settle)


def round_shares(rows: DataFrame, group: list[str]) -> DataFrame:
    """Settle every ``share`` at 0 or 1, keeping each group's sum of ``size * share`` but for one document.

    ``rows`` hold ``group``, ``place`` (gapless from 0 in each group), ``key``, ``size`` above 0 and
    ``share`` from 0 to 1.  Blocks of neighbours settle all but one document each; these make up the
    blocks of the next step, until each group has one left, which is drawn by its share.
    """
    settled, width = None, 1
    document = F.struct("place", "key", "size", "share")
    while True:
        width *= BLOCK
        block = F.floor(F.col("place") / width).alias("_block")
        members = F.array_sort(F.collect_list(document))
        blocks = rows.groupBy(*group, block).agg(members.alias("_members"))
        start = F.struct(F.col("_members")[0].alias("open"), F.slice("_members", 1, 0).alias("closed"))
        state = F.aggregate(F.slice("_members", 2, BLOCK), start, _pass_on)
        blocks = materialize(blocks.select(*group, "_block", state.alias("_state")))
        closed = blocks.select(*group, F.explode("_state.closed").alias("_one")).select(*group, "_one.*")
        settled = closed if settled is None else settled.unionByName(closed)
        rows = blocks.select(*group, "_state.open.*")
        if blocks.filter("_block > 0").isEmpty():
            break
    last = rows.withColumn("share", (_chance(F.col("place")) < F.col("share")).cast("double"))
    return settled.unionByName(last).withColumn("share", F.round("share"))


def mix_sources(rows: DataFrame, key: str, source: str, size: Column, weights: list[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row: ``key``, ``source_size``, ``target``, ``size`` and ``copies``.

    Sources are weighed in the order of their names, rows without one last.  Rows of size 0 or null
    count as size 0 and are taken as often as their source's ratio, rounded down, since they change
    no total.  Repeated rows are drawn one by one.  The result depends on the rows alone: neither
    their order nor their partitions matter.
    """
    slim = rows.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    order = [F.desc("size"), F.asc("key")]
    placed = positioned(slim, "source", order, F.col("size"), nulls_last=True, describe=lambda s: source_targets(s, weights, most))
    placed = placed.withColumn("whole", F.floor("ratio")).withColumn("share", F.col("ratio") - F.floor("ratio"))
    group = ["group_number", "group_size", "target", "whole"]
    drawn = F.col("size") > 0
    settled = round_shares(placed.filter(drawn).select(*group, F.col("position").alias("place"), "key", "size", "share"), group)
    rest = placed.filter(~drawn).withColumn("share", F.lit(0.0))
    columns = [*group, "key", "size", "share"]
    return settled.select(*columns).unionByName(rest.select(*columns)).select(
        F.col("key").alias(key), F.col("group_size").alias("source_size"), "target",
        "size", (F.col("whole") + F.col("share")).cast("long").alias("copies"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document and how many of them the mix takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, "doc_id", "source", F.regexp_count("text", F.lit(WORD)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
